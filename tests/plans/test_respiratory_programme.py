from collections import defaultdict

from caremart.plans.respiratory import conditions, membership, oxygen
from caremart.plans.respiratory.programme import respiratory_programme_run
from caremart.sources import Sources
from tests.support import at


def test_forward_fills_states_but_not_one_off_events(spark, source_of):
    def make_event(month, **overrides):
        return (
            dict(encounter_id=1, recorded_at=at(f"2023-0{month}-10"), is_active=True)
            | overrides
        )

    # The clinical notes are synthetic.
    source = source_of(
        people=[dict(birth_date=at("1950-01-01").date()), dict()],
        encounters=[dict(contract_code=8, plan_code=10)],
        code_lists=[
            dict(
                kind="diagnosis",
                code=1,
                legal_code="J449",
                category="Respiratorios",
                weight=2,
            ),
            dict(kind="action", code=5, category="administrative"),
        ],
        care_events=[
            make_event(
                1,
                concept="GOLD B con exacerbación, mMRC grado 2",
                care_plan="oxigeno 16 horas con bala",
                diagnoses=[dict(diagnosis_code=1), None, dict(diagnosis_code=1)],
            ),
            make_event(6, concept="gold a, suspensión del oxígeno", action_code=330),
            make_event(6, patient_id=2),
            make_event(3, patient_id=3, action_code=5),
            make_event(3, patient_id=14),
        ],
        chart_values=[dict(event_id=2, form_code=168, item_code=7, value_text="D")],
    )
    rows = (
        respiratory_programme_run(spark, source)
        .orderBy("patient_id", "month")
        .collect()
    )

    def get_column(name):
        return [row[name] for row in rows]

    assert get_column("patient_id") == [1, 1, 1, 1, 1, 1, 2]
    assert get_column("active") == [1, 1, 1, 0, 0, 1, 1]
    assert get_column("gold") == ["B", "B", "B", "B", "B", "D", None]
    assert get_column("dyspnoea") == ["2"] * 6 + [None]
    assert get_column("principal_code") == ["J449"] * 6 + [None]
    assert get_column("comorbidity") == [5, 5, 5, 5, 5, 3, 0]
    assert get_column("oxygen_hours") == ["16 horas"] * 5 + [None, None]
    assert get_column("exacerbation") == [True] + [False] * 6
    assert get_column("oxygen_suspended") == [False] * 5 + [True, False]
    assert get_column("rehab_entry_at") == [None] * 5 + [at("2023-06-10"), None]


def test_programme_table_matches_component_jobs(spark, data_dir):
    source = str(data_dir / "sf0.01")

    def collect_by_patient_month(job):
        return {
            (row.patient_id, row.month): row for row in job(spark, source).collect()
        }

    programme = collect_by_patient_month(respiratory_programme_run)
    calendar = collect_by_patient_month(membership.active_patient_calendar)
    active_months = defaultdict(list)
    for (patient, month), row in calendar.items():
        active_months[patient] += [month] * row.active
    assert set(programme) == {
        (patient, month)
        for patient, month in calendar
        if active_months[patient]
        and min(active_months[patient]) <= month <= max(active_months[patient])
    }
    for job, job_column, programme_column in [
        (conditions.monthly_principal_diagnosis, "diagnosis_names", "diagnosis_names"),
        (conditions.comorbidity_index, "comorbidity", "comorbidity"),
    ]:
        expected = {
            key: row[job_column]
            for key, row in collect_by_patient_month(job).items()
            if key in programme
        }
        assert expected and expected == {
            key: programme[key][programme_column] for key in expected
        }

    def run_oxygen_aggregation(spark, source):
        sources = Sources(spark, source)
        return oxygen.aggregate_oxygen_statements(
            sources, membership.get_programme_events(sources)
        )

    expected_hours = {
        key: row.hours
        for key, row in collect_by_patient_month(run_oxygen_aggregation).items()
        if row.hours and key in programme and not programme[key].oxygen_suspended
    }
    assert expected_hours and expected_hours == {
        key: programme[key].oxygen_hours for key in expected_hours
    }


def test_state_changes_only_when_mentioned_in_a_note(spark, source_of):
    # The clinical notes are synthetic.
    notes = {
        "01-10": "sin novedad",
        "02-10": "asma bien controlada, oxigeno 16 horas",
        "03-10": "dolor de rodilla",
        "04-10": "suspensión del oxígeno",
        "05-10": "asma no controlada",
        "06-10": "suspensión del oxígeno",
        "06-20": "reinicia oxigeno 8 horas",
    }
    events = [
        dict(encounter_id=1, recorded_at=at(f"2023-{day}"), care_plan=note)
        for day, note in notes.items()
    ]
    source = source_of(
        encounters=[dict(contract_code=8, plan_code=10)], care_events=events
    )
    columns = [
        "asthma_controlled",
        "oxygen_hours",
        "oxygen_hours_change",
        "oxygen_trend",
    ]
    monthly_df = (
        respiratory_programme_run(spark, source).orderBy("month").select(*columns)
    )
    assert monthly_df.collect() == [
        (None, None, None, "En valoración"),
        (True, "16 horas", 0, "Sin cambios"),
        (True, "16 horas", 0, "Sin cambios"),
        (True, None, None, "Suspensión de Oxígeno"),
        (False, None, None, "Suspensión de Oxígeno"),
        (False, "8 horas", -8, "Ajuste en horas"),
    ]
