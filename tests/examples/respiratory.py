from tests.examples import code, diagnoses, event, example, value
from tests.support import at, day

PROGRAMME_CONTRACTS = [dict(contract_code=8, plan_code=10), dict(contract_code=44)]
JAN, FEB, MAR, APR, MAY = (day(f"2023-0{month}-01") for month in range(1, 6))
CONDITIONS = [
    code("diagnosis", 1, "EPOC", legal_code="J44", category="Respiratorios", weight=1),
    code("diagnosis", 2, "ASMA", legal_code="J45", category="Respiratorios", weight=2),
    code("diagnosis", 3, "TOS", legal_code="R05", category="Respiratorios"),
    code("diagnosis", 4, "RENAL", legal_code="N18", weight=4),
    code("action", 5, category="administrative"),
]


def hours(text, **overrides):
    return value("monitoring", 1043, 2822, text, **overrides)


EXAMPLES = [
    example(
        "monthly_principal_diagnosis",
        "a principal code beats a greater one",
        "month principal_code diagnosis_count diagnosis_names",
        [(MAY, "J44", 2, "ASMA~EPOC"), (JAN, "J45", 2, "ASMA~EPOC")],
        encounters=PROGRAMME_CONTRACTS,
        code_lists=CONDITIONS,
        care_events=[
            event(diagnoses=diagnoses(1, 2, 2, 3, 4, principal=[1])),
            event("2023-01-05", diagnoses=diagnoses(1, 2)),
            event(diagnoses=diagnoses(1), patient_id=14),
        ],
    ),
    example(
        "comorbidity_index",
        "the same day's paperwork adds its diagnoses, and the age is rounded",
        "patient_id age comorbidity",
        [(1, 60, 2 + 1 + 4)],
        people=[dict(birth_date=day("1963-09-01"))],
        encounters=PROGRAMME_CONTRACTS,
        code_lists=CONDITIONS,
        care_events=[
            event(diagnoses=diagnoses(1, 1, 3)),
            event("2023-05-10 23:00", action_code=5, diagnoses=diagnoses(1, 4)),
            event("2023-05-11", action_code=5, diagnoses=diagnoses(1, 2, 4)),
        ],
    ),
    example(
        "clinical_note_mining",
        "the most trusted text gives the grade",
        "event_id gold dyspnoea exacerbation asthma_controlled oxygen_suspended",
        [(1, "B", "2-3", True, True, False), (2, None, None, False, False, True)],
        care_events=[
            event(
                concept="GOLD de grado 3b",
                illness="gold a, mMRC grado 2-3, sin exacerbación",
            )
            | dict(care_plan="Asma bien controlada"),
            event(care_plan="mmrc 2. asma no controlada, suspensión de oxígeno"),
            event(note="gold a"),
        ],
    ),
    example(
        "programme_month_gap_fill",
        "the fullest event prevails, and gaps take the earlier value first",
        "month event_id gold exacerbation destination_code rehab_entry_at",
        [
            (JAN, 2, "A", True, 7, at("2023-01-05")),
            (FEB, None, "A", True, 7, None),
            (MAR, 3, "A", True, 8, None),
        ],
        encounters=PROGRAMME_CONTRACTS,
        care_events=[
            event("2023-01-05", action_code=330),
            event("2023-01-20", destination_code=7),
            event("2023-03-05", action_code=330, destination_code=8),
        ],
        chart_values=[
            value("custom", 168, 7, "A", event_id=2),
            value("custom", 168, 9, " 02 ", event_id=3),
        ],
    ),
    example(
        "active_patient_calendar",
        "a consultation under any specialist contract lasts three months",
        "patient_id month active",
        [
            (1, month, active)
            for month, active in zip([JAN, FEB, MAR, APR], [1, 1, 1, 0])
        ]
        + [
            (2, month, active)
            for month, active in zip([JAN, FEB, MAR, APR], [1, 0, 0, 0])
        ],
        encounters=PROGRAMME_CONTRACTS,
        code_lists=CONDITIONS,
        care_events=[
            event("2023-01-31"),
            event("2023-04-01", patient_id=2, action_code=5),
            event("2022-11-01", patient_id=2, encounter_id=2),
            event("2023-02-01", patient_id=3, encounter_id=2),
        ],
    ),
    example(
        "oxygen_text_extraction",
        "hours beside the oxygen beat those of a drug",
        "formulation_id hours device pressure_support",
        [
            (1, "16 horas", "Concentrador", None),
            (2, "12 horas", "Bala de oxigeno", "CPAP"),
        ],
        formulations=[
            dict(
                annotations='Cada 8 horas tableta. "Oxígeno" 16 horas por concentrador o bala'
            ),
            dict(annotations="O2 en la noche con bala y CPAP"),
            dict(annotations="amoxicilina"),
        ],
    ),
    example(
        "oxygen_therapy_monthly",
        "the form beats the order, and the order the plan",
        "month hours device observed",
        [
            (JAN, "24", "Bala de oxigeno", True),
            (FEB, "24", "Bala de oxigeno", False),
            (MAR, "12 horas", "Bala de oxigeno", True),
        ],
        encounters=PROGRAMME_CONTRACTS,
        care_events=[
            event("2023-01-05", is_active=True, care_plan="o2 con termo"),
            event("2023-03-05", care_plan="Oxígeno nocturno"),
        ],
        formulations=[dict(annotations="o2 8 horas con bala")],
        chart_values=[hours("24"), hours("1", event_id=2)],
    ),
    example(
        "oxygen_hours_change",
        "only the first and the last record matter",
        "patient_id hours_change detail",
        [
            (1, -8, "Ajuste en horas"),
            (2, 0, "Sin cambios"),
            (3, None, "Suspensión de Oxígeno"),
            (4, None, None),
            (5, None, "En valoración"),
        ],
        chart_values=[
            hours(reading, patient_id=patient_id)
            for patient_id, readings in enumerate(
                [
                    ["16 h", None, "de 8 a 9"],
                    ["8"],
                    ["8", "0"],
                    ["x", "8"],
                    ["9999999999"],
                ],
                1,
            )
            for reading in readings
        ],
    ),
    example(
        "oxygen_second_pass_update",
        "the second pass fills only what the first left empty",
        "event_id hours found_in_pass",
        [(1, "16 horas", 1), (2, "8h", 2), (3, "12 horas", 2), (4, None, None)],
        care_events=[
            event(care_plan=plan)
            for plan in (
                "8h de O2 por 16 horas",
                "8h de o2",
                "oxigeno de noche",
                "o2",
                "8 horas",
            )
        ],
    ),
    example(
        "respiratory_programme_run",
        "a state holds through a month without news",
        "month active principal_code",
        [(JAN, 1, "J44"), (FEB, 1, "J44"), (MAR, 1, "J45")],
        encounters=PROGRAMME_CONTRACTS,
        code_lists=CONDITIONS,
        care_events=[
            event("2023-01-05", diagnoses=diagnoses(1)),
            event("2023-03-05", diagnoses=diagnoses(2)),
        ],
    ),
]
