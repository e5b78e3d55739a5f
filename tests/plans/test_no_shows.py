import random
from datetime import timedelta

import pandas as pd
import pytest

from caremart.plans.scheduling.no_show_risk import MODEL_RUNS, no_show_risk_model
from caremart.plans.scheduling.no_shows import (
    no_show_history,
    no_show_history_incremental,
)
from caremart.time_window import TimeWindow
from tests.support import at, to_multiset

RUNNING_TOTAL_COLUMNS = [
    "appointment_id",
    "status",
    "visit_no",
    "cum_attended",
    "cum_cancelled",
]


@pytest.fixture(scope="module")
def appointments():
    """Generate appointments with higher no-show rates for long lead times and certain patients.

    A few rows have a null assigned_at.
    """
    rng = random.Random(0)
    rows = []
    for _ in range(3000):
        patient_id = rng.choice([7, *range(150)])
        lead_days = rng.randrange(50)
        appointment_at = at("2023-06-01") + timedelta(hours=rng.randrange(24 * 380))
        is_no_show = rng.random() < 0.02 + lead_days / 200 + (
            0.4 if patient_id % 5 == 0 else 0
        )
        rows.append(
            dict(
                patient_id=patient_id,
                appointment_at=appointment_at,
                assigned_at=rng.choice(
                    [appointment_at - timedelta(days=lead_days)] * 30 + [None]
                ),
                status=rng.choice(
                    ["No asistida" if is_no_show else "Asistida"] * 9 + ["Cancelada"]
                ),
            )
        )
    return rows


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    u_statistic = ranks[pd.Series(labels) == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_running_totals_exclude_later_appointments(spark, source_of):
    user_request, other_cause = (
        dict(cause=cause) for cause in ("Por Solicitud del Usuario", "Otra")
    )
    early = dict(logged_at=at("2023-01-01"))
    late = dict(logged_at=at("2023-01-02"))
    source = source_of(
        appointments=[
            dict(
                status="Cancelada",
                journal=[other_cause | late, None, user_request | late],
            ),
            dict(
                status="Cancelada",
                journal=[user_request | early, other_cause | late, user_request],
            ),
            dict(status="Asistida"),
            dict(status="No asistida"),
        ]
    )
    assert to_multiset(
        no_show_history(spark, source).select(*RUNNING_TOTAL_COLUMNS)
    ) == to_multiset(
        [
            (1, "Cancelada por usuario", 1, 1, 0),
            (2, "Cancelada por prestador", 2, 1, 1),
            (3, "Asistida", 3, 1, 1),
            (4, "No asistida", 4, 2, 1),
        ]
    )


def test_incremental_run_needs_only_window_rows_and_applies_corrections(
    spark, source_of, warehouse_dir
):
    def make_appointment(number, status):
        return dict(
            appointment_id=number,
            appointment_at=at(f"2023-0{number}-10"),
            status=status,
        )

    initial_rows = [
        make_appointment(1, "Asistida"),
        make_appointment(2, "Asistida"),
        make_appointment(3, "No asistida"),
    ]
    window_rows = [make_appointment(3, "Asistida"), make_appointment(4, "No asistida")]
    initial_source = source_of(appointments=initial_rows)
    no_show_history_incremental(spark, initial_source, warehouse_dir)
    window_source = source_of(appointments=window_rows)
    since_march = TimeWindow.of("2023-03-01")
    for _ in range(2):
        incremental_df = no_show_history_incremental(
            spark, window_source, warehouse_dir, since_march
        )
    full_df = no_show_history(
        spark, source_of(appointments=initial_rows[:2] + window_rows)
    )
    assert to_multiset(incremental_df.select(*RUNNING_TOTAL_COLUMNS)) == to_multiset(
        full_df.select(*RUNNING_TOTAL_COLUMNS)
    )


def test_model_outperforms_lead_time_baseline_on_holdout_set(
    spark, source_of, appointments, warehouse, warehouse_dir
):
    source = source_of(appointments=appointments)
    predictions = no_show_risk_model(spark, source, warehouse_dir).collect()

    holdout = [appointments[row.appointment_id - 1] for row in predictions]
    assert len(holdout) == sum(
        row["appointment_at"] >= at("2024-03-01") and row["status"] != "Cancelada"
        for row in appointments
    )
    lead_times = [
        row["appointment_at"] - (row["assigned_at"] or row["appointment_at"])
        for row in holdout
    ]
    scores = [row.risk for row in predictions]
    labels = [row.missed for row in predictions]
    auc = area_under_roc(scores, labels)
    assert auc > area_under_roc(lead_times, labels) + 0.05
    assert sum(scores) / len(scores) == pytest.approx(
        sum(labels) / len(labels), abs=0.05
    )
    assert warehouse.read(MODEL_RUNS).first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


@pytest.mark.parametrize(("shortest", "longest"), [(95, 300), (0, 1)])
def test_model_ranks_by_lead_time_at_any_scale(spark, source_of, shortest, longest):
    rng, rows = random.Random(1), []
    for patient_id in range(2500):
        lead_fraction = rng.random()
        appointment_at = at("2023-10-01") + timedelta(days=rng.randrange(270))
        lead_time = timedelta(days=shortest + lead_fraction * (longest - shortest))
        status = (
            "No asistida" if rng.random() < 0.05 + 0.8 * lead_fraction else "Asistida"
        )
        rows += [
            dict(
                patient_id=patient_id,
                appointment_at=appointment_at,
                assigned_at=appointment_at - lead_time,
            )
        ]
        rows[-1]["status"] = status
    predictions = no_show_risk_model(spark, source_of(appointments=rows)).collect()

    holdout = [rows[r.appointment_id - 1] for r in predictions]
    labels = [r.missed for r in predictions]
    baseline_auc = area_under_roc(
        [r["appointment_at"] - r["assigned_at"] for r in holdout], labels
    )
    assert baseline_auc > 0.7
    assert (
        area_under_roc([row.risk for row in predictions], labels) > baseline_auc - 0.005
    )


def test_risk_scores_have_no_leakage_from_current_or_future_labels(
    spark, source_of, appointments
):
    cutoff = at("2024-05-01")
    flipped_status = {
        "Asistida": "No asistida",
        "No asistida": "Asistida",
        "Cancelada": "Cancelada",
    }
    flipped_rows = [
        (
            row | {"status": flipped_status[row["status"]]}
            if row["appointment_at"] >= cutoff
            else row
        )
        for row in appointments
    ]

    def get_scores_through_cutoff(rows):
        predictions = no_show_risk_model(spark, source_of(appointments=rows)).collect()
        return {
            row.appointment_id: row.risk
            for row in predictions
            if rows[row.appointment_id - 1]["appointment_at"].date() <= cutoff.date()
        }

    assert get_scores_through_cutoff(appointments) == get_scores_through_cutoff(
        flipped_rows
    )


def test_new_patient_is_scored_without_training_data(spark, source_of):
    source = source_of(appointments=[dict(appointment_at=at("2024-04-01"))])
    assert 0 < no_show_risk_model(spark, source).first().risk < 1
