"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from caremart.plans.clinical.events import approx_active_patients
from caremart.plans.scheduling.waiting import approx_waiting_quantiles
from tests.support import at


def test_distinct_patients_per_month_and_rolling_quarter(spark, source_of):
    rng = random.Random(0)
    contract_by_encounter = {1: 8, 2: 44}
    events = [
        dict(
            encounter_id=rng.choice([1] * 200 + [2, 3, 99, None]),
            patient_id=rng.choice([7, rng.randrange(30_000), rng.randrange(30_000)]),
            recorded_at=datetime(2023, rng.choice([1, 2, 4, 8]), 28),
        )
        for _ in range(60_000)
    ]
    patients_by_group = defaultdict(list)
    for event in events:
        if contract := contract_by_encounter.get(event["encounter_id"]):
            patients_by_group[contract, event["recorded_at"].month].append(
                event["patient_id"]
            )
    encounters = [
        dict(contract_code=8),
        dict(contract_code=44),
        dict(contract_code=None),
    ]

    result_df = approx_active_patients(
        spark, source_of(encounters=encounters, care_events=events)
    )

    estimates = {
        (row.contract_code, row.month.month): row for row in result_df.collect()
    }
    assert set(estimates) == set(patients_by_group)
    for (contract, month), row in estimates.items():
        quarter_patients = set().union(
            *[patients_by_group.get((contract, month - lag), []) for lag in range(3)]
        )
        assert row.events == len(patients_by_group[contract, month])
        for estimate, exact in [
            (row.month_patients, len(set(patients_by_group[contract, month]))),
            (row.quarter_patients, len(quarter_patients)),
        ]:
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_waiting_quantiles_are_observed_values_within_rank_error(spark, source_of):
    rng = random.Random(0)
    appointment_at = at("2023-05-31 10:00")
    wait_seconds_by_exam = {
        1: [int(rng.expovariate(1e-6)) for _ in range(20_000)],
        2: [0] * 70 + [599] * 30,
        3: [59],
    }
    appointments = [
        dict(
            exam_code=exam,
            appointment_at=appointment_at,
            assigned_at=appointment_at - timedelta(seconds=wait),
        )
        for exam, waits in wait_seconds_by_exam.items()
        for wait in [*waits, -1]
    ]
    unassigned = dict(exam_code=4)
    result_df = approx_waiting_quantiles(
        spark, source_of(appointments=[*appointments, unassigned])
    )

    estimates = {row.exam_code: row for row in result_df.collect()}
    assert set(estimates) == set(wait_seconds_by_exam)
    for exam, row in estimates.items():
        minutes = sorted(wait // 60 for wait in wait_seconds_by_exam[exam])
        assert (row.month, row.appointments) == (date(2023, 5, 1), len(minutes))
        for quantile, estimate in [(0.5, row.p50_minutes), (0.9, row.p90_minutes)]:
            min_rank = max(1, math.floor((quantile - 0.01) * len(minutes)))
            assert (
                estimate
                in minutes[min_rank - 1 : math.ceil((quantile + 0.01) * len(minutes))]
            )
