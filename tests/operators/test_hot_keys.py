"""Test that skew-aware joins match standard joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from caremart.operators import hot_keys
from caremart.operators.frames import literal_table
from caremart.operators.hot_keys import join_evenly, join_optional
from caremart.operators.joins import build_key_filter
from tests.support import to_multiset, get_physical_plan, count_rows_per_task

LOOKUP_JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def visits(spark):
    """Return visits skewed by patient: 1/3 share a hot key, 1/6 are null, 1/6 share an orphan key."""
    patient_ids = [(7, 7, None, -1, i % 500, i % 499)[i % 6] for i in range(3000)]
    rows = [
        (visit_id, patient_id, "own") for visit_id, patient_id in enumerate(patient_ids)
    ]
    return literal_table(spark, rows, "visit long, patient long, _salt string")


@pytest.fixture
def patients(spark):
    """Return patients with a narrower join key type than visits, a duplicate key and a null key."""
    rows = [(i, f"patient {i}") for i in range(400)] + [(7, "again"), (None, "?")]
    return literal_table(spark, rows, "patient int, name string")


def compute_max_task_share(df):
    visits_per_task, _ = count_rows_per_task(df, "patient")
    return max(visits_per_task) / sum(visits_per_task)


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_join_reduces_skew_and_preserves_results(
    visits, patients, how, without_broadcasts
):
    baseline_df = visits.join(patients, "patient", how)
    salted_df = join_evenly(visits, patients, "patient", "visit", how)
    assert salted_df.columns == baseline_df.columns and to_multiset(
        salted_df
    ) == to_multiset(baseline_df)
    assert (
        compute_max_task_share(salted_df)
        < 0.2
        < 0.33
        < compute_max_task_share(baseline_df)
    )


def test_replicates_lookup_rows_only_for_hot_keys(visits, patients, without_broadcasts):
    _, lookup_counts = count_rows_per_task(
        join_evenly(visits, patients, "patient", "visit"), "patient"
    )
    assert sum(lookup_counts) == 399 + 2 * 32


def test_inaccurate_counts_and_excess_hot_keys_preserve_results(
    visits, patients, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 1)
    expected = to_multiset(visits.join(patients, "patient", "left"))
    for stats_df in (visits, visits.limit(0), visits.withColumn("patient", F.lit(3))):
        assert (
            to_multiset(
                join_evenly(visits, patients, "patient", "visit", "left", stats_df)
            )
            == expected
        )


def test_handles_empty_input_on_either_side(visits, patients, without_broadcasts):
    assert join_evenly(visits.limit(0), patients, "patient", "visit").count() == 0
    assert (
        join_evenly(visits, patients.limit(0), "patient", "visit", "left").count()
        == 3000
    )


def test_small_lookup_is_broadcast_without_salting(visits, patients):
    plan = get_physical_plan(join_evenly(visits, patients, "patient", "visit"))
    assert "BroadcastHashJoin" in plan and "Generate" not in plan


def test_rejects_full_outer_join(visits, patients):
    with pytest.raises(ValueError, match="full join"):
        join_evenly(visits, patients, "patient", "visit", "full")


def test_null_keys_are_distributed_and_remain_unmatched(
    visits, patients, without_broadcasts
):
    mostly_null_df = visits.where("visit % 6 != 3").replace(7, None, "patient")
    baseline_df = mostly_null_df.join(patients, "patient", "left")
    result_df = join_optional(mostly_null_df, patients, "patient", by="visit")
    assert to_multiset(result_df.select(*baseline_df.columns)) == to_multiset(
        baseline_df
    )
    assert (
        compute_max_task_share(result_df)
        < 0.2
        < 0.6
        < compute_max_task_share(baseline_df)
    )


@pytest.mark.parametrize("wanted", ["patient >= 0", "patient > 7", "false"])
def test_skew_aware_key_filter_matches_semi_join(
    visits, patients, wanted, without_broadcasts
):
    filtered_df = build_key_filter(patients.where(wanted), "patient", lopsided=True)(
        visits
    )
    assert to_multiset(filtered_df) == to_multiset(
        visits.join(patients.where(wanted), "patient", "left_semi")
    )


def test_skew_aware_key_filter_does_not_shuffle_hot_keys(
    visits, patients, without_broadcasts
):
    shuffled_counts, _ = count_rows_per_task(
        build_key_filter(patients, "patient", lopsided=True)(visits), "patient"
    )
    assert 0 < sum(shuffled_counts) < 1000
