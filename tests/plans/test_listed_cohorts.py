from caremart.plans.clinical.listed_cohorts import (
    upsert_cohort_definitions,
    listed_cohorts_extract,
)
from caremart.time_window import TimeWindow
from tests.examples import diagnoses, event
from tests.support import at, to_multiset


def test_each_definition_creates_a_cohort_and_window_filters_only_cohort_entry(
    spark, source_of, warehouse, warehouse_dir
):
    event_dates = ["2023-01-10", "2023-02-10", "2023-03-10"]
    source = source_of(
        care_events=[
            event(event_date, diagnoses=diagnoses(99)) for event_date in event_dates
        ]
    )
    upsert_cohort_definitions(warehouse, [("rare", "98", None), ("unused", None, None)])
    members_df = listed_cohorts_extract(
        spark,
        source,
        warehouse_dir,
        TimeWindow.month("2023-02"),
        [("rare", "98, 99", "")],
    )
    assert to_multiset(members_df) == to_multiset(
        [
            ("rare", 1, 1, at(event_dates[1]), 1, at(event_dates[2])),
            ("unused", None, 0, None, 0, None),
        ]
    )
