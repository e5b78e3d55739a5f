"""Tests that monthly summaries handle late-arriving events, corrections and interrupted runs."""

import pytest

from caremart.plans.event_summaries import MonthlySummary
from caremart.plans.homecare.last_visits import LAST_VISITS
from caremart.plans.homecare.master_sheet import home_care_master_sheet
from caremart.plans.respiratory.membership import active_patient_calendar
from caremart.sources import Sources
from caremart.sources.tables import SCHEMAS
from caremart.time_window import ALL_HISTORY, TimeWindow
from tests.examples import code, diagnoses, event, value
from tests.support import at, to_multiset, append_source_files

MAY = TimeWindow.month("2023-05")


def arrival(event_id, event_time, arrival_time=None, **fields):
    """Build a doctor's home visit event. Its replica arrival time defaults to the event time."""
    arrived_at = at(arrival_time or event_time)
    return event(
        event_time, event_id=event_id, action_code=83, arrived_at=arrived_at, **fields
    )


@pytest.fixture
def source(tmp_path):
    visits = [arrival(month, f"2023-0{month}-10") for month in range(1, 6)]
    return append_source_files(
        tmp_path / "source", **dict.fromkeys(SCHEMAS, []) | {"care_events": visits}
    )


@pytest.fixture
def refresh(spark, source, warehouse):
    """Provide a function that refreshes May and returns recomputed windows and stored visit IDs."""

    def run_refresh(fail_on_window=None):
        windows = []

        def summarise(sources, window):
            if window == fail_on_window:
                raise InterruptedError
            windows.append(window)
            return LAST_VISITS.summarise(sources, window)

        summary = MonthlySummary(LAST_VISITS.table, summarise)
        stored_df = summary.refresh(Sources(spark, source), warehouse, MAY)
        return windows, sorted(row.visit_id for row in stored_df.collect())

    return run_refresh


def test_refresh_recomputes_only_requested_month_and_months_with_new_events(
    source, refresh
):
    assert refresh() == ([ALL_HISTORY], [1, 2, 3, 4, 5])
    assert refresh() == ([MAY], [1, 2, 3, 4, 5])
    append_source_files(
        source,
        care_events=[arrival(6, "2023-02-01", "2023-05-11"), arrival(7, "2023-05-12")],
    )
    assert refresh() == ([TimeWindow.month("2023-02"), MAY], [1, 3, 4, 6, 7])
    assert refresh() == ([MAY], [1, 3, 4, 6, 7])


def test_interrupted_refresh_recovers_without_skipping_months(source, refresh):
    refresh()
    late_events = [
        arrival(6, "2023-03-01", "2023-05-11"),
        arrival(7, "2023-01-01", "2023-05-12"),
    ]
    append_source_files(source, care_events=late_events)
    with pytest.raises(InterruptedError):
        refresh(fail_on_window=TimeWindow.month("2023-03"))
    assert refresh()[1] == [2, 4, 5, 6, 7]


def test_future_arrival_time_does_not_mask_subsequent_events(source, refresh):
    append_source_files(source, care_events=[arrival(6, "2023-05-11", "9999-01-01")])
    refresh()
    append_source_files(source, care_events=[arrival(7, "2023-01-01", "2999-01-01")])
    assert refresh()[1] == [2, 3, 4, 6, 7]


def test_full_load_corrects_existing_summary_but_does_not_create_one(
    spark, source_of, warehouse
):
    def load_visit_ids(source, window):
        return to_multiset(
            LAST_VISITS.for_load(Sources(spark, source), warehouse, window)[
                ["visit_id"]
            ]
        )

    original, corrected = (
        source_of(care_events=[arrival(n, "2023-01-10")]) for n in (1, 2)
    )
    assert load_visit_ids(original, ALL_HISTORY) == to_multiset(
        [(1,)]
    ) and not warehouse.exists(LAST_VISITS.table)
    assert load_visit_ids(original, MAY) == to_multiset([(1,)])
    assert (
        load_visit_ids(corrected, ALL_HISTORY)
        == load_visit_ids(source_of(), MAY)
        == to_multiset([(2,)])
    )


def test_late_arriving_visit_updates_master_sheet(spark, source, warehouse_dir):
    def load_master_sheet():
        sheet_df = home_care_master_sheet(spark, source, warehouse_dir, "2023-05")
        return to_multiset(sheet_df.select("visit_id", "barthel", "kidney"))

    kidney_diagnosis = code("diagnosis", 4, legal_code="N18")
    append_source_files(
        source, encounters=[{}], people=[{}], code_lists=[kidney_diagnosis]
    )
    assert load_master_sheet() == to_multiset([(5, None, False)])
    append_source_files(
        source,
        care_events=[arrival(6, "2023-01-20", "2023-06-02", diagnoses=diagnoses(4))],
        chart_values=[value("scale", 11, 1, 10.0, event_id=6)],
    )
    assert load_master_sheet() == to_multiset([(6, 10.0, True)])


def test_late_arriving_enrolment_updates_calendar(spark, source, warehouse_dir):
    def load_calendar():
        calendar_df = active_patient_calendar(spark, source, warehouse_dir, "2023-05")
        return to_multiset(calendar_df.select("patient_id", "active"))

    append_source_files(source, encounters=[dict(contract_code=8, plan_code=10)])
    assert load_calendar() == to_multiset([(1, 1)])
    append_source_files(
        source, care_events=[arrival(6, "2022-06-01", "2023-06-02", patient_id=2)]
    )
    assert load_calendar() == to_multiset([(1, 1), (2, 0)])
