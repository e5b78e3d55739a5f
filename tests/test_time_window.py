from datetime import timedelta

import pytest

from caremart.time_window import ALL_HISTORY, TimeWindow, merge_windows
from tests.support import at, day, evaluate


def test_start_is_inclusive_and_end_is_exclusive(spark):
    window = TimeWindow.of("2023-02-01", day("2023-03-01"))
    timestamps = [
        "2023-01-31 23:59:59.999999",
        "2023-02-01",
        "2023-02-28 23:59:59",
        "2023-03-01",
    ]
    in_window = evaluate(
        spark, lambda _: window.holds("value"), timestamps, "timestamp_ntz"
    )
    assert in_window == [False, True, True, False]


def test_month_windows_span_full_calendar_months():
    assert TimeWindow.month("2023-12-31") == TimeWindow(
        at("2023-12-01"), at("2024-01-01")
    )
    assert TimeWindow.months("2023-01", "2023-02") == TimeWindow.of(
        "2023-01-01", "2023-03-01"
    )
    assert TimeWindow.month(None) == ALL_HISTORY


def test_window_ending_at_month_boundary_does_not_overlap_next_month():
    window = TimeWindow.of("2023-02-15", "2023-04-01")
    overlaps = [window.touches_month(f"2023-0{month}") for month in (1, 2, 3, 4)]
    assert overlaps == [False, True, True, False]


def test_rejects_empty_window():
    with pytest.raises(ValueError):
        TimeWindow.of("2023-02-01", "2023-02-01")


def test_bound_outside_datetime_range_becomes_unbounded():
    assert TimeWindow.month("9999-12") == TimeWindow.of("9999-12-01")
    assert TimeWindow.month("0001-01").widened(timedelta(days=2)) == TimeWindow.of(
        end="0001-02-03"
    )


def test_merges_overlapping_and_adjacent_windows():
    january, february, april = (
        TimeWindow.month(f"2023-0{month}") for month in (1, 2, 4)
    )
    january_to_february = TimeWindow.months("2023-01", "2023-02")
    assert merge_windows([april, february, january, february]) == [
        january_to_february,
        april,
    ]
    assert merge_windows([april, TimeWindow.of("2023-01-15"), january]) == [
        TimeWindow.of("2023-01-01")
    ]
    assert merge_windows([january, ALL_HISTORY, april]) == [ALL_HISTORY]
    assert merge_windows([]) == []
