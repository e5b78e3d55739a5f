"""Tests for empty input in jobs that derive a range, ranking or stream from their source."""

import pytest

from caremart.catalog import discover_jobs
from caremart.plans.operations.profiling import column_profile
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name",
    [
        "active_patient_calendar",
        "attendance_report_export",
        "billing_vs_budget",
        "longest_waits_top",
        "patient_month_history_load",
        "place_hierarchy_rollup",
        "prescription_daily_coverage",
        "prescription_field_drift",
        "prescription_fields_load",
        "prescription_section_table",
        "stream_no_show_state",
    ],
)
def test_empty_input_returns_no_rows(spark, source_of, name):
    assert discover_jobs()[name](spark, source_of()).isEmpty()


def test_profiles_columns_of_empty_table(spark, source_of):
    assert to_multiset(
        column_profile(spark, source_of(), ["dispensations"])
    ) == to_multiset(
        ("dispensations", column, 0, 0, 0, 0, None, None, 0)
        for column in ("status", "note")
    )
