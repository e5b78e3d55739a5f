"""Time window and field filters are pushed down to the scans of a job's lookup tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from caremart.catalog import discover_jobs
from caremart.time_window import TimeWindow
from tests.support import get_physical_plan

FORTNIGHT = {"window": TimeWindow.of("2024-02-01", "2024-02-16")}
_SCAN_PATTERN = re.compile(
    r"Location: .*/(\w+)\.parquet\]\n(?:PushedFilters: \[(.*)\])?"
)


@pytest.fixture
def scans_of(spark, data_dir, monkeypatch, configure):
    """Return a job runner that lists (table, pushed filters) for each scan in the job's writes."""
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    scans = []

    def with_scan_capture(write):
        def wrapper(writer, *args, **kwargs):
            scans.extend(_SCAN_PATTERN.findall(get_physical_plan(writer._df)))
            return write(writer, *args, **kwargs)

        return wrapper

    def run_job(name, **job_kwargs):
        for method in ("save", "parquet"):
            monkeypatch.setattr(
                DataFrameWriter,
                method,
                with_scan_capture(getattr(DataFrameWriter, method)),
            )
        discover_jobs()[name](spark, str(data_dir / "sf0.01"), **job_kwargs)
        return scans

    return run_job


@pytest.mark.parametrize(
    ("name", "arguments", "tables"),
    [
        ("appointment_fact_load", FORTNIGHT, {"care_events", "agenda_slots"}),
        ("scale_totals_fact", FORTNIGHT, {"care_events", "chart_values"}),
        (
            "consultation_fact_load",
            FORTNIGHT,
            {"care_events", "chart_values", "encounters"},
        ),
        (
            "home_consultations_extract",
            FORTNIGHT,
            {"care_events", "chart_values", "encounters"},
        ),
        ("dispensing_fact_load", FORTNIGHT, {"care_events", "encounters"}),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_window_filter_is_pushed_down_to_every_scan(scans_of, name, arguments, tables):
    scans = [scan for scan in scans_of(name, **arguments) if scan[0] in tables]
    assert {table for table, _ in scans} == tables
    assert [scan for scan in scans if "GreaterThanOrEqual(" not in scan[1]] == []


@pytest.mark.parametrize("name", ["home_care_wide_report", "configured_wide_report"])
def test_wide_report_scans_chart_values_once_with_pushed_field_filters(scans_of, name):
    scans = scans_of(name)
    (filters,) = [filters for table, filters in scans if table == "chart_values"]
    assert "In(item_code" in filters and "In(form_code" in filters
    assert sum(table == "care_events" for table, _ in scans) <= 1
