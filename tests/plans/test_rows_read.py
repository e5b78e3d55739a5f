"""Short-window loads read a small fraction of the large tables, as measured by scan metrics."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from caremart.catalog import discover_jobs
from caremart.plans.clinical.patient_months import patient_month_history_load
from caremart.sources.tables import SCHEMAS
from caremart.time_window import TimeWindow
from tests.support import collect_operator_metrics

FORTNIGHT = {"window": TimeWindow.of("2023-06-01", "2023-06-16")}
MONTH = {"month": "2023-06"}
FILES, ROW_GROUPS = 8, 6
_TABLE_PATTERN = re.compile(r"/(\w+)\.parquet\b")


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    """Split each sample table into multiple files and row groups to mimic a large table."""
    source_dir = tmp_path_factory.mktemp("grouped")
    for name in SCHEMAS:
        table = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        (source_dir / f"{name}.parquet").mkdir()
        for index, batch in enumerate(table.to_batches(len(table) // FILES + 1)):
            path = source_dir / f"{name}.parquet" / f"part-{index}"
            pq.write_table(pa.table(batch), path, len(batch) // ROW_GROUPS + 1)
    return source_dir


@pytest.fixture
def shares_read(spark, data_dir, source, warehouse_dir, monkeypatch, configure):
    """Return a job runner that reports, per table, the largest fraction of rows any scan reads."""
    scan_fractions = Counter()

    def record_scan_fractions(df):
        for operator, rows_read in collect_operator_metrics(df, "numOutputRows"):
            if operator.nodeName().startswith("Scan parquet"):
                location = operator.relation().location().rootPaths().toString()
                for name in set(_TABLE_PATTERN.findall(location)) & set(SCHEMAS):
                    total_rows = pq.read_metadata(
                        data_dir / "sf0.01" / f"{name}.parquet"
                    ).num_rows
                    scan_fractions[name] = max(
                        scan_fractions[name], rows_read / total_rows
                    )

    def instrument_action(cls, method, get_df):
        def wrapper(self, *args, action=getattr(cls, method), **kwargs):
            record_scan_fractions(get_df(self))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    def run_job(name, **job_kwargs):
        configure({"spark.sql.adaptive.enabled": "false"})
        instrument_action(DataFrame, "collect", lambda df: df)
        for method in ("save", "parquet"):
            instrument_action(DataFrameWriter, method, lambda writer: writer._df)
        assert not discover_jobs()[name](
            spark, str(source), warehouse_dir, **job_kwargs
        ).isEmpty()
        return scan_fractions

    return run_job


@pytest.mark.parametrize(
    ("name", "arguments", "tables"),
    [
        ("activity_control_fact", FORTNIGHT, "appointments care_events"),
        ("slot_detail_load", FORTNIGHT, "agenda_slots appointments"),
        ("attendance_report_export", MONTH, "appointments agenda_slots"),
        (
            "dispensing_reconciliation_report",
            MONTH,
            "formulations care_events encounters",
        ),
        ("parameterized_sql_extract", FORTNIGHT, "care_events"),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_time_window_prunes_lookup_table_scans(shares_read, name, arguments, tables):
    scan_fractions = shares_read(name, **arguments)
    assert all(
        0 < scan_fractions[table] < 0.25 for table in tables.split()
    ), scan_fractions


@pytest.mark.parametrize(
    ("name", "arguments", "tables"),
    [
        ("home_care_master_sheet", MONTH, "care_events chart_values"),
        ("home_care_sheet_export", MONTH, "care_events chart_values formulations"),
        ("active_patient_calendar", {"first_month": "2024-06"}, "care_events"),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_monthly_job_reads_prior_months_from_history_table(
    spark, source, warehouse_dir, shares_read, name, arguments, tables
):
    patient_month_history_load(spark, str(source), warehouse_dir)
    scan_fractions = shares_read(name, **arguments)
    assert all(
        0 < scan_fractions[table] < 0.25 for table in tables.split()
    ), scan_fractions
