"""Test that loading two time windows in reverse chronological order matches a single full load."""

import inspect

import pytest

from caremart.catalog import discover_jobs
from caremart.plans.dimensions.workbook_patients import patient_dim_upsert
from caremart.plans.fees.primary_care import primary_care_fee_statement
from caremart.sql_files import has_specification
from caremart.time_window import ALL_HISTORY, TimeWindow
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    run_selected_jobs,
    sheet,
)

INCREMENTAL_WINDOWS = (
    TimeWindow.of("2023-10-15 12:00"),
    TimeWindow.of(end="2023-10-15 12:00"),
)
JOBS = discover_jobs()
# The first three jobs return only rows in the requested window; the upsert is last-write-wins by design.
NON_CUMULATIVE_JOBS = {
    "upload_freshness_audit",
    "parameterized_sql_extract",
    "listed_cohorts_extract",
}
NON_CUMULATIVE_JOBS |= {"patient_dim_upsert"}
WINDOW_PARAMETERS = {
    name: parameter.name
    for name, job in JOBS.items()
    for parameter in inspect.signature(job).parameters.values()
    if parameter.default is ALL_HISTORY
    and has_specification(job)
    and name not in NON_CUMULATIVE_JOBS
}
MONTHLY_JOBS = [
    name for name, job in JOBS.items() if "month" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def loads_in_parts(request, spark, source, tmp_path_factory):
    warehouse_root = tmp_path_factory.mktemp("warehouses")

    def run_job(name):
        def load_window(window):
            return JOBS[name](
                spark,
                source,
                warehouse_root / name,
                **{WINDOW_PARAMETERS[name]: window}
            )

        first_load_count = load_window(INCREMENTAL_WINDOWS[0]).count()
        result_df = load_window(INCREMENTAL_WINDOWS[1])
        return first_load_count, result_df.columns, result_df.collect()

    return run_selected_jobs(request, test_two_windows_equal_one_full_load, run_job)


@pytest.mark.parametrize("name", WINDOW_PARAMETERS)
def test_two_windows_equal_one_full_load(name, loads_in_parts, source):
    first_load_count, columns, rows = loads_in_parts[name].result()
    assert first_load_count < len(rows)
    assert_matches_reference_sql(JOBS[name], source, columns, rows)


def test_fee_statement_matches_reference_sql_after_partial_then_full_load(
    spark, source, warehouse_dir
):
    half_year = TimeWindow.months("2023-07", "2023-12")
    primary_care_fee_statement(spark, source, warehouse_dir, half_year)
    result_df = primary_care_fee_statement(spark, source, warehouse_dir)
    assert_matches_reference_sql(
        primary_care_fee_statement, source, result_df.columns, result_df.collect()
    )


def test_patient_upsert_overwrites_all_attributes_except_first_feed(
    spark, source_of, warehouse_dir
):
    headers = ["TipoIdentificacion", "NumeroIdentificacion", "Title"]
    june_rows = sheet("bookings", [headers, ["CC", "1", "a"], ["TI", "2"]])
    july_rows = sheet(
        "risk_cohort", [["Tipo documento", "Documento"], ["cc", "1.0"]], 2, "2023-07-01"
    )
    source = source_of(sheet_rows=june_rows + july_rows)
    for month in ("2023-06", "2023-07"):
        patients_df = patient_dim_upsert(
            spark, source, warehouse_dir, TimeWindow.month(month)
        )
    assert to_multiset(patients_df) == to_multiset(
        [
            ("CC", "1", None, None, "bookings", "risk_cohort"),
            ("TI", "2", None, None, "bookings", "bookings"),
        ]
    )
