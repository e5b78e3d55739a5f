"""Test that every job with a SQL specification exactly matches its DuckDB reference query."""

import inspect

import pytest

from caremart.catalog import discover_jobs
from caremart.sql_files import has_specification
from tests.rough_tables import make_fuzzed_tables
from tests.support import assert_matches_reference_sql, run_selected_jobs, write_sources

JOBS = {name: job for name, job in discover_jobs().items() if has_specification(job)}
# The purge dry run appends rows, so it is the only job that cannot be rerun on the same warehouse.
NON_REPEATABLE_JOBS = {"rehearse_request_purge"}


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("rough"),
        make_fuzzed_tables(data_dir / "sf0.01", seed=2),
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    def run_job(name):
        result_df = JOBS[name](spark, str(data_dir / "sf0.01"))
        return result_df.columns, result_df.collect()

    return run_selected_jobs(request, test_result_on_sample_tables, run_job)


@pytest.fixture(scope="module")
def rerun_results(request, spark, rough_dir, tmp_path_factory):
    warehouse_root = tmp_path_factory.mktemp("warehouses")

    def run_job(name):
        job_kwargs = {}
        uses_warehouse = "warehouse_dir" in inspect.signature(JOBS[name]).parameters
        if uses_warehouse and name not in NON_REPEATABLE_JOBS:
            job_kwargs["warehouse_dir"] = str(warehouse_root / name)
            JOBS[name](spark, rough_dir, **job_kwargs)
        result_df = JOBS[name](spark, rough_dir, **job_kwargs)
        return result_df.columns, result_df.collect()

    return run_selected_jobs(
        request, test_result_on_rough_tables_after_loading_twice, run_job
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_on_sample_tables(name, sample_results, data_dir):
    columns, rows = sample_results[name].result()
    assert rows
    assert_matches_reference_sql(JOBS[name], data_dir / "sf0.01", columns, rows)


@pytest.mark.parametrize("name", JOBS)
def test_result_on_rough_tables_after_loading_twice(name, rerun_results, rough_dir):
    assert_matches_reference_sql(JOBS[name], rough_dir, *rerun_results[name].result())
