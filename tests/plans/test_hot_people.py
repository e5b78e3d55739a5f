"""Test load correctness and task balance under data skew.

One patient and one practitioner account for a third of all records. Broadcast joins and adaptive
query execution are disabled, so every lookup uses a shuffle join as it would in a large warehouse.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from caremart.catalog import discover_jobs
from caremart.sources.tables import SCHEMAS
from caremart.sql_files import has_specification
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    run_selected_jobs,
    count_rows_per_task,
)

HOT_KEY_VALUES = {"patient_id": 7, "practitioner_id": 9, "professional_id": 9}
LOAD_JOBS = [
    "activity_control_fact",
    "appointment_fact_load",
    "attendance_report_export",
    "comorbidity_index",
    "complaints_load",
    "consultation_fact_load",
    "home_care_master_sheet",
    "home_care_submission_export",
    "home_care_wide_report",
    "home_notes_extract",
    "home_plan_entry_fact",
    "insurer_dim_load",
    "listed_cohorts_extract",
    "prescribing_register_export",
    "slot_detail_load",
    "therapy_ordered_vs_executed",
    "waiting_goal_load",
]


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    """Write a skewed copy of the sample tables, mapping every third person ID to a hot key."""
    skewed_dir = tmp_path_factory.mktemp("lopsided")
    for name in SCHEMAS:
        table = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        for key in HOT_KEY_VALUES.keys() & set(table.column_names):
            ids = [
                HOT_KEY_VALUES[key] if value and value % 3 == 0 else value
                for value in table[key].to_pylist()
            ]
            table = table.set_column(
                table.column_names.index(key), key, pa.array(ids, pa.int64())
            )
        pq.write_table(table, skewed_dir / f"{name}.parquet")
    return str(skewed_dir)


@pytest.fixture(scope="module")
def results(request, spark, source):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.adaptive.enabled", "false")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(name):
        result_df = discover_jobs()[name](shuffle_session, source)
        return result_df.columns, result_df.collect()

    return run_selected_jobs(request, test_salted_lookups_give_the_same_result, run_job)


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_salted_lookups_give_the_same_result(spark, name, results, source):
    job, (columns, rows) = discover_jobs()[name], results[name].result()
    assert rows
    if has_specification(job):
        assert_matches_reference_sql(job, source, columns, rows)
    else:
        assert to_multiset(rows) == to_multiset(job(spark, source))


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("appointment_fact_load", "patient_id professional_id event_id"),
        ("consultation_fact_load", "patient_id"),
        ("slot_detail_load", "appointment_id"),
    ],
)
def test_each_join_task_processes_under_a_quarter_of_rows(
    spark, source, name, keys, without_broadcasts, monkeypatch
):
    written_dfs = []
    for method in ("save", "parquet"):

        def capture_write(
            writer, *args, write=getattr(DataFrameWriter, method), **kwargs
        ):
            written_dfs.append(writer._df)
            return write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, capture_write)
    discover_jobs()[name](spark, source)
    for key in keys.split():
        task_counts = [
            counts for df in written_dfs for counts in count_rows_per_task(df, key)
        ]
        assert task_counts and all(
            max(counts) < sum(counts) / 4 for counts in task_counts
        ), (key, task_counts)
