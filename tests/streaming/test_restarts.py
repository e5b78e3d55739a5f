"""Tests for exactly-once stream processing across failures, restarts and late-arriving data."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from caremart.sinks.table_files import TableFiles
from caremart.sources import Sources
from caremart.sources.landing import land
from caremart.sources.tables import SCHEMAS
from caremart.streaming import current_state, dispensing, late_events
from tests.support import (
    assert_matches_reference_sql,
    at,
    to_multiset,
    append_source_files,
)


def prescriptions(*numbers):
    """Return JSON file content with one synthetic prescription per prescription number."""
    documents = [{"prescripcion": {"NoPrescripcion": number}} for number in numbers]
    return json.dumps(documents).encode()


def deliveries(run_no):
    """Return the rows to append to each source table before the given run."""
    return dict(
        appointments=[dict(appointment_id=run_no)],
        care_events=[dict(event_id=run_no)],
        formulations=[dict(formulation_id=run_no, drug_code=5)],
        dispensations=[
            dict(detail_id=n, drug_code=5, status="DT") for n in (1, run_no)
        ],
        landed_files=[
            dict(
                file_id=run_no,
                folder="prescriptions",
                content=prescriptions("1", str(run_no)),
            ),
            dict(file_id=-run_no, folder="prescriptions", content=b"[{"),
        ],
    )


@pytest.fixture
def source(tmp_path):
    return append_source_files(tmp_path / "source", **dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize(
    ("job", "table", "published"),
    [
        (current_state.stream_no_show_state, current_state.PATIENT_ATTENDANCE, False),
        (
            current_state.stream_prescription_ingest,
            current_state.CURRENT_PRESCRIPTIONS,
            False,
        ),
        (
            current_state.stream_prescription_ingest,
            current_state.CURRENT_PRESCRIPTIONS,
            True,
        ),
        (late_events.stream_late_event_audit, late_events.ARRIVAL_AUDIT, True),
        (dispensing.stream_dispensing_match, dispensing.DISPENSING_MATCHES, True),
        (dispensing.stream_dispensing_match, dispensing.DISPENSED_DRUGS, False),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_recovers_from_failure_before_or_after_batch_publish(
    spark, source, warehouse, warehouse_dir, monkeypatch, job, table, published
):
    original_publish = TableFiles.publish

    def publish_with_failure(self, schema, folders, marks=None, layers=()):
        should_fail = marks and self.table == table
        if published or not should_fail:
            original_publish(self, schema, folders, marks, layers)
        if should_fail:
            raise InterruptedError
        return self

    job(spark, append_source_files(source, **deliveries(1)), warehouse_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableFiles, "publish", publish_with_failure)
        job(spark, append_source_files(source, **deliveries(2)), warehouse_dir)
    resumed_df = job(spark, append_source_files(source, **deliveries(3)), warehouse_dir)
    assert_matches_reference_sql(job, source, resumed_df.columns, resumed_df.collect())
    if table == current_state.CURRENT_PRESCRIPTIONS:
        rejected_df = warehouse.read(current_state.REJECTED_FILES)
        assert to_multiset(rejected_df.select("file_id")) == to_multiset(
            [(-1,), (-2,), (-3,)]
        )


def test_small_batch_keeps_latest_values_without_rewriting_existing_files(
    spark, source, warehouse, warehouse_dir
):
    history = [
        dict(patient_id=patient_id, value_text="current")
        for patient_id in range(20_000)
    ]
    job = current_state.stream_latest_chart_values
    job(spark, append_source_files(source, chart_values=history), warehouse_dir)
    initial_dirs = warehouse.folders(current_state.CURRENT_CHART)

    late_fields = dict(recorded_at=at("2020-01-01"), value_text="late")
    late_rows = [
        dict(late_fields, value_id=30_000),
        dict(late_fields, value_id=30_001, item_code=2),
    ]
    current_df = job(
        spark, append_source_files(source, chart_values=late_rows), warehouse_dir
    )
    assert to_multiset(
        current_df.where("patient_id = 1").select("item_code", "value_text")
    ) == to_multiset([(1, "current"), (2, "late")])
    *existing_dirs, new_dir = warehouse.folders(current_state.CURRENT_CHART)
    assert existing_dirs == initial_dirs and spark.read.parquet(new_dir).count() == 2


def test_stream_ingests_landed_files(spark, tmp_path, warehouse_dir):
    sources = Sources(spark, str(tmp_path / "landed"))
    feed_dir = tmp_path / "drop" / "prescriptions"
    feed_dir.mkdir(parents=True)
    for name, numbers in (("a.json", ["1"]), ("b.json", ["1", "2"])):
        (feed_dir / name).write_bytes(prescriptions(*numbers))
        land(sources, str(feed_dir.parent))
        current_df = current_state.stream_prescription_ingest(
            spark, sources.folder, warehouse_dir
        )
    assert to_multiset(current_df.select("prescription_no", "copies")) == to_multiset(
        [("1", 2), ("2", 1)]
    )


def test_dispensation_arriving_before_and_after_prescription_matches_once(
    spark, source, warehouse_dir
):
    dispensations = [
        dict(drug_code=5, status="DT", requested_at=at(ts))
        for ts in ("2023-06-09 09:00", "2023-06-09 09:00:01", "2023-05-10 08:59")
    ]
    append_source_files(source, dispensations=dispensations)
    assert dispensing.stream_dispensing_match(spark, source, warehouse_dir).isEmpty()

    append_source_files(
        source, dispensations=dispensations, formulations=[dict(drug_code=5)]
    )
    matches_df = dispensing.stream_dispensing_match(spark, source, warehouse_dir)
    assert to_multiset(matches_df.select("detail_id", "delay_minutes")) == to_multiset(
        [(1, 30 * 24 * 60)]
    )


def test_match_arriving_months_out_of_order_is_stored_once(
    spark, source, warehouse_dir
):
    for record_id, ts in [(1, "2023-06-20"), (2, "2023-04-01"), (2, "2023-04-01")]:
        drug = dict(event_id=record_id, drug_code=5)
        append_source_files(
            source,
            formulations=[dict(drug, formulation_id=record_id, recorded_at=at(ts))],
            dispensations=[
                dict(drug, detail_id=record_id, status="DP", requested_at=at(ts))
            ],
        )
        matches_df = dispensing.stream_dispensing_match(spark, source, warehouse_dir)
    assert to_multiset(matches_df.select("formulation_id", "detail_id")) == to_multiset(
        [(1, 1), (2, 2)]
    )


def test_row_arriving_years_late_scans_only_nearby_month_partitions(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    months = [
        at(f"{year}-{month:02}-10") for year in (2022, 2023) for month in range(1, 13)
    ]
    formulations = [dict(drug_code=1, recorded_at=ts) for ts in months]
    source = append_source_files(
        tmp_path / "years", formulations=formulations, dispensations=[]
    )
    dispensing.stream_dispensing_match(spark, source, warehouse_dir)

    scanned_months = set()
    original_scan = TableFiles.scan

    def scan_spy(self, folders):
        if self.table == dispensing.PRESCRIBED_DRUGS:
            scanned_months.update(name[-7:] for name in folders)
        return original_scan(self, folders)

    monkeypatch.setattr(TableFiles, "scan", scan_spy)
    dispensations = [
        dict(drug_code=1, status="DT", requested_at=months[index]) for index in (0, -1)
    ]
    append_source_files(source, dispensations=dispensations)
    matches_df = dispensing.stream_dispensing_match(spark, source, warehouse_dir)
    assert to_multiset(matches_df.select("detail_id", "formulation_id")) == to_multiset(
        [(1, 1), (2, 23), (2, 24)]
    )
    assert scanned_months == {"2022-01", "2022-02", "2022-03", "2023-11", "2023-12"}


def test_join_distributes_skewed_drug_key_across_tasks(spark, source_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    drug = dict(drug_code=5)
    sources = Sources(
        spark, source_of(formulations=[drug] * 2, dispensations=[drug] * 4000)
    )
    matches_df = dispensing.join_valid_prescriptions(
        sources.table("formulations"), sources.table("dispensations")
    )
    rows_per_task = [
        count
        for _, count in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 2000
