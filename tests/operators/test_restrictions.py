import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.operators.joins import build_key_filter
from caremart.storage import materialize
from tests.support import (
    to_multiset,
    collect_operator_metrics,
    get_physical_plan,
    count_shuffled_rows,
)

BLOOM_SCAN_THRESHOLD_SETTING = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)


def test_bloom_filter_on_sparse_keys_prunes_large_table_before_shuffle(
    spark, configure, without_broadcasts
):
    events_df = materialize(
        spark.range(100_000).withColumn("patient_id", F.col("id") % 10_000)
    )
    patients_df = spark.range(0, 10_000, 50, 1).toDF("patient_id")
    configure({"spark.sql.shuffle.partitions": "2"})
    key_filter = build_key_filter(patients_df, "patient_id")
    assert count_shuffled_rows(key_filter(events_df)) > 99_000

    configure({BLOOM_SCAN_THRESHOLD_SETTING: "1KB"})
    assert "might_contain" in get_physical_plan(key_filter(events_df))
    assert count_shuffled_rows(key_filter(events_df)) < 2_500
    assert to_multiset(key_filter(events_df).select("id")) == to_multiset(
        zip(range(0, 100_000, 50))
    )


def test_empty_key_set_returns_no_rows(spark):
    assert build_key_filter(spark.range(0), "id")(spark.range(5)).isEmpty()


def test_outlier_keys_do_not_prevent_row_group_pruning(
    spark, tmp_path, without_broadcasts
):
    pq.write_table(
        pa.table({"id": range(100_000)}), tmp_path / "events", row_group_size=1000
    )
    keys = [-(10**12), 500, 501, 10**12]
    keys_df = literal_table(spark, zip(keys), "id long")
    filtered_df = build_key_filter(keys_df, "id")(
        spark.read.parquet(str(tmp_path / "events"))
    )
    assert to_multiset(filtered_df) == to_multiset([(500,), (501,)])
    assert (
        max(
            count for _, count in collect_operator_metrics(filtered_df, "numOutputRows")
        )
        == 1000
    )
