"""Tests for merging into bucketed tables on string keys."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.sinks import Table, buckets, table_files
from caremart.sinks.journal import Journal
from tests.support import to_multiset, count_shuffled_rows

PRICES = Table("prices", key=("code", "site"), ranked_by="version", bucketed=True)


@pytest.fixture
def prices(spark):
    def make_prices(step, version):
        code = F.md5(F.col("id").cast("string")).alias("code")
        site = F.when(F.col("id") % 3 > 0, "a").alias("site")
        return spark.range(0, 6000, step, 1).select(
            code, site, F.lit(version).alias("version")
        )

    return make_prices


def test_merge_on_read_and_compaction_do_not_shuffle_unchanged_rows(
    warehouse, prices, without_broadcasts, monkeypatch
):
    unbucketed = replace(PRICES, name="plain", bucketed=False)
    for table in (unbucketed, PRICES):
        warehouse.merge(table, prices(1, version=1))
    bucketed_df, expected_df = (
        warehouse.merge(table, prices(100, 2)) for table in (PRICES, unbucketed)
    )
    assert (
        count_shuffled_rows(bucketed_df) < 600
        and count_shuffled_rows(expected_df) > 6000
    )
    assert to_multiset(bucketed_df) == to_multiset(expected_df)

    written_dfs = []
    original_write = table_files.write_buckets
    monkeypatch.setattr("caremart.sinks.merging.MAX_LAYERED_SHARE", 0)
    monkeypatch.setattr(
        table_files,
        "write_buckets",
        lambda df, *args: (written_dfs.append(df), original_write(df, *args)),
    )
    merged_df = warehouse.merge(PRICES, prices(200, version=3))
    assert to_multiset(merged_df.groupBy("version").count()) == to_multiset(
        [(1, 5940), (2, 30), (3, 30)]
    )
    assert count_shuffled_rows(*written_dfs) < 600
    (folder,) = warehouse.folders(PRICES)
    # Each bucket has at most two files: one for unchanged rows and one for changed rows.
    assert len(list(Path(folder).glob("*.parquet"))) <= 2 * buckets.MIN_BUCKETS


def test_edge_case_keys_survive_failed_commit_schema_evolution_and_rebucketing(
    spark, warehouse, monkeypatch
):
    keys = [
        (None, None),
        ("", None),
        (None, ""),
        ("null", None),
        ('a","b', None),
        ("a", "b"),
    ]
    schema = "code string, site string, version int"
    existing_rows = [(*key, 1) for key in keys]
    warehouse.merge(PRICES, literal_table(spark, existing_rows, schema))
    changes = [(None, None, 2, "new"), ("a", "b", 0, "old"), ("z", "z", 0, "added")]
    changes_df = literal_table(spark, changes, f"{schema}, note string")

    monkeypatch.setattr(buckets, "BUCKET_BYTES", 700)
    warehouse.stage(PRICES, changes_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        warehouse.merge_staged(PRICES)
    assert to_multiset(warehouse.read(PRICES)) == to_multiset(existing_rows)
    for _ in range(2):
        merged_df = warehouse.merge(PRICES, changes_df)
        assert to_multiset(merged_df) == to_multiset(
            [changes[0], changes[2], *[(*row, None) for row in existing_rows[1:]]]
        )
    assert not warehouse.folders(PRICES)[0].endswith(f"-{buckets.MIN_BUCKETS}-buckets")
    assert spark.sql("SHOW TABLES LIKE 'caremart_buckets_*'").isEmpty()


def test_partitioned_table_cannot_be_bucketed():
    with pytest.raises(ValueError, match="bucketed"):
        replace(PRICES, dated_by="day")
