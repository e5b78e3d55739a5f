from pyspark.sql import functions as F

from caremart.llm.frames import (
    bounded_sample,
    fits_broadcast,
    join_groups,
    broadcast_or_join_groups,
    split_by_key_filter,
    with_struct_fields,
)
from caremart.storage import materialize
from tests.llm.support import compute_partition_skew
from tests.support import to_multiset, count_shuffled_rows


def test_join_groups_balances_skewed_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(30_000).withColumn("key", F.greatest("id", F.lit(9_999)))
    joined_df = join_groups(df, df.groupBy("key").count(), "key", "count", by="id")
    assert to_multiset(
        joined_df.groupBy("count").agg(F.count_distinct("id"))
    ) == to_multiset([(1, 20_000), (10_000,) * 2])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(
        partition_sizes
    ) < 1.25 * 30_000 / len(partition_sizes)


def test_skewed_join_with_duplicate_lookup_keys_is_balanced_and_keeps_all_matches(
    spark, nothing_to_fall_back_on
):
    df = spark.range(9_000).withColumn("key", F.greatest("id", F.lit(2_999)))
    lookup_df = (
        df.groupBy("key").count().withColumn("entry", F.explode(F.lit(["a", "b"])))
    )
    joined_df = broadcast_or_join_groups(df, lookup_df, "key", "count", by="id")
    assert to_multiset(joined_df.select("id", "entry")) == to_multiset(
        [(n, e) for n in range(9_000) for e in "ab"]
    )
    assert compute_partition_skew(joined_df) < 1.3


def test_fits_broadcast_uses_uncompressed_in_memory_size(spark):
    padded_df = spark.range(40_000).withColumn("padding", F.repeat(F.lit("x"), 1000))
    assert not fits_broadcast(materialize(padded_df))
    assert fits_broadcast(padded_df.limit(1000)) and fits_broadcast(padded_df.limit(0))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_multiset(bounded_sample(spark.range(0, 9_000, 1, num_partitions), 100))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100


def test_struct_fields_overwrite_only_columns_with_same_name(spark):
    df = spark.range(1).select(F.lit("a").alias("Fields"), F.lit("b").alias("score"))
    (row,) = with_struct_fields(df, F.struct(F.lit(1).alias("score"))).collect()
    assert row.asDict() == {"Fields": "a", "score": 1}


def test_key_filter_preserves_rows_with_few_false_positives_and_no_shuffle(
    spark, without_broadcasts
):
    df = spark.range(50_000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.where("id IS NULL OR id % 10 = 0")
    candidates_df, unmatched_df = split_by_key_filter(df, "id", keys_df)
    assert (
        not to_multiset(keys_df) - to_multiset(candidates_df)
        and candidates_df.count() < 5_010
    )
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(df)
    assert count_shuffled_rows(candidates_df.union(unmatched_df)) == 0


def test_join_groups_preserves_columns_that_collide_with_internal_names(spark):
    names = ["salt", "salts", "_other_id", "_other_salt_"]
    df = spark.range(1).withColumns({name: F.lit("mine") for name in names})
    joined_df = join_groups(
        df, spark.range(1).withColumn("size", F.lit(999)), "id", "size", by="id"
    )
    assert joined_df.first().asDict() == {
        "id": 0,
        **dict.fromkeys(names, "mine"),
        "size": 999,
    }
