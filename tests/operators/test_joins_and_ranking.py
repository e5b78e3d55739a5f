import pytest
from pyspark.sql import functions as F

from caremart.operators import frames
from caremart.operators.frames import literal_table
from caremart.operators.joins import (
    join_aggregate,
    semi_join,
    anti_join,
    with_list_lookup,
)
from caremart.operators.ranking import (
    pivot_first_values,
    latest_per_key,
    top_n_with_ties,
    with_group_size,
)
from tests.support import to_multiset


@pytest.fixture
def rows(spark):
    values = [(1, 1, "a"), (1, 2, None), (1, None, "c"), (2, 5, "f")]
    values += [(None, 5, "d"), (None, 4, "e")]
    return literal_table(spark, values, "key int, score int, text string")


def test_joins_use_null_safe_equality(spark, rows):
    right_df = literal_table(
        spark, [(None, "null"), (2, "two")], "key int, label string"
    )
    assert to_multiset(
        join_aggregate(rows, right_df, ["key"]).select("label")
    ) == to_multiset([(None,)] * 3 + [("null",)] * 2 + [("two",)])
    assert to_multiset(
        semi_join(rows, right_df, ["key"]).select("text")
    ) == to_multiset(["d", "e", "f"])
    assert to_multiset(anti_join(rows, right_df, ["key"]).select("key")) == to_multiset(
        [(1,)] * 3
    )


def test_rejects_empty_join_keys(rows):
    with pytest.raises(ValueError):
        join_aggregate(rows, rows, [])


def test_join_aggregate_allows_aqe_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7)
    details_df = spark.range(20_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_aggregate(details_df, details_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_list_lookup_preserves_element_order(spark):
    code_rows = [([2, None, 1, 9, 2, 3],), ([],), (None,), ([9],)]
    lookup_df = literal_table(
        spark, [(1, "a"), (2, "b"), (3, None)], "code int, name string"
    )
    result_df = with_list_lookup(
        literal_table(spark, code_rows, "codes array<int>"),
        "codes",
        lookup_df,
        "code",
        "name",
        "names",
    )
    assert to_multiset(result_df.select("names")) == to_multiset(
        [(["b", "a", "b"],), (None,), (None,), (None,)]
    )


def test_latest_per_key_returns_entire_row_including_nulls(rows):
    latest_df = latest_per_key(rows, ["key"], "score")
    assert to_multiset(latest_df) == to_multiset(
        [(1, 2, None), (None, 5, "d"), (2, 5, "f")]
    )


def test_pivot_first_values_applies_limit_before_shuffle(rows, capsys):
    pivoted_df = pivot_first_values(
        rows.repartition(2), ["key"], ["score"], "text", slots=2
    )
    assert to_multiset(pivoted_df) == to_multiset(
        [(1, "c", "a"), (None, "e", "d"), (2, "f", None)]
    )
    pivoted_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("places", "ranks"), [(1, [1, 1]), (3, [1, 1, 3]), (9, [1, 1, 3, 4, 5])]
)
def test_top_n_keeps_ties_at_cutoff(rows, places, ranks):
    top_df = top_n_with_ties(rows, "score", places, "rank")
    assert sorted(row.rank for row in top_df.collect()) == ranks


def test_group_sizes(rows):
    sizes_df = with_group_size(rows, ["key"], "size").select("key", "size").distinct()
    assert to_multiset(sizes_df) == to_multiset([(1, 3), (None, 2), (2, 1)])


def test_too_many_column_definitions_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError):
        frames.collect_column_definitions(spark.range(frames.MAX_COLUMNS + 1))
