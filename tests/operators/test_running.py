import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.operators.running import (
    forward_fill,
    with_preceding_aggregates,
    with_row_number,
)
from tests.support import to_multiset

SCHEMA = "key int, moment int, id int, amount int, label string"


@pytest.fixture(autouse=True)
def many_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rows():
    """Return rows skewed to one key and timestamp, with labels too sparse to be in every block."""
    rng = random.Random(0)
    return [
        (
            rng.choice([7] * 9 + [1, 9, None]),
            rng.choice([5] * 8 + [1, 9]),
            row_id,
            rng.choice([None, -1, 3]),
            f"label {row_id}" if rng.random() < 0.01 else None,
        )
        for row_id in range(600)
    ]


def sort_and_group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[1], row[2]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_preceding_aggregates_match_sequential_reference(spark, rows):
    expected = []
    for group in sort_and_group_by_key(rows):
        total, last_label = 0, None
        for row in group:
            expected.append((*row, total, last_label))
            total = total + (row[3] or 0)
            last_label = row[4] or last_label
    result_df = with_preceding_aggregates(
        literal_table(spark, rows, SCHEMA),
        ["key"],
        ["moment", "id"],
        sums={"total": F.col("amount")},
        lasts={"last": F.col("label")},
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_hot_key_with_tied_timestamps_is_distributed_across_blocks(spark, rows):
    numbered_df = with_row_number(
        literal_table(spark, rows, SCHEMA), ["key"], ["moment", "id"], "n"
    )
    block_sizes_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 4


def test_global_row_numbers_are_consecutive(spark, rows):
    numbered_df = with_row_number(
        literal_table(spark, rows, SCHEMA), [], ["id"], "number"
    )
    assert to_multiset(numbered_df) == to_multiset((*row, row[2] + 1) for row in rows)


def test_forward_fill_stays_within_group(spark):
    rows = [(1, 1, None), (1, 2, "a"), (1, 3, None), (2, 4, None), (2, 5, "b")]
    filled_df = forward_fill(
        literal_table(spark, rows, "k int, n int, v string"), ["k"], ["n"], "v"
    )
    assert [row.v for row in filled_df.orderBy("n").collect()] == [
        None,
        "a",
        "a",
        None,
        "b",
    ]
