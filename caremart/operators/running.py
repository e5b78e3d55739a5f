"""Running totals, row numbers and forward fill over groups too large for one task.

A regular window sends a whole group to one task. Here the rows are range-partitioned into blocks
of similar size instead, regardless of key skew or tied timestamps. Each block evaluates its own
window and combines it with the carryover from earlier blocks of the same group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caremart.operators.joins import join_aggregate
from caremart.operators.ranking import latest_where
from caremart.storage import materialize

_BLOCK, _EVERYTHING = "_block", "_everything"


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its group.

    Args:
        keys: Grouping columns; if empty, all rows form one group.
        order: Columns to sort each group by, ascending.
        sums: New columns that sum an expression over the preceding rows, or 0 if there are none.
        lasts: New columns with an expression's last non-null value among the preceding rows.
    """
    sums, lasts = sums or {}, lasts or {}
    if not keys:
        df = df.withColumn(_EVERYTHING, F.lit(True))
        keys = [_EVERYTHING]
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    blocks = materialize(
        df.withColumns({**sums, **lasts})
        .repartitionByRange(*keys, *order)
        .withColumn(_BLOCK, F.spark_partition_id())
    )
    block_aggregates = _preceding_window_aggregates(
        Window.partitionBy(_BLOCK, *keys).orderBy(*order), sums, lasts
    )
    # Only a block's first group can start in an earlier block: at most one carryover row per block.
    carryover_df = F.broadcast(
        _compute_block_carryover(blocks, keys, order, sums, lasts)
    )
    combined = join_aggregate(
        blocks.withColumns(block_aggregates), carryover_df, [_BLOCK, *keys]
    )
    carryover = F.col("_carry")
    return combined.withColumns(
        {name: F.zeroifnull(name) + F.zeroifnull(carryover[name]) for name in sums}
        | {name: F.coalesce(name, carryover[name]) for name in lasts}
    ).drop(_BLOCK, _EVERYTHING, "_carry")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], number: str
) -> DataFrame:
    """Number the rows of each group from 1, without gaps."""
    numbered = with_preceding_aggregates(df, keys, order, sums={number: F.lit(1)})
    return numbered.withColumn(number, F.col(number) + 1)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group."""
    with_previous = with_preceding_aggregates(
        df, keys, order, lasts={"_above": F.col(column)}
    )
    return with_previous.withColumn(column, F.coalesce(column, "_above")).drop("_above")


def _preceding_window_aggregates(
    window: WindowSpec, sums: Mapping[str, Column], lasts: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {name: F.sum(name).over(preceding_window) for name in sums} | {
        name: F.last(name, ignorenulls=True).over(preceding_window) for name in lasts
    }


def _compute_block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    lasts: Mapping[str, Column],
) -> DataFrame:
    """Return the aggregates over earlier blocks for each group that continues into a block."""
    block_totals = blocks.groupBy(_BLOCK, *keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            latest_where(F.col(name).isNotNull(), name, *order).alias(name)
            for name in lasts
        ],
    )
    group_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    has_prior_block = F.row_number().over(group_window) > 1
    return (
        block_totals.withColumns(
            {
                **_preceding_window_aggregates(group_window, sums, lasts),
                "_continues": has_prior_block,
            }
        )
        .where("_continues")
        .select(_BLOCK, *keys, F.struct(*sums, *lasts).alias("_carry"))
    )
