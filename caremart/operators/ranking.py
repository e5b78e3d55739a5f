"""Selecting the latest, first or top N rows without sorting a whole group in one task."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.operators.joins import join_aggregate


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, with nulls sorting lowest.

    Partial aggregation means each task shuffles only one row per key. End ``order`` with a unique
    tiebreaker column to make the result deterministic, and negate a numeric column to prefer its
    smallest value.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return latest.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def latest_where(
    condition: Column, value: Column | str, *order: Column | str
) -> Column:
    """Aggregate to the ``value`` of the last row by ``order`` that satisfies ``condition``."""
    return F.max_by(value, F.when(condition, F.struct(*order)))


def pivot_first_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str, slots: int
) -> DataFrame:
    """Pivot each key's first ``slots`` values into ``<value_col>_1``, ``<value_col>_2``, etc.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles at most
    ``slots`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    first_rows = df.withColumn("_slot", row_number).where(F.col("_slot") <= slots)
    return first_rows.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_slot") == position, F.col(value_col))).alias(
                f"{value_col}_{position}"
            )
            for position in range(1, slots + 1)
        ]
    )


def top_n_with_ties(df: DataFrame, score_col: str, n: int, rank: str) -> DataFrame:
    """Return the top ``n`` rows by ``score_col``, including ties, with a ``rank`` column.

    Ranks are computed from the row counts of the ``n`` highest distinct scores, so only those are
    gathered and broadcast. The input rows are never shuffled, regardless of how many tie.
    """
    score_counts = df.where(F.col(score_col).isNotNull()).groupBy(score_col).count()
    top_scores = score_counts.orderBy(F.desc(score_col)).limit(n)
    sorted_scores = F.sort_array(
        F.collect_list(F.struct(score_col, "count")), asc=False
    )
    num_higher_rows = F.aggregate(
        F.slice("steps.count", 1, "at"), F.lit(0).cast("bigint"), operator.add
    )
    ranks = (
        top_scores.select(sorted_scores.alias("steps"))
        .select("steps", F.posexplode("steps").alias("at", "step"))
        .select(f"step.{score_col}", (num_higher_rows + 1).alias(rank))
        .where(F.col(rank) <= n)
    )
    return df.join(F.broadcast(ranks), score_col).select(*df.columns, rank)


def with_group_size(df: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """Add the row count per key as ``size_col``; only duplicate keys are joined back."""
    duplicate_counts = (
        df.groupBy(*keys).agg(F.count("*").alias(size_col)).where(F.col(size_col) > 1)
    )
    return join_aggregate(df, duplicate_counts, keys).fillna({size_col: 1})
