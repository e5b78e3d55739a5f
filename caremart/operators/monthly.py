"""Monthly time series with one row per key and ``month``.

The windows here run over rows that are already aggregated by month, so the size of a window
partition is bounded by the number of months rather than the key's record count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.dates import month_sequence
from caremart.operators.joins import join_aggregate


def forward_fill_monthly(column: Column | str, keys: Sequence[str]) -> Column:
    """Return the key's latest non-null value up to and including the row's month."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(column, ignorenulls=True).over(running_window)


def fill_month_gaps(
    monthly_df: DataFrame, keys: Sequence[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Add rows for the missing months between each key's first and last month.

    Original rows are flagged as ``observed``. Nulls in ``fill_cols`` are forward-filled, then
    backward-filled, within each key. The remaining columns are null in the added rows.
    """
    month = F.col("month")
    window = Window.partitionBy(*keys).orderBy(month)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fill_exprs = {
        name: F.coalesce(
            forward_fill_monthly(name, keys),
            F.first(name, ignorenulls=True).over(unbounded_window),
        )
        for name in fill_cols
    }
    end_month = F.coalesce(F.add_months(F.lead(month).over(window), -1), month)
    dense_df = monthly_df.withColumns({**fill_exprs, "_until": end_month}).withColumn(
        "_month", F.explode(month_sequence(month, F.col("_until")))
    )
    is_observed = F.col("_month") == month
    unfilled_cols = [
        name for name in monthly_df.columns if name not in {*keys, "month", *fill_cols}
    ]
    return dense_df.withColumns(
        {name: F.when(is_observed, F.col(name)) for name in unfilled_cols}
        | {"month": F.col("_month"), "observed": is_observed}
    ).drop("_month", "_until")


def with_running_max(
    df: DataFrame, history: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's maximum ``value_col`` in ``history`` up to and including ``month``."""
    key_and_month = [*keys, "month"]
    combined = history.select(*key_and_month, value_col).unionByName(
        df.select(*key_and_month), allowMissingColumns=True
    )
    monthly_max = combined.groupBy(*key_and_month).agg(
        F.max(value_col).alias(value_col)
    )
    running_max = F.max(value_col).over(Window.partitionBy(*keys).orderBy("month"))
    return join_aggregate(
        df, monthly_max.withColumn(value_col, running_max), key_and_month
    )
