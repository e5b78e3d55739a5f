"""Point-in-time lookup of record versions using a binned range join.

Joining on the key and filtering by interval would compare every row of a key with all of its
versions. Instead, time is divided into nested bins of 32 days, one day and ten minutes. A validity
interval is covered by at most two segments per level, each made of whole steps (bins of the next
smaller width). The number of distinct segments per bin is bounded, and identical segments are
reduced to their greatest version before the join. A timestamp then probes one bin per level.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros
from caremart.operators.joins import join_aggregate

# Bin widths in microseconds; the last spans all time. Each is the step size of the next level.
_BIN_WIDTHS = (1, 10 * MICROS_PER_MINUTE, MICROS_PER_DAY, 32 * MICROS_PER_DAY, 2**61)
_BIN_LEVELS = tuple(pairwise(_BIN_WIDTHS))


def with_valid_version(
    df: DataFrame, versions: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Add the greatest ``version`` of each row's key that is valid at ``timestamp_col``.

    ``versions`` has the columns ``key``, ``valid_from``, ``valid_to`` and ``version``. Both bounds
    are inclusive; an interval that is reversed or has a null bound matches nothing. Make
    ``version`` a struct whose leading fields set the precedence of overlapping intervals. The row
    count is preserved: rows without a valid version get null.
    """
    timestamps = df.select(key, timestamp_col).dropna().distinct()
    timestamp_bins = timestamps.select(
        key, timestamp_col, epoch_micros(F.col(timestamp_col)).alias("_at")
    ).select(key, timestamp_col, F.inline(_containing_bins(F.col("_at"))))
    version_per_step = (
        timestamp_bins.drop(timestamp_col)
        .distinct()
        .join(_best_version_segments(versions, key), [key, "_width", "_cell"])
        .where((F.col("_from") <= F.col("_step")) & (F.col("_step") < F.col("_until")))
        .groupBy(key, "_width", "_cell", "_step")
        .agg(F.max("version").alias("version"))
    )
    version_per_timestamp = (
        join_aggregate(
            timestamp_bins,
            version_per_step.drop("_cell"),
            [key, "_width", "_step"],
            "inner",
        )
        .groupBy(key, timestamp_col)
        .agg(F.max("version").alias("version"))
    )
    return join_aggregate(df, version_per_timestamp, [key, timestamp_col])


def _containing_bins(micros: Column) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(width).alias("_width"),
                _floor_to(micros, width).alias("_cell"),
                _floor_to(micros, step).alias("_step"),
            )
            for step, width in _BIN_LEVELS
        ]
    )


def _best_version_segments(versions: DataFrame, key: str) -> DataFrame:
    intervals = versions.where(F.col("valid_from") <= F.col("valid_to")).select(
        key,
        "version",
        epoch_micros(F.col("valid_from")).alias("_first"),
        epoch_micros(F.col("valid_to")).alias("_last"),
    )
    return (
        intervals.select(
            key, "version", F.inline(_pieces(F.col("_first"), F.col("_last")))
        )
        # A segment that fills its bin is a whole step of the next level and is covered there.
        .where((F.col("_until") - F.col("_from")).between(1, F.col("_width") - 1))
        .groupBy(key, "_width", "_cell", "_from", "_until")
        .agg(F.max("version").alias("version"))
    )


def _pieces(from_micros: Column, to_micros: Column) -> Column:
    """Return the interval's step-aligned segments in its first and last bin at each level."""
    segments = []
    for step, width in _BIN_LEVELS:
        start, end = _floor_to(from_micros + (step - 1), step), _floor_to(
            to_micros + 1, step
        )
        segments += [
            F.struct(
                F.lit(width).alias("_width"),
                bin_start.alias("_cell"),
                F.greatest(start, bin_start).alias("_from"),
                F.least(end, bin_start + width).alias("_until"),
            )
            for bin_start in (
                _floor_to(from_micros, width),
                _floor_to(to_micros, width),
            )
        ]
    return F.array(*segments)


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))
