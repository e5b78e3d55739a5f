"""Null-safe joins and lookups on arrays of codes."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.frames import deduplicate_names
from caremart.operators.hot_keys import has_hot_key, is_broadcastable
from caremart.storage import materialize

NUM_SALTS = 256
# Keys whose average gap exceeds _SPARSE_STEP are covered by several ranges instead of one.
_SPARSE_STEP, _RANGES = 1000, 16


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``agg_df`` onto ``df`` using null-safe key equality.

    Use this to join an aggregate back to detail rows. A regular join would reuse the aggregate's
    partitioning, and AQE only splits a hot key when both sides of a join have their own shuffle.
    Null-safe keys are hashed differently, which forces a shuffle on both sides.
    """
    if not keys:
        raise ValueError("a join needs at least one key")
    aliases = deduplicate_names(
        [f"_other_{key}" for key in keys], df.columns + agg_df.columns
    )
    alias_by_key = dict(zip(keys, aliases))
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in alias_by_key.items()
    ]
    return df.join(agg_df.withColumnsRenamed(alias_by_key), join_conditions, how).drop(
        *alias_by_key.values()
    )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], by: str, how: str = "left"
) -> DataFrame:
    """Join like ``join_aggregate``, spreading each key over up to ``NUM_SALTS`` tasks.

    AQE detects skew from a join's input, so it misses a key whose *output* is huge. The salt is a
    hash of ``by``. A row of ``other`` is replicated only for the salts that occur with its key, so
    infrequent keys add little overhead.
    """
    (salt_col,) = deduplicate_names(["_salt"], df.columns + other.columns)
    salted = df.withColumn(salt_col, F.pmod(F.xxhash64(by), F.lit(NUM_SALTS)))
    replicated = join_aggregate(
        salted.select(*keys, salt_col).distinct(), other, keys, "inner"
    )
    return join_aggregate(salted, replicated, [*keys, salt_col], how).drop(salt_col)


def build_key_filter(
    keys_df: DataFrame, key: str, lopsided: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows whose ``key`` occurs in ``keys_df``.

    Use it to prefilter a large table before an aggregation or join. It filters in three ways:

    - IDs that increase over time are clustered, so a range predicate enables file skipping. An
      outlier, such as a dangling reference, gets its own range.
    - The keys are materialized first, so Spark knows their size and can broadcast a small set.
    - If the keys are scattered and too many to broadcast, like a month's patients, Spark builds a
      fixed-size Bloom filter that drops most non-matching rows before the shuffle. It does so
      only for keys from a filtered scan, within the size limits in ``session.SETTINGS``.

    Set ``lopsided`` if the large table may be skewed on ``key``. Rows with hot keys are then
    filtered without a shuffle, against a broadcast of at most ``HOT_KEYS`` requested keys.
    """
    distinct_keys = materialize(keys_df.select(key).dropna().distinct())
    in_range = reduce(
        operator.or_,
        [
            F.col(key).between(*bounds)
            for bounds in _collect_key_ranges(distinct_keys, key)
        ],
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return df.where(in_range).join(distinct_keys.where(in_range), key, "left_semi")

    def filter_by_skewed_keys(df: DataFrame) -> DataFrame:
        is_hot = has_hot_key(df.where(in_range), [key])
        hot_rows = df.where(in_range & is_hot).join(
            F.broadcast(distinct_keys.where(is_hot)), key, "left_semi"
        )
        return filter_by_keys(df.where(~is_hot)).unionByName(hot_rows)

    return (
        filter_by_skewed_keys
        if lopsided and not is_broadcastable(distinct_keys)
        else filter_by_keys
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``, using null-safe equality."""
    return join_aggregate(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``, using null-safe equality."""
    return join_aggregate(df, other.select(*keys), keys, "left_anti")


def with_list_lookup(
    df: DataFrame,
    array_col: str,
    lookup: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Look up each element of ``array_col`` and add the non-null values, preserving array order.

    Each distinct array is resolved once, so the full rows are never exploded. The result is null
    if no element maps to a non-null value.
    """
    elements = (
        df.select(array_col)
        .distinct()
        .select(array_col, F.posexplode(array_col).alias("_at", key))
    )
    matched = elements.join(lookup.where(F.col(value_col).isNotNull()), key)
    ordered_values = F.sort_array(F.collect_list(F.struct("_at", value_col)))[value_col]
    return join_aggregate(
        df,
        matched.groupBy(array_col).agg(ordered_values.alias(output_col)),
        [array_col],
    )


def _collect_key_ranges(keys_df: DataFrame, key: str) -> list[tuple]:
    bound_exprs = F.min(key), F.max(key)
    min_key, max_key, key_count = keys_df.agg(*bound_exprs, F.count(key)).first()
    if not isinstance(min_key, int) or max_key - min_key <= _SPARSE_STEP * key_count:
        return [(min_key, max_key)]
    ranges = keys_df.groupBy(F.floor(F.col(key) / ((max_key - min_key) / _RANGES))).agg(
        *bound_exprs
    )
    return sorted((lower, upper) for _, lower, upper in ranges.collect())
