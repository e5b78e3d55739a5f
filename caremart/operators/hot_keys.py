"""Skew-resistant lookup joins.

The record system has hot keys by design: a shared record for unidentified patients, a shared
practitioner account, and null in every optional foreign key. Adaptive query execution (AQE) splits
them only in some plans, and only after they have been shuffled to one partition. These joins
distribute them up front and return exactly the same rows as a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.frames import deduplicate_names

# Maximum number of hot keys. Any key ranked below these has under 0.1% of the rows.
HOT_KEYS = 1024
MAX_SALTS = 256
_SALTS_PER_PARTITION = 4
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_evenly(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup, keys, how)``, salting hot keys with a hash of ``by``.

    Only the lookup rows of hot keys are replicated, once per salt. Key frequencies are computed
    first, from ``counted`` if given: pass the scan underlying ``rows`` to avoid computing ``rows``
    twice. The frequencies affect only partitioning, never the result. Counting and salting are
    skipped if the lookup is small enough to broadcast.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_broadcastable(lookup):
        return rows.join(lookup, keys, how)
    is_hot = has_hot_key(rows, keys, counted)
    num_salts = _get_salt_count(rows)
    (salt_col,) = deduplicate_names(["_salt"], rows.columns + lookup.columns)
    row_salt = (
        F.when(is_hot, F.pmod(F.xxhash64(by), F.lit(num_salts)))
        .otherwise(0)
        .cast("int")
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_lookup = lookup.dropna(subset=keys).withColumn(salt_col, exploded_salts)
    return (
        rows.withColumn(salt_col, row_salt)
        .join(salted_lookup, [*keys, salt_col], how)
        .drop(salt_col)
    )


def join_optional(rows: DataFrame, lookup: DataFrame, key: str, by: str) -> DataFrame:
    """Left join on a foreign key that is often null, such as an appointment's event ID.

    A regular join would send all null keys to one task. Here those rows are partitioned by their
    own ID column, ``by``.
    """
    (lookup_key,) = deduplicate_names([f"_other_{key}"], rows.columns + lookup.columns)
    join_condition = (F.coalesce(key, by) == F.col(lookup_key)) & F.col(key).isNotNull()
    return rows.join(
        lookup.withColumnRenamed(key, lookup_key), join_condition, "left"
    ).drop(lookup_key)


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], counted: DataFrame | None = None
) -> Column:
    """Return a predicate matching up to ``HOT_KEYS`` of the most frequent keys.

    The predicate works on either side of a join. Counts are partially aggregated before the
    shuffle, and only the hot keys' hashes are collected to the driver.
    """
    # Cast first: equal numbers of different widths hash differently.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    key_counts = (
        (rows if counted is None else counted).groupBy(key_hash.alias("key")).count()
    )
    frequent_keys = key_counts.where(F.col("count") > _get_salt_count(rows)).orderBy(
        F.desc("count"), "key"
    )
    return key_hash.isin([row.key for row in frequent_keys.take(HOT_KEYS)])


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the source files is within the broadcast threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return sum(sizes) <= threshold


def _get_salt_count(rows: DataFrame) -> int:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_SALTS, _SALTS_PER_PARTITION * num_partitions)
