"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.joins import join_aggregate
from caremart.storage import materialize

BYTES_PER_TASK = 64 << 20
BROADCAST_BYTES = 32 << 20
KEY_FILTER_CELLS = 1 << 21
HOT_KEYS = 1024
ROWS_PER_SALT = 64
MAX_SALTS = 4096
# Upper bound on the per-value overhead in a row: fixed-width slot, null bit and padding.
_BYTES_PER_VALUE = 24


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a column to UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def unique_column_name(rows: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing_names = {name.lower() for df in (rows, *other_dfs) for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names."""
    temp_col = unique_column_name(rows, "fields")
    with_struct = rows.withColumn(temp_col, fields)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def bounded_sample(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``size`` distinct rows deterministically by content hash.

    Rows are filtered before the shuffle, so only about twice ``size`` reach the final sort and limit.
    """
    row_hash = F.xxhash64(F.lit(seed), *rows.columns)
    modulus = max(1, rows.count() // (2 * size))
    return (
        rows.where(F.pmod(row_hash, F.lit(modulus)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame takes at most ``BROADCAST_BYTES`` in memory.

    Every row is measured, since compressed file size is a poor estimate of in-memory size.
    """
    value_sizes = [
        F.octet_length(to_utf8_bytes(name)) + _BYTES_PER_VALUE for name in df.columns
    ]
    (total_bytes,) = df.agg(F.sum(sum(value_sizes, F.lit(0).cast("long")))).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_or_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, by: str
) -> DataFrame:
    """Like ``join_groups``, but broadcast ``groups`` to avoid a shuffle if it is small enough."""
    if fits_broadcast(groups):
        return join_aggregate(rows, F.broadcast(groups), [key], "inner")
    return join_groups(rows, groups, key, size, by)


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, by: str
) -> DataFrame:
    """Inner-join ``rows`` to ``groups`` on ``key``, salting hot keys to avoid skew.

    ``groups`` is a materialized DataFrame whose ``size`` column holds each key's row count; a key
    may appear more than once. Rows in the ``HOT_KEYS`` largest groups are salted by a hash of
    ``by``, and only those keys are broadcast. Any other group has under a thousandth of the rows,
    so this works even without adaptive query execution.
    """
    num_salts_col = unique_column_name(rows, "salts", groups)
    salt_col = unique_column_name(rows, "salt", groups)
    num_salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
        num_salts_col
    )
    large_groups = (
        groups.where(F.col(size) > ROWS_PER_SALT).select(key, size).distinct()
    )
    hot_keys = large_groups.orderBy(F.desc(size), key).limit(HOT_KEYS)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_hot_keys = df.join(
            F.broadcast(hot_keys.select(key, num_salts)), key, "left"
        )
        with_num_salts = with_hot_keys.withColumn(
            num_salts_col, F.coalesce(num_salts_col, F.lit(1))
        )
        return with_num_salts.withColumn(salt_col, salt).drop(num_salts_col)

    row_salt = F.pmod(F.xxhash64(by), num_salts_col)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))
    joined = join_aggregate(
        add_salt(rows, row_salt),
        add_salt(groups, exploded_salts),
        [key, salt_col],
        "inner",
    )
    return joined.drop(salt_col)


def split_by_key_filter(
    rows: DataFrame, key: str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in the single-column ``lookup_keys`` and the rest.

    ``rows`` is never shuffled: the lookup keys are aggregated into a Bloom filter of at most
    ``KEY_FILTER_CELLS`` 64-bit words, which is broadcast. Callers must tolerate false positives in
    the first DataFrame. These are rare, but increase once there are tens of millions of keys.
    """

    def compute_cell_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        shifts = [
            F.shiftright(hashed, offset).bitwiseAND(63).cast("int")
            for offset in (32, 38, 44)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ]
        return F.pmod(hashed, F.lit(KEY_FILTER_CELLS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    cell_col = unique_column_name(rows, "cell")
    mask_col = unique_column_name(rows, "mask")
    cell_index, bits = compute_cell_mask(lookup_keys[0])
    bloom_filter = materialize(
        lookup_keys.groupBy(cell_index.alias(cell_col)).agg(
            F.bit_or(bits).alias(mask_col)
        )
    )
    cell_index, bits = compute_cell_mask(F.col(key))
    might_contain = (cell_index == F.col(cell_col)) & (
        F.col(mask_col).bitwiseAND(bits) == bits
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def repartition_by_read_size(splits: DataFrame) -> DataFrame:
    """Repartition input splits based on the total bytes to read, given by their ``length`` column.

    Spark would otherwise size the partitions by the metadata rows themselves, which are tiny.
    """
    num_splits, total_bytes = splits.agg(F.count("*"), F.sum("length")).first()
    parallelism = splits.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(2 * parallelism, math.ceil((total_bytes or 0) / BYTES_PER_TASK))
    return splits.repartition(max(1, min(num_splits, num_tasks)))
