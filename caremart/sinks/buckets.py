"""Bucketed storage for tables whose keys do not support range pruning.

Spark keeps bucketing metadata only in its catalog, so a folder is registered as an external table
just long enough to write it or plan a read. Registering and dropping it leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.storage import Location

# Null-safe joins cannot use bucketing, so the key is also stored as a single string column.
MERGE_KEY = "merge_key"
BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 2


def build_merge_key(key: Sequence[str]) -> Column:
    """Build a non-null string that is equal for two rows if and only if all key columns are."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in key])).alias(
        MERGE_KEY
    )


def bucket_count(size: int) -> int:
    """Return the bucket count for ``size`` bytes: a power of two, to keep rebucketing rare."""
    return max(MIN_BUCKETS, 1 << (size // BUCKET_BYTES).bit_length())


def repartition_by_bucket(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Add ``MERGE_KEY`` and repartition by it into one partition per bucket."""
    return rows.withColumn(MERGE_KEY, build_merge_key(key)).repartition(
        count, MERGE_KEY
    )


def write_buckets(rows: DataFrame, folder: Location, count: int) -> None:
    """Write the output of ``repartition_by_bucket`` to a new folder, sorted within each bucket."""
    with _temporary_table(folder.spark) as name:
        writer = rows.write.bucketBy(count, MERGE_KEY).sortBy(MERGE_KEY)
        writer.saveAsTable(name, "parquet", path=folder.qualified())


def read_buckets(folder: Location, schema: StructType, count: int) -> DataFrame:
    """Read a bucketed folder so that it can be joined on ``MERGE_KEY`` without a shuffle."""
    with _temporary_table(folder.spark) as name:
        folder.spark.sql(
            f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}, {MERGE_KEY} STRING)
            USING parquet CLUSTERED BY ({MERGE_KEY}) SORTED BY ({MERGE_KEY}) INTO {count} BUCKETS
            LOCATION :folder""",
            args={"folder": folder.qualified()},
        )
        return folder.spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"caremart_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
