"""Helpers for building and cleaning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from caremart.functions.text import without_sentinels

# The maximum number of columns in a spreadsheet.
MAX_COLUMNS = 16_384


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def each(transform: Callable[[Column], Column], *names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies ``transform`` to each named column."""
    return {name: transform(F.col(name)) for name in names}


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but keep later filters from recomputing an expensive value.

    Spark pushes a filter below a projection by inlining the expression into the filter, but does
    not push it below a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nullify_sentinels(df: DataFrame) -> DataFrame:
    """Replace sentinel values such as 'None' and 'nan' with null in every string column."""
    return df.withColumns(each(without_sentinels, *string_columns(df)))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a config table, whose exact size the optimiser knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_column_definitions(definitions: DataFrame) -> list[Row]:
    """Collect sorted rows that each define an output column, raising if they exceed ``MAX_COLUMNS``."""
    rows = definitions.orderBy(*definitions.columns).take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the result would have more than {MAX_COLUMNS} columns")
    return rows


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive name collisions by appending '_2', '_3' and so on."""
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
