"""Mergeable summary statistics for every field of any table, a few kilobytes per field.

Each field is converted to a double, its *measure*: numbers keep their value, booleans become 0 or
1, dates become epoch days, timestamps become whole epoch seconds, and other types use their string
or binary length. Counts and ranges are exact. Quantiles and the most frequent measure are
estimated with Spark's built-in KLL and frequent-items sketches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from caremart.functions.dates import epoch_micros
from caremart.operators.frames import stack

# Keeps the rank error within 0.3% at 99% confidence, and almost always within 1%.
QUANTILE_ACCURACY = 1000
# Bounds the frequency error at 0.2% of the entry count.
MAX_TRACKED_VALUES = 1000


def summarize_fields(df: DataFrame) -> DataFrame:
    """Return one summary per leaf ``field``, named by its dot-separated path.

    ``entries`` counts rows or, inside an array, the array's non-null elements. Maps are treated as
    arrays of 'key' and 'value' structs. Null, NaN and infinite entries count towards
    ``null_count``. Each column is scanned once, and only one row of summaries per task is shuffled.
    """
    return stack(_summarize_entries(df.select(F.struct("*").alias("entry")), ()))


def combine_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries into one profile per key without rescanning the source data.

    ``top_value`` is null if no measure's frequency stands out by more than the sketch's error.
    """
    top_item_sql = f"approx_top_k_estimate(approx_top_k_combine(frequent, {MAX_TRACKED_VALUES}), 1)"
    combined = summaries.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.sum("null_count").alias("null_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("ranks", F.lit(QUANTILE_ACCURACY)).alias("ranks"),
        F.get(F.expr(top_item_sql), 0).alias("top"),
    )
    quantile_sketch = F.when(F.isnotnull("min_value"), F.col("ranks"))
    estimates = {
        "p50": F.kll_sketch_get_quantile_double(quantile_sketch, F.lit(0.5)),
        "p95": F.kll_sketch_get_quantile_double(quantile_sketch, F.lit(0.95)),
        "top_value": F.col("top.item"),
        "top_count": F.coalesce("top.count", F.isnotnull("min_value").cast("long")),
    }
    return combined.withColumns(estimates).drop("ranks", "top")


def _summarize_entries(
    entries: DataFrame, parent_path: tuple[str, ...]
) -> Iterator[DataFrame]:
    """Yield summaries for the leaf fields of the ``entry`` column, recursing into arrays and maps."""
    measures = {}
    for path, value, data_type in _members(
        parent_path, F.col("entry"), entries.schema["entry"].dataType
    ):
        if isinstance(data_type, ArrayType | MapType):
            array_value = (
                F.map_entries(value) if isinstance(data_type, MapType) else value
            )
            elements = entries.select(F.explode(array_value).alias("entry"))
            yield from _summarize_entries(elements.where(F.isnotnull("entry")), path)
        else:
            measures[".".join(path)] = _numeric_measure(value, data_type)
    if measures:
        columns = [f"measure_{index}" for index in range(len(measures))]
        measures_df = entries.select(*measures.values()).toDF(*columns)
        summaries = F.array(*map(_summary_struct, measures, columns)).alias("summaries")
        yield measures_df.agg(summaries).select(F.inline("summaries"))


def _members(
    path: tuple[str, ...], value: Column, data_type: DataType
) -> Iterator[tuple[tuple[str, ...], Column, DataType]]:
    """Recursively flatten structs, yielding the path, column and type of each non-struct value."""
    if not isinstance(data_type, StructType):
        yield path, value, data_type
        return
    for field in data_type:
        yield from _members((*path, field.name), value[field.name], field.dataType)


def _numeric_measure(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType | BooleanType):
        # Adding zero normalizes -0.0 to 0.0.
        number = value.cast("double") + 0.0
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("double")
    if isinstance(data_type, TimestampType | TimestampNTZType):
        micros = (
            F.unix_micros(value)
            if isinstance(data_type, TimestampType)
            else epoch_micros(value)
        )
        return (micros - F.pmod(micros, F.lit(10**6))) / 10**6
    content = value if isinstance(data_type, BinaryType) else value.cast("string")
    return F.length(content).cast("double")


def _summary_struct(field: str, measure: str) -> Column:
    top_k_sql = f"approx_top_k_accumulate({measure}, {MAX_TRACKED_VALUES})"
    return F.struct(
        F.lit(field).alias("field"),
        F.count("*").alias("entries"),
        (F.count("*") - F.count(measure)).alias("null_count"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
        F.kll_sketch_agg_double(measure, F.lit(QUANTILE_ACCURACY)).alias("ranks"),
        F.expr(f"{top_k_sql} FILTER (WHERE {measure} IS NOT NULL)").alias("frequent"),
    )
