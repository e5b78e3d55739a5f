"""Data quality profiling of incoming headers, cells, names and string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import (
    as_date,
    as_identifier,
    as_money,
    as_number,
    cell_text,
)
from caremart.functions.text import (
    NULL_SENTINELS,
    ascii_spelling,
    camel_name,
    capitalised,
    collapsed,
    snake_name,
    normalize_unicode,
    without_accents,
)
from caremart.operators.frames import (
    literal_table,
    stack,
    string_columns,
    with_column_no_pushdown,
)
from caremart.plans.records import full_name
from caremart.plans.vocabulary import NameList, parse_names
from caremart.sources import Sources

PROFILED_TABLES = ("people", "care_events", "chart_values", "dispensations")


def heading_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how each feed's column headers vary in spelling and position across sheets.

    A header found in only a few sheets is an early sign that a site has changed its template.
    """
    header_rows = (
        Sources(spark, source_dir).table("sheet_rows").where(F.col("row_no") == 0)
    )
    cells = header_rows.select("*", F.posexplode("cells").alias("position", "cell"))
    headers = cells.withColumn("spelling", cell_text(F.col("cell")))
    return (
        with_column_no_pushdown(headers, "snake_name", snake_name(F.col("spelling")))
        .where(F.col("snake_name") != "")
        .groupBy("folder", "snake_name")
        .agg(
            F.count_distinct("upload_id", "sheet_no").alias("sheets"),
            F.count_distinct("spelling").alias("spellings"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .select(
            "folder",
            "snake_name",
            camel_name(F.col("snake_name")).alias("camel_name"),
            "sheets",
            "spellings",
            "first_position",
            "last_position",
        )
    )


def cell_type_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each distinct workbook cell value as a number, money, a date and an identifier."""
    cells = (
        Sources(spark, source_dir)
        .table("sheet_rows")
        .select(F.explode("cells").alias("cell"))
    )
    return (
        cells.groupBy(cell_text(F.col("cell")).alias("cell_text"))
        .agg(F.count("*").alias("occurrences"))
        .dropna()
        .withColumns(
            {
                "as_number": as_number("cell_text"),
                "as_money": as_money("cell_text"),
                "as_date": as_date("cell_text"),
                "as_identifier": as_identifier("cell_text"),
            }
        )
    )


def name_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each person's name to the formats that other systems use for matching.

    Precomposed and decomposed Unicode accents produce the same output.
    """
    source_name = collapsed(full_name())
    name = F.col("name")
    people = Sources(spark, source_dir).table("people")
    return people.select(
        "user_id",
        normalize_unicode(source_name, "NFC").alias("name"),
        without_accents(source_name).alias("unaccented_name"),
    ).select(
        "user_id",
        F.upper(name).alias("upper_name"),
        ascii_spelling(name).alias("ascii_name"),
        "unaccented_name",
        capitalised(name).alias("capitalised_name"),
    )


def column_profile(
    spark: SparkSession, source_dir: str, tables: NameList = PROFILED_TABLES
) -> DataFrame:
    """Profile every source string column to size target columns and detect null sentinels."""
    sources = Sources(spark, source_dir)
    return profile_string_columns(
        spark, {name: sources.table(name) for name in parse_names(tables)}
    )


def profile_string_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute exact counts, the maximum length and the most frequent value of each string column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    key_columns = ["table_name", "column_name"]
    columns_by_table = {
        name: string_columns(df) for name, df in tables.items() if string_columns(df)
    }
    unpivoted = stack(
        tables[name]
        .unpivot([], column_names, "column_name", "value")
        .withColumn("table_name", F.lit(name))
        for name, column_names in columns_by_table.items()
    )
    value, frequency = F.col("value"), F.col("count")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))
    metrics = (
        unpivoted.groupBy(*key_columns, value)
        .count()
        .groupBy(*key_columns)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.sum(F.when(value.isin(*NULL_SENTINELS), frequency)).alias(
                "sentinel_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
        )
    )
    table_column_pairs = [
        (table, name)
        for table, column_names in columns_by_table.items()
        for name in column_names
    ]
    columns_df = literal_table(
        spark, table_column_pairs, "table_name string, column_name string"
    )
    count_columns = [name for name in metrics.columns if name.endswith("_count")]
    return columns_df.join(metrics, key_columns, "left").fillna(0, subset=count_columns)
