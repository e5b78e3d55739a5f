"""Insured population counts by insurer and geographic area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_whole_number
from caremart.functions.dates import parse_year_month
from caremart.functions.text import before_first
from caremart.operators.frames import stack
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.delimited import Dialect, ParsedLines, read_landed
from caremart.sources.files import file_named
from caremart.time_window import ALL_HISTORY, TimeWindow

# Target table for each geographic level, keyed by file name prefix.
POPULATIONS = {
    "dep": Table("fact_population_department", key=("file_id", "line_no")),
    "mun": Table("fact_population_town", key=("file_id", "line_no")),
}
SKIPPED_POPULATION_LINES = Table("rejected_population_line", key=("file_id", "line_no"))
SEGMENT_FILE_DIALECT = Dialect(
    dict(
        year="anio",
        month="mes",
        department="departamento",
        town="municipio",
        insurer="administradora",
        insured="cantidad",
    )
)


def population_segments_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the published counts of insured people per department and per town, and return both.

    Unrelated files in the directory are filtered out by name. Lines with the wrong number of
    fields are written to ``rejected_population_line``.
    """
    files = (
        Sources(spark, source_dir).files("segments", landed).where(is_segment_file())
    )
    return store_populations(
        Warehouse(spark, warehouse_dir), read_landed(files, SEGMENT_FILE_DIALECT)
    )


def is_segment_file() -> Column:
    """Return whether ``file_name`` names a CSV file with a known geographic level prefix."""
    return file_named(prefixes=[f"{level}_" for level in POPULATIONS], suffix=".csv")


def counted_month() -> Column:
    """Parse the reporting month from the ``year`` and ``month`` columns."""
    return parse_year_month(F.col("year"), F.col("month"))


def store_populations(warehouse: Warehouse, lines: ParsedLines) -> DataFrame:
    """Upsert parsed population lines into each level's table and return the union of the tables."""
    counts = lines.records.select(
        "file_id",
        "line_no",
        before_first("file_name", "_").alias("level"),
        counted_month().alias("month"),
        "department",
        "town",
        "insurer",
        as_whole_number("insured").alias("insured"),
    )
    updates = {
        table: counts.where(F.col("level") == level)
        for level, table in POPULATIONS.items()
    }
    stored_dfs = warehouse.merge_all(
        {**updates, SKIPPED_POPULATION_LINES: lines.rejected}
    )
    return stack(stored_dfs[table] for table in updates).drop("line_no")
