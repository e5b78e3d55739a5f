"""Geography: the official town dimension and rollups over the source system's place hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_number, normalize_decimal_separator
from caremart.operators.hierarchy import build_closure_table
from caremart.operators.ranking import latest_where
from caremart.plans.records import get_people_by_role
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.delimited import Dialect, ParsedLines, read_landed
from caremart.sources.precedence import (
    PRECEDENCE,
    precedence,
    deduplicate_by_precedence,
)
from caremart.time_window import ALL_HISTORY, TimeWindow

TOWNS = Table("dim_town", key=("town_code",), ranked_by=PRECEDENCE)
DEPARTMENTS = Table("dim_department", key=("department_code",), ranked_by=PRECEDENCE)
SKIPPED_TOWN_LINES = Table("rejected_town_line", key=("file_id", "line_no"))
TOWN_FILE_DIALECT = Dialect(
    dict(
        town_code="cod_mpio",
        town="nom_mpio",
        department_code="cod_dpto",
        department="nom_dpto",
        area="area",
    ),
    separator=";",
    encoding="ISO-8859-1",
    required=("town_code",),
)


def town_dim_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load towns and their departments from the official Latin-1, semicolon-delimited files.

    The latest file takes precedence for each town. Lines with the wrong number of fields or no
    town code are written to ``rejected_town_line``.
    """
    lines = read_landed(
        Sources(spark, source_dir).files("towns", landed), TOWN_FILE_DIALECT
    )
    return store_towns(Warehouse(spark, warehouse_dir), lines)


def store_towns(warehouse: Warehouse, lines: ParsedLines) -> DataFrame:
    """Upsert parsed lines into the town and department dimensions; return the town dimension."""
    towns = lines.records.select(
        "town_code",
        "file_id",
        F.lower("town").alias("town"),
        "department_code",
        F.lower("department").alias("department"),
        as_number(normalize_decimal_separator("area")).alias("area"),
        precedence("file_id", "line_no"),
    )
    staged_df = warehouse.stage(TOWNS, deduplicate_by_precedence(towns, TOWNS.key))
    departments = staged_df.dropna(subset="department_code").select(
        "department_code", "department", PRECEDENCE
    )
    warehouse.merge_all(
        {
            DEPARTMENTS: deduplicate_by_precedence(departments, DEPARTMENTS.key),
            SKIPPED_TOWN_LINES: lines.rejected,
        }
    )
    return warehouse.merge_staged(TOWNS).drop(PRECEDENCE)


def place_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the residents and admissions of every place, including all its descendants.

    Counts are pre-aggregated per place, so the rollup joins totals instead of individual people.
    """
    sources = Sources(spark, source_dir)
    places = sources.codes("place", "parent_code", "category", place="name")
    closure_df = build_closure_table(places, "place_code", "parent_code")

    ancestor_categories = places.select(
        F.col("place_code").alias("ancestor"), "category"
    )
    is_department = F.col("category") == "department"
    hierarchy_df = (
        closure_df.join(ancestor_categories, "ancestor")
        .groupBy("place_code")
        .agg(
            F.max("distance").alias("depth"),
            F.max_by("ancestor", "distance").alias("root_code"),
            latest_where(is_department, "ancestor", -F.col("distance")).alias(
                "department_code"
            ),
        )
    )
    totals = (
        closure_df.join(_aggregate_residents_by_place(sources), "place_code")
        .groupBy(F.col("ancestor").alias("place_code"))
        .agg(
            F.sum("residents").alias("residents"),
            F.sum("admissions").alias("admissions"),
        )
    )
    return (
        places.select("place_code", "place")
        .join(hierarchy_df, "place_code")
        .join(totals, "place_code", "left")
        .fillna({"residents": 0, "admissions": 0})
    )


def _aggregate_residents_by_place(sources: Sources) -> DataFrame:
    admissions = sources.table("encounters").groupBy("patient_id").count()
    return (
        get_people_by_role(sources, "patient", "place_code")
        .join(admissions, "patient_id", "left")
        .groupBy("place_code")
        .agg(F.count("*").alias("residents"), F.sum("count").alias("admissions"))
    )
