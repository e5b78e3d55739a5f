"""Small dimension tables that mirror the source system's code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.frames import nullify_sentinels, stack
from caremart.plans.vocabulary import NameList, parse_names
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources

DIMENSION_KINDS = (
    "office",
    "contract",
    "plan",
    "action",
    "specialty",
    "destination",
    "exam",
    "product",
    "drug",
    "diagnosis",
)


def code_dimension(kind: str) -> Table:
    """Return the dimension table definition for a code list."""
    return Table(f"dim_{kind}", key=("code",))


def code_list_dims_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    kinds: NameList = DIMENSION_KINDS,
) -> DataFrame:
    """Overwrite the dimension table for each code list and return the union of their rows."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def refresh_dimension(kind: str) -> DataFrame:
        codes = sources.codes(kind, "name", "legal_code", "category")
        rows = nullify_sentinels(codes).withColumnRenamed(f"{kind}_code", "code")
        stored = warehouse.replace(code_dimension(kind), rows)
        return stored.select(F.lit(kind).alias("dimension"), "*")

    return stack(run_concurrently(spark, refresh_dimension, parse_names(kinds)))
