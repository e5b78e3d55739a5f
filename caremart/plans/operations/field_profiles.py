"""Full-table profiles, updated incrementally with each load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from caremart.operators.field_summaries import combine_summaries, summarize_fields
from caremart.operators.frames import stack
from caremart.plans.vocabulary import NameList, parse_names
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources

FIELD_KEY = ("table_name", "field")
FIELD_SUMMARIES = Table("field_summary", key=(*FIELD_KEY, "load"))
SUMMARIZED_TABLES = (
    "people",
    "encounters",
    "care_events",
    "chart_values",
    "fee_versions",
)
PARITIES = ("even", "odd")


def merged_field_profile(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tables: NameList = SUMMARIZED_TABLES,
) -> DataFrame:
    """Profile the nulls, range, quantiles and top value of every field, including nested fields.

    Each table is summarized in two loads, split by the parity of its first column. The profile is
    built only from the stored summaries. See ``operators.field_summaries`` for metric definitions
    and accuracy.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source_dfs = {name: sources.table(name) for name in parse_names(tables)}
    for parity, load_id in enumerate(PARITIES):
        summarize_load(
            warehouse,
            load_id,
            {name: _filter_by_parity(df, parity) for name, df in source_dfs.items()},
        )
    return read_stored_profile(warehouse, PARITIES).where(
        F.col("table_name").isin(*source_dfs)
    )


def summarize_load(
    warehouse: Warehouse, load_id: str, tables: Mapping[str, DataFrame]
) -> None:
    """Upsert the field summaries for one load, such as a daily batch, under ``load_id``."""
    summaries = stack(
        summarize_fields(df).withColumns(
            {"table_name": F.lit(name), "load": F.lit(load_id)}
        )
        for name, df in tables.items()
    )
    warehouse.merge(FIELD_SUMMARIES, summaries)


def read_stored_profile(
    warehouse: Warehouse, load_ids: NameList | None = None
) -> DataFrame:
    """Return the profile per table and field across the given stored loads (default: all)."""
    summaries = warehouse.read(FIELD_SUMMARIES)
    if load_ids is not None:
        summaries = summaries.where(F.col("load").isin(parse_names(load_ids)))
    return combine_summaries(summaries, FIELD_KEY)


def _filter_by_parity(df: DataFrame, parity: int) -> DataFrame:
    """Filter by the parity of the first column, or its hash if non-integral. Null counts as even."""
    split_key = (
        df[0] if isinstance(df.schema[0].dataType, IntegralType) else F.xxhash64(df[0])
    )
    return df.where(F.pmod(F.zeroifnull(split_key), F.lit(2)) == parity)
