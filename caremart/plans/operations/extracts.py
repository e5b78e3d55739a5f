"""Extracts that analysts maintain as Spark SQL files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.plans.vocabulary import HOME_CARE_CONTRACTS, CodeList, parse_codes
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sql_files import read_sql
from caremart.time_window import ALL_HISTORY, TimeWindow

PRACTITIONER_WORKLOAD = Table("staging_practitioner_workload")


def parameterized_sql_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    contracts: CodeList = HOME_CARE_CONTRACTS,
) -> DataFrame:
    """Find practitioners who worked under the given contracts and check each for fee records.

    Parameters are bound, never interpolated into the SQL. The first result is passed to the second
    query as a table, so the number of practitioners is not limited. Both inputs are prefiltered to
    the window's events and their encounters, so a short window scans little of either table.
    """
    sources = Sources(spark, source_dir).dated("care_events", "recorded_at", window)
    sources = sources.narrowed(
        window, sources.table("care_events"), "encounter_id", "encounters"
    )
    workload = spark.sql(
        read_sql(__package__, "practitioner_workload"),
        args={
            "contracts": F.array(*map(F.lit, parse_codes(contracts))),
            **window.as_parameters(),
        },
        care_events=sources.table("care_events"),
        encounters=sources.table("encounters"),
    )
    workload_with_fees = spark.sql(
        read_sql(__package__, "practitioner_fee_history"),
        workload=workload,
        fee_versions=sources.table("fee_versions"),
    )
    return Warehouse(spark, warehouse_dir).replace(
        PRACTITIONER_WORKLOAD, workload_with_fees, allow_empty=True
    )
