"""SQL-based extraction of patient cohorts from analyst-defined code lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caremart.functions.table_functions import register_table_functions
from caremart.operators.frames import literal_table
from caremart.operators.joins import build_key_filter
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sql_files import read_sql
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

COHORT_DEFINITIONS = Table("cohort_definition", key=("cohort",))
COHORT_MEMBERS = Table("cohort_member")

# (cohort name, diagnosis codes, drug codes), as raw analyst input.
CohortDefinition = tuple[str, str | None, str | None]
DEFAULT_COHORTS = (
    ("respiratory", "2,4,5,7,10,14,17,18,20,21", "1255,2695"),
    ("hypertension", "1, 11,12,22,1", None),
    ("diabetes", "3,9,,13,23,x", "1201"),
    ("watched_drugs", "", "1200,1203"),
    ("pending", "", None),
)


def listed_cohorts_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    define: Sequence[CohortDefinition] = (),
) -> DataFrame:
    """Refresh each cohort's members, entry dates and follow-up metrics.

    A patient enters a cohort at their first event in the window with a listed diagnosis or an
    order for a listed drug. Follow-up counts all their later events, regardless of the window. A
    cohort with no patients gets one placeholder row.

    Cohorts are stored in ``cohort_definition``, which is seeded with ``DEFAULT_COHORTS`` if it
    does not exist. Definitions passed in ``define`` are upserted into it. The extraction logic is
    in ``sql/cohort_entries.sql`` and ``sql/cohort_follow_up.sql``.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    defaults = () if warehouse.exists(COHORT_DEFINITIONS) else DEFAULT_COHORTS
    cohorts = upsert_cohort_definitions(warehouse, [*defaults, *define])
    all_events = sources.table("care_events")
    window_events = sources.within("care_events", "recorded_at", window)
    window_sources = sources.narrowed(window, window_events, "event_id", "formulations")
    register_table_functions(spark)
    entries = spark.sql(
        read_sql(__package__, "cohort_entries"),
        args=window.as_parameters(),
        cohorts=cohorts,
        care_events=window_events,
        formulations=window_sources.table("formulations"),
    )
    members = materialize(entries)
    rows = spark.sql(
        read_sql(__package__, "cohort_follow_up"),
        cohorts=cohorts,
        members=members,
        care_events=build_key_filter(members, "patient_id", lopsided=True)(all_events),
    )
    return warehouse.replace(COHORT_MEMBERS, rows, allow_empty=True)


def upsert_cohort_definitions(
    warehouse: Warehouse, definitions: Sequence[CohortDefinition]
) -> DataFrame:
    """Upsert the last definition given for each cohort name and return all stored definitions."""
    deduplicated = {definition[0]: definition for definition in definitions}.values()
    rows = literal_table(
        warehouse.spark, deduplicated, "cohort string, diagnoses string, drugs string"
    )
    return warehouse.merge(COHORT_DEFINITIONS, rows)
