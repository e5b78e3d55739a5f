"""Consolidated dimension of patients sourced only from workbooks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier
from caremart.functions.text import null_if_empty
from caremart.operators.frames import stack
from caremart.operators.joins import join_aggregate
from caremart.plans.bookings import regional, site_bookings
from caremart.plans.bookings.regional import NAME_PARTS, read_regional_rows
from caremart.plans.bookings.site_bookings import read_booking_rows
from caremart.plans.clinical import cohorts
from caremart.plans.clinical.cohorts import read_risk_cohort_rows
from caremart.plans.dimensions.shared_patients import PATIENT_COLUMNS, SHARED_PATIENTS
from caremart.plans.vocabulary import DOCUMENT_KEY, NameList, parse_names
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.time_window import ALL_HISTORY, TimeWindow

WORKBOOK_PATIENTS = Table("dim_workbook_patient", key=DOCUMENT_KEY)

# Load function for each feed of the mart, in execution order.
MART_LOADS = {
    "risk_cohort": cohorts.risk_cohort_split,
    "regional": regional.regional_bookings_load,
    "bookings": site_bookings.booking_sheets_load,
}
MART_FACTS = {
    "cohort_rows": cohorts.COHORT_MEASUREMENTS,
    "regional_visits": regional.REGIONAL_APPOINTMENTS,
    "bookings": site_bookings.BOOKINGS,
}


def shared_patient_mart_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
    feeds: NameList = tuple(MART_LOADS),
) -> DataFrame:
    """Run the workbook loads that share the patient dimension and return a per-patient summary.

    The last feed loaded determines a patient's attributes. The summary has each patient's row
    counts in all three fact tables and their last visit date, regardless of which ``feeds`` ran.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for feed in parse_names(feeds):
        MART_LOADS[feed](spark, source_dir, warehouse.root.uri, landed)

    def read_fact_rows(name: str, table: Table) -> DataFrame:
        df = warehouse.read(table)
        visit_date = (
            F.col("visit_date")
            if "visit_date" in df.columns
            else F.lit(None).cast("date")
        )
        return df.select(
            *DOCUMENT_KEY, F.lit(name).alias("fact"), visit_date.alias("visit_date")
        )

    existing_tables = {
        name: table for name, table in MART_FACTS.items() if warehouse.exists(table)
    }
    facts = stack(
        read_fact_rows(name, table) for name, table in existing_tables.items()
    )
    summary_df = facts.groupBy(*DOCUMENT_KEY).agg(
        *[F.count_if(F.col("fact") == name).alias(name) for name in MART_FACTS],
        F.max("visit_date").alias("last_visit_date"),
    )
    patients = warehouse.read(SHARED_PATIENTS).select(*PATIENT_COLUMNS)
    return join_aggregate(patients, summary_df, DOCUMENT_KEY).fillna(
        0, subset=list(MART_FACTS)
    )


def patient_dim_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
    feeds: NameList = ("risk_cohort", "regional", "bookings"),
) -> DataFrame:
    """Upsert the patients from each feed, in order, into one dimension keyed by identity document.

    A later feed overwrites the whole row, even with nulls. ``first_feed`` records the feed that
    inserted the patient and ``last_feed`` the one that last wrote the row.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for feed in parse_names(feeds):
        patients = _FEEDS[feed](sources, landed)
        first_feed = F.lit(feed)
        if warehouse.exists(WORKBOOK_PATIENTS):
            existing_df = warehouse.read(WORKBOOK_PATIENTS).select(
                *DOCUMENT_KEY, "first_feed"
            )
            patients = patients.join(existing_df, list(DOCUMENT_KEY), "left")
            first_feed = F.coalesce("first_feed", first_feed)
        df = patients.withColumns({"first_feed": first_feed, "last_feed": F.lit(feed)})
        warehouse.merge(WORKBOOK_PATIENTS, df)
    return warehouse.read(WORKBOOK_PATIENTS)


def _deduplicate_patients(df: DataFrame, name: Column, birth_date: Column) -> DataFrame:
    patients = df.dropna(subset=["document_type", "document"]).select(
        F.upper("document_type").alias("document_type"),
        F.upper(as_identifier("document")).alias("document_number"),
        F.upper(name).alias("patient_name"),
        birth_date.alias("birth_date"),
        PRECEDENCE,
    )
    return deduplicate_by_precedence(patients, DOCUMENT_KEY).drop(PRECEDENCE)


def _cohort_patients(sources: Sources, landed: TimeWindow) -> DataFrame:
    return _deduplicate_patients(
        read_risk_cohort_rows(sources, landed), F.col("patient_name"), as_date("born")
    )


def _regional_patients(sources: Sources, landed: TimeWindow) -> DataFrame:
    name = null_if_empty(F.concat_ws(" ", *NAME_PARTS))
    return _deduplicate_patients(
        read_regional_rows(sources, landed), name, as_date("born")
    )


def _booking_patients(sources: Sources, landed: TimeWindow) -> DataFrame:
    return _deduplicate_patients(
        read_booking_rows(sources, landed),
        F.col("patient_name"),
        F.lit(None).cast("date"),
    )


_FEEDS: dict[str, Callable[[Sources, TimeWindow], DataFrame]] = {
    "risk_cohort": _cohort_patients,
    "regional": _regional_patients,
    "bookings": _booking_patients,
}
