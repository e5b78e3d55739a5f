"""Respiratory programme enrolment and monthly patient activity status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_month, month_sequence
from caremart.plans.event_summaries import MonthlySummary
from caremart.plans.records import (
    get_encounters_for_contracts,
    get_encounter_events,
    of_real_patients,
)
from caremart.plans.vocabulary import SPECIALIST_CONTRACTS
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize
from caremart.time_window import TimestampLike, TimeWindow

PATIENT_MONTH_KEY = ("patient_id", "month")
ACTIVITY_CALENDAR = Table("programme_calendar", key=PATIENT_MONTH_KEY, dated_by="month")

PROGRAMME_CONTRACT = 8
PROGRAMME_PLAN = 10
# A patient is active in the month of a consultation and for this many months afterwards.
MONTHS_KEPT_ACTIVE = 2


def get_programme_events(sources: Sources) -> DataFrame:
    """Return events under the programme's contract and plan, with a ``month`` column."""
    events = get_encounter_events(
        sources, sources.table("encounters").where(_in_programme())
    )
    return events.withColumn("month", truncate_to_month("recorded_at"))


def with_consultation_flag(sources: Sources, events: DataFrame) -> DataFrame:
    """Add ``is_consultation``, true unless the event's action is categorised as administrative."""
    categorised = events.join(
        sources.codes("action", "category"), "action_code", "left"
    )
    is_administrative = F.col("category").eqNullSafe("administrative")
    return categorised.withColumn("is_consultation", ~is_administrative).drop(
        "category"
    )


def programme_months_in(sources: Sources, months: TimeWindow) -> DataFrame:
    """Compute monthly ``in_programme`` and ``consulted`` flags per specialist-contract patient."""
    sources = sources.dated("care_events", "recorded_at", months)
    sources = sources.narrowed(
        months, sources.table("care_events"), "encounter_id", "encounters"
    )
    encounters = get_encounters_for_contracts(sources, SPECIALIST_CONTRACTS)
    events = get_encounter_events(sources, encounters, "contract_code", "plan_code")
    return (
        with_consultation_flag(sources, of_real_patients(events))
        .groupBy("patient_id", truncate_to_month("recorded_at").alias("month"))
        .agg(
            F.bool_or(_in_programme().eqNullSafe(True)).alias("in_programme"),
            F.bool_or("is_consultation").alias("consulted"),
        )
    )


PROGRAMME_MONTHS = MonthlySummary(
    Table("patient_month_programme", dated_by="month"), programme_months_in
)


def active_patient_calendar(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: TimestampLike | None = None,
) -> DataFrame:
    """Flag each programme patient as active or inactive for every month of the programme.

    A patient is active if they had a consultation under any specialist contract in that month or
    the previous two. Enrolment depends on the full history, so an incremental load starting at
    ``first_month`` reads that history from the stored ``PROGRAMME_MONTHS`` instead of the events.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    activity_calendar = build_activity_calendar(
        Sources(spark, source_dir), warehouse, first_month
    )
    return warehouse.merge(ACTIVITY_CALENDAR, activity_calendar)


def build_activity_calendar(
    sources: Sources, warehouse: Warehouse, first_month: TimestampLike | None = None
) -> DataFrame:
    """Aggregate history to one row per patient, then explode it over the requested months."""
    window = TimeWindow.months(first_month)
    start_date = F.lit(window.start and window.start.date()).cast("date")
    enrolled_month = F.when(F.col("in_programme"), F.col("month"))
    patients = materialize(
        PROGRAMME_MONTHS.for_load(sources, warehouse, window)
        .groupBy("patient_id")
        .agg(
            F.min(enrolled_month).alias("first"),
            F.max(enrolled_month).alias("last"),
            F.collect_set(F.when(F.col("consulted"), F.col("month"))).alias(
                "consulted_in"
            ),
        )
        .where(F.col("first").isNotNull())
    )
    month_range = month_sequence(F.greatest(F.min("first"), start_date), F.max("last"))
    all_months = patients.select(month_range).scalar()
    recent_months = F.array(
        *[F.add_months("month", -lag) for lag in range(MONTHS_KEPT_ACTIVE + 1)]
    )
    return (
        patients.withColumn("months", all_months)
        .withColumn("month", F.explode("months"))
        .withColumn(
            "active", F.arrays_overlap("consulted_in", recent_months).cast("int")
        )
        .select(*PATIENT_MONTH_KEY, "active")
    )


def _in_programme() -> Column:
    return (F.col("contract_code") == PROGRAMME_CONTRACT) & (
        F.col("plan_code") == PROGRAMME_PLAN
    )
