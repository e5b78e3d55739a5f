"""Home-care admissions and the medical visits that keep them active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import (
    calendar_days,
    calendar_months,
    truncate_to_day,
    month_name,
    truncate_to_month,
)
from caremart.operators.monthly import with_running_max
from caremart.operators.ranking import latest_per_key
from caremart.plans.records import (
    CONSULTATION_TYPE,
    chart_values,
    get_encounters_in_window,
)
from caremart.plans.vocabulary import HOME_CARE_CLASS, HOME_MEDICAL_VISIT
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimestampLike, TimeWindow

ACTIVE_HOME_PATIENTS = Table(
    "fact_active_home_patient", key=("patient_id", "started_at"), dated_by="month"
)

# Patterns for reported plans and stay-at-home destinations, matched against lowercased names.
REPORTED_PLANS_PATTERN = "pos |pac|acueducto"
HOME_STAY_PATTERN = "^(domicilio|ingre)"
# The consultation types that count as a medical assessment of the admission.
QUALIFYING_VISIT_TYPES = (1759, 1760, 2006, 2007, 2009)

PHONE_FOLLOW_UP = 405
NOTE_ACTIONS = (98, 350, 394, 1048)
GENERAL_MEDICINE = 1


def home_admissions(sources: Sources, window: TimeWindow = ALL_HISTORY) -> DataFrame:
    """Return home-care encounters that started within the window, with their start ``month``."""
    encounters = get_encounters_in_window(sources, window).where(
        F.col("class_code") == HOME_CARE_CLASS
    )
    return encounters.withColumn("month", truncate_to_month("started_at"))


def medical_visits(sources: Sources) -> DataFrame:
    """Return all home medical visits, regardless of the encounter they belong to."""
    return sources.table("care_events").where(
        F.col("action_code") == HOME_MEDICAL_VISIT
    )


def with_last_visit(
    admissions: DataFrame, visits: DataFrame, *cols: Column | str
) -> DataFrame:
    """Add a ``visit`` struct for the patient's latest visit as of the end of the admission month.

    The struct contains ``event_id`` and ``cols``.
    """
    history = visits.select(
        "patient_id",
        truncate_to_month("recorded_at").alias("month"),
        F.struct("event_id", *cols).alias("visit"),
    )
    return with_running_max(admissions, history, ["patient_id"], "visit")


def orders_with_encounter_id(sources: Sources, formulations: DataFrame) -> DataFrame:
    """Add ``encounter_id`` to formulations, dropping those whose event has no encounter."""
    events = sources.table("care_events").where(F.col("encounter_id").isNotNull())
    return formulations.join(events.select("event_id", "encounter_id"), "event_id")


def medical_visit_due(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each home admission's length of stay, last medical visit and next due date.

    The next visit is due one month after the last.
    """
    sources = Sources(spark, source_dir)
    visit_on = truncate_to_day("recorded_at").alias("visit_on")
    admissions = with_last_visit(
        home_admissions(sources), medical_visits(sources), visit_on
    )
    schedule_cols = schedule_columns(F.col("visit.visit_on"))
    return admissions.withColumns(schedule_cols).select("encounter_id", *schedule_cols)


def schedule_columns(visit_on: Column) -> dict[str, Column]:
    """Build the length-of-stay and visit schedule columns, given the last medical visit date."""
    return {
        "month_name": month_name("month"),
        "stay_days": calendar_days("started_at", "discharged_at"),
        "visit_on": visit_on,
        "due_on": F.add_months(visit_on, 1),
        "months_since": calendar_months(visit_on, "month"),
    }


def active_home_patients(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
) -> DataFrame:
    """Load admissions whose patient remains in home care after a medical assessment.

    The destination comes from the admission, falling back to the latest assessment. Admissions are
    deduplicated by patient and start time, then joined to their consultation referrals.
    """
    sources = Sources(spark, source_dir)
    destinations = sources.codes("destination", destination="name")
    plans = sources.codes("plan", "name").where(
        F.lower("name").rlike(REPORTED_PLANS_PATTERN)
    )
    qualifying_visits = chart_values(sources, CONSULTATION_TYPE).where(
        F.col("value_number").isin(*QUALIFYING_VISIT_TYPES)
    )
    assessments = (
        medical_visits(sources)
        .join(qualifying_visits.select("event_id").distinct(), "event_id")
        .join(destinations, "destination_code", "left")
    )
    admissions = home_admissions(sources, TimeWindow.month(month)).join(
        plans, "plan_code", "left_semi"
    )
    home_stays = (
        with_last_visit(admissions, assessments, "destination")
        .join(destinations, "destination_code", "left")
        .select(
            "encounter_id",
            "month",
            "patient_id",
            "started_at",
            F.col("visit.event_id").alias("visit_id"),
            F.coalesce("destination", "visit.destination").alias("destination"),
        )
        .where(
            F.col("visit_id").isNotNull()
            & F.lower("destination").rlike(HOME_STAY_PATTERN)
        )
    )
    deduplicated = latest_per_key(
        home_stays, ACTIVE_HOME_PATIENTS.key, -F.col("encounter_id")
    )
    active_patients = deduplicated.join(referrals(sources), "encounter_id", "left")
    return Warehouse(spark, warehouse_dir).merge(ACTIVE_HOME_PATIENTS, active_patients)


def follow_up_note_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each home admission's latest phone follow-up note.

    Falls back to the latest general practitioner note.
    """
    sources = Sources(spark, source_dir)
    admissions = home_admissions(sources).select("encounter_id")
    return admissions.join(follow_up_notes(sources), "encounter_id", "left")


def follow_up_notes(sources: Sources) -> DataFrame:
    """Return the latest follow-up note and its ``origin`` per encounter, preferring phone notes."""
    action = F.col("action_code")
    is_phone_note = action == PHONE_FOLLOW_UP
    is_doctor_note = action.isin(*NOTE_ACTIONS) & (
        F.col("specialty_code") == GENERAL_MEDICINE
    )
    notes = (
        sources.table("care_events")
        .where(F.col("note").isNotNull() & (is_phone_note | is_doctor_note))
        .withColumn("origin", F.when(is_phone_note, "phone").otherwise("doctor"))
        .select("encounter_id", "origin", "event_id", "note")
    )
    return latest_per_key(
        notes, ["encounter_id"], F.col("origin") == "phone", "event_id"
    )


def referrals(sources: Sources) -> DataFrame:
    """Return the distinct consultations ordered per encounter as a comma-separated string.

    The size of each collected set is bounded by the product list.
    """
    consultations = sources.codes("product", "name").where(
        F.lower("name").contains("consulta")
    )
    consultation_orders = sources.table("formulations").join(
        consultations, "product_code"
    )
    return (
        orders_with_encounter_id(sources, consultation_orders)
        .groupBy("encounter_id")
        .agg(F.array_join(F.sort_array(F.collect_set("name")), ",").alias("referrals"))
    )
