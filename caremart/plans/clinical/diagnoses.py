"""Diagnoses per event, per encounter and per appointment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import fill_null
from caremart.operators.ranking import latest_per_key
from caremart.plans.records import (
    get_encounters_in_window,
    get_encounter_events,
    explode_diagnoses,
    with_action_and_specialty,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

EVENT_DIAGNOSES = Table("fact_event_diagnosis", dated_by="started_at")
ENCOUNTER_DIAGNOSES = Table(
    "dim_encounter_diagnosis",
    key=("encounter_id", "diagnosis_code", "chapter_code"),
    dated_by="recorded_at",
    ranked_by="entry",
)
APPOINTMENT_DIAGNOSES = Table(
    "fact_appointment_diagnosis",
    key=("appointment_id", "diagnosis_code"),
    dated_by="last_recorded_at",
    ranked_by="last_recorded_at",
)


def event_diagnosis_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load every event diagnosis that has a known code, including duplicates.

    The table has no unique key, so all rows for encounters that started in the window are replaced.
    """
    sources = Sources(spark, source_dir)
    events = get_encounter_events(
        sources, get_encounters_in_window(sources, window), "started_at"
    )
    rows = (
        explode_diagnoses(with_action_and_specialty(sources, events))
        .join(sources.codes("diagnosis", "legal_code"), "diagnosis_code")
        .select(
            "event_id",
            "patient_id",
            "practitioner_id",
            "recorded_at",
            "action_code",
            "specialty",
            "diagnosis_code",
            "legal_code",
            "is_principal",
            "started_at",
        )
    )
    stored = Warehouse(spark, warehouse_dir).replace_window(
        EVENT_DIAGNOSES, rows, window
    )
    return stored.drop("started_at")


def encounter_diagnosis_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Upsert the latest record per encounter and diagnosis, with its disease chapter.

    Chapters come from a separate code list, and the description is the only available join key.
    ``chapter`` is set only for principal diagnoses, to avoid counting an encounter under multiple
    chapters.
    """
    sources = Sources(spark, source_dir)
    diagnoses = _diagnoses_in_window(sources, window).select(
        "encounter_id",
        "diagnosis_code",
        F.struct("recorded_at", "event_id").alias("entry"),
        fill_null("is_principal", False).alias("is_principal"),
    )
    chapters = sources.codes("chapter", "name", "category").withColumn(
        "diagnosis", F.upper("name")
    )
    chapter_lookup = sources.codes("diagnosis", diagnosis="name").join(
        chapters, "diagnosis"
    )
    rows = (
        latest_per_key(
            diagnoses, ["encounter_id", "diagnosis_code"], "entry", "is_principal"
        )
        .join(
            sources.table("encounters").select("encounter_id", "patient_id"),
            "encounter_id",
        )
        .join(chapter_lookup, "diagnosis_code")
        .select(
            *ENCOUNTER_DIAGNOSES.key,
            "patient_id",
            "diagnosis",
            "entry.recorded_at",
            "is_principal",
            F.when(F.col("is_principal"), F.col("category"))
            .otherwise("NA")
            .alias("chapter"),
            "entry",
        )
    )
    return (
        Warehouse(spark, warehouse_dir).merge(ENCOUNTER_DIAGNOSES, rows).drop("entry")
    )


def appointment_diagnosis_detail(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Join each appointment to the distinct diagnoses for the same patient and encounter.

    Diagnoses are deduplicated before the join to avoid unnecessary fan-out. The window filters on
    the time the diagnosis was recorded.
    """
    sources = Sources(spark, source_dir)
    join_keys = ["encounter_id", "patient_id"]
    diagnoses = (
        _diagnoses_in_window(sources, window)
        .join(sources.codes("diagnosis"), "diagnosis_code", "left_semi")
        .groupBy(*join_keys, "diagnosis_code")
        .agg(F.max("recorded_at").alias("last_recorded_at"))
    )
    rows = (
        sources.table("appointments")
        .join(sources.table("agenda_slots"), "slot_id", "left_semi")
        .join(sources.table("encounters"), "encounter_id", "left_semi")
        .join(diagnoses, join_keys)
        .select(*APPOINTMENT_DIAGNOSES.key, *join_keys, "last_recorded_at")
    )
    return Warehouse(spark, warehouse_dir).merge(APPOINTMENT_DIAGNOSES, rows)


def _diagnoses_in_window(sources: Sources, window: TimeWindow) -> DataFrame:
    return explode_diagnoses(sources.within("care_events", "recorded_at", window))
