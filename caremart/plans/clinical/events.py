"""Fact tables for encounters, care events and patient destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_month
from caremart.operators.ranking import with_group_size
from caremart.plans.records import (
    ChartFields,
    chart_values,
    get_encounters_in_window,
    get_encounter_events,
    restrict_to_encounters,
    with_action_and_specialty,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

ENCOUNTER_FACT = Table("fact_encounter", key=("encounter_id",), dated_by="started_at")
EVENT_FACT = Table("fact_event", key=("event_id",), dated_by="recorded_at")
DESTINATION_FACT = Table(
    "fact_patient_destination", key=("value_id",), dated_by="recorded_at"
)

# Array and free-text columns omitted from the encounter and event facts; they have their own facts.
ENCOUNTER_DETAIL_COLUMNS = ("activities",)
EVENT_DETAIL_COLUMNS = (
    "illness",
    "care_plan",
    "concept",
    "social_diagnosis",
    "note",
    "diagnoses",
)
# HyperLogLog sketches with 2**14 buckets have a standard error below 1%.
SKETCH_BITS = 14


def encounter_event_facts_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load encounters that started in the window and all their events, even those outside it.

    Returns each stored encounter with the count and time range of its stored events.
    """
    sources = Sources(spark, source_dir)
    encounters = get_encounters_in_window(sources, window)
    sources = sources.narrowed(window, encounters, "encounter_id", "care_events")
    merged = Warehouse(spark, warehouse_dir).merge_all(
        {
            ENCOUNTER_FACT: encounters.drop(*ENCOUNTER_DETAIL_COLUMNS),
            EVENT_FACT: get_encounter_events(sources, encounters).drop(
                *EVENT_DETAIL_COLUMNS
            ),
        }
    )
    event_stats = (
        merged[EVENT_FACT]
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("recorded_at").alias("first_event_at"),
            F.max("recorded_at").alias("last_event_at"),
        )
    )
    stored_encounters = merged[ENCOUNTER_FACT].select(
        "encounter_id",
        "class_code",
        "contract_code",
        "plan_code",
        "started_at",
        "discharged_at",
    )
    return stored_encounters.join(event_stats, "encounter_id", "left").fillna(
        {"event_count": 0}
    )


def patient_destination_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load each event's patient destination, one row per custom form value in that event.

    The window filters on the encounter start time.
    """
    sources = Sources(spark, source_dir)
    encounters = get_encounters_in_window(sources, window)
    sources = restrict_to_encounters(sources, window, encounters)
    events = get_encounter_events(sources, encounters)
    custom_values = chart_values(sources, ChartFields("custom")).drop(
        "patient_id", "recorded_at"
    )
    rows = (
        with_action_and_specialty(sources, events)
        .join(sources.codes("destination", destination="name"), "destination_code")
        .join(custom_values, "event_id")
        .select(
            "value_id",
            "event_id",
            "patient_id",
            "practitioner_id",
            "recorded_at",
            "specialty",
            "destination",
            "form_code",
            "item_code",
        )
    )
    return Warehouse(spark, warehouse_dir).merge(DESTINATION_FACT, rows)


def duplicate_event_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop incomplete duplicates among events with the same patient, encounter and timestamp.

    A duplicate is considered complete, and is kept, only if it has a destination.
    """
    dedup_keys = ["encounter_id", "patient_id", "recorded_at"]
    events = Sources(spark, source_dir).table("care_events")
    events_with_counts = with_group_size(
        events.select("event_id", *dedup_keys, "destination_code"),
        dedup_keys,
        "group_size",
    )
    return events_with_counts.where(
        (F.col("group_size") == 1) | F.col("destination_code").isNotNull()
    )


def approx_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each contract's distinct patients per month and over the rolling quarter.

    Events are read once into a HyperLogLog sketch per contract and month. A quarter is the union
    of three sketches, which avoids shuffling lists of patients.
    """
    sources = Sources(spark, source_dir)
    contract_encounters = sources.table("encounters").dropna(subset="contract_code")
    monthly_sketches = (
        get_encounter_events(sources, contract_encounters, "contract_code")
        .groupBy("contract_code", truncate_to_month("recorded_at").alias("seen_in"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
    )
    is_event_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", F.explode(F.lit([0, 1, 2])))
        .groupBy(
            "contract_code", F.add_months("seen_in", "months_later").alias("month")
        )
        .agg(
            F.max(F.when(is_event_month, F.col("events"))).alias("events"),
            F.max(F.when(is_event_month, F.hll_sketch_estimate("patients"))).alias(
                "month_patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "quarter_patients"
            ),
        )
        .where(F.col("events").isNotNull())
    )
