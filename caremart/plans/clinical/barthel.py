"""The Barthel index: a ten-item scale of independence in activities of daily living."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.numbers import truncated
from caremart.operators.ranking import latest_per_key
from caremart.plans.records import (
    BARTHEL_FORM,
    BARTHEL_QUESTIONS,
    chart_values,
    get_encounters_in_window,
    get_encounter_events,
    first_principal_diagnosis,
    restrict_to_encounters,
    with_action_and_specialty,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

SCALE_TOTALS = Table("fact_scale_total", key=("event_id",), dated_by="recorded_at")


def barthel_per_event(sources: Sources) -> DataFrame:
    """Return the number of ``answers`` and their ``total`` per event, including duplicates."""
    return (
        chart_values(sources, BARTHEL_FORM)
        .groupBy("event_id")
        .agg(F.count("*").alias("answers"), F.sum("value_number").alias("total"))
    )


def scale_totals_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load each event's Barthel total and first principal diagnosis.

    The window filters on the encounter start time.
    """
    sources = Sources(spark, source_dir)
    encounters = get_encounters_in_window(sources, window)
    sources = restrict_to_encounters(sources, window, encounters)
    events = get_encounter_events(sources, encounters)
    rows = (
        with_action_and_specialty(sources, events)
        .withColumn("diagnosis_code", first_principal_diagnosis())
        .join(barthel_per_event(sources), "event_id")
        .select(
            "event_id",
            "patient_id",
            "recorded_at",
            "answers",
            "total",
            "diagnosis_code",
        )
    )
    return Warehouse(spark, warehouse_dir).merge(SCALE_TOTALS, rows)


def barthel_latest_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each patient using their latest answer to each question across all visits.

    The index is only valid when complete, so ``score`` is null unless all ten are answered.
    """
    answers = chart_values(Sources(spark, source_dir), BARTHEL_QUESTIONS).select(
        "patient_id", "item_code", "recorded_at", "value_id", "value_number"
    )
    latest_answers = latest_per_key(
        answers, ["patient_id", "item_code"], "recorded_at", "value_id"
    )
    answer_count = F.count("value_number")
    total_points = F.zeroifnull(F.sum(truncated(F.col("value_number"))))
    return latest_answers.groupBy("patient_id").agg(
        answer_count.cast("int").alias("answered"),
        total_points.alias("partial_score"),
        F.when(answer_count == len(BARTHEL_QUESTIONS.items), total_points).alias(
            "score"
        ),
        F.min("recorded_at").alias("oldest_answer_at"),
    )
