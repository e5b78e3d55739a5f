"""Extract respiratory findings from the follow-up form and free-text clinical notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions import clinical_text
from caremart.functions.cells import is_full_match
from caremart.functions.text import trimmed
from caremart.operators.frames import each
from caremart.operators.monthly import fill_month_gaps
from caremart.operators.ranking import latest_where
from caremart.plans.records import ChartFields, chart_values, of_real_patients
from caremart.plans.respiratory.membership import (
    PATIENT_MONTH_KEY,
    get_programme_events,
)
from caremart.sources import Sources

# An event's free-text columns, ordered from most to least reliable.
CLINICAL_TEXTS = ("concept", "care_plan", "illness")
FOLLOW_UP_FIELDS = {
    "gold": ChartFields("custom", [168], [7]),
    "attacks": ChartFields("custom", [168], [9]),
}
FOLLOW_UP_FINDINGS = ("gold", "exacerbation", "destination_code")
REHABILITATION_ENTRY = 330


def clinical_note_mining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract GOLD group, dyspnoea grade, exacerbations and treatment changes from event notes."""
    events = Sources(spark, source_dir).table("care_events")
    return extract_findings(events, "event_id", "patient_id")


def programme_month_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one record per programme patient and month, from their first month to their last.

    Selects each month's most complete event and fills missing values from the patient's
    neighbouring months. Rehabilitation entry occurs once and is not filled into other months.
    """
    sources = Sources(spark, source_dir)
    monthly_follow_up = build_monthly_follow_up(sources, get_programme_events(sources))
    return fill_month_gaps(monthly_follow_up, ["patient_id"], FOLLOW_UP_FINDINGS).drop(
        "observed"
    )


def build_monthly_follow_up(sources: Sources, events: DataFrame) -> DataFrame:
    """Return the most complete event per programme patient for each month that has events."""
    form_values = (
        chart_values(sources, *FOLLOW_UP_FIELDS.values())
        .groupBy("event_id")
        .agg(
            *[
                latest_where(field.match(), "value_text", "value_id").alias(name)
                for name, field in FOLLOW_UP_FIELDS.items()
            ]
        )
        .withColumn("exacerbation", is_full_match(trimmed("attacks"), "0*[1-9][0-9]*"))
    )
    null_count = sum(F.col(name).isNull().cast("int") for name in FOLLOW_UP_FINDINGS)
    most_complete_record = F.min_by(
        F.struct("event_id", *FOLLOW_UP_FINDINGS),
        F.struct(null_count, "recorded_at", "event_id"),
    )
    entered_at = F.when(
        F.col("action_code") == REHABILITATION_ENTRY, F.col("recorded_at")
    )
    first_entry = F.min("entered_at").over(Window.partitionBy("patient_id"))
    return (
        of_real_patients(events)
        .join(form_values, "event_id", "left")
        .groupBy(*PATIENT_MONTH_KEY)
        .agg(
            most_complete_record.alias("record"), F.min(entered_at).alias("entered_at")
        )
        .select(
            *PATIENT_MONTH_KEY,
            "record.*",
            F.when(F.col("entered_at") == first_entry, first_entry).alias(
                "rehab_entry_at"
            ),
        )
    )


def extract_findings(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return findings and ``passthrough_columns`` for each event that has clinical notes.

    Grades come from the first text column that contains one; flags are set if any column matches.
    """
    text_columns = [F.col(name) for name in CLINICAL_TEXTS]

    def matches_any_text(pattern: str) -> Column:
        return F.greatest(*[text.rlike(pattern) for text in text_columns])

    events_with_notes = events.dropna(how="all", subset=list(CLINICAL_TEXTS))
    return events_with_notes.withColumns(each(F.lower, *CLINICAL_TEXTS)).select(
        *passthrough_columns,
        F.coalesce(*map(clinical_text.gold_group, text_columns)).alias("gold"),
        F.coalesce(*map(clinical_text.dyspnoea_grade, text_columns)).alias("dyspnoea"),
        matches_any_text(clinical_text.EXACERBATION_PATTERN).alias("exacerbation"),
        matches_any_text(clinical_text.ASTHMA_CONTROLLED_PATTERN).alias(
            "asthma_controlled"
        ),
        matches_any_text(clinical_text.OXYGEN_SUSPENDED_PATTERN).alias(
            "oxygen_suspended"
        ),
    )
