"""The respiratory programme's main table, joining all monthly views at patient-month grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.clinical_text import ASTHMA_UNCONTROLLED_PATTERN
from caremart.operators.monthly import forward_fill_monthly
from caremart.operators.ranking import latest_where
from caremart.plans.records import of_real_patients
from caremart.plans.respiratory.conditions import (
    MONTHLY_DIAGNOSES,
    build_monthly_comorbidity,
    build_monthly_diagnoses,
)
from caremart.plans.respiratory.findings import (
    CLINICAL_TEXTS,
    extract_findings,
    build_monthly_follow_up,
)
from caremart.plans.respiratory.membership import (
    ACTIVITY_CALENDAR,
    PATIENT_MONTH_KEY,
    build_activity_calendar,
    get_programme_events,
)
from caremart.plans.respiratory.oxygen import (
    parse_daily_hours,
    hours_trend,
    aggregate_oxygen_statements,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize

COMORBIDITY = Table("programme_comorbidity", key=PATIENT_MONTH_KEY)
FOLLOW_UP = Table("programme_follow_up", key=PATIENT_MONTH_KEY)
NOTE_FINDINGS = Table("programme_note_findings", key=PATIENT_MONTH_KEY)
STATED_OXYGEN = Table("programme_stated_oxygen", key=PATIENT_MONTH_KEY)
PROGRAMME = Table("programme_month", dated_by="month")


def respiratory_programme_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every monthly view of the programme, then rebuild the table that joins them.

    A patient has one row per month from their first active month to their last. States, such as a
    diagnosis or a grade, are forward-filled. Occurrences, such as an exacerbation, appear only in
    their own month. The follow-up form takes precedence over findings extracted from notes.

    Rows are point-in-time: no month uses later data. A note that does not mention asthma control
    leaves it unchanged. A suspension clears the oxygen values until the next prescription, in the
    same month or a later one. The oxygen trend compares each month's hours with the patient's
    first recorded hours.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = materialize(get_programme_events(sources).drop("note", "social_diagnosis"))
    views = warehouse.merge_all(
        {
            ACTIVITY_CALENDAR: build_activity_calendar(sources, warehouse),
            MONTHLY_DIAGNOSES: build_monthly_diagnoses(sources, events),
            STATED_OXYGEN: aggregate_oxygen_statements(sources, events),
            COMORBIDITY: build_monthly_comorbidity(sources, events),
            FOLLOW_UP: build_monthly_follow_up(sources, events),
            NOTE_FINDINGS: _aggregate_monthly_note_findings(events),
        }
    )
    joined = views.pop(ACTIVITY_CALENDAR)
    for table, view in views.items():
        joined = joined.join(view, list(table.key), "left")
    return warehouse.replace(PROGRAMME, _build_patient_months(joined))


def _aggregate_monthly_note_findings(events: DataFrame) -> DataFrame:
    """Aggregate notes per patient and month into the latest states and any reported occurrences."""
    uncontrolled_flags = [
        F.lower(text_col).rlike(ASTHMA_UNCONTROLLED_PATTERN)
        for text_col in CLINICAL_TEXTS
    ]
    events = of_real_patients(events).withColumn(
        "uncontrolled", F.greatest(*uncontrolled_flags)
    )
    notes = extract_findings(
        events, *PATIENT_MONTH_KEY, "recorded_at", "event_id", "uncontrolled"
    )
    is_controlled = F.when(F.col("uncontrolled"), False).when(
        F.col("asthma_controlled"), True
    )
    states = {
        "gold": F.col("gold"),
        "dyspnoea": F.col("dyspnoea"),
        "asthma_controlled": is_controlled,
    }
    findings = F.struct(
        *[
            latest_where(state.isNotNull(), state, "recorded_at", "event_id").alias(
                name
            )
            for name, state in states.items()
        ],
        F.bool_or("exacerbation").alias("exacerbation"),
        F.max(F.when(F.col("oxygen_suspended"), F.col("recorded_at"))).alias(
            "suspended_at"
        ),
    )
    return notes.groupBy(*PATIENT_MONTH_KEY).agg(findings.alias("notes"))


def _active_oxygen_value(col_name: str) -> Column:
    """Return the latest recorded hours or device, or null if oxygen has since been suspended."""
    suspended_at = F.col("notes.suspended_at")
    is_suspended = suspended_at >= F.coalesce("prescribed_at", suspended_at)
    # Wrap the value in a struct so that the null set by a suspension is also forward-filled.
    wrapped_value = F.struct(
        F.when(is_suspended, None).otherwise(F.col(col_name)).alias("value")
    )
    return forward_fill_monthly(
        F.when(is_suspended | F.isnotnull(col_name), wrapped_value), ["patient_id"]
    )["value"]


def _build_patient_months(joined: DataFrame) -> DataFrame:
    states = {
        "age": F.col("age"),
        "comorbidity": F.col("comorbidity"),
        "principal_code": F.col("principal_code"),
        "diagnosis_count": F.col("diagnosis_count"),
        "diagnosis_names": F.col("diagnosis_names"),
        "gold": F.coalesce("gold", "notes.gold"),
        "dyspnoea": F.col("notes.dyspnoea"),
        "asthma_controlled": F.col("notes.asthma_controlled"),
        "destination_code": F.col("destination_code"),
    }
    occurrences = {
        "exacerbation": F.coalesce("exacerbation", "notes.exacerbation", F.lit(False)),
        "oxygen_suspended": F.isnotnull("notes.suspended_at"),
        "rehab_entry_at": F.col("rehab_entry_at"),
    }
    patient_window = Window.partitionBy("patient_id")
    active_month = F.when(F.col("active") == 1, F.col("month"))
    is_enrolled = F.col("month").between(
        F.min(active_month).over(patient_window),
        F.max(active_month).over(patient_window),
    )
    cumulative_window = patient_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    patient_months = joined.select(
        *PATIENT_MONTH_KEY,
        "active",
        *[
            forward_fill_monthly(state, ["patient_id"]).alias(name)
            for name, state in states.items()
        ],
        *[
            _active_oxygen_value(col_name).alias(f"oxygen_{col_name}")
            for col_name in ("hours", "device")
        ],
        *[occurrence.alias(name) for name, occurrence in occurrences.items()],
        F.first(parse_daily_hours(F.col("hours")), ignorenulls=True)
        .over(cumulative_window)
        .alias("first_hours"),
        is_enrolled.alias("enrolled"),
    )
    first = F.col("first_hours")
    current = parse_daily_hours(F.col("oxygen_hours"))
    trend_columns = {
        "oxygen_hours_change": current - first,
        "oxygen_trend": hours_trend(first, current),
    }
    enrolled_months = (
        patient_months.where("enrolled")
        .withColumns(trend_columns)
        .drop("enrolled", "first_hours")
    )
    return enrolled_months.fillna({"diagnosis_count": 0})
