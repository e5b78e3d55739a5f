"""Classification of appointments by clinical activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import relabel_by_pattern, replace_substrings
from caremart.functions.text import ascii_spelling, collapsed
from caremart.operators.hot_keys import join_optional
from caremart.plans.scheduling.appointments import get_appointments_in_window
from caremart.plans.vocabulary import ATTENDED, MISSED
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

ACTIVITY_FACT = Table(
    "fact_activity_control", key=("appointment_id",), dated_by="appointment_at"
)

FORM_TITLE_PREFIX = "historia clínica de "
# Chart forms whose names are too generic to identify an activity.
GENERIC_FORM_PATTERN = (
    "regis|histor|nota|rehabilita|cargue|terapia|asignac|segui|certificado|orden m"
)
# Modality, age group and visit type qualifiers that do not affect the activity.
QUALIFIER_PATTERN = (
    r"telemedicina|\.+|adulto|presencial|\(domiciliaria\)|especializada"
    r"|^programa de|programa|primera vez|control"
)
# Programmes that are reported under the specialty that runs them.
SYNONYMS = {
    "cronicos": "medicina general",
    "hoja ingreso domiciliario": "medicina general",
    "anticoagulacion": "toxicologia",
}
# Patterns that map related names to a single activity; the first match wins.
FAMILIES = {
    "^neurologia pediatrica": "neurologia pediatrica",
    "^neurologia(?!.*pediatrica)": "neurologia",
    "^asesoria far": "quimico farmaceutico",
    "^aplicacion": "aplicacion medicamentos",
    "^(?!procedimiento).*reumatologia": "reumatologia",
}


def activity_control_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Classify each appointment by its completed chart form, falling back to its exam.

    An appointment marked as attended with no chart entry counts as missed. The text rules run
    once per lookup table row rather than once per appointment.
    """
    sources = Sources(spark, source_dir)
    appointments = get_appointments_in_window(sources, window)
    sources = sources.narrowed(window, appointments, "event_id", "care_events")
    completed_forms = sources.table("care_events").select("event_id", "action_code")
    form_name = F.replace(F.lower("name"), F.lit(FORM_TITLE_PREFIX))
    specific_forms = sources.codes("action", "name").where(
        ~form_name.rlike(GENERIC_FORM_PATTERN)
    )
    exams = sources.codes("exam", "name")
    attended_without_chart = (F.col("status") == ATTENDED) & F.col(
        "action_code"
    ).isNull()
    activities = (
        join_optional(appointments, completed_forms, "event_id", by="appointment_id")
        .join(
            _classify_activities(exams, F.lower("name"), "exam_activity"), "exam_code"
        )
        .join(
            _classify_activities(specific_forms, form_name, "form_activity"),
            "action_code",
            "left",
        )
        .select(
            "appointment_id",
            "patient_id",
            "appointment_at",
            F.when(attended_without_chart, MISSED)
            .otherwise(F.col("status"))
            .alias("status"),
            F.coalesce("form_activity", "exam_activity").alias("activity"),
        )
    )
    return Warehouse(spark, warehouse_dir).merge(ACTIVITY_FACT, activities)


def _classify_activities(lookup: DataFrame, name: Column, output_col: str) -> DataFrame:
    normalised = replace_substrings(
        collapsed(F.regexp_replace(ascii_spelling(name), QUALIFIER_PATTERN, "")),
        SYNONYMS,
    )
    return (
        lookup.withColumn(output_col, normalised)
        .withColumn(output_col, relabel_by_pattern(F.col(output_col), FAMILIES))
        .drop("name")
    )
