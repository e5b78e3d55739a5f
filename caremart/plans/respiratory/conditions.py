"""Monthly diagnoses and comorbidity scores for programme patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import age_in_years, truncate_to_day
from caremart.operators.hot_keys import join_evenly
from caremart.plans.records import (
    explode_diagnoses,
    of_real_patients,
    get_people_by_role,
)
from caremart.plans.respiratory.membership import (
    PATIENT_MONTH_KEY,
    get_programme_events,
    with_consultation_flag,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import TimestampLike, TimeWindow

MONTHLY_DIAGNOSES = Table(
    "programme_diagnosis", key=PATIENT_MONTH_KEY, dated_by="month"
)

RESPIRATORY_GROUP = "Respiratorios"
# Age adds one point to the comorbidity index per decade from this age, up to the maximum.
FIRST_SCORING_AGE = 50
MAX_AGE_POINTS = 5


def monthly_principal_diagnosis(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: TimestampLike | None = None,
    last_month: TimestampLike | None = None,
) -> DataFrame:
    """Summarise each patient's weighted respiratory diagnoses per month.

    Uses the highest code marked principal, falling back to the month's highest code overall.
    """
    sources = Sources(spark, source_dir)
    window = TimeWindow.months(first_month, last_month)
    events = get_programme_events(sources.dated("care_events", "recorded_at", window))
    monthly_diagnoses = build_monthly_diagnoses(sources, events)
    return Warehouse(spark, warehouse_dir).merge(MONTHLY_DIAGNOSES, monthly_diagnoses)


def comorbidity_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each patient's monthly comorbidity index from diagnosis weights and age.

    Each consultation is scored on the distinct diagnoses recorded by any practitioner for the
    same encounter and day. The monthly index is the highest consultation score.
    """
    sources = Sources(spark, source_dir)
    return build_monthly_comorbidity(sources, get_programme_events(sources))


def build_monthly_comorbidity(sources: Sources, events: DataFrame) -> DataFrame:
    """Return the maximum age and comorbidity score across consultations per patient and month."""
    # A struct key forces a separate shuffle, spreading long encounters across partitions by day.
    encounter_day = F.struct("encounter_id", truncate_to_day("recorded_at")).alias(
        "encounter_day"
    )
    daily_weights = (
        explode_diagnoses(events)
        .join(sources.codes("diagnosis", "weight").dropna(), "diagnosis_code")
        .select(encounter_day, "diagnosis_code", "weight")
        .distinct()
        .groupBy("encounter_day")
        .agg(F.sum("weight").alias("weights"))
    )
    # Age increases monotonically, so only the latest consultation of each day is needed.
    consultation_days = (
        with_consultation_flag(sources, of_real_patients(events))
        .where("is_consultation")
        .groupBy(*PATIENT_MONTH_KEY, encounter_day)
        .agg(F.max("recorded_at").alias("last_seen_at"))
        .join(daily_weights, "encounter_day", "left")
    )
    patients = get_people_by_role(sources, "patient", "birth_date")
    return (
        join_evenly(
            consultation_days,
            patients,
            "patient_id",
            by="encounter_day",
            counted=events,
        )
        .withColumn(
            "age", F.round(age_in_years("birth_date", "last_seen_at")).cast("int")
        )
        .groupBy(*PATIENT_MONTH_KEY)
        .agg(
            F.max("age").alias("age"),
            F.max(_age_points(F.col("age")) + F.zeroifnull("weights")).alias(
                "comorbidity"
            ),
        )
    )


def build_monthly_diagnoses(sources: Sources, events: DataFrame) -> DataFrame:
    """Build the monthly diagnosis summary; the code list bounds the number of collected names."""
    respiratory = sources.codes(
        "diagnosis", "name", "legal_code", "category", "weight"
    ).where((F.col("category") == RESPIRATORY_GROUP) & F.col("weight").isNotNull())
    principal_code = F.max(F.when(F.col("is_principal"), F.col("legal_code")))
    diagnosis_names = F.sort_array(F.collect_set("name"))
    return (
        explode_diagnoses(of_real_patients(events))
        .join(respiratory, "diagnosis_code")
        .groupBy(*PATIENT_MONTH_KEY)
        .agg(
            F.coalesce(principal_code, F.max("legal_code")).alias("principal_code"),
            F.size(diagnosis_names).cast("bigint").alias("diagnosis_count"),
            F.array_join(diagnosis_names, "~").alias("diagnosis_names"),
        )
    )


def _age_points(age: Column) -> Column:
    decades = F.floor((age - FIRST_SCORING_AGE) / 10) + 1
    return F.when(
        age >= FIRST_SCORING_AGE, F.least(decades, F.lit(MAX_AGE_POINTS))
    ).otherwise(0)
