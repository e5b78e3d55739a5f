"""Load the diagnoses and planned activities of home-care admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.text import first_match
from caremart.operators.hot_keys import join_evenly
from caremart.plans.homecare.admissions import home_admissions
from caremart.plans.records import (
    get_encounters_in_window,
    get_encounter_events,
    get_people_by_role,
)
from caremart.plans.vocabulary import HOME_CARE_OFFICES, CodeList, parse_codes
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

PLAN_ENTRIES = Table(
    "fact_home_plan_entry", key=("event_id", "diagnosis_code"), dated_by="started_at"
)
HOME_ACTIVITY_KINDS = Table("dim_home_activity", key=("product_code", "role_code"))
HOME_ACTIVITIES = Table("fact_home_activity", dated_by="started_at")

HOME_ACTIVITY_PRODUCTS = (4984, 4987, 4989, 4990, 4992, 4993, 4994, 40496)


def home_plan_entry_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    offices: CodeList = HOME_CARE_OFFICES,
) -> DataFrame:
    """Load one row per home-care event and diagnosis, with the official branch and area codes.

    The branch is the last digit of the office's licence code. The area is the parent of the
    patient's place of residence. ``window`` filters on the admission start time.
    """
    sources = Sources(spark, source_dir)
    areas = sources.codes("place", "parent_code").join(
        sources.codes("place", parent_code="code", area_code="legal_code").drop(
            "place_code"
        ),
        "parent_code",
    )
    patients = get_people_by_role(sources, "patient", "document_number", "place_code")
    admissions = (
        home_admissions(sources, window)
        .where(F.col("office_code").isin(parse_codes(offices)))
        .join(sources.codes("office", provider_code="legal_code"), "office_code")
        .transform(
            join_evenly,
            patients.join(areas, "place_code"),
            "patient_id",
            by="encounter_id",
        )
    )
    admission_cols = ["patient_id", "document_number", "contract_code", "started_at"]
    plan_entries = (
        get_encounter_events(
            sources, admissions, *admission_cols, "provider_code", "area_code"
        )
        .withColumn(
            "diagnosis_code", F.explode(F.array_distinct("diagnoses.diagnosis_code"))
        )
        .join(sources.codes("diagnosis"), "diagnosis_code", "left_semi")
        .select(
            *PLAN_ENTRIES.key,
            "encounter_id",
            *admission_cols,
            "recorded_at",
            "provider_code",
            first_match("provider_code", r"[0-9]\z").cast("int").alias("branch"),
            "area_code",
        )
    )
    return Warehouse(spark, warehouse_dir).merge(PLAN_ENTRIES, plan_entries)


def home_activity_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    products: CodeList = HOME_ACTIVITY_PRODUCTS,
) -> DataFrame:
    """Load one row per event and distinct active activity in the event's admission.

    ``window`` filters on the admission start time.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fields = ("product_code", "role_code", "ordered")
    active_activities = F.filter(
        "activities",
        lambda activity: activity["is_active"]
        & activity["role_code"].isNotNull()
        & activity["product_code"].isin(parse_codes(products)),
    )
    care_plan = F.array_distinct(
        F.transform(
            active_activities, lambda x: F.struct(*[x[f].alias(f) for f in fields])
        )
    )
    admissions = get_encounters_in_window(sources, window).withColumn("plan", care_plan)
    activity_types = (
        admissions.select(F.inline("plan")).select(*HOME_ACTIVITY_KINDS.key).distinct()
    )
    facts = get_encounter_events(
        sources, admissions, "patient_id", "started_at", "plan"
    ).select("event_id", "encounter_id", "patient_id", F.inline("plan"), "started_at")
    warehouse.merge(HOME_ACTIVITY_KINDS, activity_types)
    return warehouse.replace_window(HOME_ACTIVITIES, facts, window).drop("started_at")
