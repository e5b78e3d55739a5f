"""Orders placed during an admission and their fulfilment."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.dates import epoch_micros, truncate_to_month
from caremart.functions.rules import label_by_pattern, label_by_value
from caremart.functions.text import trimmed, upper_unaccented
from caremart.operators.frames import stack
from caremart.operators.ranking import pivot_first_values
from caremart.operators.running import with_preceding_aggregates
from caremart.plans.homecare.admissions import home_admissions, orders_with_encounter_id
from caremart.plans.records import explode_diagnoses
from caremart.sources import Sources

# Chronic disease cohorts, keyed by a prefix pattern on the diagnosis legal code.
COHORTS = {"^(I10|I11|I12|I13|I15)": "hypertension", "^E1[0-4]": "diabetes"}
# Legal code prefixes for first visits, follow-ups and referrals.
CONSULTATION_CODES = ("8902", "8903", "8904")


class Specialty(NamedTuple):
    """Identifiers used to match a specialty's consultation orders and charted visits.

    Attributes:
        code_suffix: The last two digits of its consultations' legal codes.
        form: The legal code of its dedicated chart form, if it has one.
        name: The specialty name in upper case without accents, used when it has no form. Visits
            are then the non-administrative events recorded under that specialty.
    """

    code_suffix: str
    form: str | None = None
    name: str | None = None


SPECIALTIES = {
    "neurology": Specialty("74", form="HCC047"),
    "physiatry": Specialty("64", form="HCC088"),
}
ALL_SPECIALTIES = SPECIALTIES | {
    "general_medicine": Specialty("01", name="MEDICINA GENERAL"),
    "nursing": Specialty("05", name="ENFERMERIA"),
    "nutrition": Specialty("06", name="NUTRICION"),
    "optometry": Specialty("07", name="OPTOMETRIA"),
    "psychology": Specialty("08", name="PSICOLOGIA"),
    "social_work": Specialty("09", name="TRABAJO SOCIAL"),
    "physiotherapy": Specialty("11", name="FISIOTERAPIA"),
    "cardiology": Specialty("28", name="CARDIOLOGIA"),
    "internal_medicine": Specialty("66", name="MEDICINA INTERNA"),
    "paediatrics": Specialty("83", name="PEDIATRIA"),
}


def encounter_medication_slots(
    spark: SparkSession, source_dir: str, slots: int = 3
) -> DataFrame:
    """Pivot the first orders of each hypertension or diabetes admission into numbered columns.

    The insurer's form is limited to three orders; ``order_count`` holds the total.
    """
    sources = Sources(spark, source_dir)
    cohort_codes = _labelled_codes(
        sources,
        "diagnosis",
        label_by_pattern(F.col("legal_code"), COHORTS).alias("cohort"),
    )
    cohorts = (
        explode_diagnoses(sources.table("care_events"))
        .join(cohort_codes, "diagnosis_code")
        .select("encounter_id", "cohort")
        .distinct()
    )
    orders = (
        orders_with_encounter_id(sources, sources.table("formulations"))
        .join(sources.codes("product", product="name"), "product_code", "left")
        .join(sources.codes("drug", drug="name"), "drug_code", "left")
        .withColumn("order", F.coalesce("product", "drug"))
        .where(F.col("order").isNotNull())
    )
    first_orders = pivot_first_values(
        orders, ["encounter_id"], ["recorded_at", "formulation_id"], "order", slots
    )
    order_counts = orders.groupBy("encounter_id").agg(F.count("*").alias("order_count"))
    return cohorts.join(first_orders, "encounter_id").join(order_counts, "encounter_id")


def specialist_visits_after_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the specialist consultations ordered in a home admission with completed visits.

    Visits count if they fall in the admission's month and after its last order. Admissions and
    visits are unioned and counted with a running sum per patient in descending time order, which
    avoids a many-to-many join for patients with many of both.
    """
    sources = Sources(spark, source_dir)
    events = sources.table("care_events")
    return specialist_order_fulfilment(
        sources, home_admissions(sources), events, SPECIALTIES
    )


def specialist_order_fulfilment(
    sources: Sources,
    admissions: DataFrame,
    events: DataFrame,
    specialties: Mapping[str, Specialty],
) -> DataFrame:
    """Compute ``specialist_visits_after_order`` for the given admissions and events."""
    specialty_by_code = {
        prefix + specialty.code_suffix: label
        for label, specialty in specialties.items()
        for prefix in CONSULTATION_CODES
    }
    products = _labelled_codes(
        sources,
        "product",
        label_by_value(F.col("legal_code"), specialty_by_code).alias("specialty"),
    )
    orders = (
        orders_with_encounter_id(
            sources, sources.table("formulations").join(products, "product_code")
        )
        .groupBy("encounter_id", "specialty")
        .agg(F.sum("quantity").alias("ordered"), F.max("recorded_at").alias("moment"))
    )
    partition_cols = ["patient_id", "month", "specialty"]
    last_orders = (
        admissions.withColumn("specialty", F.explode(F.lit(list(specialties))))
        .join(orders, ["encounter_id", "specialty"], "left")
        .select(
            *partition_cols,
            "moment",
            F.lit(0).alias("is_visit"),
            "encounter_id",
            "ordered",
        )
    )
    visits = (
        _specialist_events(sources, events, specialties)
        .withColumns(
            {"month": truncate_to_month("recorded_at"), "moment": F.col("recorded_at")}
        )
        .select(*partition_cols, "moment", F.lit(1).alias("is_visit"), "event_id")
    )
    # Admissions without an order sort last. On timestamp ties, admissions sort before visits.
    timeline = stack([last_orders, visits]).withColumns(
        {
            "no_order": F.col("moment").isNull(),
            "countdown": -epoch_micros(F.col("moment")),
        }
    )
    running_counts = with_preceding_aggregates(
        timeline,
        partition_cols,
        order=["no_order", "countdown", "is_visit", "encounter_id", "event_id"],
        sums={"visits": F.col("is_visit")},
    )
    return running_counts.where(F.col("is_visit") == 0).select(
        "encounter_id",
        "specialty",
        F.zeroifnull("ordered").alias("ordered"),
        F.col("moment").alias("last_order_at"),
        "visits",
    )


def _specialist_events(
    sources: Sources, events: DataFrame, specialties: Mapping[str, Specialty]
) -> DataFrame:
    """Return the visit events for the given specialties, with a ``specialty`` column."""
    visit_dfs = []
    if forms := {spec.form: label for label, spec in specialties.items() if spec.form}:
        label = label_by_value(F.col("legal_code"), forms).alias("specialty")
        visit_dfs.append(
            events.join(_labelled_codes(sources, "action", label), "action_code")
        )
    if names := {spec.name: label for label, spec in specialties.items() if spec.name}:
        label = label_by_value(upper_unaccented(trimmed("name")), names).alias(
            "specialty"
        )
        admin_actions = sources.codes("action", "category").where(
            F.col("category") == "administrative"
        )
        clinical_events = events.join(admin_actions, "action_code", "left_anti")
        visit_dfs.append(
            clinical_events.join(
                _labelled_codes(sources, "specialty", label), "specialty_code"
            )
        )
    return stack(visit_dfs)


def _labelled_codes(sources: Sources, kind: str, label: Column) -> DataFrame:
    """Label code list entries by legal code or name, dropping unmatched entries."""
    return (
        sources.codes(kind, "legal_code", "name").select(f"{kind}_code", label).dropna()
    )
