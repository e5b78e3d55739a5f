"""Prescription register with patient and prescriber identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.hot_keys import join_evenly
from caremart.plans.pharmacy.facts import dosing_text
from caremart.plans.records import (
    get_encounters_for_contracts,
    get_encounter_events,
    first_principal_diagnosis,
    full_name,
    get_people_by_role,
)
from caremart.plans.vocabulary import PHARMACY_CONTRACTS, CodeList, parse_codes
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import TimestampLike, TimeWindow

PRESCRIBING_REGISTER = Table(
    "reports/prescribing_register", dated_by="prescribed_at", format="csv"
)


def prescribing_register_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: TimestampLike | None = None,
    contracts: CodeList = PHARMACY_CONTRACTS,
    drugs: CodeList | None = None,
) -> DataFrame:
    """Export each month's prescriptions with their prescriber, drug, patient and diagnosis.

    Includes only prescriptions known to be active that have a matching drug, patient and
    prescriber. ``drugs`` filters the register to the given monitored drugs.
    """
    sources = Sources(spark, source_dir)
    window = TimeWindow.month(month)
    drug_lookup = sources.codes("drug", drug="name", form="category")
    if drugs is not None:
        drug_lookup = drug_lookup.where(F.col("drug_code").isin(parse_codes(drugs)))
    events = get_encounter_events(
        sources, get_encounters_for_contracts(sources, contracts), "patient_id"
    ).select(
        "event_id",
        "encounter_id",
        "patient_id",
        F.col("practitioner_id").alias("prescriber_id"),
        first_principal_diagnosis().alias("diagnosis_code"),
    )
    prescriptions = (
        sources.within("formulations", "recorded_at", window)
        .where(~F.col("is_suspended"))
        .join(drug_lookup, "drug_code")
        .join(events, "event_id")
    )
    patients, prescribers = (
        _get_person_identities(sources, role) for role in ("patient", "prescriber")
    )
    all_events = sources.table("care_events").withColumnRenamed(
        "practitioner_id", "prescriber_id"
    )
    register = (
        join_evenly(
            prescriptions, patients, "patient_id", "formulation_id", counted=all_events
        )
        .transform(
            join_evenly,
            prescribers,
            "prescriber_id",
            "formulation_id",
            counted=all_events,
        )
        .join(
            sources.codes("diagnosis", diagnosis="legal_code"), "diagnosis_code", "left"
        )
        .select(
            "formulation_id",
            F.col("recorded_at").alias("prescribed_at"),
            "encounter_id",
            "patient_document",
            "patient_name",
            "diagnosis",
            "drug",
            "form",
            "route",
            dosing_text(),
            "treatment_days",
            "quantity",
            "prescriber_document",
            "prescriber_name",
        )
    )
    return Warehouse(spark, warehouse_dir).replace_window(
        PRESCRIBING_REGISTER, register, window
    )


def _get_person_identities(sources: Sources, role: str) -> DataFrame:
    document = F.concat("document_type", F.lit(" "), "document_number")
    return get_people_by_role(
        sources,
        role,
        document.alias(f"{role}_document"),
        full_name().alias(f"{role}_name"),
    )
