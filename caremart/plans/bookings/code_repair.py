"""Repair of regional appointments' procedure codes for billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import cell_text
from caremart.functions.rules import case_when
from caremart.functions.text import trimmed, upper_unaccented
from caremart.operators.containment import containment_pairs
from caremart.operators.joins import join_aggregate, anti_join, with_list_lookup
from caremart.plans.bookings.regional import (
    REGIONAL_APPOINTMENTS,
    load_regional_appointments,
)
from caremart.plans.vocabulary import DOCUMENT_KEY, NameList, parse_names
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

APPOINTMENT_KEY = tuple(
    "original_code" if name == "procedure_code" else name
    for name in REGIONAL_APPOINTMENTS.key
)
REPAIRED_APPOINTMENTS = Table(
    "fact_regional_appointment_repaired", key=APPOINTMENT_KEY, bucketed=True
)
SITE_PATIENT_KEY = ["site", *DOCUMENT_KEY]
CONSULTATION = "CONSULTA"


def procedure_code_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
    specialties: NameList | None = None,
) -> DataFrame:
    """Update the regional fact table, then upsert into its copy with billable procedure codes.

    The code is part of the fact table's key, so that table keeps the source value. The copy has
    all of its columns, plus ``method``, the first rule that resolved a code:

    - ``valid``: the source code is in the product catalogue.
    - ``text``: the first digit sequence in the source text that is in the catalogue, as in
      'CE-890274 (x)'.
    - ``specialty``: the visit was booked under a specialty that has a consultation product.
    - ``patient``: the patient's visits to that site were all booked under one such specialty.
    - ``unresolved``: no rule matched, so the original code is kept.

    If ``specialties`` is given, only visits whose specialty (as booked, or else inferred from the
    patient) is listed are repaired; earlier repairs are retained. Only changed rows are written.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    appointments = load_regional_appointments(sources, warehouse, landed).drop(
        PRECEDENCE
    )
    proposed = propose_code_repairs(
        _with_specialty(sources, appointments), _normalized_catalogue(sources)
    )
    warehouse.declare(REPAIRED_APPOINTMENTS, proposed.schema)
    existing = warehouse.read(REPAIRED_APPOINTMENTS)
    if specialties is not None:
        proposed = _limit_repairs_to_specialties(
            parse_names(specialties), proposed, existing
        )
    repaired = warehouse.merge(
        REPAIRED_APPOINTMENTS, anti_join(proposed, existing, proposed.columns)
    )
    return repaired.select(
        "upload_id", "row_no", "specialty", "original_code", "procedure_code", "method"
    )


def propose_code_repairs(appointments: DataFrame, products: DataFrame) -> DataFrame:
    """Return each appointment with its original and repaired code, preserving the row count."""
    valid_codes = (
        products.select("code").distinct().withColumn("catalogued", F.col("code"))
    )
    specialty_codes = materialize(_specialty_codes(appointments, products))
    patients = _single_specialty_patients(appointments).join(
        specialty_codes, "specialty"
    )
    patient_codes = patients.withColumnsRenamed(
        {"specialty": "patient_specialty", "by_specialty": "by_patient"}
    )
    df = appointments.withColumn(
        "runs", F.regexp_extract_all("procedure", F.lit("[0-9]+"), 0)
    )
    df = with_list_lookup(df, "runs", valid_codes, "code", "catalogued", "in_text")
    df = join_aggregate(
        df, valid_codes.withColumnRenamed("code", "procedure_code"), ["procedure_code"]
    )
    df = join_aggregate(
        join_aggregate(df, specialty_codes, ["specialty"]),
        patient_codes,
        SITE_PATIENT_KEY,
    )
    code_by_method = {
        "valid": F.col("catalogued"),
        "text": F.get("in_text", 0),
        "specialty": F.col("by_specialty"),
        "patient": F.col("by_patient"),
    }
    method_cases = [
        (code.isNotNull(), method) for method, code in code_by_method.items()
    ]
    return df.select(
        *appointments.drop("procedure_code").columns,
        "patient_specialty",
        F.col("procedure_code").alias("original_code"),
        F.coalesce(*code_by_method.values(), "procedure_code").alias("procedure_code"),
        case_when(method_cases, "unresolved").alias("method"),
    )


def _limit_repairs_to_specialties(
    specialties: list[str], proposed: DataFrame, existing: DataFrame
) -> DataFrame:
    """Revert proposed repairs outside ``specialties``, unless an earlier run repaired the row."""
    normalized_specialties = [
        upper_unaccented(trimmed(F.lit(name))) for name in specialties
    ]
    is_requested = F.coalesce("specialty", "patient_specialty").isin(
        normalized_specialties
    )
    should_apply = (
        (F.col("method") == "valid") | is_requested | (F.col("earlier") != "unresolved")
    )
    fallbacks = {
        "procedure_code": F.col("original_code"),
        "method": F.lit("unresolved"),
    }
    updates = {
        name: F.when(should_apply, F.col(name)).otherwise(fallbacks[name])
        for name in fallbacks
    }
    previous_methods = existing.select(
        *APPOINTMENT_KEY, F.col("method").alias("earlier")
    )
    return (
        join_aggregate(proposed, previous_methods, APPOINTMENT_KEY)
        .withColumns(updates)
        .drop("earlier")
    )


def _with_specialty(sources: Sources, appointments: DataFrame) -> DataFrame:
    """Add the ``specialty`` that each row was booked under, or null if it was not recorded."""
    if not sources.has("regional_specialties"):
        return appointments.withColumn("specialty", F.lit(None).cast("string"))
    normalized_specialty = upper_unaccented(cell_text(F.col("specialty")))
    specialties_df = sources.table("regional_specialties").withColumn(
        "specialty", normalized_specialty
    )
    return appointments.join(specialties_df, ["upload_id", "row_no"], "left")


def _normalized_catalogue(sources: Sources) -> DataFrame:
    """Return the normalized ``code`` and ``name`` of each product that has a code."""
    products = sources.codes("product", "name", "legal_code").dropna(
        subset="legal_code"
    )
    return products.select(
        F.upper(trimmed("legal_code")).alias("code"),
        upper_unaccented("name").alias("name"),
    )


def _specialty_codes(appointments: DataFrame, products: DataFrame) -> DataFrame:
    """Map each booked specialty to the minimum code among consultations whose name contains it."""
    consultations = products.where(F.col("name").contains(CONSULTATION))
    name_matches = containment_pairs(appointments, "specialty", consultations, "name")
    min_code = F.min("code").alias("by_specialty")
    return name_matches.join(consultations, "name").groupBy("specialty").agg(min_code)


def _single_specialty_patients(appointments: DataFrame) -> DataFrame:
    """Return each identified patient's ``specialty`` per site, or null if it is not unique."""
    unique_specialty = F.when(
        F.min("specialty") == F.max("specialty"), F.min("specialty")
    ).alias("specialty")
    return (
        appointments.dropna(subset=SITE_PATIENT_KEY)
        .groupBy(*SITE_PATIENT_KEY)
        .agg(unique_specialty)
    )
