"""Person dimensions by identity document and care role, plus specialties and contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import fill_null
from caremart.functions.text import after_last, before_first, before_last, trimmed
from caremart.operators.frames import nullify_sentinels, stack
from caremart.operators.ranking import latest_per_key
from caremart.operators.running import with_row_number
from caremart.plans.records import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    get_encounters_in_window,
    get_encounter_events,
    full_name,
    is_main_specialty,
    get_main_specialties,
    get_natural_persons,
)
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

PERSONS_BY_DOCUMENT = Table("dim_person_document", key=("document_number",))
CARE_PARTIES = {
    "patient": Table("dim_patient", key=("user_id",)),
    "practitioner": Table("dim_practitioner", key=("user_id",)),
}
PROFESSIONAL_SPECIALTIES = Table("dim_professional_specialty")

PARTY_COLUMNS = (
    "user_id",
    "document_type",
    "document_number",
    "given_name_1",
    "family_name_1",
    "sex",
    "birth_date",
    "mobile",
)


def person_dim_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the person dimension, deduplicating repeat registrations by identity document.

    Registrations with a main specialty take precedence; ties go to the oldest registration.
    """
    sources = Sources(spark, source_dir)
    name_parts = [fill_null(part, "") for part in (*GIVEN_NAMES, *FAMILY_NAMES)]
    registrations = (
        get_natural_persons(sources)
        .join(get_main_specialties(sources), "user_id", "left")
        .join(sources.codes("place", place="name"), "place_code", "left")
        .select(
            "user_id",
            "document_type",
            "document_number",
            F.concat_ws(" ", *name_parts).alias("full_name"),
            "sex",
            "birth_date",
            "place",
            F.zeroifnull("specialty_code").alias("specialty_code"),
            "specialty",
        )
    )
    df = latest_per_key(
        registrations, PERSONS_BY_DOCUMENT.key, "specialty", -F.col("user_id")
    )
    return Warehouse(spark, warehouse_dir).merge(PERSONS_BY_DOCUMENT, df)


def care_party_dims_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Upsert the patients and practitioners from encounters in ``window`` into their dimensions.

    Returns the union of both dimensions with a ``role`` column. A person may appear in both.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = get_encounter_events(sources, get_encounters_in_window(sources, window))
    user_roles = (
        events.select(*[F.col(f"{role}_id").alias(role) for role in CARE_PARTIES])
        .unpivot([], list(CARE_PARTIES), "role", "user_id")
        .distinct()
    )
    people = nullify_sentinels(sources.table("people").select(*PARTY_COLUMNS))
    parties = materialize(people.join(user_roles, "user_id"))

    def load_dimension(role: str) -> DataFrame:
        df = parties.where(F.col("role") == role).drop("role")
        return warehouse.merge(CARE_PARTIES[role], df).select(
            F.lit(role).alias("role"), "*"
        )

    return stack(run_concurrently(spark, load_dimension, CARE_PARTIES))


def professional_specialties_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh each professional's known specialties, both main and secondary."""
    sources = Sources(spark, source_dir)
    person_columns = ["user_id", "document_type", "document_number", "professional"]
    specialty = F.col("held")
    df = (
        sources.table("people")
        .withColumn("professional", full_name())
        .withColumn("held", F.explode("specialties"))
        .groupBy(*person_columns, specialty["specialty_code"].alias("specialty_code"))
        .agg(
            fill_null(F.bool_or(specialty["is_active"]), False).alias("is_active"),
            fill_null(F.bool_or(is_main_specialty(specialty)), False).alias("is_main"),
        )
        .join(sources.codes("specialty", specialty="name"), "specialty_code")
        .select(*person_columns, "specialty_code", "specialty", "is_active", "is_main")
    )
    return Warehouse(spark, warehouse_dir).replace(PROFESSIONAL_SPECIALTIES, df)


def patient_contact_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's contact details and neighbourhood, numbered in ``user_id`` order."""
    contacts = contact_details(Sources(spark, source_dir))
    numbered_df = with_row_number(
        contacts, keys=[], order=["user_id"], number="line_no"
    )
    return numbered_df.select("user_id", "line_no", *contacts.columns[1:])


def contact_details(sources: Sources) -> DataFrame:
    """Return each person's user_id, preferred phone numbers, email, neighbourhood and locality.

    Place names have the format 'neighbourhood - locality'; the neighbourhood may contain a dash.
    """
    name = F.col("name")
    places = sources.codes("place", "name").select(
        "place_code",
        F.coalesce(trimmed(before_last(name, "-")), name).alias("neighbourhood"),
        fill_null(trimmed(after_last(name, "-")), "").alias("locality"),
        F.when(name.contains("-"), trimmed(before_first(name, "-")))
        .otherwise(name)
        .alias("short_name"),
    )
    contacts = get_natural_persons(sources).select(
        "user_id",
        "place_code",
        F.coalesce("mobile", _best_contact_address("CEL")).alias("mobile"),
        F.coalesce("phone", _best_contact_address("TELF")).alias("phone"),
        _best_contact_address("EMAIL").alias("email"),
    )
    return contacts.join(places, "place_code", "left").drop("place_code")


def _best_contact_address(kind: str) -> Column:
    return F.array_max(
        F.filter("contacts", lambda contact: contact["kind"] == kind)["address"]
    )
