"""Matching free-text booking fields to the record system's people and codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import case_when, label_by_pattern
from caremart.functions.text import (
    before_first,
    collapsed,
    first_match,
    null_if_empty,
    trimmed,
    upper_unaccented,
)
from caremart.operators.containment import containment_pairs
from caremart.operators.joins import join_aggregate
from caremart.operators.name_matching import match_shortened_names
from caremart.operators.ranking import latest_per_key
from caremart.plans.bookings.site_bookings import read_booking_sheets
from caremart.plans.records import full_name, is_main_specialty
from caremart.plans.vocabulary import LEADING_PROCEDURE_CODE_PATTERN
from caremart.sources import Sources
from caremart.storage import materialize

# Keyword patterns for services missing from the catalogue, mapped to the billed procedure code.
SERVICE_KEYWORDS = {
    "VEJEZ|ADULTEZ|JUVENTUD|INFANCIA|ENFERMERIA": "890305",
    "MEGA": "890301",
    "TRABAJO SOCIAL": "890309",
}
# Office and contract codes of the primary-care sites.
SITE_CODES = {"office": (2, 3, 12), "contract": (52, 53, 54)}


def professional_name_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each name typed into the bookings to a registered professional.

    An exact match takes precedence over a word-based match. If ``candidates`` is greater than 1,
    the name is ambiguous and the earliest registered professional is returned.
    """
    sources = Sources(spark, source_dir)
    typed_names = (
        read_booking_sheets(sources)
        .by_heading(professional="profesional")
        .dropna(subset="professional")
        .groupBy(typed_name().alias("typed_name"))
        .agg(F.count("*").alias("bookings"))
    )
    return with_professional(sources, typed_names)


def service_code_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each booking's procedure code and record the ``method`` used.

    A code entered by the site is used as is. Otherwise keywords are tried, then the catalogue's
    service names, first with the consultation type and then without. The catalogue is searched
    once per distinct service and consultation type, not once per booking.
    """
    sources = Sources(spark, source_dir)
    service_exprs = normalized_service_columns()
    bookings = read_booking_sheets(sources).by_heading(
        service="servicio", consultation_type="tipoconsulta", procedure="cups"
    )
    normalized = materialize(
        bookings.withColumns(service_exprs).select(
            "upload_id", "row_no", *service_exprs
        )
    )
    return lookup_site_codes(sources, normalized).drop(*service_exprs)


def booking_site_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each booking to the office and contract whose names contain its site, if any."""
    sources = Sources(spark, source_dir)
    sheets = read_booking_sheets(sources)
    bookings = sheets.data_rows().select("upload_id", "row_no", "site")
    return join_aggregate(bookings, site_codes(sources, sheets.rows), ["site"])


def typed_name() -> Column:
    """Return a booking's ``professional`` name, normalized for matching."""
    return collapsed(F.upper("professional"))


def with_professional(sources: Sources, typed_names: DataFrame) -> DataFrame:
    """Add ``method``, ``professional_id`` and ``candidates`` to each distinct ``typed_name``."""
    registered_names = (
        sources.table("people")
        .where(F.exists("specialties", is_main_specialty))
        .groupBy(collapsed(F.upper(full_name())).alias("name"))
        .agg(F.min("user_id").alias("first_id"), F.count("*").alias("bearers"))
    )
    match_struct = F.struct("first_id", "bearers")
    exact_lookup = registered_names.select(
        F.col("name").alias("typed_name"), match_struct.alias("exact")
    )
    with_exact = materialize(typed_names.join(exact_lookup, "typed_name", "left"))
    word_matches = match_shortened_names(
        with_exact.where(F.col("exact").isNull()), registered_names
    )
    best_match = F.coalesce("exact", "words")
    method = F.when(F.col("exact").isNotNull(), "exact").when(
        best_match.isNotNull(), "words"
    )
    matched = with_exact.join(
        word_matches.select("typed_name", match_struct.alias("words")),
        "typed_name",
        "left",
    )
    return matched.select(
        *typed_names.columns,
        method.alias("method"),
        best_match["first_id"].alias("professional_id"),
        F.zeroifnull(best_match["bearers"]).alias("candidates"),
    )


def normalized_service_columns() -> dict[str, Column]:
    """Return normalized expressions for ``service``, ``consultation_type`` and ``given`` code."""
    return {
        "service": null_if_empty(
            trimmed(before_first(upper_unaccented("service"), ":"))
        ),
        "consultation_type": upper_unaccented("consultation_type"),
        "given": first_match(
            upper_unaccented("procedure"), LEADING_PROCEDURE_CODE_PATTERN
        ),
    }


def lookup_site_codes(sources: Sources, bookings: DataFrame) -> DataFrame:
    """Add ``method`` and ``procedure_code`` to each booking.

    ``bookings`` should be materialized and have the columns from ``normalized_service_columns``.
    """
    join_keys = ["service", "consultation_type"]
    catalogue = (
        sources.codes("product", "name", "legal_code", "category")
        .where((F.col("category") == "service") & F.col("legal_code").isNotNull())
        .withColumn("name", upper_unaccented("name"))
    )
    uncoded_services = (
        bookings.where(F.col("given").isNull()).select(*join_keys).distinct()
    )
    name_contains_type = F.contains("name", "consultation_type")
    catalogue_matches = (
        containment_pairs(uncoded_services, "service", catalogue, "name")
        .join(catalogue, "name")
        .join(uncoded_services, "service")
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(name_contains_type, F.col("legal_code"))).alias(
                "by_service_and_type"
            ),
            F.min("legal_code").alias("by_service"),
        )
    )
    code_by_method = {
        "given": F.col("given"),
        "keyword": label_by_pattern(F.col("service"), SERVICE_KEYWORDS),
        "service_and_type": F.col("by_service_and_type"),
        "service": F.col("by_service"),
    }
    method_cases = [
        (code.isNotNull(), method) for method, code in code_by_method.items()
    ]
    return join_aggregate(bookings, catalogue_matches, join_keys).select(
        *bookings.columns,
        case_when(method_cases).alias("method"),
        F.coalesce(*code_by_method.values()).alias("procedure_code"),
    )


def site_codes(sources: Sources, df: DataFrame) -> DataFrame:
    """Return each distinct ``site`` with the office and contract whose names contain it."""
    sites = materialize(
        df.select("site", F.lower("site").alias("site_text")).distinct()
    )
    for kind, codes in SITE_CODES.items():
        code = F.col(f"{kind}_code")
        lookup = sources.codes(kind, **{kind: "name"}).where(code.isin(*codes))
        lookup = lookup.withColumn("text", F.lower(kind))
        name_matches = containment_pairs(sites, "site_text", lookup, "text").join(
            lookup, "text"
        )
        min_code_matches = latest_per_key(
            name_matches.drop("text"), ["site_text"], -code
        )
        sites = sites.join(min_code_matches, "site_text", "left")
    return sites.drop("site_text")
