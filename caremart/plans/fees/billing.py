"""Primary-care fee statement enriched with the billing details of each visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.rules import label_by_pattern
from caremart.operators.joins import join_aggregate
from caremart.operators.ranking import latest_per_key
from caremart.plans.bookings import matching
from caremart.plans.bookings.site_bookings import BOOKING_KEY
from caremart.plans.fees.primary_care import (
    PAID_VISITS_WINDOW,
    visits_with_professional,
    with_pay,
)
from caremart.plans.records import get_people_by_role
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import materialize
from caremart.time_window import TimeWindow

BILLABLE_STATEMENT = Table("fact_billable_fee", key=BOOKING_KEY, dated_by="visit_date")

# Maps the service names used by sites to catalogue names, in order of precedence.
CATALOGUE_SERVICES = {
    "FISIOTERAPEUTAS": "TERAPIA FISICA",
    "ECOCARDIOGRAMA": "CARDIOLOGIA",
    "MEDICINA FISICA Y REHABILITACION": "FISIATRIA",
    "NUTRICION": "NUTRICION",
    "OPTOMETRA": "OPTOMETRIA",
}
THERAPY_VARIANTS_PATTERN = r"CONTOL\s*DE\s*TERAPIA|TERAPEUTA|CONTROL DE TERAPIA"


def billable_fee_statement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = PAID_VISITS_WINDOW,
) -> DataFrame:
    """Load the professional, fee, contract and product for each booked visit.

    Incomplete professional names are resolved by token matching. Visits with failed lookups are
    kept with nulls in the unmatched columns. Bookings already on the statement are skipped.
    """
    sources = Sources(spark, source_dir)
    service_columns = matching.normalized_service_columns()
    service_columns["service"] = _to_catalogue_service(service_columns["service"])
    extra_columns = {"typed_name": matching.typed_name(), **service_columns}
    visits = materialize(visits_with_professional(sources, window, extra_columns))
    coded_df = matching.lookup_site_codes(sources, visits)
    enriched_df = join_aggregate(
        coded_df, matching.site_codes(sources, visits), ["site"]
    )
    resolved_df = materialize(_resolve_shortened_names(sources, enriched_df, visits))
    products = sources.codes("product", product="name", procedure_code="legal_code")
    product_lookup = latest_per_key(
        products.dropna(), ["procedure_code"], -F.col("product_code")
    )
    df = join_aggregate(
        with_pay(sources, resolved_df), product_lookup, ["procedure_code"]
    ).select(
        "upload_id",
        "row_no",
        *BOOKING_KEY,
        "visit_date",
        "professional_id",
        F.col("document_number").alias("professional_document"),
        "pay_type",
        "rate",
        "on_payroll",
        "office",
        "contract",
        "procedure_code",
        "product_code",
        "product",
    )
    stored_df = Warehouse(spark, warehouse_dir).append_new(BILLABLE_STATEMENT, df)
    return stored_df.drop("booking_id", "requested_on")


def _to_catalogue_service(service: Column) -> Column:
    normalized_service = F.regexp_replace(service, THERAPY_VARIANTS_PATTERN, "TERAPIA")
    return label_by_pattern(service, CATALOGUE_SERVICES, otherwise=normalized_service)


def _resolve_shortened_names(
    sources: Sources, df: DataFrame, visits: DataFrame
) -> DataFrame:
    """Fill in missing professionals, matching each distinct name in materialized ``visits`` once."""
    is_unmatched = F.col("professional_id").isNull()
    unmatched_names = (
        visits.where(is_unmatched).select("typed_name").dropna().distinct()
    )
    people = get_people_by_role(sources, "professional", "document_number")
    matches = matching.with_professional(sources, unmatched_names).join(
        people, "professional_id"
    )
    person_columns = ["professional_id", "document_number"]
    name_lookup = matches.select("typed_name", F.struct(*person_columns).alias("found"))
    return join_aggregate(df, name_lookup, ["typed_name"]).withColumns(
        {
            c: F.when(is_unmatched, F.col("found")[c]).otherwise(F.col(c))
            for c in person_columns
        }
    )
