"""Primary-care fee statement, built from the visit, rate and staff workbooks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier
from caremart.functions.rules import fill_null
from caremart.functions.text import collapsed
from caremart.operators.joins import join_aggregate
from caremart.operators.ranking import latest_per_key
from caremart.operators.validity import with_valid_version
from caremart.plans.bookings.site_bookings import BOOKING_KEY, read_booking_rows
from caremart.plans.records import full_name
from caremart.plans.workforce.rosters import (
    contractor_rate,
    read_contractor_rows,
    read_payroll_rows,
)
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.storage import materialize
from caremart.time_window import TimeWindow

FEE_STATEMENT = Table("fact_primary_care_fee", key=BOOKING_KEY, dated_by="visit_date")

# This payment scheme has been in effect since July 2023.
PAID_VISITS_WINDOW = TimeWindow.of("2023-07-01")


def primary_care_fee_statement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = PAID_VISITS_WINDOW,
) -> DataFrame:
    """Load each booked visit's fee and whether the professional was on payroll that day.

    The free-text name is matched to a person, whose document number is the join key for their
    latest contractor rate and payroll periods. The statement records what was paid, so it is
    append-only: existing bookings are skipped, even if they are uploaded again.
    """
    sources = Sources(spark, source_dir)
    visits = materialize(visits_with_professional(sources, window, {}))
    columns = ["visit_date", "professional_id", "pay_type", "rate", "on_payroll"]
    df = with_pay(sources, visits).select("upload_id", "row_no", *BOOKING_KEY, *columns)
    stored_df = Warehouse(spark, warehouse_dir).append_new(FEE_STATEMENT, df)
    return stored_df.drop("booking_id", "requested_on")


def with_pay(sources: Sources, visits: DataFrame) -> DataFrame:
    """Add ``pay_type``, ``rate`` and ``on_payroll`` to materialized visits by document number."""
    periods = materialize(_employment_periods(sources))
    employees = periods.select(
        "document_number", F.lit(True).alias("ever_employed")
    ).distinct()
    staff = employees.join(_latest_rates(sources), "document_number", "full")
    visits_with_employment = with_valid_version(
        visits, periods, "document_number", "visit_date"
    )
    on_payroll = F.when(F.col("version"), "SI").when(F.col("ever_employed"), "NO")
    return join_aggregate(visits_with_employment, staff, ["document_number"]).select(
        *visits.columns, "pay_type", "rate", on_payroll.alias("on_payroll")
    )


def visits_with_professional(
    sources: Sources, window: TimeWindow, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Return the deduplicated bookings in ``window`` with ``extra_columns`` added.

    Each booking's professional is matched by full name.
    """
    bookings = read_booking_rows(sources).select(
        "upload_id",
        "row_no",
        *BOOKING_KEY,
        "visit_date",
        *[column.alias(name) for name, column in extra_columns.items()],
        collapsed(F.lower("professional")).alias("name"),
        PRECEDENCE,
    )
    people = sources.table("people").select(
        collapsed(F.lower(full_name())).alias("name"),
        F.col("user_id").alias("professional_id"),
        "document_number",
    )
    first_registrations = latest_per_key(people, ["name"], -F.col("professional_id"))
    visits = deduplicate_by_precedence(bookings, BOOKING_KEY).where(
        window.holds("visit_date")
    )
    return join_aggregate(visits, first_registrations, ["name"]).drop(
        "name", PRECEDENCE
    )


def _latest_rates(sources: Sources) -> DataFrame:
    """Return the latest pay type and rate for each contractor.

    Home care pays per visit; the other units quote an hourly rate and pay by the minute.
    """
    is_per_visit = F.lower("unit").contains("domiciliaria")
    rate = contractor_rate().cast("double")
    contracts = read_contractor_rows(sources).select(
        as_identifier("document").alias("document_number"),
        as_date("started").alias("started_on"),
        F.when(is_per_visit, "Valor").otherwise("Minutos").alias("pay_type"),
        (rate / F.when(is_per_visit, 1).otherwise(60)).alias("rate"),
        PRECEDENCE,
    )
    valid_df = contracts.dropna(subset="document_number")
    return latest_per_key(valid_df, ["document_number"], "started_on", PRECEDENCE)


def _employment_periods(sources: Sources) -> DataFrame:
    periods = read_payroll_rows(sources).select(
        as_identifier("document").alias("document_number"),
        as_date("joined").alias("valid_from"),
        fill_null(as_date("left"), date.max).alias("valid_to"),
        F.lit(True).alias("version"),
    )
    return periods.dropna()
