"""Load the booking workbooks uploaded by the primary-care sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier
from caremart.functions.dates import spelled_out_day
from caremart.functions.rules import fill_null, relabel_by_pattern, replace_values
from caremart.functions.text import before_first, first_match, trimmed, upper_unaccented
from caremart.plans.dimensions.shared_patients import merge_patients
from caremart.plans.vocabulary import LEADING_PROCEDURE_CODE_PATTERN, NO_DATA, SEXES
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

BOOKING_KEY = ("site", "booking_id", "requested_on")
BOOKINGS = Table(
    "fact_booking", key=BOOKING_KEY, dated_by="requested_on", ranked_by=PRECEDENCE
)

# Canonical names of services that are often entered with extra text, in order of precedence.
STANDARD_SERVICES = (
    "CONSULTA PRIORITARIA MEDICINA GENERAL",
    "CRECIMIENTO Y DESARROLLO",
    "TERAPIA FÍSICA",
    "FISIOTERAPEUTAS",
    "VEJEZ",
    "CITOLOGÍA",
    "FISIOTERAPIA",
)
CONSULTATION_TYPES = ("PRIMERA VEZ", "CONTROL")
# Document types with digit-only numbers. Others, such as passports, may contain letters.
NUMERIC_DOCUMENT_TYPES = ("CC", "TI", "RC", "NV", "CE")


def read_booking_sheets(sources: Sources, landed: TimeWindow = ALL_HISTORY) -> Sheets:
    """Read the booking sheets, deriving ``site`` from the file name prefix."""
    rows = sources.uploads("bookings", landed).withColumn(
        "site", before_first("file_name", "_")
    )
    return Sheets(rows).numbered(0)


def read_booking_rows(sources: Sources, landed: TimeWindow = ALL_HISTORY) -> DataFrame:
    """Read all data rows, parsing the key and ``visit_date`` and leaving other cells as strings."""
    rows = read_booking_sheets(sources, landed).by_heading(
        booking_id="id",
        requested="fecha_solicitud_cita",
        service="servicio",
        desired="fecha_deseada",
        visit="fechainiciocita",
        professional="profesional",
        consultation_type="tipoconsulta",
        document_type="tipoidentificacion",
        document="numeroidentificacion",
        patient_name="title",
        sex="sexo",
        status="estado_cita",
        procedure="cups",
    )
    return rows.withColumns(
        {
            "booking_id": as_identifier("booking_id"),
            "requested_on": as_date("requested"),
            "visit_date": as_date("visit"),
        }
    )


def booking_sheets_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Clean the site bookings, then upsert the patients and the bookings.

    Sites resend a booking whenever it changes, so the latest upload takes precedence. Patients
    that appear only in a superseded version are still loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    service = trimmed(before_first(F.upper("service"), ":"))
    standard_service = relabel_by_pattern(
        F.col("service"), {name: name for name in STANDARD_SERVICES}
    )
    consultation_type = F.upper("consultation_type")
    is_known_type = consultation_type.isin(*CONSULTATION_TYPES)
    bookings = materialize(
        read_booking_rows(Sources(spark, source_dir), landed)
        .withColumns(
            {"service": fill_null(service, ""), "document_type": _document_type()}
        )
        .select(
            "upload_id",
            "row_no",
            *BOOKING_KEY,
            standard_service.alias("service"),
            F.coalesce(as_date("desired"), spelled_out_day("desired")).alias(
                "desired_on"
            ),
            "visit_date",
            F.when(is_known_type, consultation_type)
            .otherwise("")
            .alias("consultation_type"),
            "document_type",
            fill_null(_document_number(), NO_DATA).alias("document_number"),
            fill_null(replace_values(F.upper("sex"), SEXES), "").alias("sex"),
            fill_null(upper_unaccented("status"), NO_DATA).alias("status"),
            first_match(F.upper("procedure"), LEADING_PROCEDURE_CODE_PATTERN).alias(
                "procedure_code"
            ),
            F.upper("patient_name").alias("patient_name"),
            PRECEDENCE,
        )
    )
    merge_patients(
        warehouse, bookings.withColumn("birth_date", F.lit(None).cast("date"))
    )
    merged = warehouse.merge(BOOKINGS, deduplicate_by_precedence(bookings, BOOKING_KEY))
    return merged.drop("patient_name", PRECEDENCE)


def _document_type() -> Column:
    normalized = F.replace(F.upper("document_type"), F.lit("."))
    return fill_null(relabel_by_pattern(normalized, {"CÉD": "CC"}), "")


def _document_number() -> Column:
    number = F.upper(as_identifier("document"))
    digits = first_match(F.replace(number, F.lit(".")), "[0-9]+")
    return F.when(
        F.col("document_type").isin(*NUMERIC_DOCUMENT_TYPES), digits
    ).otherwise(number)
