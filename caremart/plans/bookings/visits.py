"""Load the site visit logs, which share a column order but differ in headers and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier
from caremart.functions.rules import fill_null, replace_values, replace_substrings
from caremart.functions.text import remove_non_ascii, trimmed
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

VISITS = Table("fact_site_visit", key=("upload_id", "row_no"))
DROPPED_VISIT_ROWS = Table("audit_dropped_visit_rows", key=("upload_id",))

PHYSICAL_THERAPY = "TERAPIA FÍSICA"
SERVICE_REPLACEMENTS = {
    "CONSULTA PREFERENTE": "",
    "CONSULTA PRIORITARIA": "",
    "FONOAUDIOLOGIA": "TERAPIA DE LENGUAJE",
    "FISIOTERAPIA": PHYSICAL_THERAPY,
}
STATUSES = {
    "Asistió": "ASISTIDO",
    "No asistió": "NO ASISTIDO",
    "Cancelada": "CANCELADO",
    "Reprogramada": "REPROGRAMADA",
}


def visit_sheets_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load all visit logs into one fact table with standardized service and status labels.

    Sites only record a status when something went wrong, so a blank defaults to attended. Rows
    without a professional or a patient cannot be billed, so they are dropped and counted in
    ``audit_dropped_visit_rows``.
    """
    sheets = Sheets(Sources(spark, source_dir).uploads("visits", landed)).numbered(0)
    raw_visits = sheets.by_position(
        site=0,
        service=1,
        requested=2,
        visit=3,
        professional=4,
        visit_type=5,
        document_type=6,
        document=7,
        status=8,
        procedures=9,
    )
    is_billable = F.col("professional").isNotNull() & F.col("document").isNotNull()
    service = trimmed(replace_substrings(F.upper("service"), SERVICE_REPLACEMENTS))
    is_first_session = service.contains(PHYSICAL_THERAPY) & F.col(
        "visit_type"
    ).contains("Primera vez")
    visits = raw_visits.where(is_billable).select(
        "upload_id",
        "row_no",
        "site",
        F.when(is_first_session, f"{PHYSICAL_THERAPY} 1RA VEZ")
        .otherwise(service)
        .alias("service"),
        F.coalesce(as_date("requested"), as_date("visit")).alias("requested_on"),
        as_date("visit").alias("visit_date"),
        "professional",
        fill_null(F.substring(remove_non_ascii("document_type"), 1, 2), "CC").alias(
            "document_type"
        ),
        as_identifier("document").alias("document_number"),
        fill_null(replace_values(F.col("status"), STATUSES), "ASISTIDO").alias(
            "status"
        ),
        "procedures",
    )
    audit_counts = raw_visits.groupBy("upload_id").agg(
        F.count("*").alias("data_rows"), F.count_if(~is_billable).alias("dropped_rows")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.merge_all({VISITS: visits, DROPPED_VISIT_ROWS: audit_counts})[
        VISITS
    ]
