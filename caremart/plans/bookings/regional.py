"""Appointments at the regional sites, exported from the insurer's own booking system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier
from caremart.functions.rules import fill_null, replace_values
from caremart.functions.text import first_match
from caremart.plans.dimensions.shared_patients import merge_patients
from caremart.plans.vocabulary import DOCUMENT_KEY, NO_DATA
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

REGIONAL_APPOINTMENTS = Table(
    "fact_regional_appointment",
    key=(
        "site",
        *DOCUMENT_KEY,
        "assigned_on",
        "visit_date",
        "procedure_code",
        "created_by",
    ),
    dated_by="visit_date",
    ranked_by=PRECEDENCE,
)

NAME_PARTS = {
    "given_name_1": "primer_nombre",
    "given_name_2": "segundo_nombre",
    "family_name_1": "ic_apellido",
    "family_name_2": "ic_apellido_soltero",
}
# This source abbreviates 'hombre' and 'mujer', so M means female here but male in other sources.
REGIONAL_SEXES = {"H": "MASCULINO", "M": "FEMENINO"}
STATUSES = {"ASISTIDOS": "ASISTIDAS", "NO ASISTIDOS": "NO ASISTIDAS"}


def read_regional_rows(sources: Sources, landed: TimeWindow = ALL_HISTORY) -> DataFrame:
    """Read the data rows of the regional workbooks as strings."""
    sheets = Sheets(sources.uploads("regional", landed)).numbered(0)
    return sheets.by_heading(
        site="sede_de_u_o",
        document_type="tip_doc_identifica",
        document="num_identificacion",
        sex="sexo",
        born="fecha_nacimiento",
        assigned="fecha_de_entrada",
        visit="fecha_citacion",
        desired="fecha_deseada",
        procedure="prestacion",
        created_by="creado_por",
        status="episodio",
        **NAME_PARTS,
    )


def regional_bookings_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Clean the regional appointments, then upsert the patients and the appointments.

    The export has no appointment ID, so the natural key is the site, patient, booking date, visit
    date, procedure code and booking user. Wait times are measured from the booking date.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return load_regional_appointments(sources, warehouse, landed).drop(
        "procedure", PRECEDENCE
    )


def load_regional_appointments(
    sources: Sources, warehouse: Warehouse, landed: TimeWindow
) -> DataFrame:
    """Merge the uploads within ``landed`` and return the fact table with raw ``procedure`` text."""
    name_parts = F.array(*NAME_PARTS)
    full_name = F.when(~F.exists(name_parts, F.isnull), F.array_join(name_parts, " "))
    trailing_code = first_match(F.upper("procedure"), r"[0-9]+[0-9A-Z_]\z")
    appointments = (
        read_regional_rows(sources, landed)
        .withColumns(
            {"assigned_on": as_date("assigned"), "visit_date": as_date("visit")}
        )
        .select(
            "upload_id",
            "row_no",
            F.upper("site").alias("site"),
            F.upper("document_type").alias("document_type"),
            F.upper(as_identifier("document")).alias("document_number"),
            full_name.alias("patient_name"),
            replace_values(F.col("sex"), REGIONAL_SEXES).alias("sex"),
            as_date("born").alias("birth_date"),
            "assigned_on",
            "visit_date",
            fill_null(trailing_code, NO_DATA).alias("procedure_code"),
            F.upper("created_by").alias("created_by"),
            replace_values(F.col("status"), STATUSES).alias("status"),
            F.datediff("visit_date", "assigned_on").alias("wait_days"),
            F.datediff(as_date("desired"), "assigned_on").alias("desired_wait_days"),
            "procedure",
            PRECEDENCE,
        )
    )
    deduplicated = deduplicate_by_precedence(appointments, REGIONAL_APPOINTMENTS.key)
    # The patient's document is part of the fact table's key, so deduplication drops no patients.
    merge_patients(warehouse, warehouse.stage(REGIONAL_APPOINTMENTS, deduplicated))
    return warehouse.merge_staged(REGIONAL_APPOINTMENTS)
