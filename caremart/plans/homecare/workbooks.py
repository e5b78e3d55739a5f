"""Load home-care authorization and visit schedule workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier, as_whole_number, cell_at
from caremart.functions.rules import label_by_pattern
from caremart.functions.text import null_if_empty
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

AUTHORIZATIONS = Table("fact_authorization", key=("upload_id", "row_no"))
HOME_AGENDA = Table("fact_home_agenda", key=("upload_id", "row_no"))

# Column count of the authorization layout with separate document type and number columns.
SPLIT_PATIENT_WIDTH = 19
CARE_AREAS = {"auxiliar de enfermeria": "ENFERMERÍA", "terap": "RHB"}


def authorization_sheets_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load authorized services from either of the insurer's two export layouts.

    The wider layout splits the patient's document across two cells, shifting later columns right
    by one. The layout is detected from the header row because data rows may have fewer cells.
    """
    sheets = Sheets(
        Sources(spark, source_dir).uploads("authorizations", landed)
    ).numbered(0)
    is_split_layout = F.col("layout").eqNullSafe(SPLIT_PATIENT_WIDTH)

    def get_shifted_cell(position: int) -> Column:
        return cell_at(is_split_layout.cast("int") + position)

    patient_document = F.concat_ws(" ", cell_at(1), F.when(is_split_layout, cell_at(2)))
    authorizations = sheets.with_layout(F.size("cells")).select(
        "upload_id",
        "row_no",
        as_date(cell_at(0)).alias("issued_on"),
        null_if_empty(patient_document).alias("patient"),
        get_shifted_cell(2).alias("patient_name"),
        get_shifted_cell(3).alias("site"),
        get_shifted_cell(6).alias("authorization_no"),
        get_shifted_cell(7).alias("status"),
        get_shifted_cell(9).alias("procedure_code"),
        as_whole_number(get_shifted_cell(11)).alias("quantity"),
    )
    return Warehouse(spark, warehouse_dir).merge(AUTHORIZATIONS, authorizations)


def home_agenda_sheets_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load planned home visits and classify each as nursing, rehabilitation or medicine."""
    sheets = Sheets(
        Sources(spark, source_dir).uploads("home_agendas", landed)
    ).numbered(0)
    planned_visits = sheets.by_heading(
        patient="no_documento",
        professional="documento_profesional",
        planned="fecha_programado",
        product="producto",
        status="estado",
        profile="perfil_profesional",
    ).select(
        "upload_id",
        "row_no",
        as_identifier("patient").alias("patient_document"),
        as_identifier("professional").alias("professional_document"),
        as_date("planned").alias("planned_on"),
        "product",
        "status",
        label_by_pattern(F.col("profile"), CARE_AREAS, "MÉDICA").alias("area"),
    )
    return Warehouse(spark, warehouse_dir).merge(HOME_AGENDA, planned_visits)
