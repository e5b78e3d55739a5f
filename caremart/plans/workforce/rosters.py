"""Rosters of current and former employees and contractors of both organisations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier, as_money
from caremart.functions.rules import label_by_pattern, fill_null, relabel_by_pattern
from caremart.functions.text import after_first, before_first, trimmed, upper_first
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.workbooks import Sheets

STAFF_ROSTER = Table("dim_employee")
CONTRACTOR_ROSTER = Table("dim_contractor")

# The payroll workbook's four sheets: active and former staff of each organisation.
PAYROLL_SHEETS = (0, 1, 2, 3)
AFFILIATE_SHEETS = (2, 3)
ACTIVE_SHEETS = (0, 2)
SHEET_WITH_TITLE_ROW = 3
NOT_STATED = "S/D"
# Maps lowercase patterns for historical administrative department names to canonical names.
STAFF_UNITS = {
    "cultura|talento": "CULTURA Y TALENTO HUMANO",
    "financier": "VICEPRESIDENCIA FINANCIERA",
    "tecno|calidad": "TECNOLOGÍA",
    "comercial": "VICEPRESIDENCIA DE NEGOCIOS",
    "gerencia general": "UNIDAD ADMINISTRATIVA",
}

AFFILIATE_SINCE = date(2022, 10, 1)
CONTRACTOR_SITES = {"remot[oa]": "trabajo en casa", ",|;| y ": "varios"}
CONTRACTOR_UNITS = {
    "ADMINISTRATIVA|GERENCIA": "UNIDAD ADMINISTRATIVA",
    "DOMICILIARIA": "UNIDAD DOMICILIARIA",
    "PRIMARIA": "UNIDAD PRIMARIA",
    "ESPECIALIZADA": "UNIDAD ESPECIALIZADA",
}
# Rates below this threshold are assumed to be in thousands.
MIN_PLAUSIBLE_RATE = 500


def read_payroll_rows(sources: Sources) -> DataFrame:
    """Read the data rows of the payroll sheets as strings."""
    heading_row = F.when(F.col("sheet_no") == SHEET_WITH_TITLE_ROW, 1).otherwise(0)
    sheets = Sheets(sources.uploads("payroll"), heading_row).numbered(*PAYROLL_SHEETS)
    return sheets.by_heading(
        document="identific|cedula|documento",
        document_type="tipo_id",
        employee="empleado|nombre",
        position="cargo",
        branch="sucursal|sede",
        unit="unidad|area",
        joined="fecha_ingreso|fecha_de_ingreso_mda",
        left="fecha_retiro|fecha_de_retiro",
    )


def read_contractor_rows(sources: Sources) -> DataFrame:
    """Read the data rows of all contractor sheets as strings."""
    return Sheets(sources.uploads("contractors")).by_heading(
        document="id",
        contractor="apellidos_y_nombre|nombre_completo",
        started="inicio_contrato",
        site="sede",
        unit="unidad_de_negocio",
        signed_rate="valor_contrato",
        adjusted_rate="tarifa_ajustada*",
    )


def contractor_rate() -> Column:
    """Parse the adjusted rate, falling back to the signed one; both look like '$ 45.000 / hora'."""
    rate = F.coalesce(
        *[
            as_money(trimmed(before_first(name, " /")))
            for name in ("adjusted_rate", "signed_rate")
        ]
    )
    return (rate * F.when(rate < MIN_PLAUSIBLE_RATE, 1000).otherwise(1)).cast(
        "decimal(18,2)"
    )


def split_position(position: Column, no_level: str) -> list[Column]:
    """Split a position like 'Operativo - Auxiliar de enfermería' into ``role_level`` and ``role``."""
    has_level = position.contains("-")
    level = F.when(has_level, trimmed(before_first(position, "-"))).when(
        ~has_level, no_level
    )
    role = trimmed(F.coalesce(after_first(position, "-"), position))
    return [level.alias("role_level"), role.alias("role")]


def staff_roster_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the roster of active and former employees from all payroll workbooks.

    The affiliate has no role levels, so a dash in its position titles is not a delimiter.
    """
    sheet_no = F.col("sheet_no")
    position = F.col("position")
    is_affiliate = sheet_no.isin(*AFFILIATE_SHEETS)
    position = F.when(is_affiliate, F.replace(position, F.lit("-"))).otherwise(position)
    employees_df = (
        read_payroll_rows(Sources(spark, source_dir))
        .dropna(subset="document")
        .select(
            "upload_id",
            "sheet_no",
            "row_no",
            _organisation(is_affiliate),
            F.when(sheet_no.isin(*ACTIVE_SHEETS), "Activos")
            .otherwise("Retirados")
            .alias("status"),
            fill_null("document_type", "CC").alias("document_type"),
            as_identifier("document").alias("document_number"),
            "employee",
            *split_position(position, no_level="No reporta"),
            "branch",
            label_by_pattern(F.lower("unit"), STAFF_UNITS, F.upper("unit")).alias(
                "unit"
            ),
            F.coalesce(as_date("joined"), as_date("left")).alias("joined_on"),
            as_date("left").alias("left_on"),
        )
        .fillna(NOT_STATED)
    )
    return Warehouse(spark, warehouse_dir).replace(STAFF_ROSTER, employees_df)


def contractor_roster_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the contractor roster with standardised sites and units and a numeric rate.

    For the affiliate's contractors, ``joined_on`` is clamped to a minimum of ``AFFILIATE_SINCE``.
    """
    is_affiliate = F.col("sheet_name").contains("FILIAL")
    started_on = F.col("started_on")
    predates_affiliation = is_affiliate & (started_on < F.lit(AFFILIATE_SINCE))
    contractors_df = (
        read_contractor_rows(Sources(spark, source_dir))
        .dropna(subset=["document", "contractor"])
        .withColumn("started_on", as_date("started"))
        .select(
            "upload_id",
            "sheet_no",
            "row_no",
            _organisation(is_affiliate),
            F.substring(before_first("document", "."), 1, 20).alias("document_number"),
            "contractor",
            "started_on",
            F.when(predates_affiliation, F.lit(AFFILIATE_SINCE))
            .otherwise(started_on)
            .alias("joined_on"),
            upper_first(relabel_by_pattern(F.lower("site"), CONTRACTOR_SITES)).alias(
                "site"
            ),
            relabel_by_pattern(F.upper("unit"), CONTRACTOR_UNITS).alias("unit"),
            contractor_rate().alias("rate"),
        )
        .fillna("", subset=["site", "unit"])
    )
    return Warehouse(spark, warehouse_dir).replace(CONTRACTOR_ROSTER, contractors_df)


def _organisation(is_affiliate: Column) -> Column:
    return F.when(is_affiliate, "AFFILIATE").otherwise("MAIN").alias("organisation")
