"""Staff attrition by site, unit, role and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date
from caremart.functions.rules import relabel_by_pattern
from caremart.operators.frames import each
from caremart.plans.workforce.rosters import split_position
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.workbooks import Sheets

ATTRITION = Table(
    "fact_attrition",
    key=("left_on", "contract_type", "site", "unit", "role_level", "role", "reason"),
)

NOT_REPORTED = "NO REPORTA"
SITES = {"ADMIN": "ADMINISTRATIVA", "TRABAJO EN": "TRABAJO EN CASA"}
UNITS = {
    "DOMICILIARIA": "UNIDAD DOMICILIARIA",
    "ESPECIALIZADA": "UNIDAD ESPECIALIZADA",
    "FINANCIERA": "FINANCIERA Y ADMINISTRATIVA",
    "PRIMARIA": "UNIDAD PRIMARIA",
    "TECNOLOG": "TECNOLOGÍA",
}


def attrition_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count departures by day, contract type, site, unit, role and reason, omitting staff names.

    A group can span several uploads, so every run reads the full history.
    """
    text_columns = {
        "contract_type": "tipo_de_contratacion",
        "site": "sede",
        "unit": "unidad_area",
        "position": "funcion",
        "reason": "motivo_de_retiro|tipo_de_desvinculacion",
    }
    attrition_df = (
        Sheets(Sources(spark, source_dir).uploads("leavers"))
        .numbered(0)
        .by_heading(left="fecha_de_retiro", **text_columns)
        .withColumns({"left_on": as_date("left"), **each(F.upper, *text_columns)})
        .dropna(subset="left_on")
        .fillna(dict.fromkeys(text_columns, "") | {"reason": NOT_REPORTED})
        .groupBy(
            "left_on",
            "contract_type",
            relabel_by_pattern(F.col("site"), SITES).alias("site"),
            relabel_by_pattern(F.col("unit"), UNITS).alias("unit"),
            *split_position(F.col("position"), no_level=NOT_REPORTED),
            "reason",
        )
        .agg(F.count("*").alias("departures"))
    )
    return Warehouse(spark, warehouse_dir).merge(ATTRITION, attrition_df)
