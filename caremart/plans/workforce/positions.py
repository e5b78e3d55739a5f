"""Approved headcount by unit and role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_number
from caremart.plans.operations.workbook_files import WorkbookFeed
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

APPROVED_POSITIONS = Table(
    "fact_approved_position", key=("unit", "role"), ranked_by=PRECEDENCE, bucketed=True
)
_HEADINGS = dict(
    unit="unidad|area",
    role="cargo",
    positions="plazas_aprobadas",
    approved="fecha_de_aprobacion",
    remark="observaciones",
)


def _parse_positions(sheets: Sheets) -> DataFrame:
    return sheets.by_heading(**_HEADINGS).select(
        "upload_id",
        "row_no",
        F.upper("unit").alias("unit"),
        F.upper("role").alias("role"),
        as_number("positions").alias("positions"),
        as_date("approved").alias("approved_on"),
        "remark",
        PRECEDENCE,
    )


POSITION_WORKBOOKS = WorkbookFeed(
    "approved_positions",
    APPROVED_POSITIONS,
    "positions",
    _parse_positions,
    "|".join(_HEADINGS.values()),
)


def approved_positions_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the approved headcount per unit and role, which can include half positions.

    Uploads contain totals rather than increments, so a new value overwrites the earlier one.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return POSITION_WORKBOOKS.load(sources, warehouse, landed)
