"""Unpivot finance workbooks from one column per month to one row per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import (
    as_date,
    as_identifier,
    as_number,
    as_whole_number,
    cell_at,
)
from caremart.functions.dates import abbreviated_month, parse_year_month
from caremart.functions.rules import label_by_value, fill_null
from caremart.functions.text import before_first, snake_name
from caremart.operators.joins import join_aggregate
from caremart.operators.ranking import latest_per_key
from caremart.operators.running import forward_fill
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE
from caremart.sources.workbooks import Sheets, unpivot, unpivot_from
from caremart.time_window import ALL_HISTORY, TimeWindow

PROFIT_AND_LOSS = Table(
    "fact_profit_loss",
    key=("upload_id", "sheet_no", "row_no", "cell_no"),
    split_by="business_unit",
)
BILLING = Table(
    "fact_billing",
    key=("client", "month", "service", "contract_type"),
    ranked_by=PRECEDENCE,
)
CONTRACT_CLASSES = Table("dim_contract_class", key=("classification",))
BUDGET = Table("fact_commercial_budget", key=("upload_id", "row_no", "cell_no"))

BUDGET_SHEET = "Ppto"
# Rows of the profit-and-loss statement that aggregate other rows.
SUBTOTALS = (
    "Ingresos Netos",
    "Costos Totales",
    "Utilidad bruta",
    "% Margen",
    "Gastos Totales",
    "Utilidad Operativa",
    "EBITDA Ajustado",
)
# Maps the billing workbook's new-business classifications to their budget labels.
BUDGET_CLASSES = {
    "NUEVO PROGRAMA": "NUEVOS PROGRAMAS",
    "NUEVA REGION": "NUEVAS REGIONES",
    "NUEVO CONTRATO": "NUEVOS CONTRATOS",
}


def profit_loss_unpivot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load two years of monthly P&L amounts per business unit, cost centre and line item.

    Each workbook is named after its business unit and has one sheet per cost centre. Subtotals are
    excluded to avoid double counting. Blank amounts become 0 and unparseable amounts become null.
    """
    sheets = Sheets(
        Sources(spark, source_dir).uploads("profit_loss", landed), heading_row=9
    )
    line_items = (
        sheets.where(F.col("sheet_name") != BUDGET_SHEET)
        .with_labels(abbreviated_month)
        .withColumn("concept", cell_at(0))
        .where(~F.col("concept").isin(*SUBTOTALS))
    )
    monthly_amounts = unpivot(line_items, range(1, 25)).select(
        *PROFIT_AND_LOSS.key,
        before_first("file_name", "_").alias("business_unit"),
        F.col("sheet_name").alias("cost_centre"),
        "concept",
        F.col("label").alias("month"),
        as_number(fill_null("cell", "0")).alias("amount"),
    )
    return Warehouse(spark, warehouse_dir).merge(PROFIT_AND_LOSS, monthly_amounts)


def billing_sheets_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Upsert billed amounts per client, service, contract type and month.

    Later uploads take precedence. The client name appears only on the client's first row, so it is
    forward-filled. The tax id is sparsely populated, so it is joined onto all of the client's rows.
    """
    sheets = Sheets(
        Sources(spark, source_dir).uploads("billing", landed), heading_row=4
    )
    units_row = sheets.heading_row + 1
    line_items = (
        sheets.numbered(0)
        .with_labels(_parse_billing_month)
        .where(F.col("row_no") > units_row)
        .withColumn("client", F.upper(cell_at(1)))
        .select("upload_id", "row_no", "client", "cells", "layout", PRECEDENCE)
    )
    line_items = forward_fill(line_items, ["upload_id"], ["row_no"], "client")
    line_items = line_items.where(~F.col("client").eqNullSafe("TOTALES"))
    tax_ids = (
        line_items.dropna(subset="client")
        .groupBy("upload_id", "client")
        .agg(F.min(as_identifier(cell_at(0))).alias("tax_id"))
    )
    enriched = join_aggregate(line_items, tax_ids, ["upload_id", "client"]).withColumns(
        {
            "service": cell_at(2),
            "classification": label_by_value(F.upper(cell_at(3)), BUDGET_CLASSES),
            "contract_type": cell_at(4),
        }
    )
    monthly_amounts = unpivot_from(enriched, 5).select(
        "upload_id",
        "row_no",
        "cell_no",
        "tax_id",
        "client",
        F.col("label").alias("month"),
        "service",
        "classification",
        "contract_type",
        as_number("cell").alias("amount"),
        PRECEDENCE,
    )
    deduplicated = latest_per_key(
        monthly_amounts, BILLING.key, PRECEDENCE, -F.col("cell_no")
    )
    return Warehouse(spark, warehouse_dir).merge(BILLING, deduplicated).drop(PRECEDENCE)


def commercial_budget_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the year's monthly sales targets for the three new-business classifications.

    Each upload is stored as a separate version of the budget.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = Sheets(Sources(spark, source_dir).uploads("budget", landed), heading_row=1)
    budget_rows = (
        sheets.numbered(0).with_labels(as_date).where(F.col("row_no").between(2, 4))
    )
    monthly_targets = unpivot(budget_rows, range(2, 14)).select(
        *BUDGET.key,
        F.upper(cell_at(0)).alias("classification"),
        F.col("label").alias("month"),
        as_whole_number("cell").alias("amount"),
        PRECEDENCE,
    )
    staged = warehouse.stage(BUDGET, monthly_targets)
    warehouse.merge(
        CONTRACT_CLASSES, staged.select("classification").dropna().distinct()
    )
    return warehouse.merge_staged(BUDGET).drop(PRECEDENCE)


def _parse_billing_month(heading: Column) -> Column:
    """The month in a heading like 'FACTURACIÓN MAYO 2023', however it is spaced."""
    compact = F.replace(snake_name(heading), F.lit("_"))
    regex = r"\A(?:facturacion)?([a-z]+)([0-9]{4})\z"
    return parse_year_month(
        F.regexp_extract(compact, regex, 2), F.regexp_extract(compact, regex, 1)
    )
