"""Load sales pipeline deals and the resulting contracts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_date, as_identifier, as_number, as_whole_number
from caremart.functions.text import ascii_folded, before_first
from caremart.operators.joins import join_aggregate
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

DEALS = Table("fact_deal", key=("upload_id", "row_no"))
DEAL_PHASES = Table("fact_deal_phase", key=("upload_id", "row_no", "phase"))
REPORTS = {
    DEALS: Table("reports/deals", format="csv"),
    DEAL_PHASES: Table("reports/deal_phases", format="csv"),
}
NEW_CONTRACTS = Table(
    "fact_new_contract",
    key=("tax_id", "programme", "billing_start", "monthly_income"),
    ranked_by=PRECEDENCE,
)
CONTRACTED_SERVICES = Table(
    "fact_new_contract_service",
    key=("tax_id", "programme", "service"),
    ranked_by=PRECEDENCE,
)

# Planned end of each of the seven phases, in days from the deal's start date.
PLANNED_PHASE_ENDS = [7, 14, 28, 42, 56, 70, 80]
FIRST_PHASE_CELL = 4
MAX_PHASE_DAYS = 9999
_DAYS_DECIMAL_TYPE = "decimal(36,26)"


def sales_phase_timeline(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load deals and their planned and actual phase end dates, then export both tables as CSV.

    Phase durations are fractional days, summed as exact decimals before truncation to whole days.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sheets = Sheets(Sources(spark, source_dir).uploads("deals", landed), heading_row=2)
    phase_cells = F.slice("cells", FIRST_PHASE_CELL + 1, len(PLANNED_PHASE_ENDS))
    deals = (
        sheets.numbered(0)
        .by_position(label=0, tax_id=1, company=2, started=3)
        .withColumns(
            {
                "tax_id": before_first("tax_id", "-"),
                "company": F.upper("company"),
                "started_on": as_date("started"),
                "days": F.transform(phase_cells, _parse_phase_days),
            }
        )
        .dropna(subset=["tax_id", "started_on"])
    )
    deal_cols = ["label", "tax_id", "company", "started_on"]
    durations = [
        F.zeroifnull(F.get("days", index)) for index in range(len(PLANNED_PHASE_ENDS))
    ]
    elapsed = F.array(
        *[total.cast("int") for total in accumulate(durations, _add_decimal_days)]
    )
    phases = deals.select("*", F.posexplode(elapsed).alias("index", "spent")).select(
        *DEALS.key,
        (F.col("index") + 1).alias("phase"),
        *deal_cols,
        F.date_add("started_on", F.get(F.lit(PLANNED_PHASE_ENDS), "index")).alias(
            "estimated_end"
        ),
        F.date_add("started_on", "spent").alias("real_end"),
    )
    merged = warehouse.merge_all(
        {DEALS: deals.select(*DEALS.key, *deal_cols), DEAL_PHASES: phases}
    )
    run_concurrently(
        spark, lambda table: warehouse.replace(REPORTS[table], merged[table]), REPORTS
    )
    return merged[DEAL_PHASES]


def new_contracts_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Load the signed contracts from a workbook's first sheet and their services from its second.

    Each service inherits its billing start date and classification from the client's first
    contract in the same workbook.
    """
    sheets = Sheets(Sources(spark, source_dir).uploads("new_contracts", landed))
    client_programme_cols = [
        as_identifier("tax_id").alias("tax_id"),
        ascii_folded(F.upper("programme")).alias("programme"),
    ]
    raw_contracts = sheets.numbered(0).by_heading(
        tax_id="nit",
        client="cliente",
        programme="programa",
        start="inicio_facturacion",
        income="ingreso_mes",
        classification="clasificacion",
    )
    contracts = raw_contracts.select(
        "upload_id",
        *client_programme_cols,
        F.upper("client").alias("client"),
        as_date("start").alias("billing_start"),
        as_number("income", "decimal(18,2)").alias("monthly_income"),
        F.upper("classification").alias("classification"),
        PRECEDENCE,
    )
    raw_services = sheets.numbered(1).by_heading(
        tax_id="nit", programme="programa", service="servicios", quantity="cantidades"
    )
    services = raw_services.select(
        "upload_id",
        "row_no",
        *client_programme_cols,
        "service",
        as_whole_number("quantity").alias("quantity"),
        PRECEDENCE,
    )
    client_key = ["upload_id", "tax_id"]
    client_terms = deduplicate_by_precedence(
        contracts.dropna(subset="tax_id"), client_key
    ).select(*client_key, "billing_start", "classification")
    latest_services = deduplicate_by_precedence(services, CONTRACTED_SERVICES.key)
    merged = Warehouse(spark, warehouse_dir).merge_all(
        {
            NEW_CONTRACTS: deduplicate_by_precedence(contracts, NEW_CONTRACTS.key),
            CONTRACTED_SERVICES: join_aggregate(
                latest_services, client_terms, client_key
            ),
        }
    )
    return merged[CONTRACTED_SERVICES].drop(PRECEDENCE)


def _parse_phase_days(cell: Column) -> Column:
    days = as_number(cell, _DAYS_DECIMAL_TYPE)
    return F.when(days.between(0, MAX_PHASE_DAYS), days)


def _add_decimal_days(total: Column, days: Column) -> Column:
    return (total + days).cast(_DAYS_DECIMAL_TYPE)
