"""Report comparing actual billing with the commercial budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_month
from caremart.operators.frames import stack
from caremart.plans.finance import statements
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources.precedence import PRECEDENCE
from caremart.time_window import ALL_HISTORY, TimeWindow

BILLING_VS_BUDGET = Table("billing_vs_budget")
CLASS_MONTH_KEY = ("classification", "month")


def billing_vs_budget(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Refresh billing and budget, then compare monthly and year-to-date totals per classification.

    Only the latest version of a month's budget is used, even if it is blank. ``landed`` selects
    the uploads to load; the report always covers all stored data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loads = (statements.billing_sheets_load, statements.commercial_budget_load)
    run_concurrently(
        spark, lambda load: load(spark, source_dir, warehouse.root.uri, landed), loads
    )
    df = attainment(
        warehouse.read(statements.BILLING), warehouse.read(statements.BUDGET)
    )
    return warehouse.replace(BILLING_VS_BUDGET, df, allow_empty=True)


def attainment(billing: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute budget attainment for each classification and month in either fact table.

    A null classification is treated as its own group.
    """
    monthly_billing = billing.groupBy(*CLASS_MONTH_KEY).agg(
        F.sum("amount").alias("billed"),
        F.count_distinct(F.when(F.isnotnull("amount"), F.col("client"))).alias(
            "clients"
        ),
    )
    monthly_budgets = (
        budgets.dropna(subset="month")
        .groupBy("classification", truncate_to_month("month").alias("month"))
        .agg(
            F.max_by("amount", F.struct(PRECEDENCE, -F.col("cell_no"))).alias("budget")
        )
    )
    ytd_window = Window.partitionBy("classification", F.year("month")).orderBy("month")
    return (
        stack([monthly_billing, monthly_budgets])
        .groupBy(*CLASS_MONTH_KEY)
        .agg(
            F.zeroifnull(F.max("billed")).alias("billed"),
            F.zeroifnull(F.max("clients")).alias("clients"),
            F.max("budget").alias("budget"),
        )
        .withColumns(
            {
                "attainment": F.try_divide("billed", "budget"),
                "billed_ytd": F.sum("billed").over(ytd_window),
                "budget_ytd": F.sum(F.zeroifnull("budget")).over(ytd_window),
            }
        )
    )
