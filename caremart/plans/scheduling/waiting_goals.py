"""Waiting time goals agreed with clients, and compliance reporting against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import as_identifier, as_number
from caremart.functions.dates import truncate_to_month
from caremart.functions.text import trimmed
from caremart.plans.operations.workbook_files import WorkbookFeed
from caremart.plans.scheduling.appointments import appointment_fact_load
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE
from caremart.sources.workbooks import Sheets
from caremart.time_window import ALL_HISTORY, TimeWindow

AGREEMENT_KEY = ("client", "procedure_code")
WAITING_GOALS = Table(
    "dim_waiting_goal", key=AGREEMENT_KEY, ranked_by=PRECEDENCE, bucketed=True
)
GOAL_COMPLIANCE = Table("waiting_goal_compliance")
_HEADINGS = dict(client="cliente", code="cups", name="procedimiento", goal="meta")


def _parse_goals(sheets: Sheets) -> DataFrame:
    return sheets.by_heading(**_HEADINGS).select(
        "upload_id",
        "row_no",
        F.upper("client").alias("client"),
        F.upper(as_identifier("code")).alias("procedure_code"),
        F.col("name").alias("procedure_name"),
        as_number("goal").alias("goal_days"),
        PRECEDENCE,
    )


GOAL_WORKBOOKS = WorkbookFeed(
    "waiting_goals",
    WAITING_GOALS,
    "goal_days",
    _parse_goals,
    "|".join(_HEADINGS.values()),
)


def waiting_goal_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Upsert the maximum acceptable wait in days for each client and procedure.

    A later upload overwrites a goal, even with a blank value. Goals it omits are left unchanged.
    """
    return GOAL_WORKBOOKS.load(
        Sources(spark, source_dir), Warehouse(spark, warehouse_dir), landed
    )


def waiting_goal_compliance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Refresh the appointments and the goals, then report each month's waits against the goals.

    The windows only limit the refresh; the report always covers all stored data. Client-procedure
    pairs without a goal are included, with nulls in the goal-dependent columns.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    windows_by_loader = {appointment_fact_load: window, waiting_goal_load: landed}
    appointments, goals = run_concurrently(
        spark,
        lambda loader: loader(
            spark, source_dir, warehouse.root.uri, windows_by_loader[loader]
        ),
        windows_by_loader,
    )
    return warehouse.replace(
        GOAL_COMPLIANCE, compute_goal_compliance(appointments, goals), allow_empty=True
    )


def compute_goal_compliance(appointments: DataFrame, goals: DataFrame) -> DataFrame:
    """Compute monthly waiting time statistics and goal compliance per client and procedure.

    Pre-aggregating by wait length before the join keeps large clients from becoming hot keys.
    """
    wait_days = F.col("wait_days")
    goal_days = F.col("goal_days")
    count = F.col("count")
    wait_counts = (
        appointments.where(wait_days >= 0)
        .withColumns(
            {
                "month": truncate_to_month("appointment_at"),
                "client": F.upper(trimmed("insurer")),
            }
        )
        .dropna(subset=list(AGREEMENT_KEY))
        .groupBy("month", *AGREEMENT_KEY, "wait_days")
        .count()
    )
    mean_wait_days = F.sum(wait_days * count) / F.sum(count)
    return (
        wait_counts.join(
            goals.select(*AGREEMENT_KEY, goal_days), list(AGREEMENT_KEY), "left"
        )
        .groupBy("month", *AGREEMENT_KEY)
        .agg(
            F.sum(count).alias("appointments"),
            mean_wait_days.alias("mean_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
            F.max(goal_days).alias("goal_days"),
            F.sum((wait_days <= goal_days).cast("int") * count).alias("within_goal"),
            (mean_wait_days <= F.max(goal_days)).alias("met"),
        )
    )
