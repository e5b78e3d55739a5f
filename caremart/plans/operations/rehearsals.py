"""Acceptance scenarios that exercise a load over a fixed sequence of runs.

Run them against an empty warehouse to validate a release or a new cluster. They intentionally
repeat work and use fixed dates. Schedulers should call the underlying jobs instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.plans.clinical.events import EVENT_FACT
from caremart.plans.dimensions.code_lists import code_list_dims_refresh
from caremart.plans.operations.nightly import nightly_warehouse_run, run_pending_loads
from caremart.plans.operations.reloads import event_window_reload
from caremart.plans.pharmacy.facts import (
    REQUEST_LOG,
    WITHDRAWN_CONDITION,
    request_lines,
)
from caremart.plans.scheduling.no_shows import no_show_history_incremental
from caremart.sinks import Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

REHEARSAL_NIGHT = "rehearsal"
# (recorded, arrival) windows for an initial load and two reloads with a 15-day lookback.
QUARTERLY_RELOADS = (
    (ALL_HISTORY, TimeWindow.of(end="2024-01-01")),
    (TimeWindow.of("2023-12-17", "2024-04-01"), TimeWindow.of(end="2024-04-01")),
    (TimeWindow.of("2024-03-17"), ALL_HISTORY),
)
# Half-year windows, each overlapping the previous one by 15 days.
HALF_YEAR_WINDOWS = (
    TimeWindow.of(end="2023-07-01"),
    TimeWindow.of("2023-06-16", "2024-01-01"),
    TimeWindow.of("2023-12-17"),
)
YEAR_WINDOWS = (TimeWindow.of(end="2024-01-01"), TimeWindow.of("2024-01-01"))


def rehearse_resumed_night(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stop a nightly run between staging and merging the events, then resume it in a second run."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_pending_loads(
        Sources(spark, source_dir), warehouse, REHEARSAL_NIGHT, EVENT_FACT.name
    )
    return nightly_warehouse_run(spark, source_dir, warehouse.root.uri, REHEARSAL_NIGHT)


def rehearse_repeated_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the code-list dimensions twice to show that the refresh is idempotent."""
    warehouse_uri = Warehouse(spark, warehouse_dir).root.uri
    code_list_dims_refresh(spark, source_dir, warehouse_uri)
    return code_list_dims_refresh(spark, source_dir, warehouse_uri)


def rehearse_quarterly_reloads(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay three past event register loads to show which late-arriving events they miss."""
    warehouse_uri = Warehouse(spark, warehouse_dir).root.uri
    for load_no, (recorded_window, arrival_window) in enumerate(QUARTERLY_RELOADS):
        register = event_window_reload(
            spark, source_dir, warehouse_uri, recorded_window, arrival_window, load_no
        )
    return register


def rehearse_attendance_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill attendance totals in three overlapping runs, equivalent to a single full load."""
    warehouse_uri = Warehouse(spark, warehouse_dir).root.uri
    for run_no, window in enumerate(HALF_YEAR_WINDOWS, 1):
        totals = no_show_history_incremental(
            spark, source_dir, warehouse_uri, window, run_no
        )
    return totals


def rehearse_request_purge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    condition: str = WITHDRAWN_CONDITION,
) -> DataFrame:
    """Append pharmacy request lines in two yearly batches, then delete matching rows from both."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for window in YEAR_WINDOWS:
        warehouse.append(REQUEST_LOG, request_lines(sources, window))
    return warehouse.delete(REQUEST_LOG, condition)
