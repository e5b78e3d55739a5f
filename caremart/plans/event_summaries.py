"""Persisted monthly event aggregates for loads that depend on a patient's full history.

These loads read one narrow row per patient and month instead of every event. Events can arrive
arbitrarily late, so each summary tracks an arrival-time watermark and recomputes every month with
new events. Corrections to previously ingested rows only appear once their month, or the full
history, is reloaded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.dates import truncate_to_month
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow, merge_windows

_WATERMARK_KEY = "arrival_second"
_SECOND = timedelta(seconds=1)
# Reprocess the last day of arrivals to allow for replication lag. This also prevents an incorrect
# future timestamp from advancing the watermark past valid events.
_SETTLING_PERIOD = timedelta(days=1)


@dataclass(frozen=True)
class MonthlySummary:
    """A monthly aggregate ``table`` and the function that computes its rows for whole months."""

    table: Table
    summarise: Callable[[Sources, TimeWindow], DataFrame]

    def for_load(
        self, sources: Sources, warehouse: Warehouse, months: TimeWindow
    ) -> DataFrame:
        """Return the full-history summary, brought up to date for a load of ``months``.

        The table is not created if the warehouse only ever runs full loads, which don't need it.
        """
        if months == ALL_HISTORY and not warehouse.exists(self.table):
            return self.summarise(sources, months)
        return self.refresh(sources, warehouse, months)

    def refresh(
        self, sources: Sources, warehouse: Warehouse, months: TimeWindow
    ) -> DataFrame:
        """Recompute ``months`` and any months with new events, then return the whole table.

        The first run covers all history. The watermark is committed with the last window, so an
        interrupted refresh does not skip events.
        """
        watermark = warehouse.mark(self.table, _WATERMARK_KEY)
        since = None if watermark is None else datetime.min + watermark * _SECOND
        new_events = sources.within("care_events", "arrived_at", TimeWindow(since))
        monthly_df = new_events.groupBy(truncate_to_month("recorded_at")).agg(
            F.max("arrived_at")
        )
        latest_arrivals = {
            month: ts for month, ts in monthly_df.collect() if month and ts
        }
        until = min(
            max(latest_arrivals.values(), default=since or datetime.min),
            datetime.now() - _SETTLING_PERIOD,
        )
        stale_windows = (
            merge_windows([months, *map(TimeWindow.month, latest_arrivals)])
            if since
            else [ALL_HISTORY]
        )
        checkpoint = {_WATERMARK_KEY: (until - datetime.min) // _SECOND}
        for window in stale_windows:
            watermarks = checkpoint if window == stale_windows[-1] else None
            warehouse.replace_window(
                self.table, self.summarise(sources, window), window, watermarks
            )
        return warehouse.read(self.table)
