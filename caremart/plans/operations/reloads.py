"""Reload a recent time window to capture late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.time_window import ALL_HISTORY, TimeWindow

EVENT_REGISTER = Table("fact_event_register", dated_by="recorded_at")


def event_window_reload(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: TimeWindow = ALL_HISTORY,
    arrived: TimeWindow = ALL_HISTORY,
    load_no: int = 0,
) -> DataFrame:
    """Overwrite the register's events recorded in ``window``, and tag them with ``load_no``.

    Rows outside the window are unchanged, so an event that arrives after the last reload covering
    its date stays missing until a wider window is reloaded. Use ``arrived`` to replay a past run
    by excluding events that had not yet reached the replica.
    """
    recorded_events = Sources(spark, source_dir).within(
        "care_events", "recorded_at", window
    )
    arrived_events = recorded_events.where(arrived.holds("arrived_at"))
    df = arrived_events.select(
        "event_id", "patient_id", "recorded_at", F.lit(load_no).alias("load_no")
    )
    return Warehouse(spark, warehouse_dir).replace_window(EVENT_REGISTER, df, window)
