"""Streaming audit of late-arriving care events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.functions.dates import truncate_to_day
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.streaming.feeds import Feed, run_streaming_job
from caremart.streaming.sinks import build_merge_writer

# An event is late if it arrives after the nightly load, and missed if after the weekly reload.
DELAY_THRESHOLDS = {
    "late_events": timedelta(days=1),
    "missed_events": timedelta(days=7),
}


def _aggregate_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "contract_code").agg(
        *[F.sum(name).alias(name) for name in ("events", *DELAY_THRESHOLDS)],
        F.max("last_arrived_at").alias("last_arrived_at"),
    )


ARRIVAL_AUDIT = Table(
    "audit_event_arrival",
    ("day", "contract_code"),
    dated_by="day",
    combined_by=_aggregate_arrivals,
)


def stream_late_event_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain total, late and missed event counts per day and contract.

    There is deliberately no watermark: it would drop the late events that the audit measures.
    """
    sources = Sources(spark, source_dir)
    feed = Feed(
        "care_events", "arrived_at", ("encounter_id", "recorded_at", "arrived_at")
    )
    job = partial(keep_arrival_audit, encounters=sources.table("encounters"))
    return run_streaming_job(sources, warehouse_dir, ARRIVAL_AUDIT, [feed], job)


def keep_arrival_audit(
    warehouse: Warehouse, events: DataFrame, encounters: DataFrame
) -> DataStreamWriter:
    """Build a writer that merges a stream of care events into ``ARRIVAL_AUDIT``."""

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        """Aggregate events before joining encounters, so long encounters do not become hot keys."""
        delay = F.col("arrived_at") - F.col("recorded_at")
        return (
            batch_df.groupBy(
                "encounter_id", truncate_to_day("recorded_at").alias("day")
            )
            .agg(
                F.count("*").alias("events"),
                *[
                    F.count_if(delay > F.lit(threshold)).alias(name)
                    for name, threshold in DELAY_THRESHOLDS.items()
                ],
                F.max("arrived_at").alias("last_arrived_at"),
            )
            .join(
                encounters.select("encounter_id", "contract_code"),
                "encounter_id",
                "left",
            )
            .fillna({"contract_code": 0})
        )

    return build_merge_writer(warehouse, ARRIVAL_AUDIT, events, prepare_batch)
