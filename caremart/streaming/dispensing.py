"""Streaming join of pharmacy dispensing lines to prescriptions.

A watermarked stream-stream join would silently drop late data. Instead, both sides are stored in
tables partitioned by month, and each batch is joined against the months that could contain matches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.functions.dates import elapsed_minutes, truncate_to_month
from caremart.operators.frames import stack
from caremart.operators.joins import salted_join, anti_join
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.streaming.feeds import Feed, run_streaming_job
from caremart.streaming.sinks import (
    append_batch,
    build_checkpointed_writer,
    create_empty_batch,
)
from caremart.time_window import TimeWindow, merge_windows

DISPENSING_MATCHES = Table("fact_dispensing_match", key=("formulation_id", "detail_id"))
PRESCRIBED_DRUGS = Table("streamed_prescribed_drug", dated_by="recorded_at")
DISPENSED_DRUGS = Table("streamed_handed_out_drug", dated_by="requested_at")
_BATCH_STAGING = Table("streamed_pharmacy_batch")

DRUG_JOIN_KEY = ("event_id", "drug_code")
FORMULATION_COLUMNS = ("formulation_id", *DRUG_JOIN_KEY, "quantity", "recorded_at")
DISPENSING_LINE_COLUMNS = (
    "detail_id",
    *DRUG_JOIN_KEY,
    "status",
    "dispensed",
    "requested_at",
)
DISPENSED_STATUSES = ("DT", "DP")
PRESCRIPTION_VALIDITY = timedelta(days=30)


def stream_dispensing_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join dispensed lines to prescriptions on event and drug, and append the matches.

    A prescription is valid for 30 days. ``delay_minutes`` is how long the patient waited. Either
    side may arrive arbitrarily late, and redelivered lines do not produce duplicate matches.
    """
    feeds = [
        Feed("formulations", "recorded_at", FORMULATION_COLUMNS),
        Feed("dispensations", "requested_at", DISPENSING_LINE_COLUMNS),
    ]
    sources = Sources(spark, source_dir)
    return run_streaming_job(
        sources, warehouse_dir, DISPENSING_MATCHES, feeds, keep_matches
    )


def keep_matches(
    warehouse: Warehouse, formulations: DataFrame, dispensations: DataFrame
) -> DataStreamWriter:
    """Build a writer that joins the two streams and appends to ``DISPENSING_MATCHES``."""
    dispensed = dispensations.where(F.col("status").isin(*DISPENSED_STATUSES))
    combined_df = stack(
        [
            formulations.select(*FORMULATION_COLUMNS),
            dispensed.select(*DISPENSING_LINE_COLUMNS),
        ]
    )
    prescribed, lines = _split_batch(create_empty_batch(combined_df))
    warehouse.declare(PRESCRIBED_DRUGS, prescribed.schema)
    warehouse.declare(DISPENSED_DRUGS, lines.schema)
    warehouse.declare(
        DISPENSING_MATCHES, join_valid_prescriptions(prescribed, lines).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _match_batch(
            warehouse, warehouse.stage(_BATCH_STAGING, batch_df.distinct()), batch_id
        )

    return build_checkpointed_writer(
        warehouse,
        DISPENSING_MATCHES,
        combined_df.where(F.col("drug_code") != 0),
        process_batch,
    )


def join_valid_prescriptions(prescribed: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to the prescriptions valid at request time, salting the join key to avoid skew."""
    prescribed_at = F.col("recorded_at")
    requested_at = F.col("requested_at")
    return (
        salted_join(lines, prescribed, DRUG_JOIN_KEY, by="detail_id", how="inner")
        .where(
            requested_at.between(
                prescribed_at, prescribed_at + F.lit(PRESCRIPTION_VALIDITY)
            )
        )
        .select(
            *DISPENSING_MATCHES.key,
            *DRUG_JOIN_KEY,
            "quantity",
            "dispensed",
            elapsed_minutes(prescribed_at, requested_at).alias("delay_minutes"),
        )
    )


def _match_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
    """Append matches before their inputs, so a retried batch never matches its own stored rows."""
    if not (windows := _get_match_windows(batch_df)):
        return
    existing_prescribed = stack(
        [warehouse.read(PRESCRIBED_DRUGS, window) for window in windows]
    )
    existing_lines = stack(
        [warehouse.read(DISPENSED_DRUGS, window) for window in windows]
    )
    prescribed, lines = _split_batch(batch_df)
    prescribed = anti_join(prescribed, existing_prescribed, ["formulation_id"])
    lines = anti_join(lines, existing_lines, ["detail_id"])
    matches = join_valid_prescriptions(
        existing_prescribed.unionByName(prescribed), lines
    ).unionByName(join_valid_prescriptions(prescribed, existing_lines))
    append_batch(warehouse, DISPENSING_MATCHES, matches, batch_id)
    sides = [(PRESCRIBED_DRUGS, prescribed), (DISPENSED_DRUGS, lines)]
    run_concurrently(
        warehouse.spark, lambda side: append_batch(warehouse, *side, batch_id), sides
    )


def _split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        batch_df.dropna(subset="formulation_id").select(*FORMULATION_COLUMNS),
        batch_df.dropna(subset="detail_id").select(*DISPENSING_LINE_COLUMNS),
    )


def _get_match_windows(batch_df: DataFrame) -> list[TimeWindow]:
    """Return the time windows that could contain matches for the batch.

    Windows are built per month, so a row that is years late only adds the range around its month.
    """
    months = (
        batch_df.select(truncate_to_month(F.coalesce("recorded_at", "requested_at")))
        .dropna()
        .distinct()
    )
    month_windows = [TimeWindow.month(month) for (month,) in months.collect()]
    return merge_windows(
        window.widened(PRESCRIPTION_VALIDITY) for window in month_windows
    )
