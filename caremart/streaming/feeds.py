"""Run streaming jobs incrementally over the source data added since the last run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caremart.functions.dates import epoch_micros
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.storage import Location, create_scratch_location

REPLAY_BATCH_COUNT = 3
_DELIVERY_COLUMN = "delivery"

StreamJob = Callable[..., DataStreamWriter]


@dataclass(frozen=True)
class Feed:
    """One input of a streaming job.

    Attributes:
        table: The source table. Files may be added, but existing files must not change.
        arrival: The timestamp column that determines replay order in a trial run.
        columns: The columns to select.
        condition: An optional row filter.
    """

    table: str
    arrival: str
    columns: Sequence[str] = ("*",)
    condition: Column | None = None

    def needed(self, df: DataFrame) -> DataFrame:
        """Apply the feed's row filter and column selection to a batch or streaming DataFrame."""
        filtered_df = df if self.condition is None else df.where(self.condition)
        return filtered_df.select(*self.columns)


def run_streaming_job(
    sources: Sources,
    warehouse_dir: str | None,
    table: Table,
    feeds: Sequence[Feed],
    job: StreamJob,
) -> DataFrame:
    """Run ``job`` over all available data and return the ``table`` it maintains.

    ``job`` receives the warehouse and one streaming DataFrame per feed. The first run backfills
    the history in batches of bounded size, and later runs resume from the checkpoint.

    A trial run, without ``warehouse_dir``, cannot be resumed. It simulates incremental processing
    by replaying the source tables in a few batches, restarting the query before each.
    """
    warehouse = Warehouse(sources.spark, warehouse_dir)
    if warehouse_dir:
        _run_available_now(sources, warehouse, feeds, job)
    else:
        _replay(sources, warehouse, feeds, job)
    return warehouse.read(table)


def _run_available_now(
    sources: Sources, warehouse: Warehouse, feeds: Sequence[Feed], job: StreamJob
) -> None:
    streams = [feed.needed(sources.stream(feed.table)) for feed in feeds]
    job(warehouse, *streams).trigger(availableNow=True).start().awaitTermination()


def _replay(
    sources: Sources, warehouse: Warehouse, feeds: Sequence[Feed], job: StreamJob
) -> None:
    spark = sources.spark
    staging_root = create_scratch_location(spark, "deliveries")
    run_concurrently(
        spark,
        lambda feed: _split_into_batches(sources, feed, staging_root / feed.table),
        feeds,
    )
    replay_sources = Sources(spark, create_scratch_location(spark, "replay").uri)
    for partition in (f"{_DELIVERY_COLUMN}={i}" for i in range(REPLAY_BATCH_COUNT)):
        for feed in feeds:
            staging_dir = staging_root / feed.table
            input_dir = Location(spark, replay_sources.uri(feed.table))
            input_dir.create_folder()
            if partition in staging_dir.names():
                (staging_dir / partition).move_to(input_dir / partition)
        _run_available_now(replay_sources, warehouse, feeds, job)


def _split_into_batches(sources: Sources, feed: Feed, staging_dir: Location) -> None:
    """Partition rows into replay batches by arrival time; ties stay together and nulls go first."""
    history_df = feed.needed(sources.table(feed.table))
    arrival = epoch_micros(F.col(feed.arrival))
    probabilities = [i / REPLAY_BATCH_COUNT for i in range(1, REPLAY_BATCH_COUNT)]
    cutoffs = history_df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_index = sum(
        (F.when(arrival > cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(0)
    )
    history_df.withColumn(_DELIVERY_COLUMN, batch_index).write.parquet(
        staging_dir.uri, partitionBy=_DELIVERY_COLUMN
    )
