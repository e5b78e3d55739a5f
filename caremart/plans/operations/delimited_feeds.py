"""Load delimited feed files of any size from a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.functions.cells import as_date
from caremart.operators.frames import stack
from caremart.plans.dimensions import places
from caremart.plans.finance import claims, market
from caremart.plans.operations.lineage import with_stored_row_counts
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sinks.audit import LoadMetrics, LoadMetricsObserver, record_loads
from caremart.sources.delimited import Dialect, ParsedLines, scan_files
from caremart.sources.drops import list_feed, filter_unloaded_files
from caremart.sources.files import file_named
from caremart.storage import materialize

LOADED_FILES = Table("loaded_delimited_file", key=("file_id",))
_LOADED_FILES_SCHEMA = """
    file_id long, folder string, file_name string, landed_at timestamp_ntz, load_no int,
    rows_read long, rows_rejected long, data_date date"""


@dataclass(frozen=True)
class DelimitedFeed:
    """Configuration for the feed in one subfolder of the landing directory.

    Attributes:
        folder: The subfolder name.
        dialect: The format of the feed's files.
        store: Merges parsed lines into the warehouse and quarantines rejected lines.
        tables: The target tables populated by the feed.
        data_date: Returns the expression for a line's business date.
        is_wanted: Returns the predicate on ``file_name`` that selects the feed's files.
    """

    folder: str
    dialect: Dialect
    store: Callable[[Warehouse, ParsedLines], DataFrame]
    tables: tuple[Table, ...]
    data_date: Callable[[], Column] = lambda: F.lit(None).cast("date")
    is_wanted: Callable[[], Column] = file_named


FEEDS = (
    DelimitedFeed(
        "claims",
        claims.CLAIM_FILE_DIALECT,
        claims.store_claims,
        (claims.CLAIMS,),
        lambda: as_date("visit_date"),
    ),
    DelimitedFeed(
        "segments",
        market.SEGMENT_FILE_DIALECT,
        market.store_populations,
        tuple(market.POPULATIONS.values()),
        market.counted_month,
        market.is_segment_file,
    ),
    DelimitedFeed(
        "towns", places.TOWN_FILE_DIALECT, places.store_towns, (places.TOWNS,)
    ),
)


def delimited_feeds_run(
    spark: SparkSession, drop_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new claim, population and town files directly from ``drop_dir`` and audit each load.

    Each file is read once, with large files split across tasks. Invalid lines go to the feed's
    ``rejected_*`` table with a rejection reason. Each feed with new files gets a row in
    ``load_audit``. Files are registered last, so rerunning an interrupted load reuses its load
    number. A run with no new files is a no-op.

    Returns:
        One row per file loaded so far, with its read and rejected line counts, latest business
        date and stored row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.declare(LOADED_FILES, StructType.fromDDL(_LOADED_FILES_SCHEMA))
    registry = warehouse.read(LOADED_FILES)
    last_load_numbers = dict(registry.groupBy("folder").agg(F.max("load_no")).collect())

    def load_feed(
        feed: DelimitedFeed,
    ) -> tuple[tuple[str, str, LoadMetrics], DataFrame] | None:
        listing = list_feed(spark, drop_dir, feed.folder).where(feed.is_wanted())
        if (new_files := filter_unloaded_files(listing, registry)).isEmpty():
            return None
        load_no = last_load_numbers.get(feed.folder, 0) + 1
        load_metrics, file_metrics = _merge_feed_files(warehouse, feed, new_files)
        return (feed.folder, str(load_no), load_metrics), file_metrics.withColumn(
            "load_no", F.lit(load_no)
        )

    if load_results := list(filter(None, run_concurrently(spark, load_feed, FEEDS))):
        audit_records, file_entries = zip(*load_results)
        record_loads(warehouse, audit_records)
        registry = warehouse.merge(
            LOADED_FILES, stack(file_entries).select(*registry.columns)
        )
    report = registry.select(
        "file_id", "folder", "rows_read", "rows_rejected", "data_date"
    )
    return with_stored_row_counts(
        report, warehouse, [table for feed in FEEDS for table in feed.tables]
    )


def _merge_feed_files(
    warehouse: Warehouse, feed: DelimitedFeed, files: DataFrame
) -> tuple[LoadMetrics, DataFrame]:
    """Merge the files' lines into the warehouse and return load-level and per-file metrics."""
    is_valid = F.isnull("reason")
    observer = LoadMetricsObserver(is_valid, feed.data_date())
    lines = materialize(observer.watch(scan_files(files, feed.dialect).lines))
    feed.store(warehouse, ParsedLines(lines))
    file_metrics = lines.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        F.count("reason").alias("rows_rejected"),
        F.max(F.when(is_valid, feed.data_date())).alias("data_date"),
    )
    return observer.figures(), files.join(file_metrics, "file_id", "left").fillna(0)
