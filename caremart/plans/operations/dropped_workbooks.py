"""Load the goal, position and price tables from workbooks in a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.operators.frames import stack
from caremart.plans.finance.home_prices import price_workbook_feed
from caremart.plans.operations.lineage import with_stored_row_counts
from caremart.plans.operations.workbook_files import (
    REJECTED_WORKBOOKS,
    UPLOAD_COLUMNS,
    WorkbookFeed,
    upsert_by_precedence,
)
from caremart.plans.scheduling.waiting_goals import GOAL_WORKBOOKS
from caremart.plans.workforce.positions import POSITION_WORKBOOKS
from caremart.session import run_concurrently
from caremart.sinks import Table, Warehouse
from caremart.sinks.buckets import build_merge_key
from caremart.sources.drops import list_feed, filter_unloaded_files
from caremart.sources.precedence import PRECEDENCE
from caremart.sources.workbook_source import scan_workbooks
from caremart.sources.workbooks import Sheets
from caremart.sources.xlsx import NO_SHEET, WorkbookSelection, get_valid_upload_rows
from caremart.storage import materialize

FEEDS = (GOAL_WORKBOOKS, POSITION_WORKBOOKS, price_workbook_feed())

LOADED_WORKBOOKS = Table("loaded_workbook_file", key=("file_id",))
# History of the three target tables: the value each file reported for each key.
WORKBOOK_REPORTED_VALUES = Table("workbook_stated_figure", key=("file_id", "entry"))
_SCHEMAS = {
    LOADED_WORKBOOKS: """
        file_id long, folder string, file_name string, landed_at timestamp_ntz, problem string,
        run_no int""",
    WORKBOOK_REPORTED_VALUES: """
        file_id long, entry string, landed_at timestamp_ntz, figure double, data_rows long,
        folder string""",
}


def workbook_files_run(
    spark: SparkSession, drop_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new goal, position and price workbooks, and report the changes per file.

    Only the required sheet and columns are read. Files that are unreadable or missing the sheet
    are recorded in ``rejected_workbook_file``. Files are marked as loaded last, so an interrupted
    run is safe to retry. A run with no new files is a no-op.

    Returns:
        One row per file processed to date, with its run number, ``state`` and counts of data rows,
        new keys, keys with changed values and stored rows originating from it. Late-arriving
        files are ordered by their landing time.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for table, schema in _SCHEMAS.items():
        warehouse.declare(table, StructType.fromDDL(schema))
    loaded_files = warehouse.read(LOADED_WORKBOOKS)

    def load_feed(feed: WorkbookFeed) -> tuple[DataFrame, DataFrame] | None:
        files = filter_unloaded_files(
            list_feed(spark, drop_dir, feed.folder), loaded_files
        )
        return None if files.isEmpty() else _load_files(warehouse, feed, files)

    if results := list(filter(None, run_concurrently(spark, load_feed, FEEDS))):
        file_statuses, reported_values = map(stack, zip(*results))
        rejected = file_statuses.dropna(subset="problem")
        warehouse.merge_all(
            {WORKBOOK_REPORTED_VALUES: reported_values, REJECTED_WORKBOOKS: rejected}
        )
        (last_run,) = loaded_files.agg(F.max("run_no")).first()
        warehouse.merge(
            LOADED_WORKBOOKS,
            file_statuses.withColumn("run_no", F.lit((last_run or 0) + 1)),
        )
    return _build_change_report(warehouse)


def _load_files(
    warehouse: Warehouse, feed: WorkbookFeed, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the files' rows, and return each file's ``problem`` and reported values."""
    raw_rows = materialize(
        scan_workbooks(files, WorkbookSelection([feed.sheet], feed.columns))
    )
    typed_rows = materialize(feed.typed_rows(Sheets(get_valid_upload_rows(raw_rows))))
    upsert_by_precedence(warehouse, feed.table, typed_rows)

    file_id = F.col("upload_id").alias("file_id")
    file_errors = raw_rows.groupBy(file_id).agg(F.max("problem").alias("problem"))
    reported_values = typed_rows.groupBy(
        file_id, build_merge_key(feed.table.key).alias("entry")
    ).agg(
        F.max(f"{PRECEDENCE}.landed_at").alias("landed_at"),
        F.max_by(feed.figure, PRECEDENCE).alias("figure"),
        F.count("*").alias("data_rows"),
    )
    return (
        files.select("file_id", *UPLOAD_COLUMNS).join(file_errors, "file_id", "left"),
        reported_values.withColumn("folder", F.lit(feed.folder)),
    )


def _build_change_report(warehouse: Warehouse) -> DataFrame:
    """Summarize changes per file. Each key has one row per file, so window partitions stay small."""
    history_window = Window.partitionBy("folder", "entry").orderBy(
        "landed_at", "file_id"
    )
    is_new = F.lag("file_id").over(history_window).isNull()
    value_differs = ~F.lag("figure").over(history_window).eqNullSafe(F.col("figure"))
    changes = (
        warehouse.read(WORKBOOK_REPORTED_VALUES)
        .withColumns({"is_new": is_new, "is_changed": ~is_new & value_differs})
        .groupBy("file_id")
        .agg(
            F.sum("data_rows").alias("data_rows"),
            F.count_if("is_new").alias("new_keys"),
            F.count_if("is_changed").alias("changed_keys"),
        )
    )
    error = F.col("problem")
    state = F.when(error.isNull(), "loaded").when(
        error.startswith(NO_SHEET), "no_sheet"
    )
    files = warehouse.read(LOADED_WORKBOOKS).select(
        "file_id", "folder", "run_no", state.otherwise("unreadable").alias("state")
    )
    report = files.join(changes, "file_id", "left").fillna(0)
    return with_stored_row_counts(report, warehouse, [feed.table for feed in FEEDS])
