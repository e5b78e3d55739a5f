"""Ingest uploaded workbooks stored as raw binary files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.cells import cell_text
from caremart.operators.frames import stack
from caremart.sinks import Table, Warehouse
from caremart.sources import Sources
from caremart.sources.precedence import PRECEDENCE, deduplicate_by_precedence
from caremart.sources.tables import SHEET_ROWS
from caremart.sources.workbooks import Sheets
from caremart.sources.xlsx import (
    NO_SHEET,
    WorkbookSelection,
    get_valid_upload_rows,
    read_workbooks,
)
from caremart.storage import materialize
from caremart.time_window import ALL_HISTORY, TimeWindow

REJECTED_WORKBOOKS = Table("rejected_workbook_file", key=("file_id",))
UPLOAD_COLUMNS = ("folder", "file_name", "landed_at")


@dataclass(frozen=True)
class WorkbookFeed:
    """A feed in which each workbook reports values for some keys, superseding earlier values.

    Attributes:
        folder: The feed's name.
        table: The target table, which holds the highest-precedence row per key.
        figure: The column that holds the reported value.
        typed_rows: Converts sheets to target rows, including ``upload_id`` and ``precedence``.
        columns: A regular expression matching the normalized headers that ``typed_rows`` needs.
        sheet: The index or exact name of the data sheet.
    """

    folder: str
    table: Table
    figure: str
    typed_rows: Callable[[Sheets], DataFrame]
    columns: str | None = None
    sheet: int | str = 0

    def load(
        self, sources: Sources, warehouse: Warehouse, landed: TimeWindow
    ) -> DataFrame:
        """Upsert the uploads that landed within the window, and return the updated table."""
        sheets = read_uploaded_sheets(
            sources, warehouse, self.folder, landed, self.sheet
        )
        return upsert_by_precedence(warehouse, self.table, self.typed_rows(sheets))


def workbook_file_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landed: TimeWindow = ALL_HISTORY,
) -> DataFrame:
    """Ingest all rows from the binary workbooks, and return the non-blank stored cells.

    Workbook loads that use this warehouse as their source treat the rows as uploads, so point the
    warehouse at the source folder to make them available to all loads. Previously ingested files
    are skipped. Unreadable files are recorded in ``rejected_workbook_file`` without failing the job.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files = Sources(spark, source_dir).within("workbook_files", "landed_at", landed)
    if warehouse.exists(SHEET_ROWS):
        files = _exclude_known_files(
            files, warehouse.read(SHEET_ROWS).where(landed.holds("landed_at"))
        )
    warehouse.append(
        SHEET_ROWS,
        _validate_workbook_rows(warehouse, materialize(read_workbooks(files))),
    )
    cells = warehouse.read(SHEET_ROWS).select(
        F.col("upload_id").alias("file_id"),
        "*",
        F.posexplode("cells").alias("cell_no", "cell"),
    )
    location_columns = [
        "file_id",
        "sheet_no",
        "row_no",
        "cell_no",
        "folder",
        "sheet_name",
    ]
    return cells.select(
        *location_columns, cell_text(F.col("cell")).alias("cell_text")
    ).dropna()


def read_uploaded_sheets(
    sources: Sources,
    warehouse: Warehouse,
    feed: str,
    landed: TimeWindow,
    sheet: int | str = 0,
) -> Sheets:
    """Read one sheet, by index or exact name, from each of a feed's workbooks.

    Workbooks may be stored as parsed rows, binary files or both. Files that are unreadable or
    missing the sheet are recorded in ``rejected_workbook_file``.
    """
    dfs = [sources.uploads(feed, landed)] if sources.has("sheet_rows") else []
    if sources.has("workbook_files") or not dfs:
        files = sources.workbooks(feed, landed)
        unparsed_files = _exclude_known_files(files, *dfs) if dfs else files
        dfs.append(
            materialize(read_workbooks(unparsed_files, WorkbookSelection([sheet])))
        )
    else:
        dfs[0] = dfs[0].withColumn("problem", F.lit(None).cast("string"))
    return Sheets(_validate_workbook_rows(warehouse, stack(dfs), sheet)).only(sheet)


def upsert_by_precedence(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Upsert the latest file's first row for each key, and return the updated table."""
    latest_rows = deduplicate_by_precedence(
        df.withColumnRenamed("upload_id", "file_id"), table.key
    )
    return warehouse.merge(
        table, warehouse.with_stored_columns(table, latest_rows)
    ).drop(PRECEDENCE)


def _exclude_known_files(files: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    loaded_file_ids = materialize(
        loaded_rows.select(F.col("upload_id").alias("file_id")).distinct()
    )
    return files.join(loaded_file_ids, "file_id", "left_anti")


def _validate_workbook_rows(
    warehouse: Warehouse, df: DataFrame, required_sheet: int | str | None = None
) -> DataFrame:
    """Record rejected files, and return the rows of the readable files."""
    error = F.max("problem")
    if required_sheet is not None:
        is_sheet_missing = ~F.bool_or(Sheets.is_sheet(required_sheet))
        error = F.coalesce(
            error, F.when(is_sheet_missing, f"{NO_SHEET} {required_sheet!r}")
        )
    uploads = df.groupBy(F.col("upload_id").alias("file_id"), *UPLOAD_COLUMNS)
    rejected = uploads.agg(error.alias("problem")).dropna(subset="problem")
    warehouse.merge(REJECTED_WORKBOOKS, rejected)
    return get_valid_upload_rows(df)
