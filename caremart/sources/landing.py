"""Ingest files and workbooks from the drop directory into the two landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.frames import stack
from caremart.sources.drops import file_identity
from caremart.sources.tables import Sources
from caremart.sources.xlsx import get_valid_upload_rows, read_workbooks
from caremart.storage import Location, materialize
from caremart.time_window import ALL_HISTORY, TimeWindow


def land(
    sources: Sources, drop_dir: str, modified_window: TimeWindow = ALL_HISTORY
) -> DataFrame:
    """Ingest new files from ``<drop_dir>/<feed>/`` and return the unreadable ones.

    Workbooks are appended to ``sheet_rows`` row by row; other files are stored whole in
    ``landed_files``. Both tables are partitioned by feed, so a job scans only its own feed. A file
    is new if its path or modification time is new. Source files are not modified, and feed folders
    are read recursively. Files outside any feed folder are reported with the unreadable ones.
    """
    dropped_files = read_dropped_files(sources, drop_dir, modified_window)
    feed_files = dropped_files.where(F.isnotnull("folder"))
    unassigned_files = dropped_files.where(F.isnull("folder"))
    is_workbook = F.lower("file_name").endswith(".xlsx")
    other_files = _exclude_landed_files(
        sources, "landed_files", "file_id", feed_files.where(~is_workbook)
    )
    workbooks = _exclude_landed_files(
        sources, "sheet_rows", "upload_id", feed_files.where(is_workbook)
    )
    _append(sources, "landed_files", other_files)
    workbook_rows = materialize(read_workbooks(workbooks))
    _append(sources, "sheet_rows", get_valid_upload_rows(workbook_rows))
    workbook_errors = workbook_rows.dropna(subset="problem")
    error_dfs = [
        workbook_errors,
        unassigned_files.withColumn("problem", F.lit("belongs to no feed")),
    ]
    return stack(df.select("folder", "file_name", "problem") for df in error_dfs)


def read_dropped_files(
    sources: Sources, drop_dir: str, modified_window: TimeWindow = ALL_HISTORY
) -> DataFrame:
    """Read the files modified within the window, using the ``landed_files`` schema."""
    reader = sources.spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true"
    )
    # Filtering directly on modificationTime lets Spark skip other files without opening them.
    raw_files = reader.load(str(drop_dir)).where(
        modified_window.holds("modificationTime")
    )
    root = Location(sources.spark, str(drop_dir)).qualified().rstrip("/")
    path_parts = F.split(F.substr("path", F.lit(len(root) + 2)), "/")
    metadata_columns = file_identity(F.col("path"), F.col("modificationTime"))
    metadata_columns["folder"] = F.when(F.size(path_parts) > 1, path_parts[0])
    files = raw_files.withColumns(metadata_columns)
    return files.select("file_id", "folder", "file_name", "landed_at", "content")


def _exclude_landed_files(
    sources: Sources, table: str, id_column: str, files: DataFrame
) -> DataFrame:
    if not Location(sources.spark, sources.uri(table)).names():
        return files
    landed_ids = (
        sources.table(table).select(F.col(id_column).alias("file_id")).distinct()
    )
    return files.join(landed_ids, "file_id", "left_anti")


def _append(sources: Sources, table: str, df: DataFrame) -> None:
    df.write.parquet(sources.uri(table), mode="append", partitionBy="folder")
