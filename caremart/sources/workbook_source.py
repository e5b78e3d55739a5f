"""A Spark data source that reads .xlsx files in place.

    register_workbook_source(spark)
    spark.read.format("workbook").option("sheets", '["Tarifas", 0]').load("/drop/tariffs")

Executors open the files through ``pyarrow.fs`` and decompress only the selected sheets.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import BinaryIO
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremart.shipping import ship_package
from caremart.sources.xlsx import (
    READ_ERRORS,
    WorkbookSelection,
    Workbook,
    to_arrow_batches,
    iter_workbook_rows,
)
from caremart.storage import resolve_arrow_path

FORMAT = "workbook"
# Sheets decompress to about ten times this size, which gives a task a few seconds of work.
PARTITION_BYTES = 4 << 20
_SMALL_FILE_BYTES = 1 << 20

_registered_sessions: WeakSet[SparkSession] = WeakSet()
_registration_lock = Lock()


class WorkbookSource(DataSource):
    """Data source for raw workbook rows, read from files or recursively from folders.

    A file that is corrupt or has no matching sheet yields a ``problem`` row instead of failing.

    Options:
        sheets: A JSON list of sheet positions and names. This and the next two options map to the
            fields of ``WorkbookSelection``.
        columns: A regular expression matching the normalised headings of the columns to read.
        headingRow: The zero-based index of the heading row.
        partitionBytes: Larger files get one partition per sheet; smaller files share partitions.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return """path string, sheet_no int, sheet_name string, row_no int, cells array<string>,
            problem string"""

    def reader(self, schema: StructType) -> DataSourceReader:
        options = self.options
        paths = (
            [options["path"]]
            if "path" in options
            else json.loads(options.get("paths", "[]"))
        )
        sheets = json.loads(options.get("sheets", "null"))
        selection = WorkbookSelection(
            sheets, options.get("columns"), int(options.get("headingRow", 0))
        )
        partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        return WorkbookReader(
            paths, selection, partition_bytes, to_arrow_schema(schema)
        )


@dataclass
class WorkbookPartition(InputPartition):
    """The (path, selection) pairs read by one task."""

    value: list[tuple[str, WorkbookSelection]] = field(default_factory=list)


@dataclass
class WorkbookReader(DataSourceReader):
    """Plans partitions from file sizes and large files' sheet lists, then parses on executors."""

    paths: list[str]
    choice: WorkbookSelection
    partition_bytes: int
    arrow_schema: pa.Schema

    def partitions(self) -> list[WorkbookPartition]:
        sheet_partitions, shared_partitions, current_bytes = (
            [],
            [WorkbookPartition()],
            0,
        )
        for path, size in (entry for path in self.paths for entry in _list_files(path)):
            if size > self.partition_bytes and (sheets := self._sheets_of(path)):
                sheet_partitions += [
                    WorkbookPartition([(path, replace(self.choice, sheets=[sheet_no]))])
                    for sheet_no in sheets
                ]
                continue
            if current_bytes and current_bytes + size > self.partition_bytes:
                shared_partitions.append(WorkbookPartition())
                current_bytes = 0
            shared_partitions[-1].value.append((path, self.choice))
            current_bytes += size
        return [
            partition
            for partition in sheet_partitions + shared_partitions
            if partition.value
        ] or shared_partitions

    def read(self, partition: WorkbookPartition) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[dict]:
            for path, selection in partition.value:
                with _open(path) as file:
                    yield from (
                        {"path": path, **row}
                        for row in iter_workbook_rows(file, selection)
                    )

        return to_arrow_batches(iter_rows(), self.arrow_schema)

    def _sheets_of(self, path: str) -> list[int]:
        """Return the selected sheet indices, or [] for a corrupt file, which its task reports."""
        with _open(path) as file:
            try:
                return Workbook(file).chosen(self.choice)
            except READ_ERRORS:
                return []


def register_workbook_source(spark: SparkSession) -> None:
    """Register the ``workbook`` format once per session."""
    ship_package(spark)
    with _registration_lock:
        if spark not in _registered_sessions:
            spark.dataSource.register(WorkbookSource)
            _registered_sessions.add(spark)


def scan_workbooks(
    listing: DataFrame, selection: WorkbookSelection = WorkbookSelection()
) -> DataFrame:
    """Read the files of a ``list_feed`` listing, with the same output as ``read_workbooks``."""
    spark = listing.sparkSession
    register_workbook_source(spark)
    options = {
        "sheets": json.dumps(selection.sheets),
        "headingRow": selection.heading_row,
    }
    reader = spark.read.format(FORMAT).options(
        **options, columns=selection.columns or ""
    )
    rows = reader.load([path for (path,) in listing.select("path").collect()])
    return rows.join(listing, "path").select(
        F.col("file_id").alias("upload_id"),
        "folder",
        "file_name",
        "landed_at",
        *rows.columns[1:],
    )


def _list_files(uri: str) -> Iterator[tuple[str, int]]:
    """Yield the URI and size of a file, or of every non-hidden file under a folder."""
    file_system, path = resolve_arrow_path(uri)
    if (file_info := file_system.get_file_info(path)).is_file:
        yield uri, file_info.size
        return
    for file_info in file_system.get_file_info(fs.FileSelector(path, recursive=True)):
        if file_info.is_file and not file_info.base_name.startswith((".", "_")):
            yield uri.rstrip("/") + file_info.path[
                len(path.rstrip("/")) :
            ], file_info.size


def _open(uri: str) -> BinaryIO:
    """Open a file, buffering small files in one request and reading large ones on demand."""
    file_system, path = resolve_arrow_path(uri)
    if (file := file_system.open_input_file(path)).size() > _SMALL_FILE_BYTES:
        return file
    with file:
        return io.BytesIO(file.read())
