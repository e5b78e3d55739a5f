"""Write operations on warehouse tables: replace, append, merge, reload, update and delete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caremart.operators.joins import join_aggregate, anti_join
from caremart.session import run_concurrently
from caremart.sinks.merging import (
    read_current_rows,
    merge_staging,
    get_compacted_folders,
)
from caremart.sinks.table_files import Marks, Table, TableFiles, Transform, unchanged
from caremart.storage import Location, create_scratch_location
from caremart.time_window import ALL_HISTORY, TimeWindow


class Warehouse:
    """The tables under ``folder``, or a temporary warehouse in shared scratch space if omitted.

    Each change is committed atomically and returns the updated table. An interrupted load
    therefore leaves the previous version readable and can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, str(folder))
            if folder
            else create_scratch_location(spark, "warehouse")
        )

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` has a committed version."""
        return self._stored(table).exists

    def declare(self, table: Table, schema: StructType) -> None:
        """Create an empty ``table`` if it does not exist, so it can be read before any load."""
        target = self._stored(table)
        if not target.exists:
            target.publish(schema, [])

    def read(self, table: Table, window: TimeWindow = ALL_HISTORY) -> DataFrame:
        """Read the rows within ``window``, pruning other months before listing files."""
        files = self._stored(table)
        rows = (
            files.read(files.folders_in(window))
            if table.dated_by
            else read_current_rows(files)
        )
        return rows.where(_dated_within(table, window))

    def with_stored_columns(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add any table columns missing from ``rows`` as nulls, for loads whose schema varies."""
        if not self.exists(table):
            return rows
        missing = [
            field
            for field in self._stored(table).schema
            if field.name not in rows.columns
        ]
        return rows.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing}
        )

    def replace(
        self, table: Table, rows: DataFrame, allow_empty: bool = False
    ) -> DataFrame:
        """Fully refresh the table. Empty input suggests a broken feed and is ignored by default."""
        target = self._stored(table)
        staging = self._restaged(table, rows)
        if target.exists and not allow_empty and staging.read().isEmpty():
            return read_current_rows(target)
        return target.publish(staging.schema, staging.folders).read()

    def append(self, table: Table, rows: DataFrame, marks: Marks | None = None) -> None:
        """Append ``rows`` without deduplicating, recording ``marks`` in the same commit.

        Unlike the other write operations, this returns nothing, to avoid accessing existing files.
        """
        target = self._stored(table).adopt(rows.schema)
        new_folders = target.write(rows)
        if target.folders and not table.is_split and target.read(new_folders).isEmpty():
            new_folders = []
        target.publish(rows.schema, get_compacted_folders(target) + new_folders, marks)

    def append_new(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert rows whose key is not in the table yet, leaving existing rows unchanged."""
        if self.exists(table):
            rows = anti_join(rows, self.read(table), table.key)
        self.append(table, rows)
        return self.read(table)

    def stage(
        self, table: Table, rows: DataFrame, post_shuffle: Transform = unchanged
    ) -> DataFrame:
        """Overwrite the staging table with ``rows`` and return the staged data.

        ``post_shuffle`` runs in the Spark write stage, so it is the place to collect row counts.
        """
        return self._restaged(table, rows, post_shuffle).read()

    def staged(self, table: Table) -> DataFrame:
        """Read the staging table, for example to inspect a paused load."""
        return self._staging(table).read()

    def merge(self, table: Table, rows: DataFrame) -> DataFrame:
        """Stage ``rows``, which must be unique by key, and upsert them into the table."""
        self._restaged(table, rows)
        return self.merge_staged(table)

    def merge_all(self, loads: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Merge into several independent tables concurrently."""
        results = run_concurrently(
            self.spark, lambda table: self.merge(table, loads[table]), loads
        )
        return dict(zip(loads, results))

    def merge_staged(self, table: Table, marks: Marks | None = None) -> DataFrame:
        """Merge the staging table into the target, recording ``marks`` in the same commit.

        A small change leaves most existing files untouched; see ``sinks.merging`` for details.
        """
        staging = self._staging(table)
        target = self._stored(table).adopt(staging.schema)
        folders, layers = merge_staging(target, staging)
        return read_current_rows(target.publish(staging.schema, folders, marks, layers))

    def replace_window(
        self,
        table: Table,
        rows: DataFrame,
        window: TimeWindow,
        marks: Marks | None = None,
    ) -> DataFrame:
        """Overwrite the data within ``window`` with ``rows``, ignoring input rows outside it."""
        target = self._stored(table)
        in_window = _dated_within(table, window)
        if not target.folders or window == ALL_HISTORY:
            return target.publish(
                rows.schema, target.write(rows.where(in_window)), marks
            ).read()
        new_folders = target.adopt(rows.schema).write(rows.where(in_window))
        retained_folders = _delete_rows(target, in_window, target.folders_in(window))
        return target.publish(rows.schema, retained_folders + new_folders, marks).read()

    def delete(self, table: Table, condition: Column | str) -> DataFrame:
        """Delete rows matching ``condition``. Rows where it evaluates to null are retained."""
        condition = F.expr(condition) if isinstance(condition, str) else condition
        target = self._stored(table)
        if target.layers:
            target.publish(target.schema, get_compacted_folders(target))
        return target.publish(
            target.schema, _delete_rows(target, condition, target.folders)
        ).read()

    def update(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Update matching rows with the columns of ``updates_df``, which must be unique by key."""
        target_df = self.read(table)
        update_cols = [name for name in updates_df.columns if name not in table.key]
        joined_df = join_aggregate(
            target_df.drop(*update_cols), updates_df, table.key, "inner"
        )
        return self.merge(table, joined_df.select(*target_df.columns))

    def mark(self, table: Table, name: str) -> int | None:
        """Return the last committed value of marker ``name``, such as a streaming batch ID."""
        return self._stored(table).marks.get(name)

    def folders(self, table: Table, window: TimeWindow = ALL_HISTORY) -> list[str]:
        """Return the table's current folder URIs, for example to export one month of a report."""
        files = self._stored(table)
        return [
            (files.root / name).uri for name in files.folders_in(window) + files.layers
        ]

    def superseded_folders(self, table: Table) -> list[str]:
        """Return unreferenced folders that a retention policy can delete between loads."""
        files = self._stored(table)
        in_use = {*files.folders, *files.layers, *self._staging(table).folders}
        return [
            (files.root / name).uri
            for name in files.written_folders()
            if name not in in_use
        ]

    def _stored(self, table: Table) -> TableFiles:
        return TableFiles(self.root, table)

    def _staging(self, table: Table) -> TableFiles:
        return TableFiles(self.root, table, journal="_staging")

    def _restaged(
        self, table: Table, rows: DataFrame, post_shuffle: Transform = unchanged
    ) -> TableFiles:
        staging = self._staging(table)
        schema = post_shuffle(rows).schema
        return staging.publish(schema, staging.write(rows, post_shuffle))


def _dated_within(table: Table, window: TimeWindow) -> Column:
    if window != ALL_HISTORY and not table.dated_by:
        raise ValueError(f"{table.name} has no date to apply a window to")
    return window.holds(table.dated_by)


def _delete_rows(
    target: TableFiles, condition: Column, candidates: list[str]
) -> list[str]:
    """Delete matching rows from the ``candidates`` folders and return the new folder list."""
    affected = target.folders_of(target.scan(candidates).where(condition))
    return target.rewritten(
        affected, lambda rows: rows.where(~condition.eqNullSafe(True))
    )
