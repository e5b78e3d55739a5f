"""File storage for a single warehouse table.

Spark cannot safely overwrite files that it is reading, and an interrupted overwrite loses data.
Every write therefore goes to a new folder, ``load_id=<id>/load_part=<month>``, and a journal tracks
the folders that make up the table. Files are never modified in place or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caremart.sinks.buckets import repartition_by_bucket, read_buckets, write_buckets
from caremart.sinks.journal import Journal
from caremart.storage import Location
from caremart.time_window import TimeWindow

# Named progress markers, committed atomically with a change.
Marks = dict[str, int]
Transform = Callable[[DataFrame], DataFrame]

# Reserved partition columns; tables must not define columns with these names.
FOLDER_COLUMNS = LOAD, PART = "load_id", "load_part"
# Use far more shuffle partitions than table partitions to keep hash collisions rare.
_PART_SLOTS = 1024

_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# when nullValue is a sentinel that never occurs in the data.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": "true", "nullValue": uuid.uuid4().hex},
}


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


@dataclass(frozen=True)
class Table:
    """The definition of a warehouse table.

    Attributes:
        name: The table's folder name within the warehouse.
        key: Key columns for merges and updates, compared with null-safe equality.
        dated_by: The date or timestamp column used to partition the table by month, so that a load
            rewrites only the affected months. Window replacement also filters on this column.
        split_by: A low-cardinality string column to partition by instead of a date.
        ranked_by: The column that orders versions of a row. A merge never replaces a row with a
            lower-ranked one, so windows may be loaded in any order.
        combined_by: An aggregation that a merge applies to reduce each key to one row, instead of
            replacing the existing row. Must be associative and commutative.
        bucketed: Whether to bucket an unpartitioned table by a hash of its key. A merge of any
            size then shuffles only the changed keys, even for string keys.
        sorted_by: The sort order within each folder, when its files are read in name order.
        format: ``parquet``, or ``csv`` for human-readable reports.
    """

    name: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    split_by: str | None = None
    ranked_by: str | None = None
    combined_by: Transform | None = None
    bucketed: bool = False
    sorted_by: tuple[str, ...] = ()
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.dated_by and self.split_by:
            raise ValueError(
                f"{self.name} can be split by a date or by a label, not by both"
            )
        if self.bucketed and (
            self.is_split or not self.key or self.format != "parquet"
        ):
            raise ValueError(
                f"{self.name} needs a key, Parquet and no split to be bucketed"
            )

    @property
    def is_split(self) -> bool:
        """Whether the table is partitioned by month or label."""
        return bool(self.dated_by or self.split_by)


class TableFiles:
    """The current data folders of ``table``, as tracked by the journal named ``journal``."""

    def __init__(self, warehouse: Location, table: Table, journal: str = "_versions"):
        self.table = table
        self.root = warehouse / table.name
        self._levels = [LOAD, PART] if table.is_split else [LOAD]
        self._journal = Journal(self.root / journal)
        self._adopted: StructType | None = None

    @property
    def exists(self) -> bool:
        return bool(self._journal.latest)

    @property
    def folders(self) -> list[str]:
        return self._journal.latest.get("folders", [])

    @property
    def layers(self) -> list[str]:
        """Delta folders from merges not yet compacted into ``folders``, oldest first."""
        return self._journal.latest.get("layers", [])

    @property
    def buckets(self) -> int:
        """The bucket count of the base data (excluding layers), or 0 if it is not bucketed."""
        match = re.fullmatch(r"\S*-(\d+)-buckets", " ".join(self.folders))
        return int(match[1]) if match else 0

    @property
    def marks(self) -> Marks:
        return self._journal.latest.get("marks", {})

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been loaded into {self.root.uri} yet")
        return self._adopted or StructType.fromJson(self._journal.latest["schema"])

    def adopt(self, schema: StructType) -> TableFiles:
        """Use an incoming load's schema for reads. It must include every existing column.

        Parquet columns are resolved by name, so a load may reorder or add columns; added columns
        are null for existing rows. CSV columns are resolved by position and must not change.
        """
        if self.exists:
            existing, incoming = (
                [field.simpleString() for field in s] for s in (self.schema, schema)
            )
            by_name = self.table.format == "parquet"
            if not (
                set(existing) <= set(incoming) if by_name else existing == incoming
            ):
                raise ValueError(
                    f"{self.table.name} holds {existing}, but the load brings {incoming}; "
                    "rebuild the table to drop or retype columns"
                )
        self._adopted = schema
        return self

    def size_of(self, folders: Sequence[str]) -> int:
        """Return the total size of ``folders`` in bytes."""
        return sum((self.root / name).size() for name in folders)

    def folders_in(self, window: TimeWindow) -> list[str]:
        """Return the folders that may overlap ``window``, pruning by partition name only."""
        return [
            name for name in self.folders if window.touches_month(_parse_part(name))
        ]

    def folders_beside(self, other: TableFiles) -> list[str]:
        """Return the folders whose partition values also occur in ``other``."""
        partitions = set(map(_parse_part, other.folders))
        return [name for name in self.folders if _parse_part(name) in partitions]

    def folders_of(self, scan_df: DataFrame) -> list[str]:
        """Return the source folders of the rows in a filtered ``scan``."""
        partitions = scan_df.select(*self._levels).distinct().collect()
        return sorted(
            "/".join(f"{level}={row[level]}" for level in self._levels)
            for row in partitions
        )

    def written_folders(self) -> list[str]:
        """List all data folders on disk, including those no journal references."""
        loads = [name for name in self.root.names() if name.startswith(f"{LOAD}=")]
        return [folder for load in loads for folder in self._folders_under(load)]

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, including the partition columns."""
        partition_fields = [StructField(level, StringType()) for level in self._levels]
        reader = self.root.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        )
        reader = reader.options(
            basePath=self.root.uri, **READ_OPTIONS[self.table.format]
        )
        return reader.load(
            [(self.root / name).uri for name in folders], self.table.format
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read ``folders``, defaulting to all base folders (excluding layers)."""
        return self.scan(self.folders if folders is None else folders).drop(
            *self._levels
        )

    def read_in_buckets(self, count: int) -> DataFrame:
        """Read the base data into ``count`` buckets, with no shuffle if it is stored that way."""
        if self.buckets == count:
            return read_buckets(self.root / self.folders[0], self.schema, count)
        return repartition_by_bucket(self.read(), self.table.key, count)

    def write_in_buckets(self, rows: DataFrame, count: int) -> list[str]:
        """Like ``write``, for rows already partitioned by ``repartition_by_bucket``."""
        load = f"{_new_load_folder()}-{count}-buckets"
        write_buckets(rows, self.root / load, count)
        return [load]

    def write(self, rows: DataFrame, post_shuffle: Transform = unchanged) -> list[str]:
        """Write ``rows`` to new folders, which are not visible to readers until published.

        The ``post_shuffle`` transform is applied after the final shuffle.
        """
        load = _new_load_folder()
        if PART in self._levels:
            rows = rows.withColumn(PART, self._part_name())
        if self.table.sorted_by:
            rows = rows.orderBy(*self._levels[1:], *self.table.sorted_by)
        elif PART in self._levels:
            # Rebalance to produce well-sized files and spread large partitions across tasks.
            rows = rows.hint("rebalance", _PART_SLOTS, PART)
        writer = post_shuffle(rows).write.options(**WRITE_OPTIONS[self.table.format])
        writer.save(
            (self.root / load).uri, self.table.format, partitionBy=self._levels[1:]
        )
        return self._folders_under(load)

    def rewritten(self, affected: Sequence[str], transform: Transform) -> list[str]:
        """Write a transformed copy of the ``affected`` folders and return the new folder list."""
        new_folders = self.write(transform(self.read(affected))) if affected else []
        return sorted(set(self.folders) - set(affected)) + new_folders

    def publish(
        self,
        schema: StructType,
        folders: Sequence[str],
        marks: Marks | None = None,
        layers: Sequence[str] = (),
    ) -> TableFiles:
        """Atomically commit ``folders`` and ``layers`` as the current table version."""
        self._journal.append(
            {
                "folders": list(folders),
                "layers": list(layers),
                "marks": {**self.marks, **(marks or {})},
                "schema": schema.jsonValue(),
            }
        )
        return self

    def _part_name(self) -> Column:
        if self.table.dated_by:
            name = F.col(self.table.dated_by).cast("date").cast("string").substr(1, 7)
        else:
            name = F.regexp_replace(self.table.split_by, "[^A-Za-z0-9]", "-")
        return F.when(name != "", name).otherwise("none")

    def _folders_under(self, load: str) -> list[str]:
        if PART not in self._levels:
            return [load]
        return [
            f"{load}/{name}"
            for name in (self.root / load).names()
            if name.startswith(PART)
        ]


def _new_load_folder() -> str:
    return f"{LOAD}={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _parse_part(folder: str) -> str:
    return folder.rpartition("=")[2]
