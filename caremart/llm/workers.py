"""Run Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from caremart.llm.frames import to_utf8_bytes, with_struct_fields
from caremart.shipping import ship_package
from caremart.storage import resolve_arrow_path

CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 64

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Sequence]


def with_text_fields(
    df: DataFrame,
    text_col: str,
    extract_fields: Callable[[list[bytes]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, computed by ``extract_fields`` as one tuple per text.

    Only the text column is sent to Python, as UTF-8 bytes with nulls replaced by empty values.
    No shuffle is needed.
    """
    ship_package(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(extract_fields(texts[chunk_slice].to_pylist()), arrow_type)
            for chunk_slice in _chunk_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    extract_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    return with_struct_fields(df, extract_udf(to_utf8_bytes(text_col)))


def map_batches(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches. It must yield the columns of ``schema``."""
    ship_package(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, result_type)


def split_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks holding about ``CHUNK_BYTES`` of ``column``."""
    for batch in batches:
        for chunk_slice in _chunk_slices(batch[column]):
            yield batch[chunk_slice]


def group_rows_by_size(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield groups of rows with about ``target_bytes`` of ``column``, each with a job-unique ID.

    A group exceeds the target by less than the size of its last row. Every row adds a fixed
    overhead, so empty values also count.
    """

    def iter_group_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            lengths = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + _BYTES_PER_ROW
            )
            start_offsets = bytes_seen + np.cumsum(lengths, dtype=np.int64) - lengths
            bytes_seen += int(lengths.sum())
            group_ids, starts = np.unique(
                start_offsets // target_bytes, return_index=True
            )
            for group_id, start, end in zip(
                group_ids.tolist(), starts, [*starts[1:], len(batch)]
            ):
                yield group_id, batch[start:end]

    partition_id = TaskContext.get().partitionId()
    for group_id, group_slices in groupby(iter_group_slices(), itemgetter(0)):
        yield partition_id << 32 | group_id, pa.Table.from_batches(
            chunk for _, chunk in group_slices
        )


def task_attempt_name() -> str:
    """Return a file name stem that sorts by partition and is unique to this task attempt.

    Writers record their files in a manifest table that Spark commits. Orphaned files from failed
    or speculative attempts are not in the manifest, so they are never read.
    """
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file on a shared file system for writing raw bytes."""
    file_system, path = resolve_arrow_path(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_stream(uri: str) -> io.BufferedReader:
    """Open a file for buffered, mostly sequential reads of its raw bytes."""
    file_system, path = resolve_arrow_path(uri)
    return io.BufferedReader(file_system.open_input_file(path), 1 << 20)


def read_range(uri: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_file(path) as source:
        return source.read_at(length, offset)


def _chunk_slices(values: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + CHUNK_BYTES, "right")),
        )
        yield slice(start, stop)
        start = stop
