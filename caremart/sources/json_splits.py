"""Read JSON array files in place, splitting large files for parallel parsing.

Spark reads such a file in one task, because the string state and nesting depth at an arbitrary
offset are unknown. Each split is therefore summarised for both starting states (inside and outside
a string), and running totals over the summaries give its actual state and depth. This locates the
split's first comma between two documents. The bytes from one such comma to the next, wrapped in
brackets, form a small array that Spark parses natively.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from caremart.shipping import ship_package
from caremart.sources.files import FILE_COLUMNS
from caremart.storage import resolve_arrow_path, materialize

SPLIT_BYTES = 8 << 20
# Spark's size limit for a single VARIANT value.
DOCUMENT_BYTES = 128 << 20
_BYTES_PER_TASK = 64 << 20
_OPENING_COST = 1 << 18
_GLIMPSE_BYTES = 1 << 16

_BYTES = np.arange(256)
_IS_STRUCTURAL_BYTE = np.isin(_BYTES, list(b'"[]{},'))
_DEPTH_STEP = np.isin(_BYTES, list(b"[{")).astype(np.int8) - np.isin(
    _BYTES, list(b"]}")
)


def scan_arrays(
    listing: DataFrame,
    reader: Callable[[DataFrame], DataFrame],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Parse the files of a ``list_feed`` listing in splits, with the same result as whole files.

    ``reader`` parses landed JSON files, e.g. ``json_fields.read_documents``. A task holds at most
    ``split_bytes`` plus one document of a file at a time, and the split size never affects the
    result. A file that is malformed anywhere, or has a document larger than ``DOCUMENT_BYTES``,
    yields a single row with ``readable`` set to false and no document.
    """
    parts = split_arrays(listing, split_bytes).withColumn(
        "file_id", F.struct("file_id", "start")
    )
    documents = materialize(reader(parts).withColumnRenamed("file_id", "part"))
    part_counts = documents.groupBy("part", "file_name", "landed_at").agg(
        F.count("document_pos").alias("documents"),
        F.every("readable").alias("readable"),
    )
    # In a multi-part file, an empty part indicates an extra comma, so the array is invalid.
    file_window = Window.partitionBy("part.file_id")
    is_valid_array = (F.count("*").over(file_window) == 1) | (
        F.min("documents").over(file_window) > 0
    )
    status_columns = {
        "readable": F.every("readable").over(file_window) & is_valid_array,
        "before": F.sum("documents").over(file_window.orderBy("part.start"))
        - F.col("documents"),
        "file_id": F.col("part.file_id"),
    }
    part_status = materialize(part_counts.withColumns(status_columns))
    # Join on part to avoid skew when one file holds most of the documents.
    valid_documents = documents.select("part", "document_pos", "document").join(
        part_status.where("readable"), "part"
    )
    position = (F.col("before") + F.col("document_pos")).cast("int")
    unreadable_files = part_status.where(
        ~F.col("readable") & (F.col("part.start") == 0)
    )
    return (
        valid_documents.withColumn("document_pos", position)
        .unionByName(unreadable_files, allowMissingColumns=True)
        .select(*FILE_COLUMNS, "readable", "document_pos", "document")
    )


def split_arrays(listing: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Split files into ``start`` to ``end`` byte ranges, each a standalone array in ``content``."""
    if split_bytes < 1:
        raise ValueError("a split needs at least one byte")
    files = listing.select(*FILE_COLUMNS, "path", "size")
    starts = files.withColumn("start", F.lit(0).cast("long"))
    if not (large_files := files.where(F.col("size") > split_bytes)).isEmpty():
        commas = _with_first_comma(large_files, split_bytes).dropna(subset="comma")
        starts = starts.union(commas.select(*files.columns, F.col("comma") + 1))
    next_start = F.lead("start").over(Window.partitionBy("file_id").orderBy("start"))
    ranges = starts.withColumn("end", F.coalesce(next_start - 1, "size"))
    read_part = partial(_read_part_as_array, split_bytes + DOCUMENT_BYTES)
    return _map_byte_ranges(ranges, "content binary", read_part)


def _with_first_comma(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return each split with the offset of its first top-level ``comma``, or null if none."""
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(starts))
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    summaries = _map_byte_ranges(
        splits, "sums struct<quotes long, steps array<long>>", _summarize_split
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_count = F.zeroifnull(F.sum("sums.quotes").over(preceding_window))
    split_states = summaries.withColumn("in_string", (quote_count % 2).cast("int"))
    depth = F.zeroifnull(F.sum(F.get("sums.steps", "in_string")).over(preceding_window))
    return _map_byte_ranges(
        split_states.withColumn("depth", depth).drop("sums"),
        "comma long",
        _find_first_comma,
    )


def _map_byte_ranges(
    ranges: DataFrame, column: str, read_range: Callable[[pa.NativeFile, Row], object]
) -> DataFrame:
    """Apply ``read_range`` to each byte range and append the result as ``column`` (a DDL field).

    Tasks are sized by the bytes to read, since Spark would size them by the tiny metadata rows.
    """
    spark = ranges.sparkSession
    ranges = materialize(ranges)
    ship_package(spark)
    (output_field,) = StructType.fromDDL(column)
    arrow_type = to_arrow_type(output_field.dataType)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, record in enumerate(batch.to_pylist()):
                file_system, path = resolve_arrow_path(record["path"])
                with file_system.open_input_file(path) as file:
                    if file.size() != record["size"]:
                        raise OSError(f"{path} has changed since it was listed")
                    result = pa.array([read_range(file, Row(**record))], arrow_type)
                yield batch.slice(index, 1).append_column(output_field.name, result)

    (estimated_bytes,) = ranges.agg(
        F.sum(F.col("end") - F.col("start") + _OPENING_COST)
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (estimated_bytes or 0) // _BYTES_PER_TASK
    )
    repartitioned = ranges.repartition(num_partitions, "file_id", "start")
    return repartitioned.mapInArrow(
        read_partition, StructType([*ranges.schema, output_field])
    )


def _summarize_split(file: pa.NativeFile, split: Row) -> dict:
    """Return a split's quote count and net depth change if it starts outside or inside a string."""
    _, tokens, quote_parity = _find_structural_bytes(file, split.start, split.end)
    depth_deltas = _DEPTH_STEP[tokens]
    quote_count = np.count_nonzero(tokens == ord('"'))
    return {
        "quotes": quote_count,
        "steps": [depth_deltas[~quote_parity].sum(), depth_deltas[quote_parity].sum()],
    }


def _find_first_comma(file: pa.NativeFile, split: Row) -> int | None:
    """Return the offset of the split's first top-level comma, or None.

    Most documents are short, so a small prefix is scanned before the whole split.
    """
    for end in sorted({min(split.start + _GLIMPSE_BYTES, split.end), split.end}):
        offsets, tokens, quote_parity = _find_structural_bytes(file, split.start, end)
        outside_string = quote_parity == split.in_string
        depths = split.depth + np.cumsum(_DEPTH_STEP[tokens] * outside_string)
        if len(
            commas := offsets[outside_string & (tokens == ord(",")) & (depths == 1)]
        ):
            return int(commas[0])
    return None


def _read_part_as_array(longest: int, file: pa.NativeFile, part: Row) -> bytes:
    """Read a part as a standalone JSON array, or return empty bytes if it exceeds ``longest``.

    An unbalanced quote can turn the rest of a file into one part, so oversized parts are not read.
    """
    if part.end - part.start > longest:
        return b""
    content = file.read_at(part.end - part.start, part.start)
    return b"[" * (part.start > 0) + content + b"]" * (part.end < part.size)


def _find_structural_bytes(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, ...]:
    """Return offsets, bytes and running quote parity for brackets, commas and unescaped quotes."""
    content = file.read_at(end - start, start)
    if _is_escaped(file, start):
        content = b" " + content[1:]
    masked_bytes = np.frombuffer(
        content.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    indices = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked_bytes])
    tokens = masked_bytes[indices]
    return start + indices, tokens, np.logical_xor.accumulate(tokens == ord('"'))


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    run_start, prefix = offset, b""
    while run_start and not prefix:
        length = min(run_start, _GLIMPSE_BYTES)
        prefix = file.read_at(length, run_start - length).rstrip(b"\\")
        run_start -= length - len(prefix)
    return (offset - run_start) % 2 == 1
