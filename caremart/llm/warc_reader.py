"""Read WARC archives and reassemble segmented records.

A record's segments can be spread across files in any order. They are shuffled by origin record ID,
sorted by segment number and validated against the total length declared by the last segment. HTTP
chunked encoding is decoded after concatenation, because HTTP chunks can span segments. Every step
is streamed, so no record has to fit in memory.

Unsegmented records are decoded by the task that reads them and are never shuffled. The archives
are scanned twice, once for unsegmented records and once for segments, which is cheaper than
materializing all records.
"""

from __future__ import annotations

import hashlib
import io
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm import warc_format
from caremart.llm.frames import (
    join_groups,
    repartition_by_read_size,
    unique_column_name,
)
from caremart.llm.warc_format import (
    READ_CHUNK_BYTES,
    CorruptRecordError,
    RecordChunk,
    parse_long,
)
from caremart.llm.workers import (
    CHUNK_BYTES,
    Batches,
    Columns,
    split_batches,
    map_batches,
    open_stream,
)
from caremart.storage import materialize

_METADATA_SCHEMA = (
    "path string, record_id string, record_type string, page_id long, url string, "
    "refers_to string, declared_digest string"
)
_CONTENT_SCHEMA = "payload_bytes long, payload_digest string, payload binary"
_CAPTURE_SCHEMA = f"{_METADATA_SCHEMA}, status string, {_CONTENT_SCHEMA}"
_SEGMENT_SCHEMA = (
    f"{_METADATA_SCHEMA}, number long, piece long, total_length long, block binary"
)
_NULL_CONTENT = dict.fromkeys(("payload_bytes", "payload_digest", "payload"))


def read_archives(
    archives: DataFrame,
    inline_bytes: int = 1 << 30,
    piece_bytes: int = READ_CHUNK_BYTES,
) -> DataFrame:
    """Return one row per response or revisit record.

    ``archives`` holds the ``path`` and ``length`` of plain or gzipped files, as returned by
    ``list_archives`` or Spark's ``binaryFile`` source. Duplicate paths are read once, null paths
    are skipped, and empty input returns no rows. Repeated segments are deduplicated.

    Every payload is validated, measured and hashed in full. The payload itself is returned only
    if its size is at most ``inline_bytes``, because Spark cannot hold a 2 GB value.

    Corrupt data never fails the read. A corrupt record has a null payload, and instead of ``ok``
    its ``status`` is ``missing_segment``, ``conflicting_segment``, ``length_mismatch``,
    ``bad_http``, ``bad_chunking`` or ``digest_mismatch``. A corrupt region of a file produces one
    ``unreadable_file`` row, and the records before and after it are still read.

    Returns:
        ``path``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``declared_digest``,
        ``status``, ``payload_bytes``, ``payload_digest`` (hex SHA-1) and ``payload``. For revisits
        the last three are null, and ``refers_to`` holds the original record's ID.
    """
    by_path = archives.where(F.isnotnull("path")).groupBy("path")
    files = repartition_by_read_size(by_path.agg(F.max("length").alias("length")))
    sorted_segments = (
        map_batches(files, partial(_read_segments, piece_bytes), _SEGMENT_SCHEMA)
        .repartition("record_id")
        .sortWithinPartitions("record_id", "number", "piece", "path")
    )
    unsegmented = map_batches(
        files,
        partial(_read_unsegmented_captures, inline_bytes, piece_bytes),
        _CAPTURE_SCHEMA,
    )
    return unsegmented.unionByName(
        map_batches(
            sorted_segments,
            partial(_reassemble_captures, inline_bytes),
            _CAPTURE_SCHEMA,
        )
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` and ``original_page_id`` from the response it refers to.

    Unmatched revisits get nulls. The join is salted for pages with many revisits to handle skew.
    ``captures`` is scanned four times, so materialize it first. To avoid shuffling payloads,
    derive the required columns from them beforehand.
    """
    original_col = unique_column_name(captures, "original")
    count_col = unique_column_name(captures, "revisits")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        captures.where(~is_revisit & (F.col("status") == "ok"))
        .dropDuplicates(["record_id"])
        .select(F.struct("record_id", "page_id", *columns).alias(original_col))
    )
    original = F.col(original_col)
    revisits = captures.where(is_revisit)
    revisit_counts = revisits.groupBy("refers_to").agg(F.count("*").alias(count_col))
    groups = revisit_counts.join(
        originals, F.col("refers_to") == original["record_id"], "left"
    )
    resolved = (
        join_groups(
            revisits, materialize(groups), "refers_to", count_col, by="record_id"
        )
        .withColumns({name: original[name] for name in columns})
        .withColumn("original_page_id", original["page_id"])
    )
    non_revisits = captures.where(~is_revisit).withColumn(
        "original_page_id", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.drop(original_col, count_col))


def _pieces(
    batches: Batches, piece_bytes: int
) -> Iterator[tuple[str, RecordChunk | None]]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_stream(path) as archive:
            yield from (
                (path, chunk)
                for chunk in warc_format.read_record_chunks(archive, piece_bytes)
            )


def _extract_metadata(path: str, fields: dict[str, str]) -> dict:
    return {
        "path": path,
        "record_id": fields.get("warc-segment-origin-id")
        or fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_long(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
    }


def _read_unsegmented_captures(
    inline_bytes: int, piece_bytes: int, batches: Batches
) -> Iterator[Columns]:
    chunks = _pieces(batches, piece_bytes)

    def iter_block(chunk: RecordChunk) -> Iterator[bytes]:
        yield chunk.data
        while not chunk.is_last:
            if (chunk := next(chunks)[1]) is None:
                raise CorruptRecordError("unreadable_file")
            yield chunk.data

    def iter_captures() -> Iterator[dict]:
        for path, chunk in chunks:
            if chunk is None:
                yield _extract_metadata(path, {}) | {
                    "status": "unreadable_file",
                    **_NULL_CONTENT,
                }
            elif chunk.number == 0 and "warc-segment-number" not in chunk.fields:
                yield from _parse_capture(
                    _extract_metadata(path, chunk.fields),
                    iter_block(chunk),
                    inline_bytes,
                )

    return _batch_rows(iter_captures(), "payload")


def _read_segments(piece_bytes: int, batches: Batches) -> Iterator[Columns]:
    segment_rows = (
        _extract_metadata(path, chunk.fields)
        | {
            "number": parse_long(chunk.fields["warc-segment-number"]),
            "piece": chunk.number,
            "total_length": parse_long(chunk.fields.get("warc-segment-total-length")),
            "block": chunk.data,
        }
        for path, chunk in _pieces(batches, piece_bytes)
        if chunk and "warc-segment-number" in chunk.fields
    )
    return _batch_rows(segment_rows, "block")


def _reassemble_captures(inline_bytes: int, batches: Batches) -> Iterator[Columns]:
    def iter_captures() -> Iterator[dict]:
        rows = (
            row
            for chunk in split_batches(batches, "block")
            for row in chunk.to_pylist()
        )
        for _, segments in groupby(rows, itemgetter("record_id")):
            first = next(segments)
            yield from _parse_capture(
                first, _concat_segments(chain([first], segments)), inline_bytes
            )

    return _batch_rows(iter_captures(), "payload")


def _parse_capture(
    metadata: dict, block: Iterator[bytes], inline_bytes: int
) -> Iterator[dict]:
    """Yield a record's capture row, skipping record types such as request and metadata."""
    record_type = metadata["record_type"]
    result = {"status": "ok", **_NULL_CONTENT}
    if record_type not in ("response", "revisit", "continuation"):
        return
    try:
        try:
            if record_type == "continuation":
                raise CorruptRecordError("missing_segment")
            if record_type == "response":
                result |= _read_content(
                    block, metadata["declared_digest"], inline_bytes
                )
        finally:
            # Drain the block. Block-level corruption, even past the end of the payload, is the
            # root cause of any payload error and takes precedence.
            deque(block, maxlen=0)
    except CorruptRecordError as error:
        result = {"status": str(error), **_NULL_CONTENT}
    yield metadata | result


def _read_content(
    block: Iterator[bytes], declared_digest: str | None, inline_bytes: int
) -> dict:
    buffer, length, digest = [], 0, hashlib.sha1()
    for data in warc_format.iter_response_payload(
        io.BufferedReader(warc_format.ChainedByteStream(block))
    ):
        digest.update(data)
        if (length := length + len(data)) <= inline_bytes:
            buffer.append(data)
    warc_format.verify_digest(digest.digest(), declared_digest)
    payload = b"".join(buffer) if length <= inline_bytes else None
    return {
        "payload_bytes": length,
        "payload_digest": digest.hexdigest(),
        "payload": payload,
    }


def _concat_segments(chunks: Iterable[dict]) -> Iterator[bytes]:
    """Stream a record's block from its sorted segment chunks, validating and deduplicating them."""
    last_position = (0, 0)
    last_block = None
    length = 0
    declared_length = None
    for chunk in chunks:
        position = chunk["number"], chunk["piece"]
        if last_block is not None and position == last_position:
            if chunk["block"] != last_block:
                raise CorruptRecordError("conflicting_segment")
            continue
        if position not in (
            (last_position[0], last_position[1] + 1),
            (last_position[0] + 1, 0),
        ):
            raise CorruptRecordError("missing_segment")
        last_position = position
        last_block = chunk["block"]
        declared_length = chunk["total_length"]
        length += len(last_block)
        yield last_block
    if declared_length != length:
        raise CorruptRecordError(
            "missing_segment" if declared_length is None else "length_mismatch"
        )


def _batch_rows(rows: Iterable[dict], content_col: str) -> Iterator[Columns]:
    """Group rows into columnar batches of about ``CHUNK_BYTES``, assuming 1 KiB of metadata per row."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[content_col] or b"") + 1024
        if buffered_bytes >= CHUNK_BYTES:
            yield {name: [row[name] for row in buffer] for name in row}
            buffer, buffered_bytes = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}
