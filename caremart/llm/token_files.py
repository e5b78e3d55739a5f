"""Store a corpus as one token id stream, in Simple-8b files written and read in parallel.

A folder holds the ``.s8b`` files under ``shards`` and a Parquet ``index``, which is written last.
A file is a sequence of *frames*, each with the token ids of a few megabytes of whole documents:

    magic        8 bytes
    checksum     CRC-32 of everything after the header, as a 64-bit integer
    counts       a 64-bit element count for each array in ``_ARRAY_DTYPES``
    arrays       in that order, little-endian

The index records each frame's ``file``, ``offset`` and ``length``, its ``documents`` and ``tokens``
counts, and its ``start`` position in the stream. This lets a trainer fetch any range of ids with
one read and decode only the blocks that contain it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import simple8b
from caremart.llm.frames import repartition_by_read_size, to_utf8_bytes
from caremart.llm.tokenization import shared_encoder
from caremart.llm.workers import (
    Batches,
    Columns,
    task_attempt_name,
    split_batches,
    create_file,
    map_batches,
    read_range,
)
from caremart.operators.running import with_preceding_aggregates
from caremart.storage import Location, materialize

MAGIC = b"S8BTOK01"
# The arrays in a frame, ordered by descending item size to keep each one aligned.
_ARRAY_DTYPES = {
    "words": "<u8",
    "doc_ids": "<i8",
    "lengths": "<u4",
    "dictionary": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "escapes": "<u4",
    "unnamed": "?",
}
_HEADER = struct.Struct(f"<8sQ{len(_ARRAY_DTYPES)}Q")
_INDEX_SCHEMA = (
    "part int, file string, offset long, length long, documents long, tokens long"
)


@dataclass(frozen=True, eq=False)
class TokenFrame:
    """The document ids, token counts and packed token ids of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: simple8b.PackedIds

    def to_bytes(self) -> bytes:
        """Serialize the frame to its on-disk format."""
        arrays = self.ids._asdict() | {
            "doc_ids": self.doc_ids.fill_null(0).to_numpy(),
            "unnamed": self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            "lengths": self.lengths,
        }
        body = b"".join(
            np.asarray(arrays[name], dtype).tobytes()
            for name, dtype in _ARRAY_DTYPES.items()
        )
        counts = [len(arrays[name]) for name in _ARRAY_DTYPES]
        return _HEADER.pack(MAGIC, zlib.crc32(body), *counts) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFrame:
        """Deserialize a frame, raising ``ValueError`` if it is truncated or corrupt."""
        magic, checksum, *counts = _HEADER.unpack_from(data.ljust(_HEADER.size))
        offset, arrays = _HEADER.size, {}
        if magic != MAGIC or checksum != zlib.crc32(memoryview(data)[offset:]):
            raise ValueError("the token frame is damaged")
        for (name, dtype), count in zip(_ARRAY_DTYPES.items(), counts):
            arrays[name] = np.frombuffer(data, dtype, count, offset)
            offset += arrays[name].nbytes
        doc_ids = pa.array(arrays.pop("doc_ids"), mask=arrays.pop("unnamed"))
        return cls(
            doc_ids,
            arrays.pop("lengths").astype(np.int64),
            simple8b.PackedIds(**arrays),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write sorted by ``order_col``, then by id.

    ``folder`` must be new and accessible to all executors. ``tokenizer_file`` is read on the driver
    and sent to the executors. Each range partition is written to one file.

    A null text is treated as empty and produces only the end id. Null ids sort last. Rows with
    duplicate ids are all written, ordered by text hash, and may span files. Other columns are
    ignored, and an empty input produces an empty index.

    Returns:
        The frame index.
    """
    root = Location(docs.sparkSession, folder)
    if root.names():
        raise FileExistsError(folder)
    (root / "shards").create_folder()
    order_cols = [F.col(order_col).alias("place")] if order_col else []
    sort_keys = ["place"] * len(order_cols) + [
        F.asc_nulls_last("doc_id"),
        "text_hash",
        "origin",
    ]
    doc_id = F.col(id_col).cast("long").alias("doc_id")
    sorted_docs = (
        docs.select(doc_id, to_utf8_bytes(text_col).alias("text"), *order_cols)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    write_shard = partial(
        _write_shard, (root / "shards").qualified(), definition, end_id
    )
    index_entries = materialize(map_batches(sorted_docs, write_shard, _INDEX_SCHEMA))
    index = with_preceding_aggregates(
        index_entries, [], ["part", "offset"], sums={"start": F.col("tokens")}
    )
    index.write.parquet((root / "index").uri)
    return read_token_index(docs.sparkSession, folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder of token files, with one row per frame."""
    index_location = Location(spark, folder) / "index"
    return spark.read.schema(f"{_INDEX_SCHEMA}, start long").parquet(index_location.uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files. A corrupt frame fails the read.

    Returns:
        One row per document with ``doc_id``, its ``start`` position in the stream, ``n_tokens`` and
        ``ids``, encoded as little-endian unsigned 32-bit integers.
    """
    read_frames = partial(
        _read_frames, (Location(spark, folder) / "shards").qualified()
    )
    index = repartition_by_read_size(read_token_index(spark, folder))
    return map_batches(
        index, read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    folder: str, definition: str, end_id: int, batches: Batches
) -> Iterator[Columns]:
    frames = _tokenize_to_frames(definition, end_id, batches)
    if (frame := next(frames, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{task_attempt_name()}.s8b"
    entries = []
    with create_file(f"{folder}/{file_name}") as shard:
        while frame is not None:
            offset, length = shard.tell(), shard.write(frame.to_bytes())
            entries.append(
                (
                    partition_id,
                    file_name,
                    offset,
                    length,
                    len(frame.lengths),
                    frame.lengths.sum(),
                )
            )
            frame = next(frames, None)
    yield dict(
        zip(("part", "file", "offset", "length", "documents", "tokens"), zip(*entries))
    )


def _tokenize_to_frames(
    definition: str, end_id: int, batches: Batches
) -> Iterator[TokenFrame]:
    end_id_bytes = np.uint32(end_id).tobytes()
    for chunk in split_batches(batches, "text"):
        encode = shared_encoder(definition).encode
        encoded = [encode(text) + end_id_bytes for text in chunk["text"].to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        lengths = np.array([len(document) // ids.itemsize for document in encoded])
        yield TokenFrame(chunk["doc_id"], lengths, simple8b.encode(ids))


def _read_frames(folder: str, batches: Batches) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        data = read_range(f"{folder}/{entry['file']}", entry["offset"], entry["length"])
        frame = TokenFrame.from_bytes(data)
        ids, ends = frame.ids.decode().astype("<u4", copy=False), np.cumsum(
            frame.lengths
        )
        starts = ends - frame.lengths
        yield {
            "doc_id": frame.doc_ids,
            "start": entry["start"] + starts,
            "n_tokens": frame.lengths,
            "ids": [
                ids[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }
