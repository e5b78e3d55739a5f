"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import warc_format
from caremart.llm.frames import join_groups, to_utf8_bytes
from caremart.llm.warc_format import Fields, new_record_id
from caremart.llm.workers import (
    Batches,
    Columns,
    task_attempt_name,
    split_batches,
    create_file,
    map_batches,
)
from caremart.operators.joins import anti_join
from caremart.storage import Location, materialize

DEFAULT_TARGET_URI = "about:blank"

_INDEX_SCHEMA = "page_id long, digest binary, record_id string, file string, offset long, length long"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings for WARC records and files.

    Attributes:
        revisit_bytes: Minimum payload size for replacing a duplicate with a revisit record.
        chunk_bytes: HTTP chunk size.
        segment_bytes: Longer responses are split into continuation records of this size.
        file_bytes: A file rolls over after the record or segment that brings it to this size.
        gzip_level: Compression level of each record.
    """

    revisit_bytes: int = 1000
    chunk_bytes: int = 8 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files.

    Payloads of at least ``layout.revisit_bytes`` are deduplicated by SHA-256: the page with the
    largest ID is written as a response and the others as revisits of it. Responses are written
    first so that revisits can reference their record IDs. ``folder`` must be a new directory on
    shared storage. Archives go to its ``archives`` subdirectory and record locations to ``index``.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces
    and control characters in URLs are percent-encoded. Null IDs sort lowest. Rows tied for the
    largest ID are all written as responses. Long pages are never truncated and may span multiple
    segments and files. Other columns are ignored, and empty input produces no archives.

    Returns:
        The ``path`` and ``length`` of each archive, for use with ``read_archives``.
    """
    root = Location(pages.sparkSession, folder)
    if root.names():
        raise FileExistsError(folder)
    (root / "archives").create_folder()
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_records, (root / "archives").qualified(), layout, date
    )

    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "sha1": F.unhex(F.sha1("payload"))}
    )
    candidates = materialize(
        hashed_pages.where(F.length("payload") >= layout.revisit_bytes).drop("payload")
    )
    duplicate_groups = materialize(
        candidates.groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where((F.col("copies") > 1) & F.isnotnull("response_id"))
    )
    duplicates = join_groups(
        candidates, duplicate_groups, "digest", "copies", by="page_id"
    )
    is_response = F.col("page_id").eqNullSafe(F.col("response_id"))
    # Materialize so that Spark knows the size and can avoid shuffling the pages if it is small.
    revisits = materialize(duplicates.where(~is_response).select(*candidates.columns))
    response_index = materialize(
        map_batches(
            anti_join(hashed_pages, revisits, ["page_id", "digest"]),
            write_partition,
            _INDEX_SCHEMA,
        )
    )

    record_ids = response_index.groupBy("digest").agg(
        F.min("record_id").alias("refers_to")
    )
    originals = materialize(duplicate_groups.join(record_ids, "digest"))
    resolved_revisits = join_groups(
        revisits, originals, "digest", "copies", by="page_id"
    )
    revisit_index = map_batches(
        resolved_revisits.withColumn("payload", to_utf8_bytes(F.lit(None))),
        write_partition,
        _INDEX_SCHEMA,
    )
    response_index.unionByName(revisit_index).drop("digest").write.parquet(
        (root / "index").uri
    )
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each archive ``write_archives`` committed to a folder."""
    root = Location(spark, folder)
    path = F.concat(F.lit(f"{(root / 'archives').qualified()}/"), "file")
    index = spark.read.schema(_INDEX_SCHEMA).parquet((root / "index").uri)
    end_offset = F.col("offset") + F.col("length")
    return index.groupBy(path.alias("path")).agg(F.max(end_offset).alias("length"))


class _RollingArchiveWriter:
    """Write one task's archives, rolling over by size. Each starts with a ``warcinfo`` record."""

    def __init__(self, folder: str, layout: ArchiveLayout, date: str):
        self._folder = folder
        self._layout = layout
        self._date = date
        self._name, self._file = None, None

    def add(self, fields: Fields, block: bytes) -> tuple[str, int, int]:
        """Write a record and return its file name, offset and length."""
        if self._file is None or self._file.tell() >= self._layout.file_bytes:
            self._start_file()
        return self._name, self._file.tell(), self._write(fields, block)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()

    def _start_file(self) -> None:
        self.close()
        self._name = f"{task_attempt_name()}.warc.gz"
        self._file = create_file(f"{self._folder}/{self._name}")
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": new_record_id(),
            "WARC-Date": self._date,
            "WARC-Filename": self._name,
            "Content-Type": "application/warc-fields",
        }
        self._write(
            warcinfo_fields, b"software: caremart\r\nformat: WARC File Format 1.1\r\n"
        )

    def _write(self, fields: Fields, block: bytes) -> int:
        return self._file.write(
            warc_format.serialize_record(fields, block, self._layout.gzip_level)
        )


def _write_records(
    folder: str, layout: ArchiveLayout, date: str, batches: Batches
) -> Iterator[Columns]:
    index_columns = ("page_id", "digest", "record_id", "file", "offset", "length")
    with closing(_RollingArchiveWriter(folder, layout, date)) as writer:
        for chunk in split_batches(batches, "payload"):
            index_rows = []
            for page in chunk.to_pylist():
                record_id = new_record_id()
                for record in _build_page_records(page, record_id, layout, date):
                    location = writer.add(*record)
                    index_rows.append(
                        (page["page_id"], page["digest"], record_id, *location)
                    )
            yield dict(zip(index_columns, zip(*index_rows)))


def _build_page_records(
    page: dict, record_id: str, layout: ArchiveLayout, date: str
) -> Iterator[tuple[Fields, bytes]]:
    refers_to = page.get("refers_to")
    target_uri = _INVALID_FIELD_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or DEFAULT_TARGET_URI
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": warc_format.format_digest(page["sha1"]),
        "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
        "Page-ID": page["page_id"],
    }
    if refers_to:
        revisit_fields = {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": refers_to,
        }
        yield fields | revisit_fields, warc_format.RESPONSE_HEAD
    else:
        response = warc_format.build_chunked_response(
            page["payload"], layout.chunk_bytes
        )
        yield from warc_format.segments(fields, response, layout.segment_bytes)
