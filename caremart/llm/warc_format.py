"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CRLF = b"\r\n"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Records are read in chunks of at most this size, so they can be arbitrarily large.
READ_CHUNK_BYTES = 1 << 20

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.I | re.M
)
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_INFLATE_BYTES = 1 << 13
_MAX_LINE_BYTES = 1 << 24

Fields = Mapping[str, object]


class CorruptRecordError(ValueError):
    """Raised when a record cannot be restored. The message is the status to report for it."""


class RecordChunk(NamedTuple):
    """A zero-indexed chunk of a record's block, with the header fields keyed by lowercase name."""

    fields: dict[str, str]
    number: int
    data: bytes
    is_last: bool


class ChainedByteStream(io.RawIOBase):
    """A readable stream that lazily consumes an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        count = min(len(buffer), len(remaining))
        buffer[:count], self._rest = remaining[:count], remaining[count:]
        return count


def new_record_id() -> str:
    """Generate a unique record id."""
    return f"<{uuid.uuid4().urn}>"


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def serialize_record(fields: Fields, block: bytes, compression_level: int) -> bytes:
    """Serialize a record as its own gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        b"".join([header.encode(), block, CRLF, CRLF]), compression_level, mtime=0
    )


def segments(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the record as is if its block fits, otherwise its first segment and continuations."""
    if len(block) <= segment_bytes:
        yield fields, block
        return
    yield {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": new_record_id(),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield continuation, block[start : start + segment_bytes]


def read_record_chunks(
    archive: io.BufferedReader, chunk_bytes: int
) -> Iterator[RecordChunk | None]:
    """Yield the chunks of each record in a plain or gzipped file, and None for each corrupt region.

    Reading resumes at the next gzip member or record after the start of the corrupt one.
    """
    is_gzip = archive.peek(len(_GZIP_START)).startswith(_GZIP_START)
    start, error_reported = 0, False
    while start is not None:
        archive.seek(start)
        members = _GzipMemberReader(archive)
        stream = (
            io.BufferedReader(ChainedByteStream(iter(members))) if is_gzip else archive
        )
        try:
            while version_line := stream.readline(_MAX_LINE_BYTES):
                if not version_line.isspace():
                    start = (
                        members.start if is_gzip else archive.tell() - len(version_line)
                    )
                    yield from _parse_record_chunks(version_line, stream, chunk_bytes)
                    error_reported = False
            return
        except CorruptRecordError:
            yield from [None] * (not error_reported)
            marker = _GZIP_START if is_gzip else _RECORD_START
            start, error_reported = _find_marker(archive, marker, start + 1), True


class _GzipMemberReader:
    """Decompresses consecutive gzip members, tracking the start offset of the current one."""

    def __init__(self, archive: io.BufferedReader):
        self._archive = archive
        self.start = archive.tell()

    def __iter__(self) -> Iterator[bytes]:
        unread = b""
        while unread := unread or self._archive.read(_INFLATE_BYTES):
            self.start, decompressor = self._archive.tell() - len(
                unread
            ), zlib.decompressobj(31)
            while not decompressor.eof:
                if not (compressed := unread or self._archive.read(_INFLATE_BYTES)):
                    raise CorruptRecordError("unreadable_file")
                try:
                    yield decompressor.decompress(compressed)
                except zlib.error as error:
                    raise CorruptRecordError("unreadable_file") from error
                unread = decompressor.unused_data


def _parse_record_chunks(
    version_line: bytes, stream: BinaryIO, chunk_bytes: int
) -> Iterator[RecordChunk]:
    if not version_line.startswith(b"WARC/"):
        raise CorruptRecordError("unreadable_file")
    fields, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
        "\r\n"
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t\r\n")
    if (length := parse_long(fields.get("content-length"))) is None or length < 0:
        raise CorruptRecordError("unreadable_file")
    chunks = (
        _read_exactly(stream, length, chunk_bytes, "unreadable_file")
        if length
        else [b""]
    )
    for index, data in enumerate(chunks):
        yield RecordChunk(fields, index, data, (index + 1) * chunk_bytes >= length)


def _read_exactly(
    stream: BinaryIO, length: int, chunk_bytes: int, error_status: str
) -> Iterator[bytes]:
    for offset in range(0, length, chunk_bytes):
        read_size = min(chunk_bytes, length - offset)
        if len(data := stream.read(read_size)) < read_size:
            raise CorruptRecordError(error_status)
        yield data


def _find_marker(archive: BinaryIO, marker: bytes, offset: int) -> int | None:
    archive.seek(offset)
    overlap = b""
    while data := archive.read(READ_CHUNK_BYTES):
        if (index := (overlap + data).find(marker)) >= 0:
            return offset - len(overlap) + index
        offset = offset + len(data)
        overlap = data[1 - len(marker) :]
    return None


def parse_long(text: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response that sends ``payload`` with chunked transfer encoding."""
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    encoded_chunks = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks]
    return b"".join([RESPONSE_HEAD, *encoded_chunks, b"0\r\n\r\n"])


def iter_response_payload(block: BinaryIO) -> Iterator[bytes]:
    """Stream the body of an HTTP response, stripping chunk sizes, extensions and trailers."""
    is_chunked = False
    while (line := block.readline(_MAX_LINE_BYTES)) not in (CRLF, b"\n"):
        if not line:
            raise CorruptRecordError("bad_http")
        is_chunked |= bool(_CHUNKED_ENCODING_PATTERN.match(line))
    if not is_chunked:
        yield from iter(lambda: block.read1(READ_CHUNK_BYTES), b"")
        return
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(block.readline(_MAX_LINE_BYTES)):
        if not (length := int(size_match[1], 16)):
            return
        yield from _read_exactly(block, length, READ_CHUNK_BYTES, "bad_chunking")
        if block.read(len(CRLF)) != CRLF:
            break
    raise CorruptRecordError("bad_chunking")


def verify_digest(sha1: bytes, declared: str | None) -> None:
    """Raise ``CorruptRecordError`` if a declared SHA-1 (base32 or hex) does not match ``sha1``."""
    if declared and declared.lower().startswith("sha1:"):
        if declared.lower() not in (format_digest(sha1).lower(), f"sha1:{sha1.hex()}"):
            raise CorruptRecordError("digest_mismatch")
