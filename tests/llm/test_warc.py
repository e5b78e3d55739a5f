"""Tests for WARC reading and writing using synthetic archives, some deliberately corrupted."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from caremart.llm import warc_format
from caremart.llm.queries import archived_pages
from caremart.llm.warc_reader import read_archives, resolve_revisits
from caremart.llm.warc_writer import ArchiveLayout, list_archives, write_archives
from caremart.operators.frames import literal_table
from caremart.storage import materialize
from tests.llm.support import compute_partition_skew
from tests.support import to_multiset

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
RESPONSE = (
    HTTP_HEADERS
    + b"4;note=x\r\nWiki\r\nA\r\npedia\r\n0\r\n\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"Wikipedia\r\n0\r\n"


def record(kind, block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_response(record_id, declared_length=len(RESPONSE)):
    """Split the response into 11 segments so that numeric and lexicographic order differ."""
    blocks = [RESPONSE[offset : offset + 8] for offset in range(0, 80, 8)] + [
        RESPONSE[80:]
    ]
    headers = [
        dict(Segment_Number=n, Segment_Origin_ID=record_id) for n in range(2, 12)
    ]
    headers[-1]["Segment_Total_Length"] = declared_length
    continuations = [
        record("continuation", block, **fields)
        for block, fields in zip(blocks[1:], headers)
    ]
    return [
        record("response", blocks[0], Record_ID=record_id, Segment_Number=1),
        *continuations,
    ]


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nWiki\r\n0\r\n\r\n", b"4\r\nWiki\r\n", b"F" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(warc_format.CorruptRecordError, match="bad_chunking"):
        list(warc_format.iter_response_payload(io.BytesIO(HTTP_HEADERS + body)))


def test_reassembles_and_validates_segments_across_files(
    spark, tmp_path, many_partitions
):
    complete = make_segmented_response("whole")
    gapped = make_segmented_response("gap")
    conflicting = make_segmented_response("forged")
    records_a = [
        *complete[:0:-2],
        complete[2],
        *gapped[:3],
        *gapped[4:],
        *make_segmented_response("headless")[1:],
    ]
    records_b = [
        *complete[1::2],
        complete[0],
        *make_segmented_response("short", 5),
        *make_segmented_response("endless")[:-1],
    ]
    records_b += [
        *conflicting,
        conflicting[1].replace(b"200", b"404"),
        record("request", b"GET /"),
    ]
    records_b += [
        record("response", RESPONSE, Record_ID="altered", Payload_Digest="sha1:AAAA")
    ]
    records_b += [record("response", b"HTTP/1.0 200 OK\n\nplain", Record_ID="plain")]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*records_b, complete[0]]))[:-60]
    )

    captures_df = read_archives(spark.read.format("binaryFile").load(str(tmp_path)))
    assert to_multiset(
        captures_df.select("record_id", "status", "payload")
    ) == to_multiset(
        [
            ("whole", "ok", PAYLOAD),
            ("plain", "ok", b"plain"),
            *[
                (record_id, "missing_segment", None)
                for record_id in ("gap", "headless", "endless")
            ],
            ("short", "length_mismatch", None),
            ("forged", "conflicting_segment", None),
            ("altered", "digest_mismatch", None),
            (None, "unreadable_file", None),
        ]
    )


def test_pages_round_trip_when_segments_span_files(spark, tmp_path, many_partitions):
    large_html = "ñ" * 500
    small_html = "x" * 999
    delimiter_html = "0\r\n\r\nWARC/1.1\r\n\r\n" * 20_000
    # Each tuple is (page_id, url, html, expected original_page_id if the page is a revisit).
    pages = [
        (1, "http://a.example/", large_html, 3),
        (None, "http://a.example/", large_html, 3),
        *[(3, "http://a.example/", large_html, None)] * 2,
        (4, "http://a.example/x y\r\nWARC-Type: revisit", small_html, None),
        (5, None, small_html, None),
        (6, "", None, None),
        (-7, "http://ñ.example/", delimiter_html, None),
    ]
    pages_df = literal_table(
        spark, [page[:3] for page in pages], "page_id long, url string, html string"
    )
    layout = ArchiveLayout(chunk_bytes=77, segment_bytes=900, file_bytes=20_000)
    write_archives(pages_df, str(tmp_path), layout)
    archives = list(Path(tmp_path, "archives").iterdir())
    assert len(archives) > 5
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archives
    )
    # Simulate an orphaned, truncated archive from a failed task attempt.
    archives[0].with_name("part-000000-lost.warc.gz").write_bytes(
        archives[0].read_bytes()[:-9]
    )

    restored_df = resolve_revisits(
        materialize(read_archives(list_archives(spark, str(tmp_path))))
    )
    assert to_multiset(
        restored_df.select("page_id", "record_type", "payload", "original_page_id")
    ) == to_multiset(
        (
            page_id,
            "revisit" if original_id else "response",
            (html or "").encode(),
            original_id,
        )
        for page_id, _, html, original_id in pages
    )
    assert to_multiset(
        restored_df.where("page_id IN (4, 5)").select("url")
    ) == to_multiset(
        [("http://a.example/x%20y%0D%0AWARC-Type:%20revisit",), ("about:blank",)]
    )


def test_resolve_revisits_avoids_skew_and_keeps_unmatched_rows(
    spark, nothing_to_fall_back_on
):
    rows = [("r", "response", 0, None, "ok", "html")]
    rows += [(f"v{n}", "revisit", n, "r", "ok", None) for n in range(1, 6001)]
    rows += [
        ("a", "revisit", -1, "lost", "ok", None),
        ("b", "revisit", -2, None, "ok", None),
    ]
    schema = "record_id string, record_type string, page_id long, refers_to string, status string"
    resolved_df = resolve_revisits(
        literal_table(spark, rows, f"{schema}, payload string")
    )
    assert to_multiset(
        resolved_df.groupBy("original_page_id", "payload").count()
    ) == to_multiset([(None, "html", 1), (0, "html", 6000), (None, None, 2)])
    assert compute_partition_skew(resolved_df) < 2


def test_oversized_records_report_full_size_and_digest_without_dropping_others(
    spark, tmp_path
):
    records = [
        record("response", RESPONSE, Record_ID="whole"),
        *make_segmented_response("cut") * 2,
    ]
    records += [record("response", b"HTTP/1.0 200 OK\n\nend", Record_ID="small")]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    archives_df = spark.read.format("binaryFile").load(str(tmp_path))
    captures_df = read_archives(archives_df, inline_bytes=4, piece_bytes=3)
    assert to_multiset(
        captures_df.select("record_id", "payload_bytes", "payload_digest", "payload")
    ) == to_multiset(
        (
            record_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if payload[4:] else payload,
        )
        for record_id, payload in dict(whole=PAYLOAD, cut=PAYLOAD, small=b"end").items()
    )


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_reader_resumes_after_corrupt_records(pack):
    records = [record("response", RESPONSE, Record_ID=str(i)) for i in range(6)]
    records[3] = records[3].replace(b"Length: ", b"Length: 999999999999")
    packed = list(map(pack, records))
    packed[1] = packed[1][:40] + bytes(30) + packed[1][70:]
    archive = io.BufferedReader(io.BytesIO(b"".join(packed)))
    record_ids = [
        chunk and chunk.fields["warc-record-id"]
        for chunk in warc_format.read_record_chunks(archive, 1000)
    ]
    assert record_ids == ["0", None, "2", None, "4", "5"]


def test_archived_pages_match_reference_on_random_input(spark, corpus_of):
    rng = random.Random(0)
    bodies = [
        rng.randbytes(size).hex() for size in (0, 499, 500, 20_000) for _ in range(4)
    ]
    pages = [(page_id, "u", rng.choice(bodies)) for page_id in range(40)]
    latest_id_by_html = {html: page_id for page_id, _, html in pages}
    expected = []
    for page_id, _, html in pages:
        is_revisit = len(html) >= 1000 and latest_id_by_html[html] != page_id
        type_and_origin = (
            ("revisit", latest_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(html),
                hashlib.sha1(html.encode()).hexdigest(),
                *type_and_origin,
                "ok",
            )
        )
    assert to_multiset(archived_pages(spark, corpus_of(pages=pages))) == to_multiset(
        expected
    )
