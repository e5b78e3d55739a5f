"""Tests for reading JSON arrays in splits. All files, including malformed ones, are synthetic."""

import json
import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from caremart.sources import json_splits
from caremart.sources.drops import list_feed
from caremart.sources.json_arrays import read_json_arrays
from caremart.sources.json_fields import read_documents
from caremart.sources.json_splits import split_arrays, scan_arrays
from tests.support import at, to_multiset, land_file

JSON_FRAGMENTS = [
    '"',
    "\\",
    "\\\\",
    ",",
    "[",
    "]",
    "{",
    "}",
    '"},{"',
    "ñ",
    "😀",
    "\n",
    "a",
]
EDGE_CASE_FILES = [
    *[
        "",
        " ",
        "[]",
        "[" + " " * 40 + "]",
        "\ufeff[1, 2, 3, 4]",
        "[null, null, [], {}]",
    ],
    *[
        "[1, 2, 3, 4,]",
        "[1, 2, 3, 4],",
        "[,1, 2, 3, 4]",
        "[1, 2,        , 3]",
        "[1, 2, 3, 4}",
    ],
    *[
        "[1, 2, 3],[4, 5, 6]",
        "[1, 2, 3] [4, 5, 6]",
        "[1, 2, 3] and more",
        "1, 2, 3, 4, 5]",
    ],
    *['{"error": 1, "rows": [1, 2], "more": 2}', '["a", "b, "c", "d"]'],
    json.dumps(["\\" * 31, "\\" * 30 + '",', 3]),
]


def generate_json_value(rng, depth=3):
    kind = rng.randrange(5 if depth else 3)
    if kind == 3:
        return [generate_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == 4:
        return {
            rng.choice(JSON_FRAGMENTS): generate_json_value(rng, depth - 1)
            for _ in range(rng.randrange(4))
        }
    text = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(6)))
    return text if kind else rng.choice([None, True, 7])


def generate_json_files(count):
    """Yield each random JSON array intact, truncated, and with one syntax character removed."""
    rng = random.Random(3)
    for _ in range(count):
        documents = [generate_json_value(rng) for _ in range(rng.randrange(1, 8))]
        text = json.dumps(documents, ensure_ascii=False, indent=rng.choice([None, 1]))
        drop_index = rng.choice(
            [index for index, char in enumerate(text) if char in '"\\,[]{}']
        )
        yield from (
            text,
            text[: rng.randrange(len(text))],
            text[:drop_index] + text[drop_index + 1 :],
        )


def parse_reference_rows(text):
    try:
        documents = json.loads(text.removeprefix("\ufeff"))
    except ValueError:
        documents = None
    if not isinstance(documents, list):
        return [(False, None, None)]
    return [(True, *indexed_doc) for indexed_doc in enumerate(documents)] or [
        (True, None, None)
    ]


@pytest.fixture
def listing_of(spark, tmp_path):
    def land_and_list(*texts):
        for file_id, text in enumerate(texts):
            land_file(
                tmp_path,
                file_id,
                "feed",
                "día [1] 50%.json",
                at("2023-06-01"),
                text.encode(),
            )
        return list_feed(spark, tmp_path, "feed")

    return land_and_list


@pytest.mark.parametrize("split_bytes", [3, 29, json_splits.SPLIT_BYTES])
def test_scan_matches_reference_parser_for_any_split_size(listing_of, split_bytes):
    texts = [*EDGE_CASE_FILES, *generate_json_files(25)]
    scanned_df = scan_arrays(listing_of(*texts), read_documents, split_bytes)
    rows = scanned_df.withColumn("document", F.to_json("document")).collect()
    rows_by_file = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.document_pos or 0):
        document = json.loads(row.document or "null")
        rows_by_file[row.file_id].append((row.readable, row.document_pos, document))
    for file_id, text in enumerate(texts):
        assert rows_by_file[file_id] == parse_reference_rows(text), text


def test_single_line_file_is_read_in_parallel_with_bounded_splits(listing_of):
    documents = [{"no": index, "note": '"},{' * 9} for index in range(3000)]
    documents[1000]["note"] *= 4000
    listing = listing_of(json.dumps(documents))
    splits_df = split_arrays(listing, 10_000).select(
        F.length("content"), F.spark_partition_id()
    )
    lengths, partition_ids = zip(*sorted(splits_df.collect()))
    assert (
        len(set(partition_ids)) > 1
        and lengths[-2] < 10_100
        and 180_000 < lengths[-1] < 190_100
    )

    read = partial(read_json_arrays, document_schema="struct<no int>")
    df = scan_arrays(listing, read, 100_000).select("document_pos", "document.no")
    assert to_multiset(df) == to_multiset((index, index) for index in range(3000))


def test_rest_of_file_is_not_fetched_after_unterminated_string(listing_of, monkeypatch):
    monkeypatch.setattr(json_splits, "DOCUMENT_BYTES", 100)
    listing = listing_of('["lost, ' + "1, " * 500 + "2]")
    assert [row.content for row in split_arrays(listing, 200).collect()] == [b""]


def test_scan_fails_if_file_grows_after_listing(listing_of, tmp_path):
    listing = listing_of("[1, 2")
    next(tmp_path.rglob("*.json")).write_text("[1, 2, 3]")
    with pytest.raises(PythonException, match="has changed"):
        split_arrays(listing).collect()
