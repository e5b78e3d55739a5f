"""Tests for schemaless JSON parsing. All documents, including malformed ones, are synthetic."""

import json
import re

import pytest

from caremart.operators.frames import literal_table
from caremart.sources.json_fields import (
    LEVELS_PER_PASS,
    leaves,
    read_documents,
    expand_members,
)
from caremart.sources.tables import SCHEMAS
from tests.support import at, to_multiset

JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@pytest.fixture
def documents(spark):
    def read(*texts):
        rows = [
            (n, "feed", "f", at("2023-01-01"), text.encode())
            for n, text in enumerate(texts)
        ]
        return read_documents(literal_table(spark, rows, SCHEMAS["landed_files"]))

    return read


def iter_reference_leaves(value, path="$", parent_path=None):
    if value and isinstance(value, dict):
        for name, member in value.items():
            yield from iter_reference_leaves(
                member, path + "." + re.sub(r"([.\[\\])", r"\\\1", name), path
            )
    elif value and isinstance(value, list):
        for position, element in enumerate(value):
            yield from iter_reference_leaves(element, f"{path}[{position}]", path)
    else:
        value_type = JSON_TYPE_NAMES.get(type(value), "number")
        text = {"string": value, "boolean": json.dumps(value)}.get(value_type)
        yield path, parent_path, value_type, text, (
            float(value) if value_type == "number" else None
        )


def test_leaves_match_reference_traversal_at_any_depth(documents):
    depth = LEVELS_PER_PASS + 1
    text = rf"""[
        {{"a": 1, "A": " 30\nñ", "a": {{"b.c[0]\\": [], "": {{}}}}, "n": [null], "t": true}},
        {{"numbers": [-1.50, 2e3, 12345678901234567890123, [[0.1]]], "pos": "{{}}", "key": null}},
        null, "text", 7, [], {{}}, {'{"d": [' * depth}false{"]}" * depth}]"""
    leaves_df = leaves(documents(text), "document")
    columns = [
        "document_pos",
        "path",
        "parent_path",
        "value_type",
        "value_text",
        "value_number",
    ]
    assert to_multiset(leaves_df.select(*columns)) == to_multiset(
        (position, *leaf)
        for position, document in enumerate(json.loads(text))
        for leaf in iter_reference_leaves(document)
    )
    assert leaves_df.where("value_number = 0.1").first().field == "$.numbers[][][]"


def test_only_complete_arrays_are_readable(documents):
    invalid_texts = [
        "",
        "[",
        '[{"a": 1},',
        '{"a": 1}',
        "[] x",
        "[]]",
        "[],[]",
        "[1],[]]",
        "null",
        "[NaN]",
    ]
    rows = documents("[]", "\N{BYTE ORDER MARK} [1]\n", *invalid_texts).collect()
    assert {row.file_id for row in rows if row.readable} == {0, 1}
    assert [row.file_id for row in rows if row.document is not None] == [1]
    assert len(rows) == 2 + len(invalid_texts)


def test_expand_members_infers_common_type_per_column(documents):
    text = """[{"n": 1, "N": true, "mixed": 1, "a.b": 1.5, "document_pos": "x"},
        {"n": null, "mixed": "dos", "a.b": 20, "inner": {"k": [1]}}, 3]"""
    expanded_df = expand_members(
        documents(text).select("document_pos", "document"), "document"
    )
    assert [
        f"{name} {dtype.partition('(')[0]}" for name, dtype in expanded_df.dtypes
    ] == [
        *["document_pos int", "N boolean", "a_b decimal", "document_pos_2 string"],
        *["inner string", "mixed string", "n_2 bigint"],
    ]
    assert to_multiset(expanded_df) == to_multiset(
        [
            (0, True, 1.5, "x", None, "1", 1),
            (1, None, 20, None, '{"k":[1]}', "dos", None),
            (2, *[None] * 6),
        ]
    )
