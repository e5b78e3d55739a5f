"""Tests for the landed file readers. The data is synthetic and deliberately malformed."""

import pytest

from caremart.operators.frames import literal_table
from caremart.sources.delimited import Dialect, read_landed, split_fields
from caremart.sources.html_tables import read_first_table
from caremart.sources.json_arrays import read_json_arrays
from caremart.sources.tables import SCHEMAS
from tests.support import at, to_multiset, evaluate


@pytest.fixture
def files(spark):
    def make_landed_files(*contents):
        rows = [
            (
                file_id,
                "feed",
                "file",
                at("2023-01-01"),
                text.encode() if type(text) is str else text,
            )
            for file_id, text in enumerate(contents)
        ]
        return literal_table(spark, rows, SCHEMAS["landed_files"])

    return make_landed_files


def test_split_fields_ignores_quoted_delimiters(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b", "c ""d""" ,': ["a,b", 'c "d"', ""],
        'a"b,"open,c': ['a"b', '"open', "c"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    assert evaluate(spark, lambda line: split_fields(line, ","), cases) == list(
        cases.values()
    )


def test_rejects_lines_with_wrong_field_count(files):
    files_df = files(b"1, a\r\n\r\n2\n3,\xff\n4,nan\n5,b,c", "")
    parsed = read_landed(files_df, Dialect(["n", "text"]))
    assert to_multiset(parsed.records.select("n", "text")) == to_multiset(
        [("1", "a"), ("3", "\N{REPLACEMENT CHARACTER}"), ("4", None)]
    )
    assert to_multiset(
        parsed.rejected.select("line_no", "line", "fields")
    ) == to_multiset([(2, "2", 1), (5, "5,b,c", 3)])


def test_resolves_headers_per_file(files):
    text_with_bom = "\N{BYTE ORDER MARK}Año,Mes\r\n2023,5"
    files_df = files(text_with_bom, "\n\nMES,Otro,AÑO\n6,x,2024\n7", "Mes", "")
    parsed = read_landed(
        files_df, Dialect(dict(year="anio", month="mes", absent="dia"))
    )
    assert to_multiset(parsed.records.select("year", "month", "absent")) == to_multiset(
        [("2023", "5", None), ("2024", "6", None)]
    )
    assert to_multiset(parsed.rejected.select("file_id", "line")) == to_multiset(
        [(1, "7")]
    )


def test_latin_1_with_semicolons(files):
    files_df = files("Área;x\nPEÑA,1;".encode("latin-1"))
    parsed = read_landed(files_df, Dialect(dict(area="area"), ";", "ISO-8859-1"))
    assert to_multiset(parsed.records.select("area")) == to_multiset([("PEÑA,1",)])


def test_only_the_first_html_table_is_read(files):
    page = """<!-- <table><tr><td>old</td></tr></table> -->
        <TABLE title="a>b"><thead><tr><TH>Nombre</TH><th class=c>C&oacute;digo</th></tr></thead>
        <tr><td>&nbsp;<b>Pe&ntilde;a</b> &amp;lt; Hij&#237;&#x1F600; &bogus;</td><td>1</td></tr>
        <tr><td>1 < 2 &lt;b&gt;<td>2
        <tr><td> </td></tr>
        </TABLE><table><tr><td>x</td></tr><tr><td>y</td><td>3</td></tr></table>"""
    df = read_first_table(files(page, "<p>no table</p>"), code="codigo", name="nombre")
    assert to_multiset(df.select("code", "name")) == to_multiset(
        [
            ("1", "Peña &lt; Hijí\N{GRINNING FACE} &bogus;"),
            ("2", "1 < 2 <b>"),
            (None, None),
        ]
    )


def test_nested_html_table_is_flattened_to_cell_text(files):
    page = """</table><table><tr><td>a</td><td>b</td></tr>
        <tr><td>1<TABLE><tr><td>x<table><tr><td>y</table></td><td>z</td></tr></TABLE>!</td><td>2
        <tr><td>3</td><td><table><tr><th>4</th></tr></table></td></tr>
        <tr><td>5</td><td>6</td></tr></table><table><tr><td>7</td><td>8</td></tr></table>"""
    df = read_first_table(files(page), a="a", b="b")
    assert to_multiset(df.select("a", "b")) == to_multiset(
        [("1xyz!", "2"), ("3", "4"), ("5", "6")]
    )


def test_large_html_table_is_not_truncated(files):
    page = "<table><tr><td>n</td></tr>" + "<tr><td>1</td></tr>" * 30_000 + "</table>"
    assert (
        read_first_table(files(page), number="n").where("number = '1'").count()
        == 30_000
    )


def test_only_complete_json_arrays_are_readable(files):
    valid_cases = {
        ' [{"a": "x", "more": 1}, null, {"a": 2}]\n': [{"a": "x"}, None, {"a": "2"}],
        '[1, {"a": "x"}, "text", [], {"a": "y"}]': [
            None,
            {"a": "x"},
            None,
            None,
            {"a": "y"},
        ],
        "[]": [],
    }
    invalid_cases = [
        "",
        "[",
        '[{"a": "x"},',
        '[{"a": "x"}',
        '{"a": "x"}',
        "[] x",
        "[]]",
        "[],[]",
        "null",
    ]
    parsed_df = read_json_arrays(
        files(*valid_cases, *invalid_cases), "struct<a string>"
    )
    documents_by_file = {}
    for row in parsed_df.orderBy("file_id", "document_pos").collect():
        documents = documents_by_file.setdefault(
            row.file_id, [] if row.readable else None
        )
        if row.document_pos is not None:
            documents.append(row.document and row.document.asDict())
    assert list(documents_by_file.values()) == [
        *valid_cases.values(),
        *[None] * len(invalid_cases),
    ]


def test_json_type_mismatch_nulls_only_the_affected_field(files):
    files_df = files('[{"list": "x", "a": "1"}, {"list": [{"b": "2"}], "a": "3"}]')
    parsed_df = read_json_arrays(
        files_df, "struct<list array<struct<b string>>, a string>"
    )
    rows = parsed_df.orderBy("document_pos").collect()
    assert [row.document.asDict(recursive=True) for row in rows] == [
        {"list": None, "a": "1"},
        {"list": [{"b": "2"}], "a": "3"},
    ]
