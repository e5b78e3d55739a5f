"""Tests for the workbook data source. All workbooks, including corrupt ones, are synthetic."""

import io
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caremart.functions.text import snake_name, snake_name_of
from caremart.sources import Sources
from caremart.sources.drops import list_feed
from caremart.sources.workbook_source import register_workbook_source, scan_workbooks
from caremart.sources.xlsx import WorkbookSelection, read_workbooks, iter_workbook_rows
from tests.support import to_multiset, land_file, evaluate, workbook

PRICES = [["Código", "Nota", "Valor"], [1, "a", 10], ["nan", "only a note"], []]
CONTENT = workbook("feed", Portada=[["x"]], Precios=PRICES, Vacía=[])["content"]


def patch_workbook_parts(content, **overrides):
    """Return the workbook bytes with the given ZIP entries replaced or added."""
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(content)) as original, ZipFile(buffer, "w") as patched:
        for name, part in (
            {name: original.read(name) for name in original.namelist()} | overrides
        ).items():
            patched.writestr(name, part)
    return buffer.getvalue()


def parse_workbook_rows(content, **selection):
    return list(iter_workbook_rows(io.BytesIO(content), WorkbookSelection(**selection)))


@pytest.fixture
def reader(spark):
    register_workbook_source(spark)
    return spark.read.format("workbook")


def test_skips_unselected_sheets_and_nulls_unselected_columns(reader, tmp_path):
    content = patch_workbook_parts(CONTENT, **{"xl/Portada.xml": "<not xml"})
    (tmp_path / "a.xlsx").write_bytes(content)
    df = reader.options(sheets='["Precios"]', columns="codigo|valor").load(
        str(tmp_path)
    )
    assert to_multiset(
        df.select("sheet_no", "row_no", "cells", "problem")
    ) == to_multiset(
        [
            (1, 0, PRICES[0], None),
            (1, 1, ["1", None, "10"], None),
            (1, 2, ["nan", "only a note"], None),
            (1, 3, [], None),
        ]
    )
    assert "ParseError" in parse_workbook_rows(content)[-1]["problem"]


def test_large_file_is_partitioned_by_sheet_and_small_files_share_a_partition(
    reader, tmp_path
):
    (tmp_path / "large.xlsx").write_bytes(
        patch_workbook_parts(CONTENT, picture=bytes(2 << 20))
    )
    (tmp_path / "empty.xlsx").write_bytes(b"")
    (tmp_path / "foreign.xlsx").write_bytes(b"a;b")
    df = reader.option("partitionBytes", 100).load(str(tmp_path))
    assert to_multiset(
        df.select(F.spark_partition_id(), "sheet_name", "problem").distinct()
    ) == to_multiset(
        [
            *[
                (index, name, None)
                for index, name in enumerate(["Portada", "Precios", "Vacía"])
            ],
            (3, None, "BadZipFile('File is not a zip file')"),
        ]
    )


def test_direct_file_scan_matches_stored_workbooks(spark, data_dir, tmp_path):
    sample_dir = data_dir / "sf0.01"
    for file in pq.read_table(sample_dir / "workbook_files.parquet").to_pylist():
        land_file(tmp_path, **file)
    scanned_df = scan_workbooks(list_feed(spark, tmp_path, "home_prices"))
    stored_df = read_workbooks(Sources(spark, str(sample_dir)).workbooks("home_prices"))
    assert (
        to_multiset(scanned_df.drop("problem"))
        == to_multiset(stored_df.drop("problem"))
        != to_multiset([])
    )


def test_resolves_shared_strings_at_nonstandard_path():
    relationships = """<Relationships><Relationship Id="Hoja" Target="/XL/hoja.xml"/>
        <Relationship Id="s" Type="a/sharedStrings" Target="../data/Texts.xml"/></Relationships>"""
    parts = {
        "xl/_rels/workbook.xml.rels": relationships,
        "data/Texts.xml": "<sst><si><t>Peña</t></si></sst>",
        "xl/Hoja.xml": '<worksheet><row><c t="s"><v>0</v></c></row></worksheet>',
    }
    (row,) = parse_workbook_rows(
        patch_workbook_parts(workbook("feed", Hoja=[])["content"], **parts)
    )
    assert row["cells"] == ["Peña"]


@pytest.mark.parametrize(
    "row",
    [
        '<row><c r="ZZZZZZZZZZZZ2"/></row>',
        '<row><c r="XFE1"/></row>',
        '<row r="99999999999"/>',
        '<row><c t="s"><v>-1</v></c></row>',
    ],
)
def test_out_of_range_reference_makes_file_unreadable(row):
    content = patch_workbook_parts(
        CONTENT, **{"xl/Precios.xml": f"<worksheet>{row}</worksheet>"}
    )
    assert "Error" in parse_workbook_rows(content)[-1]["problem"]


def test_missing_sheet_is_distinguished_from_corrupt_file():
    assert parse_workbook_rows(CONTENT, sheets=["precios", 3]) == [
        {"problem": "has no sheet 'precios' 3"}
    ]


def test_python_header_normalization_matches_spark(spark):
    headers = [
        "Núm. Identificación",
        " AÑO\n(2) ",
        "a\N{NO-BREAK SPACE}b",
        "Nº $/h-",
        "中",
        "a__b",
    ]
    assert [*map(snake_name_of, headers)] == evaluate(spark, snake_name, headers)
