"""Tests for scanning delimited files in place. The data is synthetic and deliberately malformed."""

import os
import random

import pytest
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.sources.delimited import Dialect, read_raw_lines, read_landed, scan_files
from caremart.sources.drops import list_feed
from caremart.sources.tables import SCHEMAS
from tests.support import at, to_multiset, land_file

LINES = [
    "1;Peña",
    '2;"a;b"',
    "",
    "3",
    "4;x;y",
    " ;sin código",
    "5;nan",
    "6;a\rb",
    "7;" + "z" * 900,
]
DIALECTS = {
    "headings": Dialect(
        dict(code="codigo", name="nombre"), ";", "ISO-8859-1", ("code",)
    ),
    "positions": Dialect(["code", "name"], ";"),
}


@pytest.mark.parametrize("dialect", DIALECTS.values(), ids=DIALECTS)
def test_multi_split_scan_matches_whole_file_read(spark, tmp_path, configure, dialect):
    rng = random.Random(0)
    body = "".join(rng.choice(LINES) + rng.choice(["\n", "\r\n"]) for _ in range(60))
    contents_by_name = {
        "late heading [1]*.csv": "\n" * 700 + "Código;Nombre\r\n" + body + "8;unended",
        "año 50%.csv": "NOMBRE;CÓDIGO\nb;9\n",
        "heading only.csv": "Código;Nombre",
        "blank.csv": "\r\n\n",
        "empty.csv": "",
    }
    files = [
        (file_id, "feed", name, at("2023-01-01"), text.encode(dialect.encoding))
        for file_id, (name, text) in enumerate(contents_by_name.items())
    ]
    for file in files:
        land_file(tmp_path, *file)
    expected = read_landed(
        literal_table(spark, files, SCHEMAS["landed_files"]), dialect
    )

    configure({"spark.sql.files.maxPartitionBytes": "600"})
    listing_df = list_feed(spark, tmp_path, "feed")
    large_file_df = read_raw_lines(listing_df.where("file_id = 0"))
    assert large_file_df.select(F.spark_partition_id()).distinct().count() > 5
    assert to_multiset(scan_files(listing_df, dialect).lines) == to_multiset(
        expected.lines
    )
    assert expected.rejected.count() > 10 < expected.records.count()


def test_listing_includes_empty_and_nested_files_but_skips_temporary_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    land_file(tmp_path, 7, "feed", "a.txt", at("2023-09-03 00:30:00.000005"), b"")
    for name in ("a.txt", ".b.txt", "_c.txt"):
        (tmp_path / "feed" / name).write_text("x")
        os.utime(tmp_path / "feed" / name, (86_400, 86_400))
    listing_df = list_feed(spark, tmp_path, "feed")
    assert to_multiset(
        listing_df.select(F.col("file_id") == 7, "file_name", "landed_at")
    ) == to_multiset(
        [
            (True, "a.txt", at("2023-09-03 00:30:00.000005")),
            (False, "a.txt", at("1970-01-02")),
        ]
    )
    assert list_feed(spark, tmp_path, "other").isEmpty()
    with pytest.raises(FileNotFoundError):
        list_feed(spark, tmp_path / "mistyped", "feed")
