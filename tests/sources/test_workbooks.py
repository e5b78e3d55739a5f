from pyspark.sql import functions as F

from caremart.sources import Sources
from caremart.sources.precedence import deduplicate_by_precedence
from caremart.sources.workbooks import Sheets, unpivot, unpivot_from
from tests.support import to_multiset, sheet


def load_sheets(spark, source_of, *uploads):
    return Sheets(
        Sources(spark, source_of(sheet_rows=sum(uploads, []))).uploads("feed")
    )


def test_resolves_columns_by_header_per_upload(spark, source_of):
    headers = ["Sede", "Área", "SEDE", "Tarifa 2023"]
    first = sheet("feed", [headers, ["a", None, "x", "1"], [" "], None])
    second = sheet("feed", [["Unidad", "Sede "], ["u", " b "], ["short"]], upload_id=2)
    headerless = sheet("feed", [None, ["c"]], upload_id=3)
    df = load_sheets(spark, source_of, first, second, headerless).by_heading(
        site="sede", unit="area|unidad", rate="tarifa*"
    )
    assert to_multiset(df.select("site", "unit", "rate")) == to_multiset(
        [("a", None, "1"), ("b", "u", None), (None, "short", None), (None, None, None)]
    )


def test_deduplication_keeps_first_row_of_latest_upload(spark, source_of):
    later = sheet(
        "feed", [[], ["k", "wins"], ["k", "second"]], upload_id=1, landed="2023-07-01"
    )
    earlier = sheet("feed", [[], ["k", "older"], [None, "no key"]], upload_id=2)
    df = load_sheets(spark, source_of, later, earlier).by_position(key=0, text=1)
    assert to_multiset(
        deduplicate_by_precedence(df, ["key"]).select("text")
    ) == to_multiset([("wins",), ("no key",)])


def test_unpivots_fixed_and_open_ended_column_ranges(spark, source_of):
    upload = sheet("feed", [["", "ene", None, "mar"], ["x", "1", "2"]])
    df = load_sheets(spark, source_of, upload).with_labels(F.upper)
    assert to_multiset(
        unpivot(df, [2, 3]).select("cell_no", "label", "cell")
    ) == to_multiset([(2, None, "2"), (3, "MAR", None)])
    assert to_multiset(
        unpivot_from(df, 1).select("cell_no", "label", "cell")
    ) == to_multiset([(1, "ENE", "1"), (3, "MAR", None)])
