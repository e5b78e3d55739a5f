"""Tests for landing files from disk. The workbook and the corrupt file are synthetic."""

from zipfile import ZipFile

from caremart.plans.service.activity import site_attendance_load
from caremart.sources import Sources
from caremart.sources.landing import land
from tests.support import to_multiset, day

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
WORKBOOK = {
    "xl/workbook.xml": f"""<workbook {MAIN} {RELATIONSHIPS_XMLNS}><sheets>
        <sheet name="Atenciones" r:id="b"/><sheet name="Notas" r:id="a"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": """<Relationships>
        <Relationship Id="a" Target="/xl/worksheets/sheet1.xml"/>
        <Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {MAIN}>
        <si><t>Sede</t></si><si><t>Mes</t></si>
        <si><r><t>Peña</t></r><r><t> Alta</t></r></si></sst>""",
    "xl/worksheets/sheet2.xml": f"""<worksheet {MAIN}><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>
            <c r="D1" t="inlineStr"><is><t>Atenciones</t></is></c></row>
        <row r="3"><c r="A3" t="s"><v>2</v></c><c r="C3"><v>45000</v></c>
            <c r="D3"><f>6*7</f><v>42</v></c></row></sheetData></worksheet>""",
    "xl/worksheets/sheet1.xml": f"""<worksheet {MAIN}><sheetData>
        <row><c><v>1</v></c><c/><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c>
            <c t="str"><v>a_x000D_b</v></c></row></sheetData></worksheet>""",
}


def test_landing_is_idempotent_and_landed_files_can_be_loaded(spark, tmp_path):
    feed_dir = tmp_path / "drop" / "site_attendance"
    claims_dir = tmp_path / "drop" / "claims" / "2024"
    feed_dir.mkdir(parents=True)
    claims_dir.mkdir(parents=True)
    (tmp_path / "drop" / "stray.txt").write_bytes(b"x")
    with ZipFile(feed_dir / "PEÑA marzo.xlsx", "w") as workbook:
        for name, content in WORKBOOK.items():
            workbook.writestr(name, content)
    (feed_dir / "roto.xlsx").write_bytes(b"not a workbook")
    (claims_dir / "a.txt").write_bytes(b"1,2")
    sources = Sources(spark, str(tmp_path / "source"))

    for _ in range(2):
        unreadable_df = land(sources, str(tmp_path / "drop"))

    assert to_multiset(unreadable_df.select("folder", "file_name")) == to_multiset(
        [("site_attendance", "roto.xlsx"), (None, "stray.txt")]
    )
    assert to_multiset(
        sources.files("claims").select("file_name", "content")
    ) == to_multiset([("a.txt", b"1,2")])
    uploads_df = sources.uploads("site_attendance")
    assert to_multiset(uploads_df.select("file_name").distinct()) == to_multiset(
        [("PEÑA marzo.xlsx",)]
    )
    assert to_multiset(
        uploads_df.select("sheet_no", "sheet_name", "row_no", "cells")
    ) == to_multiset(
        [
            (0, "Atenciones", 0, ["Sede", None, "Mes", "Atenciones"]),
            (0, "Atenciones", 2, ["Peña Alta", None, "45000", "42"]),
            (1, "Notas", 0, ["1", None, "False", None, "a\rb"]),
        ]
    )
    loaded_df = site_attendance_load(spark, sources.folder).select(
        "site", "period", "visits"
    )
    assert to_multiset(loaded_df) == to_multiset([("Peña Alta", day("2023-03-15"), 42)])
