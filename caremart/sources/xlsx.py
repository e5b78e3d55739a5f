"""Streaming .xlsx parser that reads the selected sheets and columns into raw rows.

Cells keep their stored text: formulas return their cached result and dates their serial number.
Booleans become 'True' or 'False', and error cells are null. An empty sheet yields one empty row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import BinaryIO
from urllib.parse import unquote
from xml.etree.ElementTree import Element, ParseError, iterparse, parse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremart.functions.text import NULL_SENTINELS, WHITE_SPACE, snake_name_of
from caremart.operators.frames import MAX_COLUMNS
from caremart.operators.hot_keys import join_evenly
from caremart.shipping import ship_package
from caremart.sources.tables import SCHEMAS
from caremart.storage import materialize

NO_SHEET = "has no sheet"
MAX_ROWS = 1 << 20
# Encrypted archives and unsupported compression methods raise ``RuntimeError``.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)

_BATCH_ROWS = 10_000
# OOXML escape sequence for characters that XML cannot preserve, such as a carriage return.
_ESCAPED = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


@dataclass(frozen=True)
class WorkbookSelection:
    """The sheets and columns to read from each workbook; defaults to all.

    Unselected cells are set to null, preserving column positions. A row that is blank in all
    selected columns keeps its other cells, so that it is not mistaken for an empty row.

    Attributes:
        sheets: Zero-based indices or exact names. Other sheets are never decompressed.
        columns: A regular expression that must fully match a column's normalised header.
        heading_row: Index of the header row. It and the rows above it are read in full.
    """

    sheets: Sequence[int | str] | None = None
    columns: str | None = None
    heading_row: int = 0


class Workbook:
    """An open workbook. Parts are resolved case-insensitively through its relationships."""

    def __init__(self, file: BinaryIO):
        self._archive = ZipFile(file)
        self._members = {name.lower(): name for name in self._archive.namelist()}
        workbook_part = (
            self._target(self._links(""), "officeDocument") or "xl/workbook.xml"
        )
        rels = self._links(workbook_part)
        self._strings = self._target(rels, "sharedStrings") or "xl/sharedstrings.xml"
        sheets = parse(self._open(workbook_part)).findall("{*}sheets/{*}sheet")
        self.names = [sheet.attrib["name"] for sheet in sheets]
        self._parts = [rels[_get_relationship_id(sheet)][1] for sheet in sheets]
        if missing := set(self._parts) - set(self._members):
            raise LookupError(f"{min(missing)} is missing")

    def chosen(self, selection: WorkbookSelection) -> list[int]:
        """Return the indices of the selected sheets in workbook order."""
        selected = self.names if selection.sheets is None else selection.sheets
        return [
            i for i, name in enumerate(self.names) if i in selected or name in selected
        ]

    def rows(self, sheet_no: int, selection: WorkbookSelection) -> Iterator[dict]:
        """Yield the rows of a sheet, holding only one in memory at a time."""
        sheet_info = dict(sheet_no=sheet_no, sheet_name=self.names[sheet_no])
        row_no, selected = -1, range(MAX_COLUMNS)
        for row in self._elements(self._parts[sheet_no], "row"):
            if not 0 <= (row_no := int(row.get("r", row_no + 2)) - 1) < MAX_ROWS:
                raise ValueError(f"there is no row {row_no + 1}")
            cells = self._cells(row, selected)
            if selection.columns and all(map(_is_blank, cells)):
                cells = self._cells(row, range(MAX_COLUMNS))
            if selection.columns and row_no == selection.heading_row:
                names = (snake_name_of(cell or "") for cell in cells)
                selected = {
                    i
                    for i, name in enumerate(names)
                    if re.fullmatch(selection.columns, name)
                }
            yield dict(sheet_info, row_no=row_no, cells=cells)
        if row_no < 0:
            yield dict(sheet_info, row_no=0, cells=[])

    @cached_property
    def _shared(self) -> dict[int, str]:
        strings = (
            self._elements(self._strings, "si")
            if self._strings in self._members
            else ()
        )
        return dict(enumerate(map(_extract_text, strings)))

    def _cells(self, row: Element, selected: Container[int]) -> list[str | None]:
        """Return a row's values, positioned by cell reference since empty cells are not stored."""
        cells: list[str | None] = []
        for cell in row.iterfind("{*}c"):
            cells += [None] * (_column_number(cell.get("r", "")) - 1 - len(cells))
            cells.append(self._value(cell) if len(cells) in selected else None)
        return cells

    def _value(self, cell: Element) -> str | None:
        if (inline := cell.find("{*}is")) is not None:
            return _extract_text(inline)
        cell_type = cell.get("t")
        raw_value = cell.findtext("{*}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "b":
            return str(raw_value.strip() in ("1", "true"))
        return (
            self._shared[int(raw_value)] if cell_type == "s" else _unescape(raw_value)
        )

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        for _, element in iterparse(self._open(part)):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping from ID to (type, target)."""
        directory, name = posixpath.split(part)
        if (
            rels_path := posixpath.join(directory, "_rels", f"{name}.rels")
        ) not in self._members:
            return {}
        rels = {}
        for rel in parse(self._open(rels_path)).getroot():
            target = posixpath.normpath(
                posixpath.join(directory, unquote(rel.attrib["Target"]))
            )
            rel_type = rel.get("Type", "").rpartition("/")[2]
            rels[rel.attrib["Id"]] = rel_type, target.lstrip("/").lower()
        return rels

    @staticmethod
    def _target(rels: dict[str, tuple[str, str]], target_type: str) -> str | None:
        return next(
            (target for rel_type, target in rels.values() if rel_type == target_type),
            None,
        )

    def _open(self, part: str) -> BinaryIO:
        return self._archive.open(self._members[part])


def iter_workbook_rows(file: BinaryIO, selection: WorkbookSelection) -> Iterator[dict]:
    """Yield the selected rows, then a ``problem`` row if parsing fails or no sheet matches."""
    try:
        workbook = Workbook(file)
        if not (sheet_indices := workbook.chosen(selection)):
            yield {"problem": " ".join([NO_SHEET, *map(repr, selection.sheets or ())])}
        for sheet_no in sheet_indices:
            yield from workbook.rows(sheet_no, selection)
    except READ_ERRORS as error:
        yield {"problem": repr(error)}


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches of bounded length, filling missing columns with null."""
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def read_workbooks(
    files: DataFrame, selection: WorkbookSelection = WorkbookSelection()
) -> DataFrame:
    """Parse stored .xlsx files into the ``sheet_rows`` schema plus a ``problem`` column.

    Parsing can fail partway through a file, so filter the result with ``get_valid_upload_rows``.
    """
    ship_package(files.sparkSession)
    schema = StructType.fromDDL(f"{SCHEMAS['sheet_rows']}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for upload in batch.to_pylist():
                content = io.BytesIO(upload.pop("content"))
                yield from (
                    upload | row for row in iter_workbook_rows(content, selection)
                )

    uploads = files.withColumnRenamed("file_id", "upload_id")
    return uploads.mapInArrow(
        lambda batches: to_arrow_batches(parse_uploads(batches), arrow_schema), schema
    )


def get_valid_upload_rows(df: DataFrame) -> DataFrame:
    """Filter stored rows to the uploads that have no ``problem`` row."""
    failed_uploads = df.where(F.isnotnull("problem")).select("upload_id").distinct()
    valid_df = join_evenly(
        df, materialize(failed_uploads), "upload_id", by="row_no", how="left_anti"
    )
    return valid_df.drop("problem")


def _get_relationship_id(sheet: Element) -> str:
    (rel_id,) = [value for name, value in sheet.attrib.items() if name.endswith("}id")]
    return rel_id


def _is_blank(cell: str | None) -> bool:
    return (cell or "").strip(WHITE_SPACE) in ("", *NULL_SENTINELS)


def _column_number(cell_ref: str) -> int:
    """Return the one-based column number of a cell reference, e.g. 1 for 'A7', 28 for 'AB7'."""
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
        if not "A" <= letter <= "Z" or number > MAX_COLUMNS:
            raise ValueError(f"there is no cell {cell_ref[:20]}")
    return number


def _extract_text(string: Element) -> str:
    """Return the text of a string element, concatenating any rich-text runs."""
    runs = [*string.iterfind("{*}t"), *string.iterfind("{*}r/{*}t")]
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
