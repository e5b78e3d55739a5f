"""Readers for delimited files whose headers may differ from file to file.

``read_landed`` parses files whose full content is stored in a table. ``scan_files`` reads files of
any size directly from storage. Both produce the same output.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.cells import cell_at, cell_texts
from caremart.operators.frames import with_column_no_pushdown
from caremart.sources.files import FILE_COLUMNS, decode_bytes, file_text
from caremart.sources.headings import column_positions, normalise_headings
from caremart.storage import materialize

_REJECTION_COLUMNS = ("line", "fields", "expected_fields", "reason")
_SCHEME_AND_HOST = r"\A[^/:]+:(//[^/]*)?"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Dialect:
    """A feed's file format. Multiline fields are not supported, and empty lines are skipped.

    Attributes:
        columns: For headerless files, all column names in order. Otherwise, a mapping of output
            columns to headers, which ``column_positions`` resolves against each file's first line.
        separator: The field delimiter.
        encoding: UTF-8 or a single-byte encoding.
        required: Columns that must be non-null for a line to be accepted.
    """

    columns: Sequence[str] | Mapping[str, str]
    separator: str = ","
    encoding: str = "UTF-8"
    required: tuple[str, ...] = ()

    @property
    def has_headings(self) -> bool:
        return isinstance(self.columns, Mapping)


@dataclass(frozen=True)
class ParsedLines:
    """Parsed data ``lines`` from a set of files. Rejected lines have a non-null ``reason``."""

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records with file metadata, a zero-based ``line_no`` and cleaned string columns."""
        return self.lines.where(F.isnull("reason")).drop(*_REJECTION_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """Rejected lines with their raw text."""
        return self.lines.where(F.isnotnull("reason")).select(
            *FILE_COLUMNS, "line_no", *_REJECTION_COLUMNS
        )


def read_landed(files: DataFrame, dialect: Dialect) -> ParsedLines:
    """Parse rows of ``landed_files``. Each line carries its file's layout, avoiding a join."""
    text, header = F.col("text"), F.lit(None)
    if dialect.has_headings:
        header = F.regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)", 1)
        text = F.regexp_replace(text, r"\A((?:\r?\n)*+)[^\n]*", "$1")
    text_df = files.select(*FILE_COLUMNS, file_text(dialect.encoding).alias("text"))
    lines = _with_layout(text_df, header, dialect).select(
        *FILE_COLUMNS,
        "layout",
        F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line"),
    )
    # Splitting is cheap but parsing is not, so repartition in case one file holds most lines.
    return _parse_lines(
        lines.where(F.col("line") != "").repartition("file_id", "line_no"), dialect
    )


def scan_files(listing: DataFrame, dialect: Dialect) -> ParsedLines:
    """Scan the files in a ``list_feed`` listing once, reading large files in multiple splits.

    Spark's CSV source applies one schema to all files and cannot distinguish missing fields from
    blank ones, so this uses the underlying splittable text reader. Raw lines are materialized on
    read, then joined to per-split metadata holding the file's header and the line number offset.
    """
    lines = materialize(read_raw_lines(listing, dialect.encoding))
    is_non_empty = F.col("line") != ""
    splits = lines.groupBy("uri", "split").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first_serial"),
        F.min(F.when(is_non_empty, F.col("serial"))).alias("serial"),
    )
    file_window = Window.partitionBy("uri")
    line_offset = F.sum("lines").over(file_window.orderBy("split")) - F.col("lines")
    splits = splits.withColumn("shift", line_offset - F.col("first_serial"))
    header = F.struct(F.lit(-1).alias("line_no"), F.lit("").alias("line"))
    if dialect.has_headings:
        splits = materialize(splits).join(lines, ["uri", "split", "serial"])
        first_line = F.struct(
            (F.col("serial") + F.col("shift")).alias("line_no"), "line"
        )
        header = F.min(first_line).over(file_window)
    layout_df = _with_layout(
        splits.withColumn("heading", header), F.col("heading.line"), dialect
    )
    split_metadata = layout_df.join(listing, "uri").select(
        "uri",
        "split",
        "shift",
        "layout",
        F.col("heading.line_no").alias("heading_no"),
        *FILE_COLUMNS,
    )
    # Include the split in the join key to avoid skew when one file holds most of the lines.
    numbered_df = lines.where(is_non_empty).join(
        materialize(split_metadata), ["uri", "split"]
    )
    numbered_df = numbered_df.withColumn("line_no", F.col("serial") + F.col("shift"))
    return _parse_lines(
        numbered_df.where(F.col("line_no") > F.col("heading_no")), dialect
    )


def read_raw_lines(listing: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Read each ``line`` with its file's ``uri`` and the byte offset of its ``split``.

    Within a split, ``serial`` increments by one per line.
    """
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path)
        for (path,) in listing.select("path").collect()
    ]
    text_df = listing.sparkSession.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    line = decode_bytes(F.col("value").cast("binary"), encoding)
    return text_df.select(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.regexp_replace(line, r"\r\z", "").alias("line"),
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields. Quoted fields may contain the separator, and "" escapes a quote."""
    escaped_sep = re.escape(separator)
    field_pattern = (
        rf'\G(?:[ \t]*"((?:[^"]++|"")*+)"[ \t]*|([^{escaped_sep}]*)){escaped_sep}'
    )
    terminated_line = F.concat(line, F.lit(separator))
    fields = F.zip_with(
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1),
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, escaped_sep))


def _with_layout(df: DataFrame, header_line: Column, dialect: Dialect) -> DataFrame:
    """Add a ``layout`` struct with the field count (``width``) and the column ``positions``."""
    if dialect.has_headings:
        headers = split_fields(header_line, dialect.separator)
        df = df.withColumn("names", normalise_headings(headers))
        width = F.size("names")
        positions = column_positions(F.col("names"), dialect.columns)
    else:
        width = F.lit(len(dialect.columns))
        positions = F.struct(
            *[F.lit(i).alias(name) for i, name in enumerate(dialect.columns)]
        )
    return df.withColumn(
        "layout", F.struct(width.alias("width"), positions.alias("positions"))
    )


def _parse_lines(lines: DataFrame, dialect: Dialect) -> ParsedLines:
    cells = cell_texts(split_fields(F.col("line"), dialect.separator))
    values = {
        name: cell_at(F.col("layout.positions")[name]) for name in dialect.columns
    }
    field_count = F.size("cells")
    expected_count = F.col("layout.width")
    reason = F.when(field_count != expected_count, "wrong number of fields")
    for name in dialect.required:
        reason = reason.when(values[name].isNull(), f"no {name}")
    validated_df = with_column_no_pushdown(lines, "cells", cells).withColumn(
        "reason", reason
    )
    return ParsedLines(
        validated_df.select(
            *FILE_COLUMNS,
            F.col("line_no").cast("long"),
            *[value.alias(name) for name, value in values.items()],
            F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
            field_count.alias("fields"),
            expected_count.alias("expected_fields"),
            "reason",
        )
    )
