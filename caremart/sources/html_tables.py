"""Reader for registry exports delivered as HTML tables."""

from __future__ import annotations

import sys
from html.entities import entitydefs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.text import first_match, null_if_empty, map_literal, trimmed
from caremart.operators.frames import with_column_no_pushdown
from caremart.sources.files import FILE_COLUMNS, file_text
from caremart.sources.headings import column_positions, normalise_headings

# Matches through the end of a tag, allowing for '>' inside quoted attribute values.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_COMMENT = r"(?s)<!--.*?-->"
_BEFORE_TABLE_TAG = r"(?i)(?=</?table[\s/>])"
_NAMED_ENTITIES = {
    f"&{name};": text for name, text in {**entitydefs, "apos": "'"}.items()
}


def read_first_table(files: DataFrame, **header_patterns: str) -> DataFrame:
    """Parse the data rows of each file's first table into ``row_no`` and the requested columns.

    The table's first row is the header. Nested tables are flattened into the enclosing cell's
    text. Files without a table produce no rows.
    """
    pieces = F.split(F.regexp_replace(file_text(), _COMMENT, ""), _BEFORE_TABLE_TAG)
    pages = with_column_no_pushdown(files, "pieces", _with_depths(pieces))
    rows = (
        _with_first_table(pages)
        .select(
            *FILE_COLUMNS, _extract_element_contents(F.col("table"), "tr").alias("rows")
        )
        .withColumn("names", normalise_headings(_extract_cell_texts(F.get("rows", 0))))
        .withColumn("layout", column_positions(F.col("names"), header_patterns))
        .select(
            *FILE_COLUMNS, "layout", F.posexplode_outer("rows").alias("row_no", "row")
        )
        .where(F.col("row_no") > 0)
        .repartition("file_id", "row_no")
    )
    columns = [
        F.get("texts", F.col("layout")[name]).alias(name) for name in header_patterns
    ]
    parsed_df = with_column_no_pushdown(
        rows, "texts", _extract_cell_texts(F.col("row"))
    )
    return parsed_df.select(*FILE_COLUMNS, "row_no", *columns)


def _with_depths(pieces: Column) -> Column:
    """Return the pieces that start with a table tag, with their position and nesting depth.

    At the n-th start tag, at position p (both zero-based), n + 1 tables have opened and p - n have
    closed. This gives every depth in linear time, without a running sum.
    """
    tags = F.transform(
        F.filter(pieces, lambda piece: piece.rlike(rf"\A{_BEFORE_TABLE_TAG}")),
        lambda piece, position: F.struct(
            piece.startswith("</").alias("ends"),
            position.alias("place"),
            piece.alias("markup"),
        ),
    )

    def with_depth(piece: Column, index: Column) -> Column:
        tag_balance = 2 * index + 1 - piece["place"]
        depth = F.when(piece["ends"], -tag_balance).otherwise(tag_balance)
        return F.struct(
            piece["place"], depth.alias("depth"), piece["ends"], piece["markup"]
        )

    starts = F.filter(tags, lambda p: ~p["ends"])
    ends = F.filter(tags, lambda p: p["ends"])
    return F.sort_array(
        F.concat(F.transform(starts, with_depth), F.transform(ends, with_depth))
    )


def _with_first_table(pages: DataFrame) -> DataFrame:
    """Add ``table``, the markup of each page's first table with nested tables' tags stripped."""
    start_tag = F.col("opening")
    end_pos = F.col("closing")

    def is_after_table(piece: Column) -> Column:
        return (piece["place"] > start_tag["place"]) & (
            piece["depth"] < start_tag["depth"]
        )

    def extract_markup(piece: Column) -> Column:
        in_table = (piece["place"] >= start_tag["place"]) & (piece["place"] < end_pos)
        is_nested = piece["depth"] > start_tag["depth"]
        return F.when(in_table & is_nested, _strip_tags(piece["markup"])).when(
            in_table, piece["markup"]
        )

    first_start_tag = F.get(F.filter("pieces", lambda piece: ~piece["ends"]), 0)
    first_end_pos = F.coalesce(
        F.get(F.filter("pieces", is_after_table), 0)["place"], F.size("pieces")
    )
    with_start_df = with_column_no_pushdown(pages, "opening", first_start_tag)
    with_bounds_df = with_column_no_pushdown(with_start_df, "closing", first_end_pos)
    return with_bounds_df.withColumn(
        "table", F.array_join(F.transform("pieces", extract_markup), "")
    )


def _extract_cell_texts(row: Column) -> Column:
    return F.transform(
        F.transform(_extract_element_contents(row, "t[dh]"), _strip_tags),
        _to_plain_text,
    )


def _element(tag: str) -> str:
    """Build a regex capturing an element's content up to its end tag or, if omitted, next sibling."""
    return rf"(?i)<{tag}(?=[\s/>]){_REST_OF_TAG}((?:[^<]++|<(?!/?{tag}[\s/>]))*+)"


def _extract_element_contents(markup: Column, tag: str) -> Column:
    return F.regexp_extract_all(markup, F.lit(_element(tag)), 1)


def _strip_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, f"</?[A-Za-z]{_REST_OF_TAG}", "")


def _to_plain_text(text: Column) -> Column:
    """Decode HTML entities and trim whitespace, returning null if the result is empty."""
    tokens = F.regexp_extract_all(text, F.lit(r"&#?\w+;|&|[^&]+"), 0)
    decoded = F.when(
        text.contains("&"), F.array_join(F.transform(tokens, _decode_entity), "")
    )
    return null_if_empty(
        trimmed(F.replace(decoded.otherwise(text), F.lit("\xa0"), F.lit(" ")))
    )


def _decode_entity(piece: Column) -> Column:
    """Decode a named or numeric HTML entity, leaving any other text unchanged."""
    from_hex = F.conv(first_match(piece, r"\A&#[xX](\p{XDigit}{1,6});", 1), 16, 10)
    code_point = F.coalesce(first_match(piece, r"\A&#([0-9]{1,7});", 1), from_hex).cast(
        "int"
    )
    is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(
        0xD800, 0xDFFF
    )
    character = F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    decoded = F.coalesce(
        character, F.try_element_at(map_literal(_NAMED_ENTITIES), piece), piece
    )
    return F.when(piece.startswith("&"), decoded).otherwise(piece)
