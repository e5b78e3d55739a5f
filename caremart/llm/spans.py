"""Finding and replacing spans of a text with built-in functions only.

A span is a struct with ``start`` and ``end`` in code points, counted from 0, the end excluded.
Nothing here goes over the whole text once per span, so a long text may have any number of them.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# With four bytes to a code point, a piece is cut out without counting up to it.
_FIXED_WIDTH_ENCODING = "UTF-32"
# The decoder swallows one such mark, so each piece gets one and keeps any of its own.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often and wherever it is used."""
    return F.transform(F.array(value), lambda held: body(held))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of a non-empty array, in a logarithmic number of sweeps."""

    def sweep(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda own, at: F.when(at < stride, own).otherwise(
                combine(totals[at - stride], own)
            ),
        )

    def swept(held: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(held)).cast("int")), held, sweep
        )

    return let(values, swept)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as spans with their ``value``; none is empty."""

    def located(values: Column) -> Column:
        between = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            between, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            prefix_scan(steps, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def extract_gaps(text: Column, spans: Column) -> Column:
    """The ``text`` before each span and after the last, with its ``start``.

    The spans are in order of start. The gap before one that overlaps an earlier one is empty.
    """
    starts = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    ends = F.array_append(spans["start"], F.length(text))

    def gap(wide: Column, start: Column, end: Column) -> Column:
        piece = F.substring(wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0)))
        decoded = F.decode(
            F.concat(F.lit(_BYTE_ORDER_MARK), piece), _FIXED_WIDTH_ENCODING
        )
        return F.struct(start.alias("start"), decoded.alias("text"))

    cut = let(
        F.encode(text, _FIXED_WIDTH_ENCODING),
        lambda wide: F.zip_with(starts, ends, lambda start, end: gap(wide, start, end)),
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), text.alias("text")))
    return F.when(F.size(spans) > 0, cut).otherwise(whole)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place; overlapping spans each get theirs."""
    pieces = F.zip_with(
        extract_gaps(text, spans),
        spans,
        lambda gap, span: F.concat_ws("", gap.text, span.replacement),
    )
    return F.array_join(pieces, "")
