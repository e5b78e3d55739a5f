"""Header-based column lookup for files whose columns may be renamed, reordered or missing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.cells import cell_texts
from caremart.functions.text import snake_name


def normalise_headings(headers: Column | str) -> Column:
    """Normalise each cell in a header row to snake_case; blank cells become null."""
    return F.transform(cell_texts(headers), snake_name)


def column_positions(headers: Column, header_patterns: Mapping[str, str]) -> Column:
    """Return a struct of each field's zero-based position in ``headers`` (null if absent).

    ``header_patterns`` maps each field to a pattern: 'a|b' matches a, falling back to b, and 'a*'
    matches any header starting with a. If several headers match, the leftmost is used.
    """
    return F.struct(
        *[
            F.coalesce(
                *[_find_position(headers, name) for name in pattern.split("|")]
            ).alias(field)
            for field, pattern in header_patterns.items()
        ]
    )


def _find_position(headers: Column, name: str) -> Column:
    if name.endswith("*"):
        position = F.array_position(
            F.transform(headers, lambda h: h.startswith(name[:-1])), True
        )
    else:
        position = F.array_position(headers, name)
    return F.when(position > 0, position - 1).cast("int")
