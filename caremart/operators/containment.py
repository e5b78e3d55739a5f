"""Substring matching between fragments and texts, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANCHOR_LENGTHS = (32, 16, 8, 4, 2, 1)


def containment_pairs(
    fragments: DataFrame, fragment_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Return every distinct (fragment, text) pair where the text contains the fragment.

    A fragment's join key, or anchor, is its longest prefix with a length in ``_ANCHOR_LENGTHS``.
    Each text is exploded into all its substrings of those lengths. Only pairs that share an anchor
    are compared in full, with no false negatives. Matching is literal, without wildcards, and an
    empty fragment matches nothing.
    """
    anchors = [
        F.when(F.length(fragment_col) >= length, F.substring(fragment_col, 1, length))
        for length in _ANCHOR_LENGTHS
    ]
    keyed_fragments = (
        fragments.select(fragment_col)
        .distinct()
        .withColumn("_anchor", F.coalesce(*anchors))
    )

    def substrings_at(start):
        return F.array(
            *[F.substring(text_col, start, length) for length in _ANCHOR_LENGTHS]
        )

    substrings = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(text_col)), substrings_at)
    )
    keyed_texts = (
        texts.select(text_col)
        .distinct()
        .withColumn("_anchor", F.explode(F.array_distinct(substrings)))
    )
    return (
        keyed_fragments.join(keyed_texts, "_anchor")
        .where(F.contains(text_col, fragment_col))
        .drop("_anchor")
    )
