"""Wildcard search over clinical free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.wildcards import matches_wildcards
from caremart.operators.frames import stack, with_column_no_pushdown
from caremart.sources import Sources

# Each table's record ID column, followed by its free-text columns.
FREE_TEXT_COLUMNS = {
    "care_events": (
        "event_id",
        "illness",
        "care_plan",
        "concept",
        "social_diagnosis",
        "note",
    ),
    "formulations": ("formulation_id", "annotations"),
}
# Match oxygen by formula or name, or a flow rate in litres followed by a duration in hours.
OXYGEN_PATTERNS = ("%o2%", "% ox%", "ox%", "%[0-9]_l%[i-tro-s]%[^0-9]%[0-9]_h[o-s]%")


def clinical_text_search(
    spark: SparkSession,
    source_dir: str,
    patterns: str | Sequence[str] = OXYGEN_PATTERNS,
    escape: str | None = None,
) -> DataFrame:
    """Return one row per clinical text and matching pattern, with the pattern's 1-based index.

    Patterns support '%', '_' and character classes; see ``functions.wildcards``. Matching is
    case-insensitive and accent-sensitive, and a pattern must match the entire text. Each table is
    scanned once for all patterns, with no shuffle.
    """
    sources = Sources(spark, source_dir)
    texts = stack(
        sources.table(table)
        .withColumn("record_id", F.col(id_column))
        .unpivot(["record_id", "event_id"], text_columns, "source", "text")
        for table, (id_column, *text_columns) in FREE_TEXT_COLUMNS.items()
    )
    pattern_matches = [
        F.when(
            matches_wildcards("text", pattern.lower(), escape and escape.lower()), index
        )
        for index, pattern in enumerate(
            [patterns] if isinstance(patterns, str) else patterns, 1
        )
    ]
    # With a plain explode, Spark would infer a filter on the array and search each text twice.
    pattern_no = F.explode_outer(F.array(*pattern_matches).cast("array<int>")).alias(
        "pattern_no"
    )
    lowercased = with_column_no_pushdown(
        texts.dropna(subset="text"), "text", F.lower("text")
    )
    return lowercased.select("source", "record_id", pattern_no, "event_id").dropna(
        subset="pattern_no"
    )
