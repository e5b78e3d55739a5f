"""Matching shortened personal names to full names without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.text import after_first
from caremart.operators.containment import containment_pairs
from caremart.operators.joins import join_aggregate, semi_join

# Candidate zero-based positions of the first family name, keyed by word count. In a three-word
# name it is the second word unless there are two given names.
FAMILY_NAME_POSITIONS = {2: (1, 1), 3: (1, 2), 4: (2, 2)}
_PATTERN_COLUMNS = ("first", "one", "other")


def match_shortened_names(
    typed_names: DataFrame, registered_names: DataFrame
) -> DataFrame:
    """Return the minimum ``first_id`` and total ``bearers`` for each matched ``typed_name``.

    ``registered_names`` has one row per ``name``, with its ``first_id`` and the number of people
    who share it (``bearers``). All names must have single spaces between words. A full name matches
    if it contains the first typed word and, later, a candidate family name, both as substrings.

    A common name can have many matches and many typed variants, so the two sides are never joined
    directly. Instead, matches are counted per pattern of first word and family name(s). A name
    with two candidate family names is counted by inclusion-exclusion: matches for the first, plus
    matches for the second, minus matches for both.
    """
    patterns = _build_name_patterns(typed_names)
    family_a, family_b = F.col("one"), F.col("other")
    terms = F.array(
        *[
            F.struct(low.alias("one"), high.alias("other"), F.lit(sign).alias("sign"))
            for low, high, sign in (
                (family_a, family_a, 1),
                (family_b, family_b, 1),
                (family_a, family_b, -1),
            )
        ]
    )
    signed_patterns = patterns.select("typed_name", "first", F.inline(terms))
    return (
        join_aggregate(
            signed_patterns,
            _count_matches_per_pattern(patterns, registered_names),
            _PATTERN_COLUMNS,
            "inner",
        )
        .groupBy("typed_name")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum(F.col("sign") * F.col("bearers")).alias("bearers"),
        )
    )


def _build_name_patterns(typed_names: DataFrame) -> DataFrame:
    """Extract each name's ``first`` word and candidate family names, with ``one`` <= ``other``."""
    words = F.split("typed_name", " ")
    family_names = F.coalesce(
        *[
            F.when(
                F.size(words) == word_count,
                F.array(*[F.get(words, i) for i in positions]),
            )
            for word_count, positions in FAMILY_NAME_POSITIONS.items()
        ]
    )
    return typed_names.select(
        "typed_name",
        F.get(words, 0).alias("first"),
        F.array_min(family_names).alias("one"),
        F.array_max(family_names).alias("other"),
    ).dropna()


def _count_matches_per_pattern(
    patterns: DataFrame, registered_names: DataFrame
) -> DataFrame:
    """Return the number of matching people and their minimum ID for each pattern.

    Each collected array holds only substrings of one full name, which bounds its size.
    """
    person_cols = ["name", "first_id", "bearers"]
    search_pairs = patterns.select(
        "first", F.explode(F.array("one", "other")).alias("later")
    ).distinct()
    typed_words = search_pairs.select(
        F.explode(F.array("first", "later")).alias("typed_word")
    )
    name_words = registered_names.withColumn("word", F.explode(F.split("name", " ")))
    remainder = after_first("name", F.col("first"))
    word_pairs = (
        name_words.join(
            containment_pairs(typed_words, "typed_word", name_words, "word"), "word"
        )
        .groupBy(*person_cols)
        .agg(F.collect_set("typed_word").alias("contained"))
        .withColumn("first", F.explode("contained"))
        .withColumn(
            "later",
            F.explode(F.filter("contained", lambda word: remainder.contains(word))),
        )
    )
    return (
        semi_join(word_pairs, search_pairs, ["first", "later"])
        .groupBy(*person_cols, "first")
        .agg(F.collect_set("later").alias("later_words"))
        .withColumn("one", F.explode("later_words"))
        .withColumn(
            "other",
            F.explode(F.filter("later_words", lambda word: word >= F.col("one"))),
        )
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.min("first_id").alias("first_id"), F.sum("bearers").alias("bearers"))
    )
