"""Check the optimized regexes against their reference patterns. All notes are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from caremart.functions import clinical_text
from caremart.operators.frames import literal_table
from tests.support import evaluate

REFERENCE_FLAG_PATTERNS = {
    clinical_text.ASTHMA_CONTROLLED_PATTERN: (
        r"asma(?:\s*\w+ )*\s?(?<!no )controlad[ao]",
        ["asma", "asma ", "no ", "sí", " ", "\n", "controlada", ","],
    ),
    clinical_text.OXYGEN_SUSPENDED_PATTERN: (
        r"(?:^|\s)suspensi[oó]n(?: \w+ )*ox[ií]geno",
        ["suspensión", " del ", " ", "\t", "re", "oxigeno"],
    ),
    clinical_text.LITRES_THEN_HOURS_PATTERN: (
        r"[0-9].l.*[i-t].*[^0-9].*[0-9].h[o-s]",
        ["2 l", "t", "8", "8 ho", " ", "\n", "\r", "a"],
    ),
}
REFERENCE_VALUE_PATTERNS = {
    clinical_text.DYSPNOEA_GRADE_PATTERN: (
        r"mmrc(?: \w+ )*([0-9]+(?:[/-][0-9]+)*)",
        ["mmrc", " grado ", " ", "2", "-", "/"],
    ),
    clinical_text.HOURS_ANYWHERE_PATTERN: (
        r"([0-9]+ ?ho?(?:ra?)?s?)",
        ["1", "2", " ", "h", "oras", "x"],
    ),
}


def generate_random_notes(spark, fragments):
    rng = random.Random(0)
    notes = [
        ("".join(rng.choices(fragments, k=rng.randint(1, 12))),) for _ in range(5000)
    ]
    return literal_table(spark, notes, "note string")


@pytest.mark.parametrize("pattern", REFERENCE_FLAG_PATTERNS)
def test_flags_match_reference_patterns(spark, pattern):
    reference, fragments = REFERENCE_FLAG_PATTERNS[pattern]
    rows = (
        generate_random_notes(spark, fragments)
        .withColumn("flag", F.col("note").rlike(pattern))
        .collect()
    )
    assert {flag for _, flag in rows} == {True, False}
    assert [
        note for note, flag in rows if flag != bool(re.search(reference, note))
    ] == []


@pytest.mark.parametrize("pattern", REFERENCE_VALUE_PATTERNS)
def test_extracted_values_match_reference_patterns(spark, pattern):
    reference, fragments = REFERENCE_VALUE_PATTERNS[pattern]
    result_df = generate_random_notes(spark, fragments).withColumn(
        "value", F.regexp_extract("note", pattern, 1)
    )
    for note, value in result_df.collect():
        assert value == (match[1] if (match := re.search(reference, note)) else "")


def test_matches_finding_at_end_of_very_long_sentence(spark):
    asthma_note = "asma " + "palabra " * 100_000 + "controlada"
    assert evaluate(
        spark,
        lambda note: note.rlike(clinical_text.ASTHMA_CONTROLLED_PATTERN),
        [asthma_note],
    )[0]
    assert evaluate(
        spark, clinical_text.dyspnoea_grade, ["mmrc" + " x " * 100_000 + "3"]
    ) == ["3"]


def test_hours_near_oxygen_mention_take_precedence(spark):
    cases = {
        "una dosis cada 8 h. oxigeno 2 l 16 horas": "16 horas",
        "24h de o2": "24h",
        "oxigeno nocturno": "12 horas",
        "oxigeno": None,
    }
    patterns = (
        clinical_text.HOURS_AFTER_OXYGEN_PATTERN,
        clinical_text.HOURS_ANYWHERE_PATTERN,
    )
    actual = evaluate(
        spark, lambda note: clinical_text.oxygen_hours(note, *patterns), cases
    )
    assert actual == list(cases.values())
