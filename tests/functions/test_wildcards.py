import random
import time
from functools import cache

import pytest
from pyspark.sql import functions as F

from caremart.functions.wildcards import matches_wildcards, wildcard_to_regex
from caremart.operators.frames import literal_table
from tests.support import evaluate


@cache
def fits(text, pattern):
    """Reference wildcard matcher: compare character by character, with '!' as the escape."""
    if not pattern:
        return not text
    first, rest = pattern[0], pattern[1:]
    if first == "%":
        return any(fits(text[offset:], rest) for offset in range(len(text) + 1))
    if not text:
        return False
    if first == "!" and rest:
        return text[0] == rest[0] and fits(text[1:], rest[1:])
    if first != "[":
        return first in ("_", text[0]) and fits(text[1:], rest)
    char_class, closing_bracket, rest = rest.partition("]")
    negated = char_class.startswith("^")
    char_class = char_class.removeprefix("^")
    matched = False
    while char_class:
        length = 3 if len(char_class) > 2 and char_class[1] == "-" else 1
        matched = matched or char_class[0] <= text[0] <= char_class[length - 1]
        char_class = char_class[length:]
    return bool(closing_bracket) and matched != negated and fits(text[1:], rest)


def evaluate_matches(spark, cases, escape=None):
    rows = [(text, wildcard_to_regex(pattern, escape)) for text, pattern in cases]
    df = literal_table(spark, rows, "text string, regex string")
    return [is_match for (is_match,) in df.select(F.rlike("text", "regex")).collect()]


def test_wildcard_edge_cases(spark):
    cases = {
        (
            "o2 a 2 litros\npor 16 horas",
            "%[0-9]_l%[i-tro-s]%[^0-9]%[0-9]_h[o-s]%",
        ): True,
        ("oxígeno", "oxi%"): False,
        ("ox\n", "ox"): False,
        ("", "%"): True,
        ("😀", "_"): True,
        ("50%_[", "50[%][_][[]"): True,
        ("-", "[a-]"): True,
        ("b", "[c-a]"): False,
        ("[a", "[a"): False,
        ("a.c\\", "a.c\\"): True,
        ("abc", "a.c"): False,
        ("&", "[a&&b]"): True,
    }
    assert evaluate_matches(spark, cases) == list(cases.values())


def test_random_patterns_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        *"%%%%__ab-^][!\n😀",
        "[a-c]",
        "[^a]",
        "[-b]",
        "[%_]",
        "[^😀-😎]",
        "[]",
        "[^]",
    ]
    cases = [
        (
            "".join(rng.choices("aaabbc-%_[]!\n😀", k=rng.randrange(6))),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for _ in range(20_000)
    ]
    expected = [fits(*case) for case in cases]
    assert evaluate_matches(spark, cases, escape="!") == expected
    assert sum(expected) > 1000


def test_many_wildcards_avoid_catastrophic_backtracking_on_long_text(spark):
    texts = ["a" * 300_000, "a" * 300_000 + "b"]
    start_time = time.perf_counter()
    actual = evaluate(
        spark, lambda text: matches_wildcards(text, "%a_" * 30 + "%[b]"), texts
    )
    assert actual == [False, True] and time.perf_counter() - start_time < 30


def test_rejects_multi_character_escape():
    with pytest.raises(ValueError, match="one character"):
        wildcard_to_regex("a", "!!")
