import unicodedata

import pytest

from caremart.functions import rules, text
from tests.support import evaluate


def test_ascii_folding_matches_unicode_decomposition(spark):
    blocks = [
        range(0x20, 0x300),
        range(0x1E00, 0x2200),
        range(0xFB00, 0xFB07),
        [0x1D400, 0x1F600],
    ]
    texts = ["".join(map(chr, block)) for block in blocks] + [
        "",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    expected = [
        unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode()
        for t in texts
    ]
    assert evaluate(spark, text.ascii_folded, [*texts, None]) == [*expected, None]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.trimmed, {" \ta b\r\n": "a b", "\xa0a": "\xa0a", None: None}),
        (text.collapsed, {" a \t\n b ": "a b", "\n": ""}),
        (text.without_sentinels, {"None": None, "NaT": None, "none": "none", "": ""}),
        (text.capitalised, {"ÁNGEL DE LA O": "Ángel de la o", "": ""}),
        (text.upper_unaccented, {"camión ñü": "CAMION ÑÜ"}),
        (text.ascii_spelling, {"Año Ñandú": "Anio Nandu"}),
        (
            text.snake_name,
            {
                "Núm. Identificación": "num_identificacion",
                " AÑO\n$/\xa0mes: ": "anio_mes",
                "Nº": "no",
                "...": "",
            },
        ),
        (
            text.camel_name,
            {"fecha_de_retiro": "fechaDeRetiro", "_a__b": "AB", "x": "x"},
        ),
        (
            text.without_accents,
            {
                "Peña ÑÚ": "Peña ÑU",
                "Pen\N{COMBINING TILDE}a": "Peña",
                "ñ\N{COMBINING ACUTE ACCENT}ã": "na",
                None: None,
            },
        ),
        (
            lambda name: text.after_first(name, "-"),
            {"a-b-c": "b-c", "a-": "", "a": None},
        ),
        (
            lambda name: text.before_last(name, "-"),
            {"a-b-c": "a-b", "-": "", "a": None},
        ),
        (lambda name: text.after_last(name, "-"), {"a-b-c": "c", "a": None}),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_applies_first_matching_rule_regardless_of_match_position(spark):
    labels = {"b": "first", "a": "second"}
    actual = evaluate(
        spark,
        lambda value: rules.relabel_by_pattern(value, labels),
        ["ab", "a", "c", None],
    )
    assert actual == ["first", "second", "c", None]


def test_unmapped_values_use_default_or_pass_through(spark):
    values = ["T", "t", None]
    labelled = evaluate(
        spark, lambda v: rules.label_by_value(v, {"T": "time"}, "?"), values
    )
    assert labelled == ["time", "?", "?"]
    assert evaluate(
        spark, lambda v: rules.replace_values(v, {"T": "time"}), values
    ) == [
        "time",
        "t",
        None,
    ]


def test_replacements_are_literal_and_applied_in_order(spark):
    assert evaluate(
        spark, lambda v: rules.replace_substrings(v, {".": "b", "bb": "c"}), ["a.b"]
    ) == ["ac"]


def test_zero_pad_does_not_truncate(spark):
    cases = {" 7 ": "07", "": "00", "123": "123", None: None}
    assert evaluate(spark, lambda value: text.zero_pad(value, 2), cases) == list(
        cases.values()
    )
