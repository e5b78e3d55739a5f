"""Regex extraction of findings from lowercased Spanish clinical notes and oxygen orders.

Notes can be many thousands of characters long and are searched in full. Repeated groups are atomic
or possessive wherever that preserves the matches, so the JVM iterates instead of recursing and
avoids a stack overflow. ``(?d)`` makes LF the only character that '.' does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.rules import label_by_pattern
from caremart.functions.text import first_match

_WORD = r"[\p{L}\p{N}_]+"
_SPACE = r"[ \t\r\n]"

# Patterns for respiratory findings in doctors' notes.
GOLD_GROUP_PATTERN = (
    rf"gold{_SPACE}+(?:de{_SPACE}+grado{_SPACE}+)?(?:grado{_SPACE}+)?[0-9]*([a-e])"
)
DYSPNOEA_GRADE_PATTERN = rf"mmrc(?: {_WORD} )*+([0-9]+(?:[/-][0-9]+)*+)"
EXACERBATION_PATTERN = r"exacerbaci[oó]n"
ASTHMA_CONTROLLED_PATTERN = (
    rf"asma(?>{_SPACE}*{_WORD} )*?{_SPACE}?(?<!no )controlad[ao]"
)
ASTHMA_UNCONTROLLED_PATTERN = (
    rf"asma(?>{_SPACE}*{_WORD} )*?{_SPACE}?(?:no|mal) controlad[ao]"
)
OXYGEN_SUSPENDED_PATTERN = (
    rf"suspensi(?<![^ \t\r\n]suspensi)[oó]n(?: {_WORD} )*+ox[ií]geno"
)

# Orders either mention oxygen ('o2', 'oxígeno') or only give litres followed by hours.
OXYGEN_MENTION_PATTERN = r"o2|(?:^| )ox"
LITRES_THEN_HOURS_PATTERN = (
    r"(?d)[0-9].l(?>.*?[i-t])(?:(?>.*?[^0-9])|.*+\n).*?[0-9].h[o-s]"
)
HOURS_AFTER_OXYGEN_PATTERN = r"(?d)(?:^| )(?:o2|ox).+?[^0-9]([0-9]+ ?ho?r?a?s?)"
HOURS_AFTER_LITRES_PATTERN = r"(?d)[0-9] ?l.+[^0-9]([0-9]+ ?ho?r?a?s?)"
HOURS_ANYWHERE_PATTERN = r"(?<![0-9])([0-9]+ ?ho?(?:ra?)?s?)"
NIGHT_USE_PATTERN = r"sueño|noche|nocturno"
NIGHT_HOURS = "12 horas"

# Oxygen sources in order of precedence; the first pattern allows for common misspellings.
FUZZY_DEVICE_PATTERNS = {
    "concen?t|cn?o?ne?ce?n": "Concentrador",
    "bala": "Bala de oxigeno",
    "termo": "Termo productor de oxigeno",
}
DEVICE_PATTERNS = {
    "concent": "Concentrador",
    "bala": "Bala de oxigeno",
    "termo": "Termo productor de oxigeno",
}
PRESSURE_SUPPORT_PATTERNS = {"cp[a-z]?p": "CPAP", "bp[a-z]?p": "BPAP"}


def gold_group(text: Column) -> Column:
    """Extract the GOLD group (A to E) for chronic obstructive pulmonary disease (COPD)."""
    return F.upper(first_match(text, GOLD_GROUP_PATTERN, 1))


def dyspnoea_grade(text: Column) -> Column:
    """Extract the mMRC dyspnoea grade as written, such as '2' or '2-3'."""
    return first_match(text, DYSPNOEA_GRADE_PATTERN, 1)


def mentions_oxygen(text: Column) -> Column:
    """Check whether the text mentions oxygen."""
    return text.rlike(OXYGEN_MENTION_PATTERN)


def orders_oxygen(text: Column) -> Column:
    """Check whether the text mentions oxygen or prescribes litres followed by hours."""
    return mentions_oxygen(text) | text.rlike(LITRES_THEN_HOURS_PATTERN)


def oxygen_hours(text: Column, *patterns: str) -> Column:
    """Extract daily hours with the first matching pattern, falling back to 12 for night use."""
    matches = [first_match(text, pattern, 1) for pattern in patterns]
    return F.coalesce(*matches, F.when(text.rlike(NIGHT_USE_PATTERN), NIGHT_HOURS))


def pressure_support(text: Column) -> Column:
    """Return 'CPAP' or 'BPAP' if the order includes a pressure support device."""
    return label_by_pattern(text, PRESSURE_SUPPORT_PATTERNS)
