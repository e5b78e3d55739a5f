"""Expressions built from ordered rules, so jobs can define their label mappings as plain data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def case_when(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the label of the first true condition. Labels can be literals or columns."""
    first_rule, *remaining_rules = rules
    result = F.when(*first_rule)
    for condition, label in remaining_rules:
        result = result.when(condition, label)
    return result if otherwise is None else result.otherwise(otherwise)


def label_by_value(value: Column, labels: Mapping, otherwise: object = None) -> Column:
    """Map a value to its label by exact match, defaulting to ``otherwise``."""
    return case_when(
        [(value == key, label) for key, label in labels.items()], otherwise
    )


def replace_values(value: Column, labels: Mapping) -> Column:
    """Map a value to its label by exact match, leaving unmapped values unchanged."""
    return label_by_value(value, labels, otherwise=value)


def label_by_pattern(
    text: Column, labels: Mapping[str, str], otherwise: object = None
) -> Column:
    """Return the label of the first matching regex, defaulting to ``otherwise``."""
    return case_when(
        [(text.rlike(pattern), label) for pattern, label in labels.items()], otherwise
    )


def relabel_by_pattern(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first matching regex, leaving unmatched text unchanged."""
    return label_by_pattern(text, labels, otherwise=text)


def replace_substrings(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal substring replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
