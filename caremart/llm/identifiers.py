"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.llm.spans import let, matches

# Lookup table for the Luhn check: the digit sum of each digit after doubling.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


@dataclass(frozen=True)
class IdentifierKind:
    """The detection rules for one kind of identifier.

    Attributes:
        name: The label assigned to matching spans.
        pattern: The regular expression that finds candidates.
        is_valid: Validates a candidate. Substrings of a rejected candidate are not retried.
        canonical: Normalizes a candidate so that all variants of the same entity are equal.
        mark: A substring of every candidate, used as a prefilter so most documents skip the regex.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    canonical: Callable[[Column], Column] = F.lower
    mark: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(address: Column) -> Column:
    octets = F.split(address, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return F.when(index % 2 == 0, number).otherwise(
            F.lit(_LUHN_DOUBLED_DIGITS)[number]
        )

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        return F.aggregate(terms, F.lit(0), operator.add) % 10 == 0

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        mark="@",
    ),
    IdentifierKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets, mark="."
    ),
    IdentifierKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    IdentifierKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        mark="+",
    ),
)


def find_identifiers(
    text: Column, kinds: tuple[IdentifierKind, ...] = IDENTIFIER_KINDS
) -> Column:
    """Return the spans of all valid identifiers, with their ``kind`` and ``entity``.

    Each kind is matched independently, so spans of different kinds may overlap. Spans are sorted
    by ``start``, then by ``kind_no``, the kind's index in ``kinds``.
    """

    def find_spans(kind_index: int, kind: IdentifierKind) -> Column:
        valid_matches = F.filter(
            matches(text, kind.pattern), lambda match: kind.is_valid(match.value)
        )
        spans = F.transform(
            valid_matches,
            lambda match: F.struct(
                match.start.alias("start"),
                F.lit(kind_index).alias("kind_no"),
                match.end.alias("end"),
                F.lit(kind.name).alias("kind"),
                F.concat(F.lit(f"{kind.name}:"), kind.canonical(match.value)).alias(
                    "entity"
                ),
            ),
        )
        return F.when(text.contains(kind.mark), spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*[find_spans(*indexed_kind) for indexed_kind in enumerate(kinds)])
    )
