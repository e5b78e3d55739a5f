"""Parsers for manually entered spreadsheet cells. Malformed values parse to null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.functions.dates import ISO_DAY_PATTERN, YEAR_PATTERN
from caremart.functions.text import NULL_SENTINELS, before_first, trimmed

NUMBER_PATTERN = r"-?[0-9]{1,15}(\.[0-9]+)?"
MONEY_PATTERN = r"\$? *[0-9][0-9.]{0,14}(,[0-9]{1,2})?"
ISO_DATE_PATTERN = ISO_DAY_PATTERN + "( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
SLASH_DATE_PATTERN = f"([0-9][0-9]?)/([0-9][0-9]?)/({YEAR_PATTERN})"
SERIAL_DATE_PATTERN = r"[0-9]{5}(\.[0-9]+)?"
# Day zero for spreadsheet serial dates.
EXCEL_EPOCH = date(1899, 12, 30)


def cell_text(cell: Column) -> Column:
    """Trim a raw cell, returning null if it is empty or a null sentinel."""
    return _null_if_blank(trimmed(cell))


def cell_texts(cells: Column | str) -> Column:
    """Apply ``cell_text`` to every cell in a row.

    Transforming the whole array keeps the generated code for a wide sheet small enough for the JVM
    to compile.
    """
    return F.transform(F.transform(cells, trimmed), _null_if_blank)


def cell_at(position: Column | int) -> Column:
    """Return the element of ``cells`` at zero-based ``position``, or null if out of bounds."""
    return F.get("cells", position)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def as_number(text: Column | str, number_type: str = "double") -> Column:
    """Parse a number with an optional minus sign and decimal point."""
    return _null_unless_matches(text, NUMBER_PATTERN).try_cast(number_type)


def as_whole_number(text: Column | str) -> Column:
    """Parse a number as a bigint, truncating toward zero."""
    return before_first(_null_unless_matches(text, NUMBER_PATTERN), ".").cast("bigint")


def normalize_decimal_separator(text: Column | str) -> Column:
    """Replace the decimal comma with a decimal point."""
    return F.replace(text, F.lit(","), F.lit("."))


def as_quantity(text: Column | str) -> Column:
    """Parse a number of any length, accepting a point or comma as the decimal separator."""
    return _null_unless_matches(
        normalize_decimal_separator(trimmed(text)), r"-?[0-9]+(\.[0-9]+)?"
    ).cast("double")


def as_money(text: Column | str) -> Column:
    """Parse an amount with dot thousands separators to a decimal: '$ 1.234,50' becomes 1234.50."""
    digits = F.translate(_null_unless_matches(text, MONEY_PATTERN), "$ .", "")
    return normalize_decimal_separator(digits).cast("decimal(18,2)")


def as_identifier(text: Column | str) -> Column:
    """Strip the trailing '.0' from a code or document number that was read as a float."""
    return F.regexp_replace(text, r"\.0\z", "")


def as_date(text: Column | str) -> Column:
    """Parse an ISO, d/M/yyyy or spreadsheet serial date, returning null if it is invalid."""
    year_first_text = F.regexp_replace(text, SLASH_DATE_PATTERN, "$3-$2-$1")
    serial = F.substring(text, 1, 5).try_cast("int")
    return (
        F.when(
            is_full_match(text, ISO_DATE_PATTERN),
            F.substring(text, 1, 10).try_cast("date"),
        )
        .when(is_full_match(text, SLASH_DATE_PATTERN), year_first_text.try_cast("date"))
        .when(
            is_full_match(text, SERIAL_DATE_PATTERN),
            F.date_add(F.lit(EXCEL_EPOCH), serial),
        )
    )


def without_exponent(text: Column) -> Column:
    """Expand a 12-digit code in scientific notation ('9,90018E+11'); leave other values as is."""
    digits = normalize_decimal_separator(text).try_cast("decimal(12,0)").cast("string")
    return F.when(
        is_full_match(text, r"[0-9]([.,][0-9]{1,11})?E\+11"), digits
    ).otherwise(text)


def _null_if_blank(text: Column) -> Column:
    return F.when(~text.isin("", *NULL_SENTINELS), text)


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    return F.when(
        is_full_match(text, pattern), F.col(text) if isinstance(text, str) else text
    )
