"""Date parsing and arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import count, islice

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
# Based on the 365.25-day year that the medical record system uses to calculate ages.
HOURS_PER_YEAR = 8766
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

YEAR_PATTERN = "(?!0000)[0-9]{4}"
ISO_DAY_PATTERN = YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def truncate_to_day(moment: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(moment)


def truncate_to_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(moment), "month")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Count day boundaries from ``start`` to ``end``, e.g. 1 from 23:59 to 00:01."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries from ``start`` to ``end``, e.g. 1 from 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounded down, e.g. 0 from 23:59 to 00:01."""
    return _floor_div(_elapsed_micros(start, end), MICROS_PER_DAY).cast("int")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Count minutes from ``start`` to ``end``, rounded down."""
    return _floor_div(_elapsed_micros(start, end), MICROS_PER_MINUTE)


def epoch_micros(moment: Column) -> Column:
    """Convert a local date or timestamp to wall-clock microseconds since 1970-01-01."""
    return _elapsed_micros(F.lit("1970-01-01"), moment)


def age_in_years(birth_date: Column | str, moment: Column | str) -> Column:
    """Return fractional years from midnight on ``birth_date`` to the start of ``moment``'s hour."""
    return (calendar_days(birth_date, moment) * 24 + F.hour(moment)) / HOURS_PER_YEAR


def nth_weekday_back(day: Column, n: int) -> Column:
    """Return the ``n``-th weekday (Monday to Friday) counting back from ``day``, inclusive."""

    def get_day_offset(weekday: int) -> int:
        weekday_offsets = (offset for offset in count() if (weekday - offset) % 7 < 5)
        return next(islice(weekday_offsets, n - 1, None))

    return F.date_sub(
        day, F.lit([get_day_offset(weekday) for weekday in range(7)])[F.weekday(day)]
    )


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month starts from ``start`` through ``end``; null if ``end < start``."""
    offsets = F.when(start <= end, F.sequence(F.lit(0), calendar_months(start, end)))
    return F.transform(offsets, lambda offset: F.add_months(start, offset))


def month_name(moment: Column | str) -> Column:
    """Return the lowercase Spanish month name."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(moment))


def iso_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for anything else."""
    return F.when(text.rlike(rf"\A{ISO_DAY_PATTERN}\z"), text).try_cast("date")


def parse_year_month(year: Column, month: Column) -> Column:
    """Parse a four-digit year and case-insensitive Spanish month name to the month's first day."""
    return _date_from_parts(year, F.lower(month), MONTH_NAMES, F.lit("1"))


def abbreviated_month(text: Column) -> Column:
    """Parse a month formatted exactly like 'Ene-23' to its first day, assuming a 20xx year."""
    pattern = r"\A(...)-([0-9]{2})\z"
    year = F.concat(F.lit("20"), F.regexp_extract(text, pattern, 2))
    abbreviations = [name[:3].capitalize() for name in MONTH_NAMES]
    return _date_from_parts(
        year, F.regexp_extract(text, pattern, 1), abbreviations, F.lit("1")
    )


def spelled_out_day(text: Column | str) -> Column:
    """A day written like '5 de mayo de 2023' or '05 MAYO 2023'."""
    pattern = r"\A([0-9]{1,2}) (?:de )?([a-z]+) (?:de )?([0-9]{4})\z"
    day, month, year = (
        F.regexp_extract(F.lower(text), pattern, group) for group in (1, 2, 3)
    )
    return _date_from_parts(year, month, MONTH_NAMES, day)


def _date_from_parts(
    year: Column, month: Column, month_names: Sequence[str], day: Column
) -> Column:
    month_number = F.array_position(F.lit(list(month_names)), month).cast("string")
    date_text = F.concat(year, F.lit("-"), month_number, F.lit("-"), day)
    return F.when(year.rlike(rf"\A{YEAR_PATTERN}\z"), date_text.try_cast("date"))


def _elapsed_micros(start: Column, end: Column) -> Column:
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def _floor_div(micros: Column, divisor: int) -> Column:
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(divisor)), F.lit(divisor)
    )
