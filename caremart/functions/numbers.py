"""Rounding and truncation for double measurements that may be infinite or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of this magnitude or greater have no fractional part.
_MIN_INTEGRAL_DOUBLE = float(2**52)


def truncated(number: Column) -> Column:
    """Truncate toward zero, keeping the double type."""
    integer_part = number.try_cast("bigint").cast("double")
    return F.when(F.abs(number) < _MIN_INTEGRAL_DOUBLE, integer_part).otherwise(number)


def truncated_int(number: Column) -> Column:
    """Truncate toward zero to an int; return null for non-finite or out-of-range values."""
    return number.try_cast("int")


def nearest_int(number: Column) -> Column:
    """Round half away from zero to an int; return null for non-finite or out-of-range values."""
    return F.round(number).try_cast("int")
