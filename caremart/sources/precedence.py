"""Deduplicate records that feeds deliver more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.ranking import latest_per_key

PRECEDENCE = "precedence"


def precedence(delivery_id_column: str, *position_columns: str) -> Column:
    """Build a sort key that ranks the latest file or upload highest, then the earliest position."""
    negated_positions = [
        (-F.col(position)).alias(f"earlier_{position}") for position in position_columns
    ]
    return F.struct("landed_at", delivery_id_column, *negated_positions).alias(
        PRECEDENCE
    )


def deduplicate_by_precedence(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key."""
    return latest_per_key(df, key_columns, PRECEDENCE)
