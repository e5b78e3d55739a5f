"""Parallel JDBC reads from the record system's database."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from caremart.time_window import TimeWindow


def read_replica(
    spark: SparkSession,
    url: str,
    table: str,
    timestamp_column: str,
    window: TimeWindow,
    properties: Mapping[str, str] | None = None,
    slice_length: timedelta = timedelta(days=1),
) -> DataFrame:
    """Read a time window from a table, view or parenthesised query, one slice per partition.

    ``properties`` holds credentials and any other JDBC options. Timestamps stay in local time.
    """
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(properties or {})}
    predicates = build_time_slice_predicates(timestamp_column, window, slice_length)
    return spark.read.jdbc(url, table, predicates=predicates, properties=options)


def build_time_slice_predicates(
    column: str, window: TimeWindow, slice_length: timedelta
) -> list[str]:
    """Build SQL predicates that partition the window without gaps or overlaps."""
    if not column.isidentifier():
        raise ValueError(f"{column!r} is not a plain column name")
    if not (window.start and window.end and slice_length > timedelta(0)):
        raise ValueError(
            "reading the replica needs a closed window and a positive slice length"
        )
    num_slices = -((window.start - window.end) // slice_length)
    bounds = [*(window.start + slice_length * i for i in range(num_slices)), window.end]
    return [
        f"{column} >= '{start.isoformat()}' AND {column} < '{end.isoformat()}'"
        for start, end in pairwise(bounds)
    ]
