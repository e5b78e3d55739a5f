"""Prune Parquet row groups that fall outside a time window.

Spark prunes row groups using column statistics, but not for TIMESTAMP_NTZ columns: the plan shows
the filter as pushed down, yet the scan still reads all history. Pruning does work on integers, so
the executors read the file footers to translate the window into ranges of the table's ID column.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.shipping import ship_package
from caremart.storage import resolve_arrow_path
from caremart.time_window import TimeWindow

# Below this many files, a full scan is faster than fetching the footers.
MIN_FILES = 8
MAX_RANGES = 16
# Maximum number of ranges a task returns, however many row groups it inspects.
_RANGES_PER_TASK = 256

Range = tuple[int, int]
_INT64_RANGE = -(1 << 63), (1 << 63) - 1
_EPOCH = datetime(1970, 1, 1)


def build_pruning_predicate(
    df: DataFrame, timestamp_column: str, window: TimeWindow
) -> Column:
    """Build a predicate on the first column that every row within the window satisfies.

    ``df`` must be a plain file scan. Pruning works best when the files are clustered by ID, and has
    no effect for a file whose statistics are missing or inaccessible.
    """
    spark = df.sparkSession
    id_column = df.columns[0]
    files = df.inputFiles()
    if len(files) < MIN_FILES:
        return F.lit(True)

    def scan_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (unquote(uri) for batch in batches for uri in batch["uri"].to_pylist())
        ranges = (
            bounds
            for uri in uris
            for bounds in _get_candidate_id_ranges(
                uri, id_column, timestamp_column, window
            )
        )
        if merged_ranges := coalesce_ranges(ranges, _RANGES_PER_TASK):
            yield pa.record_batch(list(zip(*merged_ranges)), ["low", "high"])

    ship_package(spark)
    listing = literal_table(spark, zip(files), "uri string")
    id_ranges = listing.mapInArrow(scan_footers, "low long, high long").collect()
    predicates = [
        F.col(id_column).between(*bounds)
        for bounds in coalesce_ranges(id_ranges, MAX_RANGES)
    ]
    return reduce(operator.or_, predicates, F.isnull(id_column))


def coalesce_ranges(ranges: Iterable[Range], max_ranges: int) -> list[Range]:
    """Merge ranges into at most ``max_ranges`` covering ranges, splitting at the widest gaps."""
    if not (sorted_ranges := sorted(ranges)):
        return []
    lows, highs = zip(*sorted_ranges)
    running_max = list(accumulate(highs, max))
    gaps = sorted((running_max[i - 1] - lows[i], i) for i in range(1, len(lows)))
    split_points = sorted(i for overlap, i in gaps[: max_ranges - 1] if overlap < -1)
    return [
        (lows[start], running_max[end - 1])
        for start, end in zip([0, *split_points], [*split_points, len(lows)])
    ]


def _get_candidate_id_ranges(
    uri: str, id_column: str, timestamp_column: str, window: TimeWindow
) -> Iterator[Range]:
    """Yield the ID range of each row group in the file that may overlap the window."""
    try:
        file_system, path = resolve_arrow_path(uri)
        footer = pq.read_metadata(path, filesystem=file_system)
    except (OSError, pa.ArrowException):
        yield _INT64_RANGE
        return
    start = _to_epoch_micros(window.start or datetime.min)
    end = _to_epoch_micros(window.end or datetime.max)
    time_ranges = _get_row_group_bounds(footer, timestamp_column, pa.timestamp("us"))
    id_ranges = _get_row_group_bounds(footer, id_column, pa.int64())
    for (min_time, max_time), id_range in zip(time_ranges, id_ranges):
        if not (window.start and max_time < start or window.end and min_time >= end):
            yield id_range


def _get_row_group_bounds(
    footer: pq.FileMetaData, column_name: str, expected_type: pa.DataType
) -> Iterator[Range]:
    """Yield a column's raw min and max per row group, or the full int64 range if unavailable."""
    has_expected_type = (column_name, expected_type) in [
        (f.name, f.type) for f in footer.schema.to_arrow_schema()
    ]
    column_paths = [column.path for column in footer.schema]
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = (
            row_group.column(column_paths.index(column_name)).statistics
            if has_expected_type
            else None
        )
        yield (
            (stats.min_raw, stats.max_raw)
            if stats and stats.has_min_max
            else _INT64_RANGE
        )


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp.replace(tzinfo=None) - _EPOCH) // timedelta.resolution
