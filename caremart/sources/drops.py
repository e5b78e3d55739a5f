"""File discovery for a drop folder with one subfolder per feed.

By default, a file's landing time is its modification time, and its ID is a hash of its path and
that time. An ingestion gateway can override both by placing each file in a *receipt* folder named
with the local time and the gateway's file ID, such as ``claims/20240105T093000_4711/AC1.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.storage import Location

_RECEIPT_PATH_PATTERN = r"/([0-9]{8}T[0-9]{6}(?:\.[0-9]{6})?)_(-?[0-9]+)/[^/]*\z"


def list_feed(spark: SparkSession, drop_dir: str, feed: str) -> DataFrame:
    """Recursively list a feed's files, including empty ones, without opening them.

    As with any file scan, the listing is held on the driver. Names starting with '.' or '_'
    indicate incomplete uploads and are skipped.

    Returns:
        ``file_id``, ``folder``, ``file_name``, ``landed_at``, ``size``, ``path`` and ``uri`` (the
        escaped path without scheme or host).
    """
    drop_root = Location(spark, str(drop_dir))
    if not drop_root.exists():
        raise FileNotFoundError(drop_root.uri)
    schema = "path string, uri string, modified long, size long"
    listing = literal_table(spark, (drop_root / feed).files(), schema)
    identity_cols = file_identity(F.col("path"), F.timestamp_millis("modified"))
    return listing.withColumns({"folder": F.lit(feed), **identity_cols}).select(
        "file_id", "folder", "file_name", "landed_at", "size", "path", "uri"
    )


def file_identity(path: Column, modified_at: Column) -> dict[str, Column]:
    """Derive the ``file_id``, ``file_name`` and ``landed_at`` columns for a drop folder file."""
    receipt_id = F.regexp_extract(path, _RECEIPT_PATH_PATTERN, 2).try_cast("long")
    raw_timestamp = F.regexp_extract(path, _RECEIPT_PATH_PATTERN, 1)
    received_at = F.regexp_replace(
        raw_timestamp, r"\A(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    return {
        "file_id": F.coalesce(
            receipt_id, F.shiftrightunsigned(F.xxhash64(path, modified_at), 1)
        ),
        "file_name": F.substring_index(path, "/", -1),
        "landed_at": F.coalesce(
            received_at.try_cast("timestamp_ntz"), modified_at.cast("timestamp_ntz")
        ),
    }


def filter_unloaded_files(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return a driver-local listing of the files whose ID is not in ``loaded_files``."""
    new_files = listing.join(loaded_files.select("file_id"), "file_id", "left_anti")
    return listing.sparkSession.createDataFrame(new_files.toArrow(), new_files.schema)
