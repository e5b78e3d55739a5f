"""Lineage from stored rows to their source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.frames import stack
from caremart.sinks import Table, Warehouse


def with_stored_row_counts(
    files: DataFrame, warehouse: Warehouse, tables: Sequence[Table]
) -> DataFrame:
    """Add the stored row count per ``file_id`` across ``tables``, skipping missing tables."""
    stored_dfs = [warehouse.read(table) for table in tables if warehouse.exists(table)]
    file_ids = stack(df.select("file_id") for df in [files.limit(0), *stored_dfs])
    counts = file_ids.groupBy("file_id").agg(F.count("*").alias("stored_rows"))
    return files.join(counts, "file_id", "left").fillna({"stored_rows": 0})
