"""Exactly-once micro-batch writes to warehouse tables.

Each batch ID is committed together with its rows. When Spark replays the last batch after a
restart, the stored ID shows whether it has already been applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caremart.operators.frames import literal_table
from caremart.sinks import Table, Warehouse
from caremart.sinks.table_files import Transform

LAST_BATCH = "last_batch"


def merge_batch(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Idempotently merge a batch into a table whose ``combined_by`` keeps one state row per key.

    All state lives in the table, so it never expires and late rows are never dropped.
    """
    if not _is_batch_applied(warehouse, table, batch_id):
        warehouse.stage(table, table.combined_by(batch_df))
        warehouse.merge_staged(table, {LAST_BATCH: batch_id})


def append_batch(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch to a table unless it has already been applied."""
    if not _is_batch_applied(warehouse, table, batch_id):
        warehouse.append(table, batch_df, {LAST_BATCH: batch_id})


def build_merge_writer(
    warehouse: Warehouse, table: Table, stream: DataFrame, prepare_batch: Transform
) -> DataStreamWriter:
    """Build a writer that applies ``prepare_batch`` to each batch and merges it into ``table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(warehouse, table, prepare_batch(batch_df), batch_id)

    warehouse.declare(
        table, table.combined_by(prepare_batch(create_empty_batch(stream))).schema
    )
    return build_checkpointed_writer(warehouse, table, stream, process_batch)


def build_checkpointed_writer(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that checkpoints inside the table directory, keeping the two in sync."""
    checkpoint = warehouse.root / table.name / "_checkpoint"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.uri
    )


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch of the stream, used to derive a table's schema before data arrives."""
    return literal_table(stream.sparkSession, [], stream.schema.toNullable().toDDL())


def _is_batch_applied(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    last_batch_id = warehouse.mark(table, LAST_BATCH)
    return last_batch_id is not None and last_batch_id >= batch_id
