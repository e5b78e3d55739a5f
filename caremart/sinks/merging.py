"""Upserts whose cost scales with the size of the change rather than the size of the table.

Tables partitioned by month or label use copy-on-write: folders containing a changed key are
rewritten. Unpartitioned tables use merge-on-read: small changes are stored as delta *layers* that
readers apply by key, and are compacted once they exceed ``MAX_LAYERED_SHARE`` of the base size.
This keeps write amplification low, however often a stream or daily load merges. For bucketed
tables, neither applying nor compacting layers shuffles the unchanged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.joins import semi_join, anti_join
from caremart.operators.ranking import latest_per_key
from caremart.sinks.buckets import (
    MERGE_KEY,
    bucket_count,
    repartition_by_bucket,
    build_merge_key,
)
from caremart.sinks.table_files import LOAD, Table, TableFiles

MAX_LAYERS = 16
MAX_LAYERED_SHARE = 0.25
_LAYER = "_layer"


def read_current_rows(files: TableFiles) -> DataFrame:
    """Read the table with its delta layers applied."""
    if not files.layers:
        return files.read()
    changes_df = _read_layers(files, files.layers)
    if files.buckets:
        return _apply_changes_bucketed(files, changes_df, files.buckets).drop(MERGE_KEY)
    return _apply_changes(files.table, files.read(), changes_df)


def get_compacted_folders(files: TableFiles) -> list[str]:
    """Return folders containing the current rows, compacting any delta layers first."""
    return files.write(read_current_rows(files)) if files.layers else files.folders


def merge_staging(
    target: TableFiles, staging: TableFiles
) -> tuple[list[str], list[str]]:
    """Write the files to upsert ``staging`` into ``target``; return the new folders and layers."""
    if not target.folders:
        if not target.table.bucketed:
            return staging.folders, []
        num_buckets = bucket_count(staging.size_of(staging.folders))
        return (
            target.write_in_buckets(staging.read_in_buckets(num_buckets), num_buckets),
            [],
        )
    if target.table.is_split:
        return _merge_by_folder(target, staging), []
    if staging.read().isEmpty():
        return target.folders, target.layers
    layers = list(dict.fromkeys(target.layers + staging.folders))
    changes_df = _read_layers(target, layers)
    if target.size_of(layers) > MAX_LAYERED_SHARE * target.size_of(target.folders):
        if target.table.bucketed:
            num_buckets = max(
                target.buckets, bucket_count(target.size_of(target.folders + layers))
            )
            return (
                target.write_in_buckets(
                    _apply_changes_bucketed(target, changes_df, num_buckets),
                    num_buckets,
                ),
                [],
            )
        combined_df = target.read().withColumn(_LAYER, F.lit(0)).unionByName(changes_df)
        return target.write(_deduplicate_by_key(target.table, combined_df)), []
    if len(layers) > MAX_LAYERS:
        layers = target.write(_deduplicate_by_key(target.table, changes_df))
    return target.folders, layers


def _merge_by_folder(target: TableFiles, staging: TableFiles) -> list[str]:
    table = target.table
    staged_df = staging.read()
    leading_key = F.col(table.key[0])
    row_count, min_key, max_key = staged_df.agg(
        F.count("*"), F.min(leading_key), F.max(leading_key)
    ).first()
    if not row_count:
        return target.folders

    # A row may have moved to another partition, unless the partition column is part of its key.
    is_partitioned_by_key = (table.dated_by or table.split_by) in table.key
    candidates_df = target.scan(
        target.folders_beside(staging) if is_partitioned_by_key else target.folders
    )
    if isinstance(min_key, int):
        # IDs increase over time, so min/max file statistics let the scan skip most of the history.
        candidates_df = candidates_df.where(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
    affected_folders = target.folders_of(semi_join(candidates_df, staged_df, table.key))
    if affected_folders and (table.combined_by or table.ranked_by):
        changes_df = staged_df.withColumn(_LAYER, F.lit(1))
        return target.rewritten(
            affected_folders, lambda df: _apply_changes(table, df, changes_df)
        )
    retained_folders = target.rewritten(
        affected_folders, lambda df: anti_join(df, staged_df, table.key)
    )
    return retained_folders + staging.folders


def _read_layers(files: TableFiles, layers: Sequence[str]) -> DataFrame:
    """Read the delta layers, tagging each row with its layer number (1 is the oldest)."""
    folder = F.concat(F.lit(f"{LOAD}="), LOAD)
    layer_number = F.array_position(F.lit(list(layers)), folder)
    return files.scan(layers).withColumn(_LAYER, layer_number).drop(LOAD)


def _apply_changes(
    table: Table, base_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Upsert the changes, aggregating only changed keys; other rows pass through an anti join."""
    versions_df = changes_df
    if table.combined_by or table.ranked_by:
        versions_df = (
            semi_join(base_df, changes_df, table.key)
            .withColumn(_LAYER, F.lit(0))
            .unionByName(changes_df)
        )
    return anti_join(base_df, changes_df, table.key).unionByName(
        _deduplicate_by_key(table, versions_df)
    )


def _apply_changes_bucketed(
    target: TableFiles, changes_df: DataFrame, count: int
) -> DataFrame:
    """Upsert like ``_apply_changes``, repartitioning the changes to match the base buckets."""
    table = target.table
    base_df = target.read_in_buckets(count)
    changed_keys_df = changes_df.select(build_merge_key(table.key))
    versions_df = changes_df
    if table.combined_by or table.ranked_by:
        matched_df = base_df.join(changed_keys_df, MERGE_KEY, "left_semi").drop(
            MERGE_KEY
        )
        versions_df = matched_df.withColumn(_LAYER, F.lit(0)).unionByName(changes_df)
    upserts_df = repartition_by_bucket(
        _deduplicate_by_key(table, versions_df), table.key, count
    )
    return base_df.join(changed_keys_df, MERGE_KEY, "left_anti").unionByName(upserts_df)


def _deduplicate_by_key(table: Table, versions_df: DataFrame) -> DataFrame:
    if table.combined_by:
        return table.combined_by(versions_df.drop(_LAYER))
    order_columns = [table.ranked_by] if table.ranked_by else []
    return latest_per_key(versions_df, table.key, *order_columns, _LAYER).drop(_LAYER)
