"""Near-duplicate detection using SimHash and exact vantage-point tree search.

Texts are read once, after which each document is represented by 16 bytes. Fingerprints are
deduplicated before the search, so any number of copies becomes a single point. The top levels of a
vantage-point tree partition the distinct fingerprints into overlapping shards, and each shard
searches its own subtree. A shard returns a spanning forest rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caremart.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from caremart.llm.frames import join_groups, split_by_key_filter, unique_column_name
from caremart.llm.vantage_points import ShardTree, find_close_pairs
from caremart.llm.workers import Batches, Columns, map_batches, with_text_fields
from caremart.storage import materialize

_SAMPLE_PER_SHARD, _MAX_SAMPLE = 64, 1 << 20
_SHINGLES_PER_STEP = 1 << 16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_BYTE_LANES = np.arange(8) * 256


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing and matching SimHash fingerprints.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance at which two fingerprints are linked.
        seed: XXH64 seed used to hash shingles.
        shard_rows: Approximate maximum number of fingerprints per task. Does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_rows: int = 500_000

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash as a signed integer, by strict bitwise majority of shingle hashes.

        The text is split on ASCII whitespace and A-Z is lowercased. A text with no words gives 0.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        # Counting byte values takes an eighth of the work of counting individual bits.
        byte_counts = np.zeros(8 * 256)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            chunk = (
                hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8).reshape(-1, 8)
            )
            byte_counts += np.bincount(
                (chunk + _BYTE_LANES).ravel(), minlength=len(byte_counts)
            )
        bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
        return (
            np.packbits(2 * bit_counts > len(hashes), bitorder="little")
            .view("<i8")
            .item()
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Null and empty texts have fingerprint 0, which is matched like any other. All rows are
    returned, including duplicates. A component's id is null only if all its document ids are null.
    Long texts are not truncated. Other columns are ignored, and empty input gives empty output.

    Returns:
        ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the component's smallest id)
        and ``component_size``.
    """
    texts = docs.select(id_col, text_col).toDF("doc_id", "text")
    doc_fingerprints = materialize(_with_fingerprint(texts, config))
    fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    fingerprints = materialize(_with_roots(fingerprints, config))
    components = fingerprints.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("points"),
    )
    component_lookup = join_groups(
        fingerprints, materialize(components), "root", "points", by="fingerprint"
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return join_groups(
        doc_fingerprints,
        materialize(component_lookup),
        "fingerprint",
        "copies",
        by="doc_id",
    ).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept, with nulls last. If several rows share that id, only one
    is kept. Ids need not be unique, as rows are keyed by both id and text. Texts with no near
    duplicates are almost never shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    row_key = _row_key(F.col(id_col), F.col(text_col))
    texts = docs.select(row_key, id_col, text_col).toDF("row_key", "doc_id", "text")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    doc_fingerprints = materialize(_with_fingerprint(texts, config))
    fingerprints = _with_roots(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        config,
    )
    canonical_keys = fingerprints.groupBy("root").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    key_counts = (
        doc_fingerprints.groupBy("row_key", "doc_id")
        .count()
        .join(canonical_keys, "row_key", "left")
    )
    duplicates = materialize(key_counts.where(F.isnull("root") | (F.col("count") > 1)))

    candidates, non_candidates = split_by_key_filter(
        docs, id_col, duplicates.select("doc_id")
    )
    keys_to_drop = duplicates.where(F.isnull("root")).select(
        F.col("row_key").alias(key_col)
    )
    deduplicated = candidates.withColumn(key_col, row_key).dropDuplicates([key_col])
    return non_candidates.unionByName(
        deduplicated.join(keys_to_drop, key_col, "left_anti").drop(key_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges that give the same connected components as all close fingerprint pairs.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    route = partial(_route_to_shards, _fit_shard_tree(fingerprints, config))

    def search_shard(shard: pa.Table) -> pa.Table:
        pair_batches = find_close_pairs(
            shard["fingerprint"].to_numpy(), config.max_distance
        )
        forests = [
            np.empty((2, 0), np.int64),
            *(np.stack(contract_to_stars(*pairs)) for pairs in pair_batches),
        ]
        return pa.table(
            list(contract_to_stars(*np.hstack(forests))), ["node", "parent"]
        )

    sharded = map_batches(fingerprints, route, "shard long, fingerprint long")
    return sharded.groupBy("shard").applyInArrow(search_shard, EDGE_SCHEMA)


def _with_fingerprint(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint``."""

    def compute_fingerprints(texts: list[bytes]) -> list[tuple[int]]:
        return [(config.fingerprint(text),) for text in texts]

    return with_text_fields(
        docs, "text", compute_fingerprints, "fingerprint long"
    ).drop("text")


def _with_roots(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Label each distinct ``fingerprint`` with ``root``, the minimum of its connected component."""
    fingerprints = materialize(fingerprints)
    roots = connected_components(
        link_fingerprints(fingerprints.select("fingerprint"), config)
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _fit_shard_tree(fingerprints: DataFrame, config: SimHashConfig) -> ShardTree:
    """Fit the shard tree on a sample of at most ``_MAX_SAMPLE`` fingerprints."""
    n_rows = max(fingerprints.count(), 1)
    min_shards = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        _SAMPLE_PER_SHARD * max(min_shards, n_rows // config.shard_rows), _MAX_SAMPLE
    )
    sample = fingerprints.sample(min(sample_size / n_rows, 0.5), seed=0).take(
        _MAX_SAMPLE
    )
    values = np.array([row.fingerprint for row in sample], np.int64)
    return ShardTree.fit(
        values, config.max_distance, min_shards, config.shard_rows / n_rows
    )


def _route_to_shards(tree: ShardTree, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for shards, fingerprints in tree.route(batch["fingerprint"].to_numpy()):
            yield {"shard": shards, "fingerprint": fingerprints}


def _row_key(doc_id: Column, text: Column) -> Column:
    key_json = F.to_json(F.struct(doc_id.alias("id"), F.sha2(text, 256).alias("text")))
    return F.unhex(F.sha2(key_json, 256))
