"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.workers import Batches, Columns, map_batches
from caremart.operators.joins import join_aggregate
from caremart.storage import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is the smallest node in it.

    ``edges`` point from a ``node`` to a smaller ``parent``. Roots have no output row of their own.

    Each iteration redirects every edge to its grandparent (pointer jumping), then contracts each
    partition's edges to stars. The edge count never grows, path lengths halve, and partitioning by
    child avoids skew from high-degree roots. Every iteration is materialized, so losing an
    executor recomputes at most one iteration.
    """
    edges = materialize(edges)
    shuffle_partitions = int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Each task holds its edges in memory, so use more partitions than configured for large graphs.
    required_partitions = edges.count() // EDGES_PER_TASK + 1
    partitioning = (
        [required_partitions, "node"]
        if required_partitions > shuffle_partitions
        else ["node"]
    )
    while not _is_star_forest(edges):
        grandparents = edges.groupBy("node").agg(F.min("parent").alias("grandparent"))
        compressed = join_aggregate(
            edges, grandparents.withColumnRenamed("node", "parent"), ["parent"]
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))
        edges = materialize(
            map_batches(
                compressed.repartition(*partitioning), _contract_partition, EDGE_SCHEMA
            )
        )
    return edges.distinct().withColumnRenamed("parent", "root")


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, len(left))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_partition(batches: Batches) -> Iterator[Columns]:
    if record_batches := list(batches):
        table = pa.Table.from_batches(record_batches)
        nodes, parents = contract_to_stars(
            table["node"].to_numpy(), table["parent"].to_numpy()
        )
        yield {"node": nodes, "parent": parents}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    assignments = edges.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    has_conflict = F.min("parent") != F.max("parent")
    return (
        assignments.groupBy("node")
        .agg(has_conflict.alias("torn"))
        .where("torn")
        .isEmpty()
    )
