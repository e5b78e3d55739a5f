"""Transitive closure of a parent-child hierarchy of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.storage import materialize


def build_closure_table(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return one row per node and ``ancestor``, with the ``distance`` between them.

    Each node is its own ancestor at distance 0. Traversal stops before a parent that is null,
    missing from ``nodes`` or already on the path (a cycle). Each iteration doubles the maximum
    path length, so a thousand levels take ten iterations.
    """
    self_links = nodes.select(
        node_col, F.col(node_col).alias("ancestor"), F.lit(0).alias("distance")
    )
    parent_links = nodes.select(
        node_col, F.col(parent_col).alias("ancestor"), F.lit(1).alias("distance")
    )
    closure = self_links.unionByName(
        parent_links.join(self_links.select("ancestor"), "ancestor", "left_semi")
    )
    max_distance = 1
    while True:
        closure = materialize(_extend_chains(closure, node_col, max_distance))
        max_distance *= 2
        if closure.where(F.col("distance") == max_distance).isEmpty():
            return closure


def _extend_chains(closure: DataFrame, node_col: str, max_distance: int) -> DataFrame:
    """Extend each path of length ``max_distance`` with the known ancestors of its last node."""
    frontier = closure.where(F.col("distance") == max_distance).select(
        node_col, F.col("ancestor").alias("_end")
    )
    extended = frontier.join(
        closure.withColumnRenamed(node_col, "_end"), "_end"
    ).select(node_col, "ancestor", (F.col("distance") + max_distance).alias("distance"))
    return (
        closure.unionByName(extended)
        .groupBy(node_col, "ancestor")
        .agg(F.min("distance").alias("distance"))
    )
