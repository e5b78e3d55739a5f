"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node has a vantage point and a distance threshold: points within it are *near*, the rest *far*.
By the triangle inequality, two points at most ``radius`` apart differ by at most ``radius`` in
their distance to the vantage point. Only points that close to the threshold need both branches.

Vantage points are sampled from the whole space. Near-duplicates of a text are all roughly
equidistant, so one of them would split the rest poorly, while a random fingerprint works well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_POINTS = 128
_QUERIES_PER_SCAN = 4096
_VANTAGE_TRIALS = 8
_MIN_POINTS_TO_SPLIT = 16
# A split whose larger side exceeds this fraction of the points is not worth the replication cost.
_MAX_SPLIT_FRACTION = 0.85


def hamming_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count the differing bits. Fingerprints are stored as signed integers to match Spark."""
    return np.bitwise_count((points ^ others).view(np.uint64)).view(np.int8)


@dataclass(frozen=True, eq=False)
class ShardTree:
    """The upper levels of a vantage-point tree, whose leaves are overlapping shards.

    A node's near branch also receives the far points within ``radius`` of its threshold. Any two
    points within ``radius`` of each other therefore share at least one shard.

    Attributes:
        near: The index of each node's near child, or 0 for a leaf. The far child is the next index.
    """

    radius: int
    vantage: np.ndarray
    limit: np.ndarray
    near: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: int, min_shards: int, max_share: float
    ) -> ShardTree:
        """Split the largest shard until ``min_shards`` is reached and none exceeds ``max_share``.

        The sample only affects shard balance. Close pairs share a shard regardless of its contents.
        """
        nodes, rng = [(0, 0, 0)], np.random.default_rng(1)
        shard_heap = [(-len(sample), 0, sample)]
        while shard_heap:
            _, node, points = heapq.heappop(shard_heap)
            if len(nodes) // 2 + 1 >= min_shards and len(points) <= max_share * len(
                sample
            ):
                break
            if split := _find_best_split(points, radius, rng):
                vantage, threshold = split
                nodes[node] = (vantage, threshold, len(nodes))
                dists = hamming_distances(points, vantage)
                for child_points in (
                    points[dists <= threshold + radius],
                    points[dists > threshold],
                ):
                    heapq.heappush(
                        shard_heap, (-len(child_points), len(nodes), child_points)
                    )
                    nodes.append((0, 0, 0))
        return cls(radius, *np.array(nodes, np.int64).T)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every shard assignment of each point, as parallel arrays of shards and points."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.near[nodes] == 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            margins = hamming_distances(points, self.vantage[nodes]) - self.limit[nodes]
            near, far = margins <= self.radius, margins > 0
            nodes = np.concatenate([self.near[nodes[near]], self.near[nodes[far]] + 1])
            points = np.concatenate([points[near], points[far]])


def find_close_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of distinct ``points`` within ``radius`` once, as (larger, smaller) arrays.

    All points traverse the tree as a batch of queries while it is being built. A query skips a
    branch if the triangle inequality rules out a match there.
    """
    rng = np.random.default_rng(0)
    stack = [(np.unique(points),) * 2]
    while stack:
        members, queries = stack.pop()
        if len(members) <= _LEAF_POINTS:
            yield from _scan_leaf(members, queries, radius)
            continue
        (vantage,) = _random_fingerprints(1, rng)
        member_dists = hamming_distances(members, vantage)
        query_dists = hamming_distances(queries, vantage)
        threshold = min(int(np.median(member_dists)), int(member_dists.max()) - 1)
        stack.append(
            (
                members[member_dists <= threshold],
                queries[query_dists <= threshold + radius],
            )
        )
        stack.append(
            (
                members[member_dists > threshold],
                queries[query_dists > threshold - radius],
            )
        )


def _scan_leaf(
    members: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        query_batch = queries[start : start + _QUERIES_PER_SCAN]
        matches = np.flatnonzero(
            hamming_distances(query_batch[:, None], members) <= radius
        )
        larger = query_batch[matches // len(members)]
        smaller = members[matches % len(members)]
        if (is_ordered := larger > smaller).any():
            yield larger[is_ordered], smaller[is_ordered]


def _random_fingerprints(count: int, rng: np.random.Generator) -> np.ndarray:
    return np.frombuffer(rng.bytes(8 * count), np.int64)


def _find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[np.int64, int] | None:
    """Return the sampled vantage point and threshold that minimize the larger side of the split."""
    if len(points) < _MIN_POINTS_TO_SPLIT:
        return None
    trials = []
    for vantage in _random_fingerprints(_VANTAGE_TRIALS, rng):
        cum_counts = np.cumsum(
            np.bincount(hamming_distances(points, vantage), minlength=65 + radius)
        )
        larger_side = np.maximum(cum_counts[radius:], len(points) - cum_counts[:65])
        trials.append((larger_side.min(), vantage, int(larger_side.argmin())))
    larger_side, vantage, threshold = min(trials)
    return (
        (vantage, threshold)
        if larger_side <= _MAX_SPLIT_FRACTION * len(points)
        else None
    )
