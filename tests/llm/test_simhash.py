import itertools
import random
import re
import string

import numpy as np
import pytest
import xxhash

from caremart.llm.components import EDGE_SCHEMA, connected_components
from caremart.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from caremart.llm.vantage_points import ShardTree, find_close_pairs, hamming_distances
from caremart.operators.frames import literal_table
from tests.llm.support import generate_text
from tests.support import to_multiset, count_shuffled_rows


def compute_reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_reference_pairs(points, radius):
    is_close = (hamming_distances(points[:, None], points) <= radius) & (
        points[:, None] > points
    )
    return {(int(points[a]), int(points[b])) for a, b in np.argwhere(is_close)}


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints with near neighbours, one dense cluster and one long chain."""
    rng = random.Random(0)

    def flip_random_bits(point, num_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_points = [rng.getrandbits(64) for _ in range(1200)]
    chain = random_points[:1]
    for _ in range(200):
        chain.append(flip_random_bits(chain[-1], 2))
    neighbours = [flip_random_bits(point, rng.randint(1, 4)) for point in random_points]
    dense_cluster = [rng.getrandbits(12) << 52 for _ in range(800)]
    return np.unique(
        np.array(random_points + chain + neighbours + dense_cluster, np.uint64).view(
            np.int64
        )
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_vp_tree_finds_each_close_pair_once(points, radius):
    actual_pairs = [
        pair
        for pairs in find_close_pairs(points, radius)
        for pair in zip(*map(list, pairs))
    ]
    assert sorted(actual_pairs) == sorted(compute_reference_pairs(points, radius))


def test_shards_are_small_and_colocate_close_pairs(points):
    shards_by_point = {point: set() for point in points.tolist()}
    for shards, routed_points in ShardTree.fit(points[::3], 2, 40, max_share=1).route(
        points
    ):
        for shard, point in zip(shards.tolist(), routed_points.tolist()):
            shards_by_point[point].add(shard)
    assert all(
        shards_by_point[a] & shards_by_point[b]
        for a, b in compute_reference_pairs(points, 2)
    )
    shard_sizes = np.bincount(
        [shard for shards in shards_by_point.values() for shard in shards]
    )
    assert np.count_nonzero(shard_sizes) == 40 and shard_sizes.max() < len(points) / 5


def test_splits_near_duplicate_cluster_across_shards():
    bit_combinations = itertools.combinations(range(40), 3)
    fingerprints = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations]
    )
    shards = [
        shards
        for shards, _ in ShardTree.fit(fingerprints[::3], 2, 40, max_share=1).route(
            fingerprints
        )
    ]
    assert np.bincount(np.concatenate(shards)).max() < len(fingerprints) / 3


def test_components_across_shards_and_partitions_match_brute_force(
    spark, points, many_partitions
):
    fingerprints_df = literal_table(spark, zip(points.tolist()), "fingerprint long")
    components_df = connected_components(
        link_fingerprints(fingerprints_df, SimHashConfig(shard_rows=300))
    )
    expected = compute_reference_components(
        points.tolist(), compute_reference_pairs(points, 2)
    )
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_long_chain_forms_one_component(spark, many_partitions):
    edges_df = literal_table(
        spark, [(node + 1, node) for node in range(500)], EDGE_SCHEMA
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        (node + 1, 0) for node in range(500)
    )


def test_near_duplicate_groups_match_brute_force(texts):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(12)]
    edited_texts = [
        f"{text} {generate_text(rng, num_words)}"
        for text in originals
        for num_words in (0, 1, 3, 9)
    ]
    edge_case_texts = [
        None,
        "",
        " \n",
        "One",
        "ONE\ttwo",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b c",
        "a b c d",
    ]
    rows = list(enumerate(edge_case_texts + edited_texts))
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert to_multiset(
        find_near_duplicates(texts(*rows)).drop("component_size")
    ) == to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in compute_reference_components(fingerprints, edges).items()
    )


def test_fingerprints_long_text_without_truncation():
    text = generate_text(random.Random(2), 70_000)
    assert SimHashConfig().fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_deduplication_keeps_one_row_per_group(texts):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
    ]
    assert to_multiset(drop_near_duplicates(texts(*rows))) == to_multiset(
        [(2, "a b"), (2, "c"), (None, "d")]
    )


def test_unique_texts_are_not_shuffled(texts, without_broadcasts):
    rows = [(doc_id, f"text number {doc_id % 1990}") for doc_id in range(2000)]
    deduplicated_df = drop_near_duplicates(texts(*rows))
    assert (
        to_multiset(deduplicated_df) == to_multiset(rows[:1990])
        and count_shuffled_rows(deduplicated_df) < 50
    )
