import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caremart.llm.mixing import (
    MixTarget,
    mix_sources,
    compute_source_weights,
    with_positions,
)
from caremart.operators.frames import literal_table
from tests.llm.support import compute_partition_skew
from tests.support import to_multiset, get_physical_plan

SOURCE_TOTALS = {"web": 90_000, "books": 9_000, None: 1_000}


def weights(spark, target):
    totals_df = literal_table(
        spark, [*SOURCE_TOTALS.items(), ("empty", 0)], "source string, tokens long"
    )
    return {
        row.source: row for row in compute_source_weights(totals_df, target).collect()
    }


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, tokens in SOURCE_TOTALS.items() for _ in range(tokens // 10)
    ]
    rows = [(doc_id, source, 10) for doc_id, source in enumerate(sources)]
    return literal_table(spark, rows, "doc_id long, source string, size long")


def test_weights_are_temperature_scaled_to_target_entropy(spark):
    source_weights = weights(spark, MixTarget(entropy=0.8, max_epochs=100))
    assert set(source_weights) == set(SOURCE_TOTALS)
    entropy = -sum(row.weight * math.log(row.weight) for row in source_weights.values())
    assert entropy == pytest.approx(0.8 * math.log(3), abs=1e-6)
    assert sum(row.weight for row in source_weights.values()) == pytest.approx(1)
    assert source_weights["web"].weight / source_weights[
        "books"
    ].weight == pytest.approx(10 ** source_weights["web"].exponent)


def test_max_epochs_takes_precedence_over_entropy_and_budget(spark):
    assert weights(spark, MixTarget(entropy=1, max_epochs=3))[None].quota == 3000
    with pytest.raises(ValueError, match="cannot fill"):
        weights(spark, MixTarget(max_epochs=2, budget_tokens=200_001))


def test_corpus_above_target_entropy_is_unchanged(docs):
    mixed_df = mix_sources(docs, MixTarget(entropy=0.1), F.col("size"))
    assert to_multiset(mixed_df.select(*docs.columns)) == to_multiset(docs)


def test_each_source_fills_its_quota_epoch_by_epoch(spark, docs, many_partitions):
    target = MixTarget(entropy=0.7, max_epochs=100, budget_tokens=50_000)
    quotas = weights(spark, target)
    mixed_df = mix_sources(docs, target, F.col("size"))
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    for source, tokens in SOURCE_TOTALS.items():
        source_rows, epochs = [row for row in rows if row.source == source], quotas[
            source
        ].quota / tokens
        assert sum(row.size for row in source_rows) == pytest.approx(
            quotas[source].quota, abs=40
        )
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert set(doc_counts.values()) <= {math.floor(epochs), math.ceil(epochs)}
        assert all(0 <= row.position <= 1 for row in source_rows)
        assert sum(row.position < 0.5 for row in source_rows) / len(
            source_rows
        ) == pytest.approx(0.5, abs=0.05)
    assert to_multiset(
        mix_sources(docs.repartition(3), target, F.col("size"))
    ) == to_multiset(rows)
    assert to_multiset(mix_sources(docs, target, F.col("size"), seed=1)) != to_multiset(
        rows
    )


def test_shuffle_join_matches_broadcast_join_with_low_skew(docs, request):
    broadcast_rows = to_multiset(mix_sources(docs, tokens=F.col("size")))
    request.getfixturevalue("nothing_to_fall_back_on")
    shuffled_df = mix_sources(docs, tokens=F.col("size"))
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert to_multiset(shuffled_df) == broadcast_rows
    assert compute_partition_skew(shuffled_df) < 1.25


def test_mixture_matches_reference_bisection_and_block_selection(spark):
    rows = [(n, "web" if n % 9 else "books", 1 + n % 13) for n in range(900)]
    docs_df = literal_table(spark, rows, "doc_id long, source string, size long")
    totals = {
        name: sum(row[2] for row in rows if row[1] == name) for name in ("web", "books")
    }
    low, high = 0.0, 1.0
    for _ in range(50):
        raw_weights = {
            name: tokens ** ((low + high) / 2) for name, tokens in totals.items()
        }
        shares = {
            name: weight / sum(raw_weights.values())
            for name, weight in raw_weights.items()
        }
        meets_entropy_target = (
            -sum(share * math.log2(share) for share in shares.values()) >= 0.9
        )
        low, high = (
            ((low + high) / 2, high)
            if meets_entropy_target
            else (low, (low + high) / 2)
        )

    block_id = F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(16))
    sort_key_cols = [
        F.xxhash64(F.lit(0), "source", F.lit(epoch).cast("long"), block_id)
        for epoch in range(4)
    ]
    blocks = {}
    expected = []
    cumulative_tokens = Counter()
    for doc_id, source, size, *sort_keys in docs_df.select(
        "*", *sort_key_cols
    ).collect():
        for epoch, sort_key in enumerate(sort_keys):
            blocks.setdefault((source, epoch, sort_key), {})[doc_id] = size
    for (source, epoch, _), sizes in sorted(blocks.items()):
        if cumulative_tokens[source] + sum(sizes.values()) / 2 < shares[source] * sum(
            totals.values()
        ):
            expected += [(doc_id, epoch) for doc_id in sizes]
        cumulative_tokens[source] += sum(sizes.values())
    mixed_df = mix_sources(docs_df, MixTarget(entropy=0.9), F.col("size"), blocks=16)
    assert to_multiset(mixed_df.select("doc_id", "epoch")) == to_multiset(expected)


def test_document_exceeding_quota_is_kept_whole_or_dropped(spark):
    book_df = literal_table(
        spark, [(1, "books", 1000)], "doc_id long, source string, size long"
    )
    mixtures = [
        mix_sources(book_df, MixTarget(budget_tokens=n), F.col("size"))
        for n in (400, 600)
    ]
    assert [mixed_df.count() for mixed_df in mixtures] == [0, 1]


def test_recovers_positions_from_mixed_rows(docs):
    mixed_df = mix_sources(docs, MixTarget(entropy=0.7, max_epochs=100), F.col("size"))
    original, recovered = (
        [row.position for row in df.orderBy("doc_id", "position").collect()]
        for df in (mixed_df, with_positions(mixed_df.select(*docs.columns)))
    )
    assert recovered == pytest.approx(original, abs=1e-3)
