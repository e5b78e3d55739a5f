"""Compare search results with brute-force scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from caremart.llm import posting_lists
from caremart.llm.lexical_index import build_index
from caremart.llm.lexical_search import RankingConfig, search
from caremart.llm.posting_lists import TopK, Postings, rank_segment
from caremart.llm.queries import benchmark_search
from tests.llm.conftest import TABLES
from tests.llm.support import INTERNAL_COLUMN_NAMES, generate_text
from tests.support import assert_matches_reference_sql, to_multiset


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def run_reference_search(docs, queries, ranking=RankingConfig()):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def score(query_terms, terms):
        length_percent = ranking.length_percent
        norm = ranking.saturation_tenths * (
            100
            - length_percent
            + length_percent * terms.total() * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + norm))
            * query_terms[term]
            for term in query_terms.keys() & terms.keys()
        )

    for item_id, text in set(queries):
        query_terms = count_terms(text)
        scored = sorted(
            (-score(query_terms, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, terms in doc_terms
        )
        for rank, (negated_score, *_, doc_id) in enumerate(scored[: ranking.places], 1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


def generate_random_postings(rng, num_docs, num_postings, factor):
    doc_numbers = np.sort(rng.choice(num_docs, num_postings, replace=False))
    impacts = rng.integers(1, 4, num_postings)
    return Postings(doc_numbers, impacts, factor, factor * int(impacts.max()))


@pytest.mark.parametrize("seed", range(40))
def test_pruning_preserves_top_k_and_ties(seed, monkeypatch):
    monkeypatch.setattr(posting_lists, "STRIDE", 16)
    rng, num_docs = np.random.default_rng(seed), 300
    short_lists, long_lists = (
        [
            generate_random_postings(
                rng, num_docs, rng.integers(1, length_limit), rng.integers(1, 5)
            )
            for _ in list_indices
        ]
        for length_limit, list_indices in (
            (20, range(seed % 4)),
            (num_docs, range(seed % 5)),
        )
    )
    doc_ids = rng.permutation(num_docs)
    scores = np.zeros(num_docs, int)
    top_k = TopK(10)
    for postings in short_lists + long_lists:
        scores[postings.numbers] += postings.impacts * postings.factor
    rank_segment(short_lists, long_lists, doc_ids, np.zeros(num_docs, bool), top_k)
    expected = sorted(zip(-scores[scores > 0], doc_ids[scores > 0]))[:10]
    assert list(zip(-top_k.scores, top_k.ids)) == expected


def test_pruning_skips_most_postings_in_long_lists(monkeypatch):
    rng = np.random.default_rng(0)
    num_docs = 50_000
    candidate_counts = []
    short_lists = [generate_random_postings(rng, num_docs, 100, 50) for _ in range(3)]
    long_lists = [generate_random_postings(rng, num_docs, 40_000, 1) for _ in range(3)]
    original_scores_of = Postings.scores_of

    def spy_scores_of(self, candidates):
        candidate_counts.append(len(candidates))
        return original_scores_of(self, candidates)

    monkeypatch.setattr(Postings, "scores_of", spy_scores_of)
    rank_segment(
        short_lists, long_lists, np.arange(num_docs), np.zeros(num_docs, bool), TopK(10)
    )
    assert 0 < sum(candidate_counts) < 1500


@pytest.mark.parametrize(
    "ranking",
    [
        RankingConfig(),
        RankingConfig(3, 12, 100, short_share=0),
        RankingConfig(25, 0, 0, short_share=1),
    ],
)
def test_search_across_segments_and_query_blocks_matches_brute_force(
    texts, many_partitions, ranking
):
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 20)
    corpus = [f"every {generate_text(rng, rng.randint(1, 80))}" for _ in range(400)] + [
        duplicate_text
    ] * 200
    docs = list(zip(rng.sample(range(10_000), len(corpus)), corpus))
    queries = list(
        enumerate(
            [
                duplicate_text,
                "every",
                *(generate_text(rng, num_words) for num_words in range(1, 25)),
            ]
        )
    )
    index_df = build_index(texts(*docs).repartition(3), segment_bytes=8000)
    assert index_df.select("segment").distinct().count() > 10
    result_df = search(
        index_df, texts(*queries), ranking, id_col="doc_id", block_bytes=2000
    )
    assert to_multiset(result_df) == to_multiset(
        run_reference_search(docs, queries, ranking)
    )


def test_handles_edge_case_rows_long_texts_and_extra_columns(spark, corpus_of):
    long_text = generate_text(random.Random(1), 300_000) + " needle"
    docs = [
        (1, "A b"),
        (1, "A b"),
        (None, "a-B"),
        (2, None),
        (3, ""),
        (4, "É\0😀 é"),
        (5, long_text),
    ]
    queries = [
        (1, "a a B"),
        (1, "a a B"),
        (None, "É"),
        (2, None),
        (3, "?"),
        (4, "needle"),
        (5, long_text),
    ]
    result_df = benchmark_search(
        spark, corpus_of(INTERNAL_COLUMN_NAMES, documents=docs, benchmark=queries)
    )
    assert to_multiset(result_df) == to_multiset(run_reference_search(docs, queries))


@pytest.mark.parametrize("table", ["documents", "benchmark"])
def test_returns_no_rows_when_either_table_is_empty(spark, corpus_of, table):
    result_df = benchmark_search(spark, corpus_of(**{table: [(1, "word")]}))
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_sample_results_match_reference_sql(spark, samples):
    result_df = benchmark_search(spark, samples)
    assert_matches_reference_sql(
        benchmark_search, samples, result_df.columns, result_df.collect(), TABLES
    )
