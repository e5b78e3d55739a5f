import math
import random

import pytest

from caremart.llm import decontamination
from caremart.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from caremart.operators.frames import literal_table
from tests.support import to_multiset

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


@pytest.fixture
def benchmark_of(spark):
    return lambda *items: literal_table(spark, items, "item_id long, text string")


def compute_reference_overlap(text, items, config):
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, item_text.split()) for item_id, item_text in items
    ):
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        shingles = [
            slice(i, i + shingle_size) for i in range(window_size - shingle_size + 1)
        ]
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(words) - window_size + 1):
                num_matches = sum(
                    words[start : start + window_size][shingle] == window[shingle]
                    for shingle in shingles
                )
                if num_matches >= math.ceil(
                    round(config.containment * len(shingles), 9)
                ):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("overlap", "filter_cells"),
    [
        (OverlapConfig(), 1 << 22),
        (OverlapConfig(), 1),
        (OverlapConfig(10, 2, 0.7), 1 << 22),
    ],
)
def test_contamination_matches_brute_force(
    texts, benchmark_of, many_partitions, monkeypatch, overlap, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(0)

    def generate_words(count):
        return rng.choices("abcdefgh", k=count)

    def generate_noisy_quote(item_text):
        quote = item_text.split()[rng.randrange(3) :]
        noisy_words = ["x" if rng.random() < 0.08 else word for word in quote]
        return " ".join(
            generate_words(rng.randrange(4))
            + noisy_words
            + generate_words(rng.choice([0, 1, 30]))
        )

    items = [
        (item_id, " ".join(generate_words(count)))
        for item_id, count in enumerate([*range(3, 16), 30])
    ]
    docs = [
        (doc_id, generate_noisy_quote(rng.choice(items)[1])) for doc_id in range(120)
    ]
    expected = [
        (doc_id, *compute_reference_overlap(text, items, overlap))
        for doc_id, text in docs
    ]
    assert 20 < sum(row[2] > 0 for row in expected) < 100
    result_df = find_contamination(texts(*docs), benchmark_of(*items), overlap)
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(expected)


def test_detects_frequently_quoted_item_without_broadcast_join(
    texts, benchmark_of, nothing_to_fall_back_on
):
    items = [(1, BENCHMARK_ITEM), (2, f"zero {BENCHMARK_ITEM}"), (3, "rarely seen")]
    variants = [BENCHMARK_ITEM, "nothing to see", "one two three four five six"]
    docs = [(doc_id, f"w{doc_id} {variants[doc_id % 3]}") for doc_id in range(900)]
    docs.append((900, f"rarely seen zero {BENCHMARK_ITEM}"))
    expected = [
        (doc_id, *compute_reference_overlap(text, items, OverlapConfig()))
        for doc_id, text in docs
    ]
    result_df = find_contamination(texts(*docs), benchmark_of(*items))
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(expected)


def test_handles_edge_cases_in_documents_and_benchmark(texts, benchmark_of):
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (None, "Évidence"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (
            1,
            "filler " * 300_000
            + "ONE, two_three\nfour five six seven eight nine ten. x Évidence",
        ),
        (2, BENCHMARK_ITEM),
        (2, "évidence"),
        (3, "one two three four five"),
        (4, "six seven eight nine ten"),
        (None, None),
    ]
    assert to_multiset(
        find_contamination(texts(*docs), benchmark_of(*items))
    ) == to_multiset(
        [
            (
                1,
                300_012,
                11,
                True,
                ["10", "9"],
                [(300_000, 300_010), (300_011, 300_012)],
            ),
            (2, 11, 11, True, ["10", "9"], [(0, 11)]),
            *[
                (doc_id, num_words, 0, False, [], [])
                for doc_id, num_words in [(2, 1), (3, 5), (4, 5), (None, 0)]
            ],
        ]
    )


def test_drops_only_contaminated_rows(texts, benchmark_of):
    clean_rows = [(1, "clean"), (2, "clean"), (2, "clean"), (None, None)]
    docs_df = texts(*clean_rows, (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM))
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_of((1, BENCHMARK_ITEM)))
    ) == to_multiset(clean_rows)
    assert drop_contaminated(docs_df, benchmark_of()).count() == 6
