import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caremart.llm import exact_dedup
from caremart.llm.exact_dedup import find_exact_duplicates, md5_bytes
from tests.support import to_multiset, collect_operator_metrics, get_physical_plan

# Each case is (doc_id, text, expected keep_id, expected duplicate group size).
CASES = [
    (1, "ab", 3, 4),
    (4, "a\x0b\x0cb", 3, 4),
    (3, " ab\r", 3, 4),
    (None, "a\t\nb", 3, 4),
    (5, "a\N{NO-BREAK SPACE}b", 5, 1),
    (6, "AB", 6, 2),
    (6, "AB", 6, 2),
    (7, None, 9, 3),
    (8, "", 9, 3),
    (9, " ", 9, 3),
]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.length], ids=["md5", "colliding"]
)
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(
    texts, many_partitions, content_hash
):
    docs_df = texts(*[case[:2] for case in CASES])
    result_df = find_exact_duplicates(
        docs_df, prefer=F.length("text"), content_hash=content_hash
    )
    assert to_multiset(result_df.drop("text_sha256")) == to_multiset(
        (doc_id, keep_id, group_size, doc_id == keep_id)
        for doc_id, _, keep_id, group_size in CASES
    )
    assert (
        result_df.where("doc_id = 4").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_distinguishes_long_texts_by_suffix_without_python_udfs(texts):
    prefix = "word " * 400_000
    result_df = find_exact_duplicates(
        texts((1, prefix + "a"), (2, prefix + "b"), (3, prefix + " a"))
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assert to_multiset(result_df.select("doc_id", "keep_id")) == to_multiset(
        [(1, 1), (2, 2), (3, 1)]
    )


def test_matches_reference_grouping_and_shuffles_only_duplicate_texts(
    texts, without_broadcasts, monkeypatch
):
    rng, groups = random.Random(0), defaultdict(list)
    rows = [(n, "".join(rng.choices("ab \n", k=rng.randrange(5)))) for n in range(200)]
    rows += [(n, f"unique {n}") for n in range(200, 5000)]
    for doc_id, text in rows:
        groups["".join(text.split())].append((-len(text), doc_id))
    captured_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )

    result_df = find_exact_duplicates(texts(*rows), prefer=F.length("text"))
    assert to_multiset(result_df.drop("kept")) == to_multiset(
        (
            doc_id,
            min(group)[1],
            len(group),
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )
    shuffled_row_counts = [
        count
        for df in [*captured_dfs, result_df]
        for shuffle, count in collect_operator_metrics(df, "shuffleRecordsWritten")
        if {"content", "text"} & set(shuffle.schema().fieldNames())
    ]
    assert 0 < sum(shuffled_row_counts) <= 200
