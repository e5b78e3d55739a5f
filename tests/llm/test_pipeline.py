import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caremart.llm.frames import read_table
from caremart.storage import materialize
from tests.llm.support import INTERNAL_COLUMN_NAMES, generate_text
from tests.support import to_multiset

RNG = random.Random(0)
ITEM = generate_text(RNG, 15)
LONG = generate_text(RNG, 5000)
CLEAN_DOCS = [
    (n, generate_text(RNG, 200), "aa", "web" if n < 80 else None) for n in range(100)
]
UNKNOWN_LANGUAGE_DOCS = [
    (200, None, "aa", "web"),
    (201, "1 2", None, "web"),
    (202, generate_text(RNG, 50, "dd")),
]
DUPLICATE_DOCS = [
    (300, LONG, None, "web"),
    (300, LONG, None, "web"),
    (301, f"{LONG} sh"),
    (None, LONG),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(RNG, 90)} {ITEM}", "aa", "web")]


@pytest.fixture(scope="module")
def folder(corpus_of):
    documents = CLEAN_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    return corpus_of(
        INTERNAL_COLUMN_NAMES, documents=documents, benchmark=[(1, ITEM), (2, None)]
    )


@pytest.fixture(scope="module")
def stages(spark, folder):
    results = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def ids(rows):
    return to_multiset(
        rows.select("doc_id") if hasattr(rows, "select") else [row[:1] for row in rows]
    )


def test_each_filter_drops_only_expected_documents(stages):
    assert ids(stages[1]) == ids(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS)
    assert ids(stages[2]) == ids(CLEAN_DOCS + DUPLICATE_DOCS[:1] + CONTAMINATED_DOCS)
    assert ids(stages[3]) == ids(CLEAN_DOCS + DUPLICATE_DOCS[:1])


def test_preserves_input_columns_and_fills_missing_language(stages):
    assert all(stage_df.dtypes == stages[0].dtypes for stage_df in stages[1:5])
    assert to_multiset(
        stages[4].select("lang", "score", "weight").distinct()
    ) == to_multiset([("aa", "x", "x")])


def test_upsamples_small_source_and_writes_every_row(spark, folder, stages):
    mixed_df, written_df = stages[4:]
    assert (
        mixed_df.where("source IS NULL").count() > 40
        and mixed_df.where("source = 'web'").count() < 81
    )
    assert ids(written_df) == ids(mixed_df)
    rows = written_df.orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *[row.start + row.n_tokens for row in rows[:-1]],
    ]
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(rows)


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of()).isEmpty()


def test_output_interleaves_sources_and_separates_repeated_documents(stages):
    ordered_ids = [row.doc_id for row in stages[5].orderBy("start").collect()]
    halves = ordered_ids[: len(ordered_ids) // 2], ordered_ids[len(ordered_ids) // 2 :]
    assert all(
        {80 <= doc_id < 100 for doc_id in half} == {True, False} for half in halves
    )
    assert (
        sum(doc_id == next_id for doc_id, next_id in zip(ordered_ids, ordered_ids[1:]))
        <= 1
    )


def test_long_text_in_selected_language_is_not_truncated(spark, corpus_of, vocabulary):
    rng = random.Random(1)
    book = generate_text(rng, 300_000, "bb")
    corpus_dir = corpus_of(
        documents=[*CLEAN_DOCS, (500, book, "bb", "books")], benchmark=[(1, ITEM)]
    )
    encoded = Tokenizer.from_file(str(vocabulary)).encode(
        book, add_special_tokens=False
    )
    written_df = corpus_pipeline.run(spark, corpus_dir, languages=["bb"])
    assert to_multiset(written_df.select("doc_id", "n_tokens")) == to_multiset(
        [(500, len(encoded.ids) + 1)]
    )
