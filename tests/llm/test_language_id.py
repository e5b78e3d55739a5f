import random
from collections import Counter

import numpy as np
import pytest

from caremart.llm import language_id
from caremart.llm.language_id import (
    LetterVectorConfig,
    _letter_vector,
    count_trigrams,
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from caremart.llm.queries import document_languages
from caremart.operators.frames import literal_table
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset

LANGUAGES = ("aa", "bb", "cc")


def make_labelled_df(spark, seed):
    rng = random.Random(seed)
    rows = [(generate_text(rng, 12, language), language) for language in LANGUAGES * 60]
    return literal_table(
        spark,
        [*rows, (None, "aa"), ("123", "zz"), ("abc", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(make_labelled_df(spark, seed=0))


@pytest.mark.parametrize("letters_per_step", [3, 100])
def test_profile_is_weighted_sum_of_trigram_vectors(monkeypatch, letters_per_step):
    monkeypatch.setattr(language_id, "_LETTERS_PER_STEP", letters_per_step)
    config = LetterVectorConfig(dimensions=64)
    padded = "\0año\0año\0año\0ab\0"
    trigrams = Counter(
        padded[i : i + 3] for i in range(len(padded) - 2) if padded[i + 1] != "\0"
    )
    expected = sum(
        round(count**0.5)
        * np.prod(
            [
                np.roll(_letter_vector(config, ord(c)), 2 - i)
                for i, c in enumerate(trigram)
            ],
            0,
        )
        for trigram, count in trigrams.items()
    )
    trigram_counts = count_trigrams("Año, an\N{COMBINING TILDE}o 7 AÑO-ab".encode())
    assert np.array_equal(config.bundle([trigram_counts], np.float32)[0], expected)


def compute_reference_profile(config, texts):
    padded = [f"\0{word}\0" for text in texts for word in text.split()]
    trigrams = Counter(word[i : i + 3] for word in padded for i in range(len(word) - 2))
    return sum(
        round(count**0.5)
        * np.prod(
            [
                np.roll(_letter_vector(config, ord(c)), 2 - i)
                for i, c in enumerate(trigram)
            ],
            0,
        )
        for trigram, count in trigrams.items()
    )


def test_prototypes_scores_and_predictions_match_reference(spark, profiles):
    train_rows = make_labelled_df(spark, seed=0).dropna().collect()
    config = profiles.space
    prototypes = [
        compute_reference_profile(
            config, [text for text, label in train_rows if label == language]
        )
        for language in LANGUAGES
    ]
    assert np.array_equal(profiles.prototypes, prototypes)
    for row in identify_languages(
        make_labelled_df(spark, seed=1).limit(30), profiles
    ).collect():
        vector = compute_reference_profile(config, [row.text])
        similarities = [
            vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype)
            for prototype in prototypes
        ]
        assert row.lang_pred == LANGUAGES[np.argmax(similarities)]
        assert row.score == pytest.approx(max(similarities))


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = literal_table(
        spark, [("same", "zz"), ("same", "aa")], "text string, lang string"
    )
    predictions_df = identify_languages(
        tied_df, train_language_profiles(tied_df, max_languages=None)
    )
    assert to_multiset(predictions_df.select("lang_pred")) == to_multiset([("aa",)] * 2)
    with pytest.raises(Exception, match="raise max_languages"):
        train_language_profiles(tied_df, max_languages=1)


def test_identifies_language_of_unseen_texts(spark, profiles):
    assert profiles.languages == LANGUAGES
    predictions = identify_languages(
        make_labelled_df(spark, seed=1).limit(180), profiles
    ).collect()
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in predictions)


def test_profiles_do_not_depend_on_partitioning(spark, profiles, many_partitions):
    retrained = train_language_profiles(make_labelled_df(spark, seed=0).repartition(5))
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_scores_long_text_in_full_and_rejects_unidentifiable_texts(texts, profiles):
    rng = random.Random(2)
    long_text = f"{generate_text(rng, 2_000)} {generate_text(rng, 300_000, 'bb')}"
    docs_df = texts(
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "12 - 3?"),
        (5, generate_text(rng, 50, "dd")),
    )
    predictions = {
        row.doc_id: row for row in identify_languages(docs_df, profiles).collect()
    }
    assert [(predictions[n].lang_pred, predictions[n].score) for n in (2, 3, 4)] == [
        ("und", 0)
    ] * 3
    assert to_multiset(
        filter_by_language(docs_df, profiles).select("doc_id", "lang")
    ) == to_multiset([(1, "bb")])
    assert filter_by_language(docs_df, profiles, ["aa"]).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, samples, corpus_of
):
    documents = {row["doc_id"]: row for row in read_table_rows(samples, "documents")}
    predictions = document_languages(spark, samples).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    num_correct = sum(
        documents[doc_id]["lang"] == lang_pred for doc_id, lang_pred in held_out.items()
    )
    assert num_correct >= 0.98 * len(held_out) > 100

    relabelled = [
        (doc_id, row["text"], "xx" if doc_id in held_out else row["lang"])
        for doc_id, row in documents.items()
    ]
    assert to_multiset(
        document_languages(spark, corpus_of(documents=relabelled))
    ) == to_multiset(predictions)
