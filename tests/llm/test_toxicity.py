"""Tests for toxicity scoring. The synthetic datasets use made-up toxic words."""

import math
import random
import re
from functools import partial
from string import ascii_lowercase

import numpy as np
import pytest

from caremart.llm import toxicity
from caremart.llm.queries import toxicity_scores
from caremart.llm.toxicity import ChainTrainingConfig, TermMatrix
from caremart.operators.frames import literal_table
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset

CATEGORIES = ["insult", "threat", "toxic"]


def make_labelled_df(spark, seed, noise=0.0):
    rng, rows = random.Random(seed), []
    for _ in range(900):
        insult, threat = rng.random() < 0.15, rng.random() < 0.1
        toxic_words = ["Grumbo" + rng.choice(["x", "xes", "ish"])] * insult + [
            "zap!"
        ] * threat
        labels = [
            int(label != (rng.random() < noise))
            for label in (insult, threat, insult or threat)
        ]
        rows.append(
            (
                " ".join([generate_text(rng, rng.choice([5, 200])), *toxic_words]),
                *labels,
            )
        )
    return literal_table(spark, rows, "text string, insult int, threat int, toxic int")


@pytest.fixture(scope="module")
def chain(spark):
    return toxicity.train_chain(make_labelled_df(spark, seed=0, noise=0.03), CATEGORIES)


def test_classifies_held_out_texts_despite_label_noise(spark, chain):
    scored = toxicity.score_toxicity(make_labelled_df(spark, seed=1), chain).collect()
    for category in CATEGORIES:
        assert all((row[f"{category}_score"] > 0.5) == row[category] for row in scored)
    assert [len(classifier.chain_weights) for classifier in chain.links.values()] == [
        0,
        1,
        2,
    ]
    assert (chain.links["toxic"].chain_weights > 0.5).all()


def test_scores_match_reference_classifier_chain(spark, chain):
    for row in toxicity.score_toxicity(
        make_labelled_df(spark, seed=1).limit(40), chain
    ).collect():
        words = set(re.findall("[a-z]+", row.text.lower()))
        terms = words | {
            f"{word[:n]}-" for word in words for n in range(3, min(len(word), 9))
        }
        scores = []
        for category, model in chain.links.items():
            logit = model.bias[0] + sum(
                w * p for w, p in zip(model.chain_weights, scores)
            )
            for term, weight, decay in zip(
                chain.vocabulary, model.term_weights, model.fading
            ):
                logit += (term in terms) * weight / (1 + decay * len(words))
            scores.append(1 / (1 + math.exp(-logit)))
            assert row[f"{category}_score"] == pytest.approx(scores[-1])


def test_recovers_latent_categories_from_one_label_and_is_no_worse_than_single_model(
    spark,
):
    rng = random.Random(4)
    keywords = [["grumbo", "snarp", "blarg"], ["zapt", "krull", "wham"], []]

    def make_dataset(count):
        kinds = rng.choices(range(3), [2, 1, 7], k=count)
        suffixes = [
            " ".join(rng.sample(keywords[kind], 2 * (kind < 2))) for kind in kinds
        ]
        rows = [
            (f"{generate_text(rng, 30)} {suffix}", int(k < 2), k)
            for suffix, k in zip(suffixes, kinds)
        ]
        return literal_table(spark, rows, "text string, toxic int, hidden int")

    train_df = make_dataset(800)
    test_df = make_dataset(300)
    chained, baseline = (
        toxicity.train_chain(train_df, ["toxic"], kinds=kinds) for kinds in (2, 0)
    )
    scored = [
        toxicity.score_toxicity(test_df, model).collect()
        for model in (chained, baseline)
    ]
    for kind in (0, 1):
        column = f"kind_{kind + 1}_score"
        assert all((row[column] > 0.5) == (row.hidden == kind) for row in scored[0])
    assert {term[:3] for term in chained.signs_of("kind_2")} == {"zap", "kru", "wha"}
    errors = [sum(abs(row.toxic_score - row.toxic) for row in rows) for rows in scored]
    assert errors[0] <= errors[1] < 0.02 * len(scored[1])


def test_vocabulary_retains_all_predictive_terms(spark):
    terms = [
        f"{a}{b}{c}" for a in "xyzq" for b in ascii_lowercase for c in ascii_lowercase
    ]
    rows = [(f"{n} {' '.join(terms * (n < 30))}", int(n < 30)) for n in range(100)]
    chain = toxicity.train_chain(
        literal_table(spark, rows, "text string, toxic int"), ["toxic"]
    )
    assert set(chain.vocabulary) == set(terms)


def test_flags_single_unseen_inflection_at_end_of_long_text(texts, chain):
    long_text = generate_text(random.Random(2), 300_000)
    docs_df = texts((1, f"{long_text} GRUMBOLDS"), (2, long_text), (3, None), (4, ""))
    scored_df = toxicity.score_toxicity(docs_df, chain)
    assert to_multiset(
        scored_df.where("toxic_score > 0.5").select("doc_id")
    ) == to_multiset([(1,)])


def test_out_of_fold_predictions_have_no_label_leakage():
    folds = np.arange(400) % 5
    target = (np.arange(400) < 100).astype(float)
    terms = TermMatrix.of([([0] * bool(label), 10) for label in target], width=1)

    def predict(labels):
        return toxicity.predict_out_of_fold(
            terms, np.empty((400, 0)), labels, folds, ChainTrainingConfig()
        )

    before = predict(target)
    after = predict(np.where(folds == 0, 1 - target, target))
    assert np.array_equal(before[folds == 0], after[folds == 0])
    assert not np.allclose(before[folds == 1], after[folds == 1], atol=0.05)


def test_length_decay_applies_to_ambiguous_terms_but_not_slurs():
    slur, ambiguous = [0], [1]
    toxic = [(slur, 50), (ambiguous, 50)] * 100
    clean = [([], 50)] * 1500 + [([], 5000), (ambiguous, 5000)] * 100
    target = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    terms = TermMatrix.of(toxic + clean, width=2)
    classifier = toxicity.fit_category_classifier(
        terms, np.empty((len(target), 0)), target, ChainTrainingConfig()
    )
    unseen = TermMatrix.of(
        [(slur, 20), (slur, 10**6), (ambiguous, 20), (ambiguous, 3000)], width=2
    )
    flagged = classifier.probabilities(unseen, np.empty((4, 0))) > 0.5
    assert flagged.tolist() == [True, True, True, False]


def test_labelled_sample_is_bounded_and_handles_null_and_conflicting_labels(
    spark, texts
):
    docs_df = texts(
        (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c"), (5, "d"), (6, "e")
    )
    labels = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 0),
        (5, 1),
        (6, 0),
        (7, 1),
    ]
    labels = literal_table(spark, labels, "doc_id long, toxic int")
    draw_sample = partial(toxicity.labelled_sample, docs_df, labels, ["toxic"])
    assert to_multiset(draw_sample()) == to_multiset([("a", 1), ("d", 1), ("e", 0)])
    assert draw_sample(ChainTrainingConfig(max_examples=2)).count() <= 2


def test_labelled_sample_collapses_near_duplicates(spark, texts):
    text = generate_text(random.Random(3), 500)
    docs_df = texts(*[(doc_id, f"{text} {doc_id}") for doc_id in range(200)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS toxic")
    assert toxicity.labelled_sample(docs_df, labels_df, ["toxic"]).count() < 5


def test_sample_data_has_high_precision_and_unlabelled_slur_recall(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    flagged_ids = {
        row.doc_id for row in toxicity_scores(spark, input_dir).where("toxic").collect()
    }
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(input_dir, "labels")
    }
    slur_pattern = re.compile(r"\b(idiot|moron|scum|worthless)\b")
    slur_ids = {
        row["doc_id"]
        for row in read_table_rows(input_dir, "documents")
        if slur_pattern.search(row["text"])
    }
    assert len((slur_ids - set(labels)) & flagged_ids) >= 0.98 * len(
        slur_ids - set(labels)
    )
    flagged_labels = [labels[doc_id] for doc_id in flagged_ids & set(labels)]
    assert sum(flagged_labels) >= 0.9 * len(flagged_labels)


def test_toxicity_threshold_is_inclusive(spark, corpus_of):
    input_dir = corpus_of(documents=[(1, "word")])
    score = toxicity_scores(spark, input_dir).first().toxic_score
    assert toxicity_scores(spark, input_dir, threshold=score).first().toxic
