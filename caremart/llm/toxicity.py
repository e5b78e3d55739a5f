"""Toxicity scoring with a classifier chain.

The chain has one logistic regression model per category, in a fixed order. Each model's features
are the predictive terms in a text and the probabilities from the preceding models. During training
these probabilities are *out-of-fold*: they come from models that have not seen the example. A later
model therefore weights an earlier one by how well it generalizes to unseen text.

Terms are binary presence features over a text's words and their stems. A few slurs therefore weigh
as much in a long document as in a short one, and an unseen inflection of a known word still counts.
A term that also has benign uses is down-weighted according to how likely a text of that length is
to contain it by chance.

When the labels only say whether a text is toxic, subcategories (*kinds*) are discovered by
clustering the toxic examples on their predictive terms. These come first in the chain.

Training reads a bounded sample of the labelled rows. Feature selection runs in Spark, and only each
example's selected terms are collected, not its text. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import bounded_sample
from caremart.llm.optimizer import Adam, sigmoid
from caremart.llm.words import hash_words, shingle_hashes, split_words
from caremart.llm.workers import with_text_fields
from caremart.storage import materialize

OVERALL_CATEGORY = "toxic"

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 9)
_STEPS, _RATE = 200, 0.3
_CLUSTER_STARTS, _CLUSTER_STEPS = 5, 20

TextFeatures = tuple[Sequence[int], int]


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Hyperparameters for training a classifier chain.

    Attributes:
        max_examples: The maximum number of labelled documents to train on.
        min_evidence: The minimum G statistic for a term to be selected for a category. A few terms
            in a million reach 20 by chance.
        min_lift: How many times more common a term must be within its category than outside. This
            filters out ordinary words of the language that a category is mostly written in.
        label_noise: The fraction of a category's texts that may be mislabelled as negative. Only
            occurrences of a term beyond what this explains are treated as benign.
        halving_chance: The probability of benign use in a text at which a term's value is halved.
        folds: The number of folds for the out-of-fold predictions.
        penalty: The L2 regularization strength, relative to the summed log loss.
    """

    max_examples: int = 30_000
    min_evidence: float = 20.0
    min_lift: float = 3.0
    label_noise: float = 0.1
    halving_chance: float = 0.01
    folds: int = 5
    penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True, eq=False)
class TermMatrix:
    """A sparse document-term matrix in coordinate (COO) format.

    Attributes:
        sizes: The number of distinct words in each text.
    """

    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    width: int

    @classmethod
    def of(cls, features: Sequence[TextFeatures], width: int) -> TermMatrix:
        """Build a binary matrix with a 1 for each term present in a text."""
        text_indices = np.repeat(
            np.arange(len(features)), [len(terms) for terms, _ in features]
        )
        term_indices = np.fromiter(
            chain.from_iterable(terms for terms, _ in features), np.intp
        )
        sizes = np.array([size for _, size in features], float)
        return cls(text_indices, term_indices, np.ones(len(term_indices)), sizes, width)

    def only(self, term_mask: np.ndarray) -> TermMatrix:
        """Return a copy with all terms outside ``term_mask`` set to zero."""
        mask = term_mask[self.terms]
        return replace(
            self,
            texts=self.texts[mask],
            terms=self.terms[mask],
            values=self.values[mask],
        )

    def discounted(self, decay_rates: np.ndarray) -> TermMatrix:
        """Discount by text length, halving a term's value at ``1 / decay_rates`` distinct words."""
        return replace(
            self,
            values=self.values / (1 + decay_rates[self.terms] * self.sizes[self.texts]),
        )

    def by_text(self, term_weights: np.ndarray) -> np.ndarray:
        """Return each text's weighted sum over its terms."""
        return np.bincount(
            self.texts, term_weights[self.terms] * self.values, len(self.sizes)
        )

    def by_term(self, text_weights: np.ndarray) -> np.ndarray:
        """Return each term's weighted sum over the texts that contain it."""
        return np.bincount(
            self.terms, text_weights[self.texts] * self.values, self.width
        )


@dataclass(frozen=True, eq=False)
class CategoryClassifier:
    """The linear model for one category, with per-term rates of decay by text length."""

    fading: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, terms: TermMatrix, chain_probs: np.ndarray) -> np.ndarray:
        """Return each text's probability, given its probabilities for the preceding categories."""
        return sigmoid(self.logits(terms.discounted(self.fading), chain_probs))

    def logits(self, discounted: TermMatrix, chain_probs: np.ndarray) -> np.ndarray:
        """Return each text's log odds, from terms already discounted by ``fading``."""
        return (
            discounted.by_text(self.term_weights)
            + chain_probs @ self.chain_weights
            + self.bias
        )


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """The selected vocabulary and the per-category classifiers, in the order they are applied."""

    vocabulary: tuple[str, ...]
    links: Mapping[str, CategoryClassifier]

    def describe(self, text: bytes) -> TextFeatures:
        """Return the vocabulary indices of a text's terms and its distinct word count."""
        words = extract_words(text)
        prefixes = self._openings
        prefix_length = _STEM_LENGTHS[0]
        terms = with_stems([word for word in words if word[:prefix_length] in prefixes])
        return sorted(
            self._places[term] for term in terms if term in self._places
        ), len(words)

    def predict(self, texts: Sequence[bytes]) -> Iterable[tuple[float, ...]]:
        """Predict the probability of each category for each text."""
        terms = TermMatrix.of(
            [self.describe(text) for text in texts], len(self.vocabulary)
        )
        chain_probs = np.empty((len(texts), 0))
        for model in self.links.values():
            chain_probs = np.column_stack(
                [chain_probs, model.probabilities(terms, chain_probs)]
            )
        return map(tuple, chain_probs.tolist())

    def signs_of(self, category: str, count: int = 10) -> list[str]:
        """Return a category's top-weighted terms, which help interpret a discovered subcategory."""
        weights = self.links[category].term_weights
        return [
            self.vocabulary[i] for i in np.argsort(-weights)[:count] if weights[i] > 0
        ]

    @cached_property
    def _places(self) -> dict[str, int]:
        return {term: index for index, term in enumerate(self.vocabulary)}

    @cached_property
    def _openings(self) -> set[str]:
        """Prefixes of the vocabulary terms, used to filter out most words before stemming."""
        return {term[: _STEM_LENGTHS[0]] for term in self.vocabulary}


def extract_words(text: bytes) -> set[str]:
    """Return the distinct runs of letters in a text, lowercased."""
    deduplicated = b" ".join(set(text.split()))
    return set(_WORD_PATTERN.findall(deduplicated.decode(errors="replace").lower()))


def with_stems(words: Collection[str]) -> set[str]:
    """Return the words and their prefix stems. Stems end in '-' to distinguish them from words."""
    terms = set(words)
    for length in _STEM_LENGTHS:
        words = [word for word in words if len(word) > length]
        terms.update([f"{word[:length]}-" for word in words])
    return terms


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig = ChainTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample the ``text`` and 0/1 ``categories`` of at most ``training.max_examples`` documents.

    Texts with the same labels and MinHash are deduplicated. Otherwise every word of a heavily
    duplicated text would look predictive in every fold. Conflicting labels for an id resolve to 1.
    Null labels stay null. Rows with only null labels, a null id or a null text are dropped.
    """
    max_labels = [F.max(F.col(name).cast("int")).alias(name) for name in categories]
    valid_labels = (
        labels.where(F.coalesce(*categories).isNotNull())
        .groupBy(id_col)
        .agg(*max_labels)
    )
    matched_labels = materialize(
        valid_labels.join(docs.select(id_col), id_col, "left_semi")
    )
    sampled_labels = bounded_sample(
        matched_labels, training.max_examples, training.seed
    )
    texts = docs.where(F.isnotnull(text_col)).select(
        id_col, F.col(text_col).alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), id_col).select(
        "text", *categories
    )
    hashed = with_text_fields(
        examples, "text", lambda batch: zip(map(_min_hash, batch)), "kin long"
    )
    deduplicated = hashed.groupBy("kin", *categories).agg(F.min("text").alias("text"))
    return deduplicated.select("text", *categories)


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    training: ChainTrainingConfig = ChainTrainingConfig(),
    kinds: int = 0,
) -> ClassifierChain:
    """Train a chain to predict the 0/1 columns ``categories`` from ``text``, in the given order.

    The chain starts with ``kinds`` subcategories of the last category, named kind_1, kind_2 and so
    on by descending size. An example with a null label is excluded for that category only. A
    category with no predictive terms scores roughly its base rate, or a low constant if there are
    no examples at all.
    """
    labels = F.array(*[F.col(name).cast("double") for name in categories])
    text_hash = F.xxhash64(F.lit(training.seed), "text")
    train_df = materialize(
        examples.select(text_hash.alias("draw"), "text", labels.alias("labels"))
    )
    untrained = ClassifierChain(_select_candidate_terms(train_df, training), {})
    features_df = with_text_fields(
        train_df,
        "text",
        partial(map, untrained.describe),
        "terms array<int>, size long",
    )
    sample = (
        features_df.drop("text").orderBy("draw", "labels").take(training.max_examples)
    )

    terms = TermMatrix.of(
        [(row.terms, row.size) for row in sample], len(untrained.vocabulary)
    )
    targets = np.array([row.labels for row in sample], float).reshape(
        -1, len(categories)
    )
    folds = np.array([row.draw % training.folds for row in sample])
    models = {}
    chain_probs = np.empty((len(sample), 0))
    subcategory_targets = cluster_subcategories(
        terms, targets[:, -1], kinds, training.seed
    )
    names = [*(f"kind_{i + 1}" for i in range(kinds)), *categories]
    for category, target in zip(names, [*subcategory_targets, *targets.T]):
        models[category] = fit_category_classifier(terms, chain_probs, target, training)
        if len(models) < len(names):
            out_of_fold_probs = predict_out_of_fold(
                terms, chain_probs, target, folds, training
            )
            chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
    return ClassifierChain(untrained.vocabulary, models)


def score_toxicity(
    docs: DataFrame, model: ClassifierChain, text_col: str = "text"
) -> DataFrame:
    """Add a ``<category>_score`` probability column for each category in the chain.

    Each text is scored independently and in full. A null or empty text has no terms and scores like
    a text with no predictive terms. All rows are kept, including duplicates, and existing columns
    with the same names are replaced.
    """
    schema = ", ".join(f"`{category}_score` double" for category in model.links)
    return with_text_fields(docs, text_col, model.predict, schema)


def cluster_subcategories(
    terms: TermMatrix, target: np.ndarray, n_clusters: int, seed: int
) -> list[np.ndarray]:
    """Cluster a category's texts with spherical k-means and return one target array per cluster.

    A positive text with no terms gets NaN targets. The best of several random restarts is used.
    """
    is_member = (target == 1) & (terms.by_text(np.ones(terms.width)) > 0)
    if not (n_clusters and is_member.any()):
        return [np.where(target == 0, 0.0, np.nan)] * n_clusters
    entry_mask = is_member[terms.texts]
    text_indices = terms.texts[entry_mask]
    normalized = np.bincount(text_indices)[text_indices] ** -0.5
    members = replace(
        terms, texts=text_indices, terms=terms.terms[entry_mask], values=normalized
    )
    rng, runs = np.random.default_rng(seed), []
    for _ in range(_CLUSTER_STARTS):
        assignments = rng.integers(n_clusters, size=len(target))
        for _ in range(_CLUSTER_STEPS):
            centroids = np.array(
                [members.by_term(assignments == k) for k in range(n_clusters)]
            )
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-9)
            similarities = np.array(
                [members.by_text(centroid) for centroid in centroids]
            )
            assignments = similarities.argmax(axis=0)
        runs.append((similarities.max(axis=0).sum(), assignments))
    _, assignments = max(runs, key=lambda run: run[0])
    by_size = np.argsort(
        -np.bincount(assignments[is_member], minlength=n_clusters), kind="stable"
    )
    non_member_target = np.where(target == 0, 0.0, np.nan)
    return [np.where(is_member, assignments == k, non_member_target) for k in by_size]


def predict_out_of_fold(
    terms: TermMatrix,
    chain_probs: np.ndarray,
    target: np.ndarray,
    folds: np.ndarray,
    training: ChainTrainingConfig,
) -> np.ndarray:
    """Predict each example's probability with a model trained without its fold's labels."""
    probabilities = np.zeros(len(target))
    for held_out in (folds == fold for fold in np.unique(folds)):
        model = fit_category_classifier(
            terms, chain_probs, np.where(held_out, np.nan, target), training
        )
        probabilities[held_out] = model.probabilities(terms, chain_probs)[held_out]
    return probabilities


def fit_category_classifier(
    terms: TermMatrix,
    chain_probs: np.ndarray,
    target: np.ndarray,
    training: ChainTrainingConfig,
) -> CategoryClassifier:
    """Fit an L2-regularized logistic regression on the examples whose target is not NaN.

    Only terms that pass the G statistic and lift thresholds on these examples get a weight.
    """
    labelled = (~np.isnan(target)).astype(float)
    positive = np.nan_to_num(target)
    total, positives = labelled.sum(), positive.sum()
    doc_freq = terms.by_term(labelled)
    pos_freq = terms.by_term(positive)
    counts = doc_freq, pos_freq, total, positives
    g_stat = _g_statistic(*counts, lambda n: n * np.log(np.maximum(n, 1)))
    is_selected = (g_stat >= training.min_evidence) & _has_lift(
        *counts, training.min_lift
    )
    benign_uses = np.maximum(doc_freq - pos_freq - training.label_noise * doc_freq, 0)
    benign_word_count = max((labelled - positive) @ terms.sizes, 1)
    decay_rates = benign_uses / benign_word_count / training.halving_chance
    terms = terms.only(is_selected).discounted(decay_rates)

    prior_odds = (positives + 0.01) / (total - positives + 1)
    model = CategoryClassifier(
        decay_rates,
        np.zeros(len(is_selected)),
        np.zeros(chain_probs.shape[1]),
        np.log([prior_odds]),
    )
    optimizer = Adam([model.term_weights, model.chain_weights, model.bias])
    for step in range(_STEPS):
        errors = labelled * (sigmoid(model.logits(terms, chain_probs)) - positive)
        gradients = [
            terms.by_term(errors) + training.penalty * model.term_weights,
            errors @ chain_probs + training.penalty * model.chain_weights,
            errors.sum(keepdims=True),
        ]
        optimizer.step(gradients, _RATE * (1 - step / _STEPS))
    return model


def _min_hash(text: bytes) -> int:
    word_hashes = hash_words(split_words(text))
    return int(
        shingle_hashes(word_hashes, min(len(word_hashes), 3))
        .view(np.int64)
        .min(initial=2**63 - 1)
    )


def _extract_terms(texts: Sequence[bytes]) -> list[tuple[list[str]]]:
    return [(list(with_stems(extract_words(text))),) for text in texts]


def _select_candidate_terms(
    examples: DataFrame, training: ChainTrainingConfig
) -> tuple[str, ...]:
    """Select the terms predictive of any category, on all examples or with any one fold held out.

    ``fit_category_classifier`` therefore selects the same terms from these candidates as it would
    from the full vocabulary, and a held-out fold's labels do not leak into its model's features.
    """
    fold = F.pmod("draw", F.lit(training.folds))
    label = F.col("label")
    splits = [F.lit(True), *[fold != held_out for held_out in range(training.folds)]]
    split_counts = F.array(
        *[
            F.array(F.count_if(split), F.count_if(split & (label > 0)))
            for split in splits
        ]
    )
    labels = F.posexplode("labels").alias("category", "label")
    totals = (
        examples.select("draw", labels).dropna().groupBy("category").agg(split_counts)
    )
    terms_df = with_text_fields(examples, "text", _extract_terms, "terms array<string>")
    term_counts = (
        terms_df.select("draw", "terms", labels)
        .dropna()
        .withColumn("term", F.explode("terms"))
        .groupBy("category", "term")
        .agg(split_counts.alias("tallies"))
    )
    is_candidate = F.lit(False)
    for category, split_totals in totals.collect():
        for split_index, (total, positives) in enumerate(split_totals):
            doc_freq = F.col("tallies")[split_index][0]
            pos_freq = F.col("tallies")[split_index][1]
            counts = doc_freq, pos_freq, F.lit(total), F.lit(positives)
            g_stat = _g_statistic(*counts, lambda n: n * F.log(F.greatest(n, F.lit(1))))
            is_selected = _has_lift(*counts, training.min_lift) & (
                g_stat >= training.min_evidence
            )
            is_candidate |= (F.col("category") == category) & is_selected
    return tuple(
        sorted(
            {
                row.term
                for row in term_counts.where(is_candidate).select("term").collect()
            }
        )
    )


def _has_lift(doc_freq, pos_freq, total, positives, min_lift):
    """Check whether a term is over ``min_lift`` times as common in positives as in negatives."""
    return pos_freq * (total - positives) > min_lift * (doc_freq - pos_freq) * positives


def _g_statistic(doc_freq, pos_freq, total, positives, n_log_n):
    """Compute the G-test statistic of a term against a label, on NumPy arrays or Spark columns."""
    cells = (
        pos_freq,
        doc_freq - pos_freq,
        positives - pos_freq,
        total - doc_freq - positives + pos_freq,
    )
    margins = doc_freq, total - doc_freq, positives, total - positives
    return 2 * (sum(map(n_log_n, cells)) - sum(map(n_log_n, margins)) + n_log_n(total))
