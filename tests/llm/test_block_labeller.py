"""Check the network against a loop-based reference and finite differences on synthetic pages."""

import numpy as np
import pytest

from caremart.llm.bilstm import CELL_CLIP, BiLstm
from caremart.llm.block_features import SHAPE_WIDTH, WORD_HASH_BUCKETS, PageFeatures
from caremart.llm.block_labeller import NAME_WIDTH, WORD_GAIN, WORD_WIDTH, BlockLabeller
from caremart.llm.main_text import generate_synthetic_example

HIDDEN_UNITS = 3
EXAMPLES = [
    generate_synthetic_example("some words of an article", seed) for seed in range(6)
]
PAGES = PageFeatures.joined([page for page, _ in EXAMPLES])


@pytest.fixture
def labeller():
    """Return a labeller with random float64 weights and every third name out of vocabulary."""
    rng = np.random.default_rng(0)
    names = np.delete(np.unique(PAGES.names), slice(None, None, 3))
    name_vectors = np.pad(
        rng.normal(0, 0.5, (NAME_WIDTH, len(names))), [(0, 0), (0, 1)]
    )
    template = BiLstm.untrained(
        2 * NAME_WIDTH + WORD_WIDTH + SHAPE_WIDTH, HIDDEN_UNITS, rng
    )
    network = BiLstm(*(rng.normal(0, 0.5, weights.shape) for weights in template))
    word_vectors = rng.normal(0, 0.3, (WORD_WIDTH, WORD_HASH_BUCKETS))
    return BlockLabeller(names, name_vectors, word_vectors, network)


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def compute_reference_inputs(labeller, page):
    name_embeddings = dict(zip(labeller.names, labeller.name_vectors.T))
    element_embeddings = [
        np.tanh(sum(name_embeddings.get(name, np.zeros(NAME_WIDTH)) for name in names))
        for names in np.split(page.names, np.cumsum(page.name_counts)[:-1])
    ]
    block_words = np.split(page.words, np.cumsum(page.word_counts))
    for leaf, buckets, shape in zip(page.leaves, block_words, page.shapes):
        path = [leaf]
        while path[-1]:
            path.append(page.parents[path[-1]])
        text_embedding = np.tanh(
            WORD_GAIN * labeller.word_vectors[:, buckets].mean(axis=1)
        )
        max_pooled = np.max([element_embeddings[element] for element in path], axis=0)
        yield np.concatenate(
            [max_pooled, element_embeddings[leaf], text_embedding, shape]
        )


def compute_reference_states(network, direction, inputs):
    hidden = cell = np.zeros(HIDDEN_UNITS)
    for row in inputs:
        gates = (
            row @ network.input_weights[direction]
            + hidden @ network.state_weights[direction]
        )
        input_gate, forget_gate, output_gate, candidate = np.split(
            gates + network.gate_bias[direction, 0], 4
        )
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        cell = np.clip(cell, -CELL_CLIP, CELL_CLIP)
        hidden = sigmoid(output_gate) * np.tanh(cell)
        yield hidden


def test_batch_predictions_match_per_page_reference(labeller):
    network, expected = labeller.network, []
    for page, _ in EXAMPLES:
        inputs = list(compute_reference_inputs(labeller, page))
        backward_states = reversed(
            list(compute_reference_states(network, 1, inputs[::-1]))
        )
        for features in zip(
            compute_reference_states(network, 0, inputs), backward_states, inputs
        ):
            expected += [
                *sigmoid(
                    np.hstack(features) @ network.output_weights + network.output_bias
                )
            ]
    assert labeller.predict(PAGES) == pytest.approx(expected)


def test_gradients_match_finite_differences(labeller):
    rng = np.random.default_rng(1)
    labels = np.concatenate([page_labels for _, page_labels in EXAMPLES])
    labels[::5] = np.nan

    def compute_loss():
        probs = labeller.predict(PAGES)
        return -np.nansum(np.log(labels * probs + (1 - labels) * (1 - probs))) / len(
            labels
        )

    for weights, gradient in zip(labeller.weights(), labeller.gradients(PAGES, labels)):
        for _ in range(5):
            delta = rng.normal(0, 1e-8, weights.shape)
            if weights is labeller.name_vectors:
                delta[:, -1] = 0
            loss_before = compute_loss()
            weights += delta
            assert compute_loss() - loss_before == pytest.approx(
                np.sum(gradient * delta), rel=1e-3, abs=1e-13
            )


def test_synthetic_pages_have_one_label_per_block():
    for seed in range(300):
        page, labels = generate_synthetic_example(
            "<b> &amp; . , \N{NO-BREAK SPACE}" * (seed % 2), seed
        )
        assert page.block_counts == [len(labels)]
