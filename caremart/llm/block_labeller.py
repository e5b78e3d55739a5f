"""A neural network that classifies a page's blocks as main content or boilerplate, and its training.

An element's embedding is the tanh of the sum of its name embeddings. A block's *tag-path vector*
max-pools the element embeddings on the path from the root, so it is comparable at any depth, and
its *word vector* is the tanh of the scaled mean of its hashed word embeddings. A bidirectional LSTM
takes these, the block's own element embedding and its shape features as input.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from caremart.llm.bilstm import BiLstm
from caremart.llm.block_features import SHAPE_WIDTH, WORD_HASH_BUCKETS, PageFeatures
from caremart.llm.optimizer import Adam

NAME_WIDTH, WORD_WIDTH = 16, 6
# Scale up the mean so that a few informative words among many reach the range of the other inputs.
WORD_GAIN = 4

_MIN_PAGES_PER_NAME = 5
_BATCH_SIZE = 24
_RATE, _DECAY = 0.03, 0.07
_WORD_INPUT_OFFSET = 2 * NAME_WIDTH

Example = tuple[PageFeatures, np.ndarray]


class _Encoding(NamedTuple):
    """The LSTM input ``rows``, plus the embedding and argmax indices needed for backpropagation."""

    rows: np.ndarray
    name_rows: np.ndarray
    strongest: np.ndarray


class BlockLabeller(NamedTuple):
    """The block classifier and its learned weights.

    Attributes:
        names: The hashes of the names in the vocabulary, sorted ascending.
        name_vectors: One embedding column per name, plus a final zero column for unknown names.
        word_vectors: One embedding column per word hash bucket.
    """

    names: np.ndarray
    name_vectors: np.ndarray
    word_vectors: np.ndarray
    network: BiLstm

    def predict(self, pages: PageFeatures) -> np.ndarray:
        """Return the probability that each block is main content."""
        return self.network.predict(self._encode(pages).rows, pages.block_counts)

    def weights(self) -> list[np.ndarray]:
        """Return the trainable weight arrays."""
        return [self.name_vectors, self.word_vectors, *self.network]

    def gradients(self, pages: PageFeatures, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each array in ``weights``."""
        encoding = self._encode(pages)
        grad_network, grad_inputs = self.network.gradients(
            encoding.rows, pages.block_counts, labels
        )
        grad_inputs *= 1 - encoding.rows**2
        grad_paths, grad_leaves, grad_words, _ = np.split(
            grad_inputs.T,
            [NAME_WIDTH, _WORD_INPUT_OFFSET, _WORD_INPUT_OFFSET + WORD_WIDTH],
        )
        num_elements = len(pages.parents)
        grad_elements = _add_up(grad_paths, encoding.strongest, num_elements)
        grad_elements += _add_up(grad_leaves, pages.leaves, num_elements)
        grad_per_name = grad_elements.repeat(pages.name_counts, axis=1)
        grad_names = _add_up(grad_per_name, encoding.name_rows, len(self.names) + 1)
        grad_names[:, -1] = 0
        grad_per_word = (grad_words * WORD_GAIN / pages.word_counts).repeat(
            pages.word_counts, axis=1
        )
        return [
            grad_names,
            _add_up(grad_per_word, pages.words, WORD_HASH_BUCKETS),
            *grad_network,
        ]

    def _encode(self, pages: PageFeatures) -> _Encoding:
        left, right = (
            self.names.searchsorted(pages.names, side) for side in ("left", "right")
        )
        name_indices = np.where(right > left, left, len(self.names))
        element_vectors = np.tanh(
            _segment_sums(self.name_vectors, name_indices, pages.name_counts)
        )
        path_argmax = _argmax_over_ancestors(element_vectors, pages.parents)[
            :, pages.leaves
        ]
        word_sums = _segment_sums(self.word_vectors, pages.words, pages.word_counts)
        features = [
            np.take_along_axis(element_vectors, path_argmax, axis=1),
            element_vectors[:, pages.leaves],
            np.tanh(WORD_GAIN * word_sums / pages.word_counts),
            pages.shapes.T,
        ]
        return _Encoding(
            np.vstack(features, dtype=element_vectors.dtype).T,
            name_indices,
            path_argmax,
        )


def fit_labeller(
    examples: Sequence[Example], units: int, epochs: int, seed: int
) -> BlockLabeller:
    """Train a labeller on pages whose blocks are labelled 1, 0 or NaN (unknown)."""
    rng = np.random.default_rng(seed)
    labeller = _init_labeller([page for page, _ in examples], units, rng)
    # Batch pages of similar length together to reduce padding.
    by_length = sorted(
        examples, key=lambda example: len(example[1]) * rng.uniform(0.7, 1.3)
    )
    batches = []
    for start in range(0, len(by_length), _BATCH_SIZE):
        pages, labels = zip(*by_length[start : start + _BATCH_SIZE])
        batches.append(
            (PageFeatures.joined(pages), np.concatenate(labels, dtype=np.float32))
        )

    optimizer = Adam(labeller.weights())
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for batch_index, learning_rate in zip(
        batch_order, np.linspace(_RATE, 0, len(batch_order)).tolist()
    ):
        optimizer.step(labeller.gradients(*batches[batch_index]), learning_rate)
        for weights in labeller.weights():
            weights *= 1 - learning_rate * _DECAY
    return labeller


def _init_labeller(
    pages: Sequence[PageFeatures], units: int, rng: np.random.Generator
) -> BlockLabeller:
    page_names = np.concatenate([np.unique(page.names) for page in pages])
    names, page_counts = np.unique(page_names, return_counts=True)
    names = names[page_counts >= _MIN_PAGES_PER_NAME]
    name_vectors = rng.normal(0, 0.1, (NAME_WIDTH, len(names) + 1)).astype(np.float32)
    name_vectors[:, -1] = 0
    word_vectors = np.zeros((WORD_WIDTH, WORD_HASH_BUCKETS), np.float32)
    network = BiLstm.untrained(
        _WORD_INPUT_OFFSET + WORD_WIDTH + SHAPE_WIDTH, units, rng
    )
    return BlockLabeller(names, name_vectors, word_vectors, network)


def _segment_sums(
    table: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the selected columns per segment, one row at a time, since a segment may be book-length."""
    columns, starts = columns.astype(np.intp), np.cumsum(counts) - counts
    return np.stack([np.add.reduceat(row.take(columns), starts) for row in table])


def _add_up(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add each row of ``values`` into ``size`` columns at the given ``indices``."""
    indices = np.broadcast_to(indices.astype(np.intp), values.shape)
    sums = [
        np.bincount(row_indices, row, size) for row_indices, row in zip(indices, values)
    ]
    return np.stack(sums, dtype=np.float32)


def _argmax_over_ancestors(values: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return the per-row argmax over each element and its ancestors, using pointer jumping."""
    max_values = values
    argmax = np.broadcast_to(np.arange(len(parents)), values.shape)
    ancestors = parents
    while True:
        ancestor_max = max_values.take(ancestors, axis=1)
        argmax = np.where(
            ancestor_max > max_values, argmax.take(ancestors, axis=1), argmax
        )
        max_values = np.maximum(max_values, ancestor_max)
        next_ancestors = ancestors[ancestors]
        if np.array_equal(next_ancestors, ancestors):
            return argmax
        ancestors = next_ancestors
