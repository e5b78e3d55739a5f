"""A NumPy bidirectional LSTM that predicts a probability for each time step of a sequence.

Input sequences are concatenated as the rows of one matrix and padded internally to the shape (step,
sequence, feature). The backward direction reverses each sequence within its own length, so padding
is always trailing and does not affect the results. Both directions are stacked along a leading axis
and computed together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from caremart.llm.optimizer import sigmoid

# Clip cell states (Sak, Senior and Beaufays, 2014) so that sequences with thousands of steps stay
# within the range seen on the shorter training sequences.
CELL_CLIP = 3


class _ForwardCache(NamedTuple):
    """Forward-pass activations. ``places`` holds each row's padded index in both directions."""

    places: tuple[np.ndarray, ...]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    context: np.ndarray
    probabilities: np.ndarray


class BiLstm(NamedTuple):
    """Bidirectional LSTM weights. The gate order is input, forget, output, candidate.

    The output layer receives the hidden states of both directions and the current step's input.
    """

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, input_size: int, units: int, rng: np.random.Generator) -> BiLstm:
        weights = (
            rng.normal(0, input_size**-0.5, (2, input_size, 4 * units)),
            rng.normal(0, 0.5 * units**-0.5, (2, units, 4 * units)),
            np.zeros((2, 1, 4 * units)),
            np.concatenate([rng.normal(0, 0.3, 2 * units), np.zeros(input_size)]),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of ``inputs``, given the sequence ``lengths``."""
        return self._forward(inputs, lengths).probabilities

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[BiLstm, np.ndarray]:
        """Compute gradients of the mean log loss with respect to the weights and inputs.

        Uses backpropagation through time. Rows with NaN labels contribute no loss.
        """
        cache = self._forward(inputs, lengths)
        units = self.state_weights.shape[1]
        d_logits = np.nan_to_num(cache.probabilities - labels) / len(inputs)
        d_context = d_logits[:, None] * self.output_weights
        d_output = np.zeros_like(cache.states[:, 1:])
        d_output[cache.places] = d_context[:, :units], d_context[:, units : 2 * units]

        input_gate, forget_gate, output_gate, candidate = _split_gates(cache.gates)
        tanh_cells = np.tanh(cache.cells[:, 1:])
        unclipped_mask = np.abs(cache.cells[:, 1:]) < CELL_CLIP
        state_wrt_cell = output_gate * (1 - tanh_cells**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            cache.cells[:, :-1] * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=-1)
        d_state = d_cell = np.zeros_like(cache.states[:, 0])
        for step in reversed(range(lengths.max())):
            d_state = d_state + d_output[:, step]
            d_cell = (d_cell + d_state * state_wrt_cell[:, step]) * unclipped_mask[
                :, step
            ]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=-1
            )
            d_state = d_gates[:, step] @ self.state_weights.mT
            d_cell = d_cell * forget_gate[:, step]

        d_gates = d_gates[cache.places]
        d_weights = BiLstm(
            inputs.T @ d_gates,
            cache.states[cache.places].mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            d_logits @ cache.context,
            d_logits.sum().reshape(1),
        )
        d_inputs = (d_gates @ self.input_weights.mT).sum(axis=0) + d_context[
            :, 2 * units :
        ]
        return d_weights, d_inputs

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        units = self.state_weights.shape[1]
        num_steps = lengths.max()
        padded_indices = _places(lengths)
        gates = np.zeros((2, num_steps, len(lengths), 4 * units), inputs.dtype)
        gates[padded_indices] = inputs @ self.input_weights + self.gate_bias
        cells, states = np.zeros(
            (2, 2, num_steps + 1, len(lengths), units), inputs.dtype
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        for step in range(num_steps):
            preactivations = gates[:, step] + states[:, step] @ self.state_weights
            gates[:, step] = sigmoid(preactivations)
            candidate[:, step] = np.tanh(preactivations[..., 3 * units :])
            cell = (
                forget_gate[:, step] * cells[:, step]
                + input_gate[:, step] * candidate[:, step]
            )
            cells[:, step + 1] = cell = np.minimum(
                np.maximum(cell, -CELL_CLIP), CELL_CLIP
            )
            states[:, step + 1] = output_gate[:, step] * np.tanh(cell)
        context = np.hstack([*states[:, 1:][padded_indices], inputs])
        probabilities = sigmoid(context @ self.output_weights + self.output_bias)
        return _ForwardCache(
            padded_indices, gates, cells, states, context, probabilities
        )


def _places(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the (direction, step, sequence) indices of every input row in both directions."""
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    reverse_steps = np.cumsum(lengths)[seq_ids] - 1 - np.arange(len(seq_ids))
    return (
        np.array([[0], [1]]),
        np.stack([lengths[seq_ids] - 1 - reverse_steps, reverse_steps]),
        seq_ids,
    )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return np.split(gates, 4, axis=-1)
