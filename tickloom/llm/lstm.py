"""NumPy implementation of a small character-level BiLSTM-CRF, including training.

Arrays are time-major with the batch axis last, so each time step is a single matrix multiplication
over contiguous memory for all sequences and both directions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tickloom.llm import crf

HIDDEN_UNITS = 12
EMBEDDING_SIZE = 7

_LEARNING_RATE, _MAX_SLOPE = 0.025, 5.0

# L2 penalty that keeps transitions small, so that emission scores alone determine most tags.
_TRANSITION_PENALTY = 0.02


def _activation(values: np.ndarray, scratch: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``x / sqrt(1 + x * x)``, which is shaped like tanh at a quarter of the cost."""
    np.square(values, out=scratch)
    scratch += 1
    return np.divide(values, np.sqrt(scratch, out=scratch), out=out)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_activation` from its output."""
    complement = np.maximum(1 - activations**2, 0)
    return complement * np.sqrt(complement)


def _by_direction(units: np.ndarray) -> np.ndarray:
    return units.swapaxes(0, 1)


@dataclass(frozen=True)
class Network:
    """Model weights. Each direction has input, forget and output gates and a cell candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_tags: int, n_hidden: int, rng: np.random.Generator) -> Network:
        gates = rng.normal(0, 0.2, (2, 4 * n_hidden, n_hidden + EMBEDDING_SIZE + 1))
        gates[:, n_hidden : 2 * n_hidden, -1] = 0.7
        weights = (
            rng.normal(0, 0.3, (EMBEDDING_SIZE, 256)),
            gates,
            rng.normal(0, 0.3, (2, n_tags, n_hidden)),
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.gates,
            self.output,
            self.output_bias,
            self.transitions,
        )

    def emissions(
        self, characters: np.ndarray, cache: list | None = None, margin: int = 0
    ) -> np.ndarray:
        """Compute the emission score of each tag at each time step of each byte sequence.

        ``cache`` collects the per-step values :meth:`loss_and_slopes` needs for backpropagation.
        The ``margin`` steps at each end are context only: they are not scored, and each direction
        skips its trailing margin.
        """
        (steps, batch_size), n_hidden, dtype = (
            characters.shape,
            self.output.shape[2],
            self.gates.dtype,
        )
        scores = np.empty(
            (steps - 2 * margin, len(self.output_bias), batch_size), dtype
        )
        scores[:] = self.output_bias
        # Indexing by unit before direction keeps each gate contiguous across both directions.
        inputs = np.ones((self.gates.shape[2], 2, batch_size), dtype)
        hidden, cell = inputs[:n_hidden], np.zeros((n_hidden, 2, batch_size), dtype)
        hidden[:] = 0
        activations, scratch = np.empty((2, 4 * n_hidden, 2, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(activations, 4)
        gate_values = activations[: 3 * n_hidden]
        char_pairs = np.stack((characters, characters[::-1]), axis=1)
        for step, char_pair in enumerate(char_pairs[: steps - margin], -margin):
            # Bytes are always in range; mode="clip" is used to fill ``out`` without a copy.
            self.embedding.take(char_pair, axis=1, out=inputs[n_hidden:-1], mode="clip")
            np.matmul(self.gates, _by_direction(inputs), out=_by_direction(activations))
            _activation(activations, scratch, activations)
            gate_values += 1
            gate_values *= 0.5
            if cache is not None:
                cache.append(
                    [
                        _by_direction(array).copy()
                        for array in (inputs, activations, cell)
                    ]
                )
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            np.multiply(
                _activation(cell, candidate, candidate), output_gate, out=hidden
            )
            if step >= 0:
                forward_scores, backward_scores = self.output @ _by_direction(hidden)
                scores[step] += forward_scores
                scores[~step] += backward_scores
        return scores

    def loss_and_slopes(
        self, characters: np.ndarray, tags: np.ndarray, margins: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean loss per tagged sequence and its gradient for each of :attr:`weights`."""
        cache, n_hidden = [], self.output.shape[2]
        emissions = self.emissions(characters, cache)
        loss, d_emissions, d_transitions = crf.loss_and_slopes(
            emissions, self.transitions, tags
        )
        certainty_loss, d_emissions_certainty = crf.certainty_loss(
            emissions, margins, tags
        )
        loss = loss + certainty_loss
        d_emissions = d_emissions + d_emissions_certainty

        inputs, activations, prev_cell = map(np.array, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(
            activations, 4, axis=2
        )
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_act = _activation(cell, np.empty_like(cell), cell)
        d_scores = np.stack((d_emissions, d_emissions[::-1]), axis=1)
        d_hidden_from_scores = self.output.swapaxes(1, 2) @ d_scores
        dh_dc = output_gate * _activation_derivative(cell_act)
        d_gates = np.concatenate(
            (
                candidate,
                prev_cell,
                cell_act,
                input_gate * _activation_derivative(candidate),
            ),
            2,
        )
        d_gates[:, :, : 3 * n_hidden] *= (
            _activation_derivative(2 * activations[:, :, : 3 * n_hidden] - 1) / 2
        )

        recurrent_weights = np.ascontiguousarray(
            self.gates[:, :, :n_hidden].swapaxes(1, 2)
        )
        d_hidden = d_cell = 0
        for step in range(len(cache) - 1, -1, -1):
            d_hidden = d_hidden + d_hidden_from_scores[step]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate((d_cell, d_cell, d_hidden, d_cell), 1)
            d_hidden = recurrent_weights @ d_gates[step]
            d_cell = d_cell * forget_gate[step]

        d_inputs = self.gates[:, :, n_hidden:-1].swapaxes(1, 2) @ d_gates
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        grads = [
            np.array(
                [
                    np.bincount(characters.ravel(), row.ravel(), 256)
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_scores @ (output_gate * cell_act).swapaxes(2, 3)).sum(axis=0),
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]
        return loss / tags.shape[1], [grad / tags.shape[1] for grad in grads]

    def train(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place with Adam, gradient clipping and a learning rate that decays to zero."""
        first_moments = [np.zeros_like(param) for param in self.weights]
        second_moments = [np.zeros_like(param) for param in self.weights]
        for step in range(1, steps + 1):
            _, grads = self.loss_and_slopes(
                *next_batch(), crf.outside_margins(self.transitions)
            )
            grads[-1] += _TRANSITION_PENALTY * self.transitions
            clip_factor = max(
                1, np.sqrt(sum((grad**2).sum() for grad in grads)) / _MAX_SLOPE
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, grad, m, v in zip(
                self.weights, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad / clip_factor - m)
                v += 0.01 * ((grad / clip_factor) ** 2 - v)
                param -= learning_rate * m / (np.sqrt(v) + 1e-6)
