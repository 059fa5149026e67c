"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are concatenated without padding. Each timestep is vectorised across all active sequences and both
directions.
"""

from collections.abc import Iterator

import numpy as np

from closebook.llm.buffers import sizes_to_offsets, concat_ranges

_BATCH_SIZE = 48
_LEARNING_RATE, _DECAY = 0.012, 0.02


class SequenceLabeller:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over the outputs of all three."""

    def __init__(self, n_features: int, width: int = 32, seed: int = 0):
        self._random = np.random.default_rng(seed)
        shapes = {
            "embed": (n_features, width),
            "read": (2, width, 4 * width),
            "recur": (2, width, 4 * width),
        }
        self.weights = {
            name: self._random.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        self.weights["gate_bias"] = np.tile(np.repeat([0, 1, 0, 0], width), (2, 1, 1))
        self.weights["out"] = self._random.normal(0, 0.1, 3 * width)
        self.weights = {
            name: values.astype(np.float32) for name, values in self.weights.items()
        }

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of `features`, which holds concatenated sequences of the given `lengths`."""
        return _sigmoid(self._states(features, lengths, None) @ self.weights["out"])

    def fit(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int
    ) -> "SequenceLabeller":
        """Minimise cross-entropy using Adam with weight decay, on mini-batches of sequences of similar length."""
        starts = sizes_to_offsets(lengths)[:-1]
        length_order = np.argsort(lengths, kind="stable")
        first_moment, second_moment = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            quantiles = self._random.uniform(-0.1, 1.1) + self._random.uniform(
                -0.2, 0.2, _BATCH_SIZE
            )
            batch = length_order[
                ((1 - np.abs(1 - np.abs(quantiles))) * (len(lengths) - 1))
                .round()
                .astype(int)
            ]
            rows = concat_ranges(starts[batch], lengths[batch])
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for name, grad in self.gradients(
                features[rows], labels[rows], lengths[batch]
            ).items():
                first_moment[name] += 0.1 * (grad - first_moment[name])
                second_moment[name] += 0.01 * (grad * grad - second_moment[name])
                update = (
                    first_moment[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-7)
                )
                self.weights[name] -= learning_rate * (
                    update + _DECAY * self.weights[name]
                )
        return self

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each weight, using backpropagation through time."""
        weights, tape = self.weights, []
        states = self._states(features, lengths, tape)
        d_logits = (_sigmoid(states @ weights["out"]) - labels) / len(features)
        embedded = np.hsplit(states, 3)[0]
        d_states = np.stack(np.hsplit(np.outer(d_logits, weights["out"]), 3))

        d_gates = np.empty(
            (2, len(features), weights["recur"].shape[2]), features.dtype
        )
        prev_hidden = np.empty((2, *embedded.shape), features.dtype)
        d_hidden, d_cell = np.zeros(
            (2, 2, len(lengths), embedded.shape[1]), features.dtype
        )
        for (
            index,
            hidden,
            cell,
            (input_gate, forget_gate, output_gate),
            candidate,
            cell_tanh,
        ) in reversed(tape):
            active = slice(hidden.shape[1])
            d_new_hidden = d_hidden[:, active] + d_states[1:][index]
            d_new_cell = d_cell[:, active] + d_new_hidden * output_gate * (
                1 - cell_tanh * cell_tanh
            )
            gate_grads = (
                d_new_cell * candidate * input_gate * (1 - input_gate),
                d_new_cell * cell * forget_gate * (1 - forget_gate),
                d_new_hidden * cell_tanh * output_gate * (1 - output_gate),
                d_new_cell * input_gate * (1 - candidate * candidate),
            )
            d_gates[index] = d_step = np.concatenate(gate_grads, axis=2)
            prev_hidden[index] = hidden
            d_hidden[:, active], d_cell[:, active] = (
                d_step @ weights["recur"].mT,
                d_new_cell * forget_gate,
            )

        d_embedded = (d_states[0] + (d_gates @ weights["read"].mT).sum(axis=0)) * (
            embedded > 0
        )
        return {
            "embed": features.T @ d_embedded,
            "read": embedded.T @ d_gates,
            "recur": prev_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "out": states.T @ d_logits,
        }

    def _states(
        self, features: np.ndarray, lengths: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Run the forward pass and return each row's embedding and its hidden states in both directions.

        If `tape` is given, the activations needed for backpropagation are appended to it.
        """
        embedded = np.maximum(features @ self.weights["embed"], 0)
        width = embedded.shape[1]
        input_projection = embedded @ self.weights["read"] + self.weights["gate_bias"]
        states = np.empty((2, *embedded.shape), features.dtype)
        hidden = cell = np.zeros((2, len(lengths), width), features.dtype)
        for index in _iter_timesteps(lengths):
            hidden = hidden[:, : index[1].shape[1]]
            cell = cell[:, : index[1].shape[1]]
            preactivations = input_projection[index] + hidden @ self.weights["recur"]
            gates = _sigmoid(preactivations[..., :-width])
            candidate = np.tanh(preactivations[..., -width:])
            input_gate = gates[..., :width]
            forget_gate = gates[..., width:-width]
            output_gate = gates[..., -width:]
            new_cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if tape is not None:
                tape.append(
                    (
                        index,
                        hidden,
                        cell,
                        (input_gate, forget_gate, output_gate),
                        candidate,
                        cell_tanh,
                    )
                )
            hidden, cell = output_gate * cell_tanh, new_cell
            states[index] = hidden
        return np.hstack([embedded, *states])


def _iter_timesteps(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a (direction, row) index for the active sequences at each timestep, longest sequence first."""
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)
    start_rows = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
    directions = np.array([[0], [1]])
    signs = np.array([[1], [-1]])
    for step, n_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        yield directions, start_rows[:, :n_active] + step * signs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
