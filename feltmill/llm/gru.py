"""A bidirectional gated recurrent unit (GRU) network that classifies every byte in a window of text.

Arrays have shape (gate, direction, window, unit), so one NumPy call processes both directions of
a few hundred windows. The gate order is update, reset, candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The padding token follows the 256 byte values and fills a window past the end of its text.
PADDING = 256
VOCAB_SIZE = 257

# Adam's beta1 and beta2 decay rates, and the maximum norm for gradient clipping.
_MOMENTUM = 0.9
_SQUARES_MOMENTUM = 0.99
_MAX_GRADIENT = 1.0


class ByteGru(NamedTuple):
    """The network weights, or their gradients, which have the same shapes."""

    inputs: np.ndarray  # (gate, direction * token, unit), including the gate biases
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize small random weights, biasing the update gates towards retaining the hidden state."""
        shapes = (
            (3, 2 * VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1),
        )
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[0] += 0.75
        return network

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities of shape (position, class, window) from tokens of shape (window, position)."""
        return self._read_out(
            np.stack([state for state, *_ in self._run(_bidirectional_inputs(windows))])
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
        input_ids = _bidirectional_inputs(windows)
        states, sigmoid_gates, candidates, candidate_projections = map(
            np.stack, zip(*self._run(input_ids), strict=True)
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        is_text = windows.T != PADDING
        d_logits = self._read_out(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (is_text / is_text.sum())[:, None]
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty((len(states), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(states))):
            (update, reset), candidate, d_gates = (
                sigmoid_gates[step],
                candidates[step],
                d_inputs[step],
            )
            d_state = d_state + d_states[step]
            d_gates[2] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[1] = (
                d_gates[2] * candidate_projections[step] * 2 * reset * (1 - reset)
            )
            d_gates[0] = (
                d_state * (prev_states[step] - candidate) * 2 * update * (1 - update)
            )
            d_projection = d_gates.copy()
            d_projection[2] *= reset
            d_recurrent += prev_states[step].swapaxes(1, 2) @ d_projection
            d_state = d_state * update + (
                d_projection @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        grads_by_unit = d_inputs.transpose(1, 4, 0, 2, 3).reshape(
            3, states.shape[-1], -1
        )
        grads_by_token = [
            [np.bincount(input_ids.ravel(), unit, 2 * VOCAB_SIZE) for unit in gate]
            for gate in grads_by_unit
        ]
        return self._replace(
            inputs=np.array(grads_by_token, states.dtype).swapaxes(1, 2),
            recurrent=d_recurrent,
            outputs=(d_logits @ states).sum(axis=0),
            bias=d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's hidden state, update and reset gates, candidate, and the candidate's recurrent projection."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            projection = state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is the fastest form in NumPy.
            sigmoid_gates += projection[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[1] * projection[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= sigmoid_gates[0]
            state += candidate
            yield state, sigmoid_gates, candidate, projection[2]

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        logits_by_direction = self.outputs @ states.swapaxes(2, 3)
        logits = logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train a network with Adam, using each window's label as the target for all of its bytes."""
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(labels.max() + 1, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        grads = network.gradient(windows[batch_indices], labels[batch_indices])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARES_MOMENTUM**step)
            / (1 - _MOMENTUM**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad *= _MAX_GRADIENT / max(grad_norm, _MAX_GRADIENT)
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARES_MOMENTUM) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return input embedding indices of shape (step, direction, window), with the second direction reversed."""
    forward_ids = windows.T.astype(np.intp)
    return np.stack([forward_ids, forward_ids[::-1] + VOCAB_SIZE], axis=1)
