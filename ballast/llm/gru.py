"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, window, feature). Internally, windows are on the last axis so that every
operation is vectorized over long rows, and the first axis indexes the two directions.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the network's weights.

    The rows of ``input``, ``recurrent`` and ``bias`` are ordered as reset gate, update gate, candidate.
    The two rows of ``heads`` project a hidden state to its attention score and its value.
    """
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "bias": np.zeros((2, 3 * n_hidden, 1)),
        "heads": rng.normal(0, 0.1, (2, 2, n_hidden)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Forward pass over a batch of windows. ``logits`` has one value per window; ``mask`` is false for padding.

    At padded steps the update gate is forced to 1, leaving the state unchanged, and the attention weight is 0.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        *,
        learning: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = inputs
        self._steps = []
        n_steps = len(inputs)
        n_hidden = weights["heads"].shape[2]
        state = np.zeros((2, n_hidden, inputs.shape[1]), inputs.dtype)
        heads = np.zeros((n_steps, 2, inputs.shape[1]), inputs.dtype)
        for step in range(n_steps):
            input_proj = weights["input"] @ self._read(step).transpose(0, 2, 1)
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate_proj = hidden_proj[:, 2 * n_hidden :]
            update = np.maximum(update, ~mask[[step, -1 - step], None])
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * candidate_proj)
            prev_state = state
            state = candidate + update * (state - candidate)
            forward, backward = weights["heads"] @ state
            heads[step] += forward
            heads[-1 - step] += backward
            if learning:
                self._steps.append(
                    (prev_state, reset, update, candidate_proj, candidate, state)
                )

        scores = np.where(mask, heads[:, 0], -np.inf)
        self._values = heads[:, 1]
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        grad_values = self._attention * grad_logits
        grad_heads = np.stack(
            [grad_values * (self._values - self._pooled), grad_values], axis=1
        )
        grad_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        grad_weights["offset"] += grad_logits.sum()
        grad_inputs = np.zeros_like(self._inputs)
        grad_state = 0
        for step in reversed(range(len(self._steps))):
            prev_state, reset, update, candidate_proj, candidate, state = self._steps[
                step
            ]
            grad_step_heads = grad_heads[[step, -1 - step]]
            grad_state = (
                grad_state + weights["heads"].transpose(0, 2, 1) @ grad_step_heads
            )
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_gates = [
                grad_candidate * candidate_proj * reset * (1 - reset),
                grad_state * (prev_state - candidate) * update * (1 - update),
            ]
            grad_input_proj = np.concatenate([*grad_gates, grad_candidate], axis=1)
            grad_hidden_proj = np.concatenate(
                [*grad_gates, grad_candidate * reset], axis=1
            )
            grad_weights["heads"] += grad_step_heads @ state.transpose(0, 2, 1)
            grad_weights["input"] += grad_input_proj @ self._read(step)
            grad_weights["recurrent"] += grad_hidden_proj @ prev_state.transpose(
                0, 2, 1
            )
            grad_weights["bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            forward, backward = grad_input_proj.transpose(0, 2, 1) @ weights["input"]
            grad_inputs[step] += forward
            grad_inputs[-1 - step] += backward
            grad_state = (
                grad_state * update
                + weights["recurrent"].transpose(0, 2, 1) @ grad_hidden_proj
            )
        return grad_weights, grad_inputs

    def _read(self, step: int) -> np.ndarray:
        """Return the inputs of the forward and backward directions at a step."""
        return self._inputs[[step, -1 - step]]


class Adam:
    """Adam optimizer that updates named arrays in place, with a learning rate per array or per row."""

    def __init__(
        self, weights: Weights, learning_rates: dict[str, float | np.ndarray]
    ) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr_scale: float) -> None:
        self._n_steps += 1
        bias_correction = (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            self._weights[name] -= (
                lr_scale
                * self._rates[name]
                * bias_correction
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1e-4)
            )
