"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Inputs have the shape (steps, features, windows). Both directions advance in the same loop, stacked
on a leading axis, and the windows lie along the last axis so that each gate is a contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights so that the network outputs a logit of 0 for every window."""
    weights = {
        "input": rng.normal(0, num_features**-0.5, (2, 3 * hidden_size, num_features)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    """Return each window's logit and a function that backpropagates to the weights and inputs."""
    size = weights["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((len(inputs) + 1, 2, size, inputs.shape[-1]), inputs.dtype)
    cache = []
    for step, prev_state in enumerate(states[:-1]):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["bias"]
        hidden_proj = weights["recurrent"] @ prev_state
        gates = sigmoid(input_proj[:, : 2 * size] + hidden_proj[:, : 2 * size])
        update, reset, hidden_term = (
            gates[:, :size],
            gates[:, size:],
            hidden_proj[:, 2 * size :],
        )
        candidate = np.tanh(input_proj[:, 2 * size :] + reset * hidden_term)
        states[step + 1] = prev_state + update * (candidate - prev_state)
        cache.append((update, reset, hidden_term, candidate))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = weights["attention"] @ outputs
    values = weights["output"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - pooled)
        d_outputs = weights["output"][:, None] * d_values[:, None]
        d_outputs += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack([d_outputs[:, :size], d_outputs[::-1, size:]], axis=1)
        d_state, d_input_projs, d_recurrent = 0, [], 0
        for step, (update, reset, hidden_term, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * hidden_term * reset * (1 - reset)
            d_input_projs.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_recurrent = d_recurrent + d_hidden_proj @ states[step].mT
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        d_input_proj = np.stack(d_input_projs[::-1])
        d_bidir_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("shw,sw->h", outputs, d_scores),
            "output": np.einsum("shw,sw->h", outputs, d_values),
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
