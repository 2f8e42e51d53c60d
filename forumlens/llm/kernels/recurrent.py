"""A bidirectional GRU (Cho et al. 2014) with attention pooling (Yang et al. 2016) for scoring word windows.

Arrays are laid out as (step, direction, feature, window), so each time step covers both directions and all windows
in one matrix multiplication over contiguous memory.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(rng: np.random.Generator, n_inputs: int, n_hidden: int) -> Weights:
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (n_hidden, 2 * n_hidden),
        "query": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


class ForwardPass:
    """A forward pass through the network. ``logits`` holds one logit per window.

    ``inputs`` has shape (step, feature, window). ``mask`` has shape (step, window) and is false at padded positions,
    which leave the hidden state unchanged and get zero attention. Computing gradients requires ``recorded=True``.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        recorded: bool = False,
    ):
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs)
        self._tape = []
        self._real = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        n_steps, n_windows, n = *mask.shape, weights["recurrent"].shape[2]
        state = np.zeros((2, n, n_windows), inputs.dtype)
        states = np.empty((n_steps, 2 * n, n_windows), inputs.dtype)
        for step in range(n_steps):
            x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * n] + h_proj[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            candidate = np.tanh(x_proj[:, 2 * n :] + reset * h_proj[:, 2 * n :])
            if recorded:
                self._tape.append((state, reset, update, candidate, h_proj[:, 2 * n :]))
            state = state + self._real[step] * update * (candidate - state)
            states[step, :n], states[-1 - step, n:] = state

        self._states = states
        self._keys = np.tanh(weights["attention"] @ states)
        attention_scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        exp_scores = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._votes = weights["output"] @ states
        self.logits = (self._attention * self._votes).sum(axis=0) + weights[
            "output_bias"
        ]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute gradients with respect to the weights and inputs using backpropagation through time."""
        weights = self._weights
        states = self._states
        n = self._weights["recurrent"].shape[2]
        d_step_logits = self._attention * d_logits
        d_attention_scores = d_step_logits * (
            self._votes - (self.logits - weights["output_bias"])
        )
        d_keys = (
            weights["query"][:, None]
            * d_attention_scores[:, None]
            * (1 - self._keys**2)
        )
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states = np.stack([d_states[:, :n], d_states[::-1, n:]], axis=1)

        d_x_proj = np.empty((len(states), 2, 3 * n, len(d_logits)), states.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state = 0
        for step, (prev_state, reset, update, candidate, h_proj) in reversed(
            list(enumerate(self._tape))
        ):
            d_state = d_state + d_states[step]
            d_delta = d_state * self._real[step] * update
            d_candidate = d_delta * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_update = d_delta * (candidate - prev_state) * (1 - update)
            d_x_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            d_recurrent += d_h_proj @ prev_state.mT
            d_state = d_state - d_delta + weights["recurrent"].mT @ d_h_proj

        d_inputs = weights["input"].mT @ d_x_proj
        return {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": (d_keys @ states.mT).sum(axis=0),
            "query": np.einsum("skw,sw->k", self._keys, d_attention_scores),
            "output": np.einsum("shw,sw->h", states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]
