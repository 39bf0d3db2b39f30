"""A bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays use a batch-last layout so that each gate is contiguous in memory. The two directions are
stacked and computed together.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights for `input_size` features and `hidden_size` units per direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the forward pass and return one logit per window and a backward function.

    `inputs` has shape (steps, features, windows) and `mask` has shape (steps, windows). Steps where
    `mask` is false leave the state unchanged and get no attention. The backward function requires
    `learning=True` and maps logit gradients to weight and input gradients.
    """
    num_steps, _, batch_size = inputs.shape
    hidden_size = weights["state"].shape[2]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    stacked_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None]
    has_padding = ~stacked_mask.all(axis=(1, 2, 3))
    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(num_steps):
        input_proj = weights["input"] @ stacked_inputs[step]
        input_proj += weights["bias"]
        state_proj = weights["state"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        if has_padding[step]:
            update *= stacked_mask[step]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * state_proj[:, :hidden_size]
        )
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if learning:
            activations.append((update, reset, candidate, state_proj[:, :hidden_size]))

    fwd_states = states[1:, 0]
    bwd_states = states[:0:-1, 1]
    heads = np.stack([weights["attention"], weights["output"]])
    scores, step_logits = (
        heads[:, :hidden_size] @ fwd_states + heads[:, hidden_size:] @ bwd_states
    ).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        outputs = np.concatenate([fwd_states, bwd_states], axis=1)
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_outputs = weights["output"][:, None] * d_step_logits[:, None]
        d_outputs += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_input_proj, d_state_proj = _backprop_through_time(
            weights["state"], states, activations, d_states
        )
        d_stacked_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ stacked_inputs.mT).sum(axis=0),
            "state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("shw,sw->h", outputs, d_scores),
            "output": np.einsum("shw,sw->h", outputs, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, d_stacked_inputs[:, 0] + d_stacked_inputs[::-1, 1]

    return pooled + weights["offset"], backward


def _backprop_through_time(
    state_weights: np.ndarray,
    states: np.ndarray,
    activations: list,
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the input and state projections at every step."""
    d_input_proj, d_state_proj, d_state = [], [], 0
    for step in reversed(range(len(activations))):
        update, reset, candidate, state_proj = activations[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_candidate, d_update, d_reset], axis=1))
        d_state_proj.append(
            np.concatenate([d_candidate * reset, d_update, d_reset], axis=1)
        )
        d_state = d_state * (1 - update) + state_weights.mT @ d_state_proj[-1]
    return np.stack(d_input_proj[::-1]), np.stack(d_state_proj[::-1])


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights, epsilon: float) -> None:
        self.weights = weights
        self.damping = epsilon
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most roughly `learning_rate`."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            denominator = (
                np.sqrt(self.squares[name] / (1 - 0.99**self.steps)) + self.damping
            )
            self.weights[name] -= (
                learning_rate / (1 - 0.9**self.steps) * self.means[name] / denominator
            )
