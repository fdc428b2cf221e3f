"""A bidirectional GRU with attention pooling, and its gradients, in NumPy.

Inputs have shape (step, window, feature). Internally, the two directions are stacked on one axis
and the window axis comes last, so that each step is a few operations on contiguous blocks.
"""

from dataclasses import dataclass, field

import numpy as np

Parameters = dict[str, np.ndarray]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise small random weights. The gates are stacked as update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


class ForwardPass:
    """A forward pass over a batch of windows; ``mask`` marks the non-padding steps."""

    def __init__(
        self,
        weights: Parameters,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        self._weights, self._steps = weights, []
        self._inputs = _stack_bidirectional(inputs)
        self._present = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        self._states = self._recur(learning)
        scores = np.where(mask, weights["attention"] @ self._states, -1e30)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled_vote = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled_vote + weights["output_bias"]

    def _recur(self, learning: bool) -> np.ndarray:
        """Compute the hidden states of both directions, with shape (step, feature, window)."""
        weights = self._weights
        seq_len, _, batch_size, _ = self._inputs.shape
        dim = weights["recurrent"].shape[-1]
        states = np.empty((seq_len, 2, dim, batch_size), self._inputs.dtype)
        state = np.zeros_like(states[0])
        for step in range(seq_len):
            x_proj = weights["input"] @ self._inputs[step].swapaxes(1, 2)
            x_proj += weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * dim] + h_proj[:, : 2 * dim])
            update = gates[:, :dim]
            reset = gates[:, dim:]
            candidate_h_proj = h_proj[:, 2 * dim :]
            update *= self._present[step]
            candidate = np.tanh(x_proj[:, 2 * dim :] + reset * candidate_h_proj)
            if learning:
                self._steps.append((state, update, reset, candidate_h_proj, candidate))
            state = state + update * (candidate - state)
            states[step, 0], states[-1 - step, 1] = state
        return states.reshape(seq_len, 2 * dim, batch_size)

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self._weights
        seq_len, _, batch_size = self._states.shape
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled_vote)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        ).reshape(seq_len, 2, -1, batch_size)
        d_states = np.stack([d_states[:, 0], d_states[::-1, 1]], axis=1)

        d_state = np.zeros_like(d_states[0])
        d_x_proj = []
        d_recurrent = 0
        for step in reversed(range(seq_len)):
            prev_state, update, reset, candidate_h_proj, candidate = self._steps[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            d_recurrent = d_recurrent + d_h_proj @ prev_state.swapaxes(1, 2)
            d_state = (
                d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_h_proj
            )

        d_x_proj = np.stack(d_x_proj[::-1])
        d_inputs = d_x_proj.swapaxes(2, 3) @ weights["input"]
        d_weights = {
            "input": (d_x_proj @ self._inputs).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tfw,tw->f", self._states, d_scores),
            "output": np.einsum("tfw,tw->f", self._states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates the weights in place.

    Each embedding table in ``tables`` shares one second-moment estimate across its rows. With
    per-row estimates, a word seen in one or two examples would get updates as large as a common
    word's, and the model would overfit those examples.
    """

    weights: Parameters
    tables: tuple[str, ...] = ()
    steps: int = 0
    means: Parameters = field(default_factory=dict)
    squares: Parameters = field(default_factory=dict)

    def step(self, gradients: Parameters, lr: float) -> None:
        """Apply one optimisation step with learning rate ``lr``."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            squared_grad = gradient**2
            if name in self.tables:
                squared_grad = squared_grad.sum() / max(squared_grad.size, 1)
            self.squares[name] = 0.99 * self.squares.get(name, 0) + 0.01 * squared_grad
            denom = np.sqrt(self.squares[name] / (1 - 0.99**self.steps)) + 1e-4
            self.weights[name] -= lr * self.means[name] / (1 - 0.9**self.steps) / denom
