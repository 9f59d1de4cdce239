"""A bidirectional GRU with attention pooling that outputs one logit per window of vectors.

Arrays are laid out as (step, direction, feature, window), so that every gate is a contiguous block.
"""

import numpy as np

from leafstack.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Each direction stacks its reset gate, update gate and candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class Pass:
    """A forward pass over ``inputs`` of shape (step, window, feature); ``mask`` is false at padded positions.

    Set ``training`` to cache the gate activations that :meth:`backward` requires.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        num_steps, num_windows, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), inputs.dtype
        )
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step].mT + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            if training:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, -hidden_size:])
                )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self.attention = exp_scores / exp_scores.sum(axis=0)
        self._votes = weights["output"] @ self._outputs + weights["offset"]
        self.logits = (self.attention * self._votes).sum(axis=0)

    def backward(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the gradients with respect to the weights and the inputs."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        grad_step_logits = self.attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self.logits)
        grad_outputs = weights["output"][:, None] * grad_step_logits[:, None]
        grad_outputs += weights["attention"][:, None] * grad_scores[:, None]
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = []
        grad_hidden_proj = []
        grad_state = 0
        for step, (reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(self._gates))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self._states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset], axis=1
                )
            )
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])

        gradients = {
            "input": (grad_input_proj @ self._inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", self._outputs, grad_scores),
            "output": np.einsum("sfw,sw->f", self._outputs, grad_step_logits),
            "offset": grad_logits.sum(keepdims=True),
        }
        grad_inputs = grad_input_proj.mT @ weights["input"]
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]
