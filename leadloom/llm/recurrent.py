"""NumPy implementation of a bidirectional GRU (Cho et al., 2014) with attention pooling, and its optimisers.

Arrays have shape ``(step, direction, unit, window)``, so each step is vectorised over both directions and all windows.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(inputs: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise weights. Rows of ``input``, ``state`` and ``bias`` are ordered update gate, reset gate, candidate.

    The update gate is biased towards short memory, and the attention weights start equal to the output weights. This
    makes the network focus on discriminative words from the first step rather than on a weak signal over all words.
    """
    output_weights = rng.normal(0, 1, 2 * units)
    weights = {
        "input": rng.normal(0, inputs**-0.5, (2, 3 * units, inputs)),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "bias": np.tile(np.repeat([-2.0, 0.0, 0.0], units)[:, None], (2, 1, 1)),
        "attention": output_weights,
        "output": output_weights,
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Computes per-window ``logits`` from ``inputs`` of shape ``(step, feature, window)``.

    ``present`` is the attention mask: steps where it is false are ignored. Gradients require ``for_training=True``.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        present: np.ndarray,
        for_training: bool = False,
    ):
        n_steps, _, n_windows = inputs.shape
        units = weights["state"].shape[-1]
        self.weights, self.tape = weights, []
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.states = np.empty((n_steps, 2 * units, n_windows), inputs.dtype)
        state = np.zeros((2, units, n_windows), inputs.dtype)
        for step in range(n_steps):
            input_proj = weights["input"] @ self.inputs[step] + weights["bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
            update = gates[:, :units]
            reset = gates[:, units:]
            state_proj = state_proj[:, 2 * units :]
            candidate = np.tanh(input_proj[:, 2 * units :] + reset * state_proj)
            if for_training:
                self.tape.append((state, update, reset, state_proj, candidate))
            state = candidate + update * (state - candidate)
            self.states[step, :units], self.states[-1 - step, units:] = state

        scores = np.where(present, weights["attention"] @ self.states, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = np.einsum("sw,suw->uw", self.attention, self.states)
        self.logits = weights["output"] @ self.pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients using backpropagation through time."""
        weights = self.weights
        units = self.states.shape[1] // 2
        d_values = self.attention * d_logits
        d_scores = d_values * (
            weights["output"] @ self.states - weights["output"] @ self.pooled
        )
        d_states = (
            d_values[:, None] * weights["output"][:, None]
            + d_scores[:, None] * weights["attention"][:, None]
        )
        d_states = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

        d_input_proj = np.empty(
            (*d_states.shape[:2], 3 * units, len(d_logits)), d_states.dtype
        )
        d_recurrent = np.zeros_like(weights["state"])
        d_next = 0
        for step, (prev_state, update, reset, state_proj, candidate) in reversed(
            list(enumerate(self.tape))
        ):
            d_state = d_states[step] + d_next
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate], axis=1
            )
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_recurrent += d_state_proj @ prev_state.mT
            d_next = d_state * update + weights["state"].mT @ d_state_proj

        d_inputs = weights["input"].mT @ d_input_proj
        return {
            "input": (d_input_proj @ self.inputs.mT).sum(axis=0),
            "state": d_recurrent,
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,suw->u", d_scores, self.states),
            "output": self.pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    weights: Weights
    steps: int = 0

    def __post_init__(self) -> None:
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in self.weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


class SparseAdagrad:
    """Updates rows of ``table`` in place by adaptive dual averaging with a group-lasso penalty (Duchi et al., 2011).

    A row keeps its initial value until the norm of its summed gradient exceeds ``shrinkage`` times the norm expected
    from noise. ``prior`` is the initial accumulated gradient norm, which keeps steps small for rarely updated rows.
    """

    def __init__(self, table: np.ndarray, shrinkage: float, prior: float):
        self.table = table
        self._start = table.copy()
        self._shrinkage = shrinkage
        self._sums = np.zeros_like(table)
        self._squares = np.full((len(table), 1), prior**2, table.dtype)

    def step(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Apply ``gradients`` to the given ``rows``. Row indices must be unique."""
        self._sums[rows] = grad_sums = self._sums.take(rows, axis=0) + gradients
        self._squares[rows] = sum_squares = self._squares.take(
            rows, axis=0
        ) + _squared_lengths(gradients)
        grad_scale = np.sqrt(sum_squares)
        shrink_factor = np.maximum(
            0,
            1
            - self._shrinkage
            * grad_scale
            / np.sqrt(_squared_lengths(grad_sums) + 1e-30),
        )
        self.table[rows] = (
            self._start.take(rows, axis=0)
            - learning_rate * shrink_factor / grad_scale * grad_sums
        )


def _squared_lengths(rows: np.ndarray) -> np.ndarray:
    return np.einsum("rc,rc->r", rows, rows)[:, None]
