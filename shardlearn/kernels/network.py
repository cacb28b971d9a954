"""A fully connected network with ReLU hidden layers: forward pass, backpropagation and update rules."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shardlearn.kernels.arrow import SparseRows, max_batch_rows, to_inputs
from shardlearn.kernels.products import aligned_empty, product

OUTPUT_ACTIVATIONS = ("linear", "sigmoid", "softmax")

# Networks are broadcast, so their size is limited: 128 MB in double precision. A wide first layer on
# sparse inputs does not count, since ``WideNetwork`` keeps it in a table.
MAX_PARAMETERS = 16_000_000

_CACHED_ACTIVATIONS = 32_768

# A column is scored in batches of about this many input values: 4 MB in double precision.
_SCORED_ELEMENTS = 1 << 19

# Adam's two decay rates and the epsilon that prevents division by zero (Kingma and Ba 2015).
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# For dropout, 16 random bits per unit are enough, and several times cheaper than random floats.
DRAWS_PER_WORD = 4


def parameter_count(sizes: Sequence):
    """Count the weights and biases of a network with these layer widths, which may be ints or Columns."""
    return sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes))


def layer_views(params: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return each layer as an ``(n_in + 1, n_out)`` view of the last axis, with the bias in the last row."""
    views, start = [], 0
    for n_in, n_out in pairwise(sizes):
        end = start + (n_in + 1) * n_out
        views.append(
            params[..., start:end].reshape(*params.shape[:-1], n_in + 1, n_out)
        )
        start = end
    return views


class Network:
    """A network defined by its layer widths, output activation and a flat parameter vector.

    The vector holds, layer by layer, the weights in row-major order and then the biases.
    ``weights`` and ``biases`` are views of it.
    """

    def __init__(
        self, sizes: Sequence[int], output: str, params: np.ndarray | None = None
    ):
        n_params = parameter_count(sizes)
        if output not in OUTPUT_ACTIVATIONS:
            raise ValueError(
                f"the output activation must be one of {OUTPUT_ACTIVATIONS}: {output!r}"
            )
        if n_params > MAX_PARAMETERS:
            raise ValueError(
                f"layers {sizes} have {n_params} parameters; the limit is {MAX_PARAMETERS}"
            )
        if params is not None and params.shape != (n_params,):
            raise ValueError(
                f"layers {sizes} need {n_params} parameters, not {params.size}"
            )
        self.sizes, self.output = tuple(sizes), output
        self.params = np.zeros(n_params) if params is None else params
        layers = layer_views(self.params, sizes)
        self.weights = [layer[:-1] for layer in layers]
        self.biases = [layer[-1] for layer in layers]

    @classmethod
    def random(
        cls, sizes: Sequence[int], output: str, rng: np.random.Generator
    ) -> "Network":
        """Create a network with Glorot uniform weights (Glorot and Bengio 2010) and zero biases."""
        network = cls(sizes, output)
        for weights in network.weights:
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return network

    def with_params(self, params: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given parameters."""
        return Network(self.sizes, self.output, params)

    def narrowed(self, feature_indices: np.ndarray) -> "Network":
        """Return a copy restricted to the given input features, equivalent when all other features are zero."""
        params = np.concatenate(
            [
                self.weights[0][feature_indices].ravel(),
                self.params[self.weights[0].size :],
            ]
        )
        return Network((len(feature_indices), *self.sizes[1:]), self.output, params)

    def add_narrowed(self, feature_indices: np.ndarray, delta: "Network") -> None:
        """Add the parameters of ``delta``, which is shaped like ``narrowed(feature_indices)``, in place."""
        self.weights[0][feature_indices] += delta.weights[0]
        self.params[self.weights[0].size :] += delta.params[delta.weights[0].size :]

    @property
    def chunk_rows(self) -> int:
        """Rows per matrix product, few enough for a layer's activations to stay in the CPU cache."""
        return max(_CACHED_ACTIVATIONS // max(self.sizes[1:]), 32)

    def forward(self, inputs: np.ndarray | SparseRows) -> tuple[np.ndarray, float]:
        """Return the outputs without dropout, and the *activity*: the sum of squared hidden pre-activations."""
        outputs = np.empty((len(inputs), self.sizes[-1]), self.params.dtype)
        activity = 0.0
        buffers = self.work_arrays(min(len(inputs), self.chunk_rows))
        # NumPy compares two arrays several times faster than an array and a scalar.
        for _, zeros, _ in buffers:
            zeros.fill(0)
        for start in range(0, len(inputs), self.chunk_rows):
            rows = slice(start, start + self.chunk_rows)
            network, values = self, inputs[rows]
            if not isinstance(values, np.ndarray):
                feature_indices, values = values.compact()
                network = self.narrowed(feature_indices)
            for layer, layer_buffers in enumerate(buffers):
                pre_act, zeros, _ = layer_buffers[:, : len(values)]
                values = network._affine(
                    values, layer, pre_act if values.dtype == pre_act.dtype else None
                )
                activity += float(np.vdot(values, values))
                np.maximum(values, zeros, out=values)
            outputs[rows] = network._affine(values, -1)
        return self.activate(outputs), activity

    def predict(self, inputs: np.ndarray | SparseRows) -> np.ndarray:
        """Return the outputs without dropout."""
        return self.forward(inputs)[0]

    def predict_column(self, vectors: pa.Array) -> np.ndarray:
        """Score an Arrow column without nulls, in batches to avoid expanding the whole column at once."""
        outputs = np.empty((len(vectors), self.sizes[-1]))
        step = max_batch_rows(vectors, self.sizes[0], _SCORED_ELEMENTS)
        if self.chunk_rows < step < len(vectors):
            step -= step % self.chunk_rows
        for start in range(0, len(vectors), step):
            outputs[start : start + step] = self.predict(
                to_inputs(vectors.slice(start, step), self.sizes[0])
            )
        return outputs

    def work_arrays(self, n_rows: int) -> list[np.ndarray]:
        """Allocate each hidden layer's pre-activation, mask and activation buffers for up to ``n_rows`` rows."""
        return [
            aligned_empty((3, n_rows, size), self.params.dtype)
            for size in self.sizes[1:-1]
        ]

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_weights: np.ndarray,
        gradient: "Network",
        activity_penalty: float = 0.0,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
        buffers: list[np.ndarray] | None = None,
    ) -> tuple[np.ndarray, float]:
        """Fill ``gradient`` with the gradient summed over rows, and return the outputs and the activity.

        Each output activation is paired with its canonical loss, whose gradient with respect to the last
        pre-activation is ``loss_weights * (outputs - targets)``. ``activity_penalty`` is the regularization
        coefficient; the activity is only computed when it is nonzero.
        Reuse ``buffers`` from ``work_arrays`` across batches to avoid repeated allocations.
        """
        layer_inputs, hidden_cache = [inputs], []
        for layer, layer_buffers in enumerate(buffers or self.work_arrays(len(inputs))):
            pre_act, mask, activations = layer_buffers[:, : len(inputs)]
            self._affine(layer_inputs[layer], layer, pre_act)
            _fill_relu_dropout_mask(pre_act, dropout, rng, mask)
            hidden_cache.append((pre_act, mask))
            layer_inputs.append(np.multiply(pre_act, mask, activations))
        outputs = self.activate(self._affine(layer_inputs[-1], -1))
        delta = (outputs - targets) * loss_weights
        activity = 0.0
        for layer in reversed(range(len(self.weights))):
            product(layer_inputs[layer].T, delta, gradient.weights[layer])
            np.add.reduce(delta, out=gradient.biases[layer])
            if layer:
                pre_act, mask = hidden_cache[layer - 1]
                delta = product(delta, self.weights[layer].T, layer_inputs[layer])
                delta *= mask
                if activity_penalty:
                    activity += float(np.vdot(pre_act, pre_act))
                    pre_act *= 2 * activity_penalty
                    delta += pre_act
        return outputs, activity

    def _affine(
        self, inputs: np.ndarray, layer: int, out: np.ndarray | None = None
    ) -> np.ndarray:
        result = product(inputs, self.weights[layer], out)
        result += self.biases[layer]
        return result

    def activate(self, values: np.ndarray) -> np.ndarray:
        """Apply the output activation to the last layer's pre-activations."""
        if self.output == "sigmoid":
            return np.exp(-np.logaddexp(0, -values))
        if self.output == "softmax":
            values = np.exp(values - values.max(axis=1, keepdims=True))
            return values / values.sum(axis=1, keepdims=True)
        return values


def _fill_relu_dropout_mask(
    pre_act: np.ndarray,
    dropout: float,
    rng: np.random.Generator | None,
    mask: np.ndarray,
) -> None:
    """Fill ``mask`` with the combined ReLU and inverted dropout multiplier for each pre-activation."""
    is_active = pre_act > 0
    if not dropout:
        mask[...] = is_active
        return
    is_active &= sample_dropout_mask(pre_act.size, dropout, rng).reshape(pre_act.shape)
    mask[...] = is_active
    mask *= 1 / (1 - dropout)


def sample_dropout_mask(
    n_units: int,
    dropout: float,
    rng: np.random.Generator,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Sample a boolean mask of the units to keep. Unused bits of the last random word are discarded."""
    draws = rng.bit_generator.random_raw(-(-n_units // DRAWS_PER_WORD)).view(np.uint16)[
        :n_units
    ]
    return np.greater_equal(draws, round(dropout * 2**16), out)


def seeded_rng(*seed_parts: int) -> np.random.Generator:
    """Create a deterministic generator seeded by the given integers, which may be negative."""
    return np.random.default_rng([int(part) % 2**64 for part in seed_parts])


def adam_schedule(learning_rate: float, step):
    """Return Adam's step size and epsilon for the given update step.

    Both moments are stored as unscaled decayed sums; their scaling and bias correction are applied here.
    """
    first_scale, second_scale = (
        (1 - decay) / (1 - decay**step) for decay in ADAM_DECAYS
    )
    return (
        learning_rate * first_scale / second_scale**0.5,
        ADAM_EPSILON / second_scale**0.5,
    )


def adam_update(
    params,
    first_moment,
    second_moment,
    gradient,
    step_size,
    epsilon,
    decays=ADAM_DECAYS,
) -> None:
    """Update ``params`` and both moments in place. ``gradient`` is overwritten as scratch space."""
    first_moment *= decays[0]
    first_moment += gradient
    gradient *= gradient
    second_moment *= decays[1]
    second_moment += gradient
    np.sqrt(second_moment, gradient)
    gradient += epsilon
    np.divide(first_moment, gradient, gradient)
    gradient *= step_size
    params -= gradient
