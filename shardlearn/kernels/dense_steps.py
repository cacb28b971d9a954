"""Plain SGD over fixed-size dense mini-batches.

A step is equivalent to ``Network.backpropagate`` followed by ``apply_gradient``, with the same random draws.
For a few dozen rows, NumPy call overhead and cache misses cost as much as the arithmetic. Calls are therefore
pre-bound to their buffers, and weights are updated block by block, while each gradient is still in the CPU cache.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np

from shardlearn.kernels.network import (
    DRAWS_PER_WORD,
    Network,
    sample_dropout_mask,
    layer_views,
)
from shardlearn.kernels.products import aligned_empty, bind_matmul_calls
from shardlearn.settings import TrainingSpec

# Number of layer inputs (weight matrix rows) per block. The last block also includes the remainder.
_BAND_INPUTS = 64


class DenseSgdUpdater:
    """Updates a network in place using successive mini-batches of ``spec.batch_size`` rows."""

    def __init__(self, network: Network, spec: TrainingSpec):
        self.network = network
        self.spec = spec
        self.dtype = network.params.dtype
        # Buffers for each layer's inputs and for the output layer's pre-activations.
        self.values = [
            aligned_empty((spec.batch_size, size), self.dtype) for size in network.sizes
        ]
        # Buffers for each hidden layer's pre-activations and its combined ReLU and dropout mask.
        self.hidden = [
            aligned_empty((2, *activations.shape), self.dtype)
            for activations in self.values[1:-1]
        ]
        # Dropout masks are sampled for all layers at once, each aligned to the start of a random word.
        self.first_draws = np.cumsum(
            [0, *(mask.size + -mask.size % DRAWS_PER_WORD for _, mask in self.hidden)]
        )
        self.kept = np.empty(self.first_draws[-1], bool)
        self.forward, self.backward = list(self._forward()), list(self._backward())

    def learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> int:
        """Run one SGD step per full mini-batch and return the number of rows consumed."""
        batch_size = self.spec.batch_size
        dropout = self.spec.dropout
        batch = self.values[0]
        logits = self.values[-1]
        n_rows = len(inputs) - len(inputs) % batch_size
        for start in range(0, n_rows, batch_size):
            rows = slice(start, start + batch_size)
            batch[...] = inputs[rows]
            if dropout:
                sample_dropout_mask(self.kept.size, dropout, rng, self.kept)
            for op in self.forward:
                op()
            np.multiply(
                self.network.activate(logits) - targets[rows],
                loss_weights[rows],
                logits,
            )
            for op in self.backward:
                op()
        return n_rows

    def _forward(self) -> Iterator[Callable]:
        for layer, (pre_activations, mask) in enumerate(self.hidden):
            is_active = aligned_empty(mask.shape, self.kept.dtype)
            yield from self._affine(layer, pre_activations)
            yield partial(
                np.greater, pre_activations, np.zeros((), self.dtype), is_active
            )
            if self.spec.dropout:
                keep_mask = self.kept[self.first_draws[layer] :][: mask.size].reshape(
                    mask.shape
                )
                yield partial(np.logical_and, is_active, keep_mask, is_active)
            # NumPy casts uint8 to float faster than it casts bool.
            yield partial(np.copyto, mask, is_active.view(np.uint8))
            if self.spec.dropout:
                yield self._scale(mask, 1 / (1 - self.spec.dropout))
            yield partial(np.multiply, pre_activations, mask, self.values[layer + 1])
        yield from self._affine(len(self.hidden), self.values[-1])

    def _backward(self) -> Iterator[Callable]:
        """Yield backward-pass ops from the logit gradient. Each layer backpropagates before updating its weights."""
        delta, free_buffers = self.values[-1], {}
        for layer, (pre_activations, mask) in reversed(list(enumerate(self.hidden, 1))):
            grad = (
                free_buffers.pop(mask.shape)
                if mask.shape in free_buffers
                else aligned_empty(mask.shape, self.dtype)
            )
            yield from bind_matmul_calls(delta, self.network.weights[layer].T, grad)
            yield partial(np.multiply, grad, mask, grad)
            if self.spec.activity_penalty:
                yield self._scale(pre_activations, 2 * self.spec.activity_penalty)
                yield partial(np.add, grad, pre_activations, grad)
            yield from self._descend(layer, delta)
            delta, free_buffers[mask.shape] = grad, pre_activations
        yield from self._descend(0, delta)

    def _descend(self, layer: int, delta: np.ndarray) -> Iterator[Callable]:
        inputs = self.values[layer].T
        params = layer_views(self.network.params, self.network.sizes)[layer]
        scratch = aligned_empty(params[: 2 * _BAND_INPUTS].shape, self.dtype)
        for start, end in pairwise(
            [
                0,
                *range(_BAND_INPUTS, len(params) - _BAND_INPUTS, _BAND_INPUTS),
                len(params),
            ]
        ):
            block_params = params[start:end]
            block_inputs = inputs[start:end]
            gradient = scratch[: end - start]
            yield from bind_matmul_calls(
                block_inputs, delta, gradient[: len(block_inputs)]
            )
            if end == len(params):
                yield partial(np.add.reduce, delta, out=gradient[-1])
            yield self._scale(gradient, self.spec.rate / self.spec.batch_size)
            yield partial(np.subtract, block_params, gradient, block_params)

    def _affine(self, layer: int, out: np.ndarray) -> Iterator[Callable]:
        yield from bind_matmul_calls(
            self.values[layer], self.network.weights[layer], out
        )
        yield partial(np.add, out, self.network.biases[layer], out)

    def _scale(self, values: np.ndarray, factor: float) -> Callable:
        return partial(np.multiply, values, np.array(factor, self.dtype), values)
