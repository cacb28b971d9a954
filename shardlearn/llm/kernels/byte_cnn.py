"""A convolutional classifier over byte windows (Kim, 2014).

The network consists of a byte embedding, convolutional filters of several widths, max pooling over
each window, and a softmax output layer. All filters are stored in one matrix, with the narrower
filters zero-padded to the maximum width.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shardlearn.llm.kernels.ragged import Ragged, enumerate_lists

_PAD_ID = 256
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters for the network architecture and for training with Adam."""

    window: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteCnn(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def reach(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def classify(self, texts: Ragged, window_size: int) -> np.ndarray:
        """Return each text's class probabilities as the length-weighted mean over its windows."""
        text_idx, window_idx = enumerate_lists(-(-texts.sizes // window_size))
        starts = texts.bounds[text_idx] + window_idx * window_size
        lengths = np.minimum(texts.bounds[text_idx + 1] - starts, window_size)
        windows = extract_windows(
            texts.values, starts, lengths, window_size + self.reach - 1
        )
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for offset in range(0, len(windows), _WINDOWS_PER_BATCH):
            rows = slice(offset, offset + _WINDOWS_PER_BATCH)
            self._convolve(windows[rows])[1].max(axis=0, out=pooled[rows])
        weighted_probs = (
            self._decide(pooled)[1] * (lengths / texts.sizes[text_idx])[:, None]
        )
        return np.column_stack(
            [
                np.bincount(text_idx, column, len(texts.sizes))
                for column in weighted_probs.T
            ]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteCnn"]:
        """Return the batch's mean cross-entropy loss and its gradients with respect to all weights."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))
        hidden, d_logits = self._decide(feature_maps.max(axis=0))
        loss = -np.log(d_logits[rows, labels] + 1e-30).mean()
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        d_filters = np.einsum(
            "wfp,wf->pf", patches[max_positions, rows[:, None]], d_pooled
        )
        byte_ids = windows[
            rows[:, None, None], max_positions[:, :, None] + np.arange(self.reach)
        ].ravel()
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(len(byte_ids), -1)
        d_embedding = np.column_stack(
            [
                np.bincount(byte_ids, column, len(self.embedding))
                for column in d_inputs.T
            ]
        )
        return loss, ByteCnn(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and then by window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.embedding.shape[1]
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per byte range, right-padded to ``width`` with ``_PAD_ID``."""
    offsets = np.arange(width)
    return np.where(
        offsets < lengths[:, None],
        data.take(starts[:, None] + offsets, mode="clip"),
        np.int16(_PAD_ID),
    )


def train(texts: Ragged, labels: np.ndarray, settings: CnnSettings) -> ByteCnn:
    """Fit a network on random windows of non-empty texts. About half are truncated to simulate short texts."""
    rng = np.random.default_rng(settings.seed)
    widths = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.embedding_size
    )
    filter_mask = np.arange(widths.max())[:, None] < widths
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(size=(_PAD_ID + 1, settings.embedding_size)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(widths),
        np.zeros(len(widths)),
        rng.normal(size=(len(widths), n_classes)) / len(widths),
        np.zeros(n_classes),
    )
    network = ByteCnn(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sizes = texts.sizes
    for step in range(1, settings.steps + 1):
        sample_idx = rng.integers(len(labels), size=settings.batch_size)
        lengths = np.minimum(
            rng.integers(4, 2 * settings.window, len(sample_idx)), settings.window
        )
        lengths = np.minimum(lengths, sizes[sample_idx])
        starts = texts.bounds[sample_idx] + rng.integers(
            sizes[sample_idx] - lengths + 1
        )
        windows = extract_windows(
            texts.values, starts, lengths, settings.window + network.reach - 1
        )
        gradients = network.gradients(windows, labels[sample_idx])[1]
        gradients.filters[~filter_mask] = 0
        lr = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network
