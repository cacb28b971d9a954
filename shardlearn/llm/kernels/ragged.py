"""Ragged arrays backed by one flat buffer, and helpers for splitting data into cache-sized batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans. Unsigned 64-bit sums wrap on overflow."""
        prefix_sums = np.cumulative_sum(self.values, include_initial=True)
        return np.diff(prefix_sums[self.bounds])

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_run_start = run_start_mask(values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        return Ragged(
            values[is_run_start],
            sizes_to_bounds(Ragged(is_run_start, self.bounds).sums()),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and position within the list for every element, given the list sizes."""
    list_idx = np.repeat(np.arange(len(sizes)), sizes)
    return list_idx, np.arange(len(list_idx)) - sizes_to_bounds(sizes)[list_idx]


def find_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in the sorted, distinct ``keys``, and their positions in ``keys``."""
    positions = np.searchsorted(keys, values)
    match_idx = (
        np.flatnonzero(keys.take(positions, mode="clip") == values)
        if len(keys)
        else positions[:0]
    )
    return match_idx, positions[match_idx]


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    return Ragged(
        pc.list_flatten(lists).to_numpy(),
        sizes_to_bounds(pc.list_value_length(lists).to_numpy()),
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(sizes_to_bounds(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def slice_texts_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy(), n_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``n_bytes`` of ``text``. Individual texts are never split."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_bytes(batch["text"], n_bytes)
    )


class StringMemoizer:
    """Evaluates a function on deduplicated strings and caches the results for the first ``kept_bytes`` of keys."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], kept_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._kept_bytes = kept_bytes
        self._known = pa.array([], pa.large_string())
        self._results = compute(self._known)

    def __call__(self, strings: pa.Array) -> pa.Array:
        n_cached = len(self._known)
        encoded = pa.concat_arrays(
            [self._known, strings.cast(pa.large_string())]
        ).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[n_cached:])]
        )
        n_to_cache = int(
            np.searchsorted(utf8_bytes(encoded.dictionary).bounds[1:], self._kept_bytes)
        )
        self._known, self._results = (
            encoded.dictionary[:n_to_cache],
            results[:n_to_cache],
        )
        return results.take(encoded.indices[n_cached:])
