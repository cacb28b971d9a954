"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlearn.llm.kernels.ragged import (
    Ragged,
    sizes_to_bounds,
    enumerate_lists,
    utf8_bytes,
)

# The constants of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within a batch of texts. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_spans(texts: Ragged, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, texts.bounds),
    )


def hash_spans(texts: Ragged, spans: Spans) -> Ragged:
    """Hash each span in 8-byte blocks."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.astype(np.uint64) * GOLDEN)

    lengths = spans.stops - spans.starts
    hashes = hash_blocks(spans.starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = enumerate_lists(n_extra_blocks)
    starts = spans.starts[long_spans][span_idx] + 8 * (block_idx + 1)
    hashes[long_spans] += Ragged(
        hash_blocks(starts, spans.stops[long_spans][span_idx] - starts),
        sizes_to_bounds(n_extra_blocks),
    ).sums()
    return Ragged(hashes, spans.bounds)


def hash_patterns(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ascending ``offsets`` from each position where the pattern fits."""
    count = max(len(words) - offsets[-1], 0)
    hashes = np.full(count, sum(1 << offset for offset in offsets) % 2**64, np.uint64)
    for offset in offsets:
        hashes *= GOLDEN
        hashes += words[offset : offset + count]
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Shorter non-empty texts get one shingle."""
    data = utf8_bytes(pc.ascii_lower(texts))
    words = hash_spans(data, find_spans(data, ~is_whitespace(data.values)))
    # Zero padding stops shingles from crossing text boundaries and completes the shingle of a short text.
    padded = np.zeros(len(words.values) + width * len(texts), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners] = words.values
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    text_idx, position = enumerate_lists(counts)
    shingles = hash_patterns(padded, range(width))[
        words.bounds[text_idx] + width * text_idx + position
    ]
    return Ragged(shingles, sizes_to_bounds(counts)).distinct()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the ASCII-lowercased words with each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )
