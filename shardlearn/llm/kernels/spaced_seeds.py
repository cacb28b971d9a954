"""Find near-duplicate passages between two sets of texts using spaced seeds (Ma, Tromp and Li, 2002).

A mask such as 1101111 hashes the words at its 1 positions and ignores those at its 0 positions. The masks
are chosen so that, wherever the substitutions fall in a window, at least one mask avoids all of them.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlearn.llm.kernels.ragged import (
    Ragged,
    sizes_to_bounds,
    slice_by_weight,
    enumerate_lists,
    utf8_bytes,
)
from shardlearn.llm.kernels.words import Spans, find_spans, hash_patterns, hash_spans

_HITS_PER_BATCH = 1 << 15

# Letters, digits and combining marks, except the variation selectors that follow emoji.
_WORD_CHARACTER = r"[\p{L}\p{Nd}]|[^\P{M}\x{FE00}-\x{FE0F}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. Items with fewer than
    ``least_words`` words are ignored, as they are too short to distinguish from ordinary prose.
    Masks that could miss an overlap raise a ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    least_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        placements = [
            {start + offset for offset in pattern}
            for pattern in self.patterns
            for start in range(self.window - pattern[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {changed} are substituted"
                )
        if min(pattern[-1] for pattern in self.patterns) >= self.least_words:
            raise ValueError(f"no mask fits into {self.least_words} words")

    @property
    def patterns(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def seeds(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed hashes and positions for every mask placement that fits within a text."""
        n_remaining = np.repeat(words.bounds[1:], words.sizes) - np.arange(
            len(words.values)
        )
        positions = [
            np.flatnonzero(n_remaining > pattern[-1]) for pattern in self.patterns
        ]
        hashes = [
            hash_patterns(words.values, pattern)[idx]
            for pattern, idx in zip(self.patterns, positions, strict=True)
        ]
        return np.concatenate(hashes), np.concatenate(positions)


def hash_normalized_words(texts: pa.Array) -> tuple[Ragged, Ragged, Spans]:
    """Hash lowercased alphanumeric words and return the hashes, UTF-8 bytes and word spans."""
    data = utf8_bytes(pc.utf8_lower(texts))
    spans = find_spans(data, _word_byte_mask(data.values))
    return hash_spans(data, spans), data, spans


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag the word bytes in valid, lowercase UTF-8. Each distinct multibyte character is looked up once."""
    mask = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    bounds = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[non_ascii])
    )
    encoded = characters.dictionary_encode()
    is_word_char = pc.match_substring_regex(encoded.dictionary, _WORD_CHARACTER).take(
        encoded.indices
    )
    mask[non_ascii] = np.repeat(
        is_word_char.to_numpy(zero_copy_only=False), np.diff(bounds)
    )
    return mask


class SeedTable:
    """Index of benchmark item seeds for joining against document seeds."""

    def __init__(self, texts: pa.Array, rule: OverlapRule):
        self._rule = rule
        self._words = hash_normalized_words(texts)[0]
        hashes, positions = rule.seeds(self._words)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = positions[order]
        # A hash-prefix filter rejects most document seeds without a binary search.
        n_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = 64 - n_bits
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def overlaps(self, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, start character, end character, word count, substitutions) per overlap."""
        words, data, spans = hash_normalized_words(texts)
        passages = defaultdict(list)
        for text_idx, item_idx, shift in self._alignments(words):
            passages[text_idx, item_idx].extend(
                self._passages(words.row(text_idx), self._words.row(item_idx), shift)
            )
        for (text_idx, item_idx), candidates in sorted(passages.items()):
            char_offsets = sizes_to_bounds(data.row(text_idx) & 0xC0 != 0x80)
            covered = np.zeros(len(words.row(text_idx)), bool)
            # Repetitive text produces overlapping alignments; keep the one with the most matching words.
            for n_matches, first, last in sorted(
                candidates, key=lambda passage: (-passage[0], *passage[1:])
            ):
                if not covered[first : last + 1].any():
                    covered[first : last + 1] = True
                    start = char_offsets[
                        spans.starts[words.bounds[text_idx] + first]
                        - data.bounds[text_idx]
                    ]
                    stop = char_offsets[
                        spans.stops[words.bounds[text_idx] + last]
                        - data.bounds[text_idx]
                    ]
                    yield text_idx, item_idx, start, stop, last + 1 - first, last + 1 - first - n_matches

    def _alignments(self, words: Ragged) -> set[tuple[int, int, int]]:
        """Return (text index, item index, word shift) for seed hits with enough matching words nearby."""
        rule, item_words = self._rule, self._words
        hashes, positions = rule.seeds(words)
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        hashes = hashes[candidates]
        positions = positions[candidates]
        starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - starts
        offsets = np.arange(1 - rule.window, rule.window)[:, None]
        alignments = set()
        for batch in slice_by_weight(counts, _HITS_PER_BATCH):
            seed_idx, hit_idx = enumerate_lists(counts[batch])
            text_pos = positions[batch][seed_idx]
            item_pos = self._places[starts[batch][seed_idx] + hit_idx]
            text_idx = np.searchsorted(words.bounds, text_pos, "right") - 1
            item_idx = np.searchsorted(item_words.bounds, item_pos, "right") - 1
            is_match = words.values.take(
                text_pos + offsets, mode="clip"
            ) == item_words.values.take(item_pos + offsets, mode="clip")
            keep = is_match.sum(axis=0) >= min(
                rule.window - rule.substitutions, rule.least_words
            )
            shift = (text_pos - words.bounds[text_idx]) - (
                item_pos - item_words.bounds[item_idx]
            )
            alignments.update(
                zip(
                    text_idx[keep].tolist(),
                    item_idx[keep].tolist(),
                    shift[keep].tolist(),
                    strict=True,
                )
            )
        return alignments

    def _passages(
        self, text_words: np.ndarray, item_words: np.ndarray, shift: int
    ) -> Iterator[tuple[int, int, int]]:
        """Merge an alignment's matching windows and yield (match count, first word, last word) per passage."""
        rule = self._rule
        window, max_mismatches = (
            (rule.window, rule.substitutions)
            if len(item_words) >= rule.window
            else (len(item_words), 0)
        )
        start = max(shift, 0)
        stop = min(len(text_words), len(item_words) + shift)
        if len(item_words) < rule.least_words or stop - start < window:
            return
        is_match = text_words[start:stop] == item_words[start - shift : stop - shift]
        ones = np.ones(window, int)
        covered = (
            np.convolve(
                np.convolve(is_match, ones, "valid") >= window - max_mismatches, ones
            )
            > 0
        )
        for begin, end in np.flatnonzero(
            np.diff(covered, prepend=False, append=False)
        ).reshape(-1, 2):
            match_positions = start + begin + np.flatnonzero(is_match[begin:end])
            yield len(match_positions), int(match_positions[0]), int(
                match_positions[-1]
            )
