"""Marginalization over all subword segmentations under a unigram model (Kudo, 2018).

A word's lattice has a node at every byte boundary and an edge for every vocabulary piece that matches
the bytes between two nodes. Each word is prefixed with a space, the vocabulary's start-of-word marker.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shardlearn.llm.kernels.ragged import (
    sizes_to_bounds,
    slice_texts_by_bytes,
    utf8_bytes,
)

# Number of byte positions vectorized across words. The few longer words finish in a scalar loop over edges.
_PARALLEL_STEPS = 255
_BATCH_BYTES = 1 << 18


class _Lattices(NamedTuple):
    first_nodes: np.ndarray
    last_nodes: np.ndarray
    # The fields below have one entry per edge.
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class PieceTrie:
    """A trie of vocabulary pieces that branches on nibbles to keep its transition table small."""

    def __init__(self, pieces: Sequence[bytes]):
        edges, terminal_nodes = {}, []
        for piece in pieces:
            node = 1
            for nibble in piece.hex():
                node = edges.setdefault(16 * node + int(nibble, 16), len(edges) + 2)
            terminal_nodes.append(node)
        # Node 0 is the dead state and node 1 is the root.
        self._children = np.zeros(16 * (len(edges) + 2), np.int32)
        self._children[list(edges)] = list(edges.values())
        self._piece_at = np.full(len(edges) + 2, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def log_marginals(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        marginals = np.zeros(len(words))
        for rows, lattices in self._lattices(words):
            marginals[rows] = _forward(lattices, log_weights[lattices.pieces])[
                lattices.last_nodes
            ]
        return marginals

    def expected_uses(
        self, words: pa.Array, word_counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        expected_counts = np.zeros(len(log_weights))
        for rows, lattices in self._lattices(words):
            _, last_nodes, word_idx, sources, targets, pieces = lattices
            weights = log_weights[pieces]
            alpha = _forward(lattices, weights)
            beta = _compute_log_path_sums(
                len(alpha),
                last_nodes,
                targets,
                sources,
                weights,
                last_nodes[word_idx] - targets,
            )
            posteriors = np.exp(
                alpha[sources] + weights + beta[targets] - alpha[last_nodes][word_idx]
            )
            expected_counts += np.bincount(
                pieces, posteriors * word_counts[rows][word_idx], len(expected_counts)
            )
        return expected_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattices]]:
        for rows in slice_texts_by_bytes(words, _BATCH_BYTES):
            word_bytes = utf8_bytes(words[rows])
            node_bounds = sizes_to_bounds(word_bytes.sizes + 2)
            node_to_word = np.repeat(
                np.arange(len(word_bytes.sizes), dtype=np.int32), word_bytes.sizes + 2
            )
            next_byte = np.full(node_bounds[-1], ord(" "), np.uint8)
            next_byte[np.arange(len(word_bytes.values)) + 2 * word_bytes.owners + 1] = (
                word_bytes.values
            )
            has_next = np.ones(node_bounds[-1], bool)
            has_next[node_bounds[1:] - 1] = False

            edges = []
            positions = np.flatnonzero(has_next).astype(np.int32)
            states = np.ones(len(positions), np.int32)
            while len(positions):
                byte = next_byte[positions]
                states = self._children[
                    16 * self._children[16 * states + (byte >> 4)] + (byte & 15)
                ]
                positions = positions + 1
                pieces = self._piece_at[states]
                matched = np.flatnonzero(pieces >= 0)
                active = np.flatnonzero((states > 0) & has_next[positions])
                edges.append(
                    (
                        positions[matched] - len(edges) - 1,
                        positions[matched],
                        pieces[matched],
                    )
                )
                positions = positions[active]
                states = states[active]
            sources, targets, pieces = map(np.concatenate, zip(*edges, strict=True))
            yield rows, _Lattices(
                node_bounds[:-1],
                node_bounds[1:] - 1,
                node_to_word[sources],
                sources,
                targets,
                pieces,
            )


def _forward(lattices: _Lattices, weights: np.ndarray) -> np.ndarray:
    first_nodes, last_nodes, word_idx, sources, targets, _ = lattices
    return _compute_log_path_sums(
        last_nodes[-1] + 1,
        first_nodes,
        sources,
        targets,
        weights,
        sources - first_nodes[word_idx],
    )


def _compute_log_path_sums(
    n_nodes: int,
    origins: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Return the log of the total weight of all paths to each node from its origin.

    ``steps`` is the distance of each edge's source node from that origin.
    """
    log_sums = np.full(n_nodes, -np.inf)
    log_sums[origins] = 0.0
    clipped_steps = np.minimum(steps, _PARALLEL_STEPS).astype(np.uint8)
    order = np.argsort(clipped_steps, kind="stable")
    bounds = sizes_to_bounds(np.bincount(clipped_steps)[:_PARALLEL_STEPS])
    for start, stop in pairwise(bounds):
        edges = order[start:stop]
        edge_targets = targets[edges]
        log_sums[edge_targets] = np.logaddexp(
            log_sums[edge_targets], log_sums[sources[edges]] + weights[edges]
        )

    remaining = order[bounds[-1] :]
    remaining = remaining[np.argsort(steps[remaining], kind="stable")]
    log_sums_view = memoryview(log_sums)
    for source, target, weight in zip(
        *(memoryview(column[remaining]) for column in (sources, targets, weights))
    ):
        current = log_sums_view[target]
        incoming = log_sums_view[source] + weight
        log_sums_view[target] = max(current, incoming) + math.log1p(
            math.exp(-abs(current - incoming))
        )
    return log_sums
