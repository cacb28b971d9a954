"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006), and exact intersection sizes.

Sets are grouped into size bands, each of which bounds the Hamming distance between similar sets.
The hash domain is partitioned into more than half that many parts, so at least one part contains at
most one difference. Each part is split into cells, and every leave-one-out subset of the cells is a
signature. The signature that omits the differing cell is identical in both sets.

Equivalently, one difference can change all but one of a part's signatures, and a second is needed
to change the last one. The join's filters use this rule to count differences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shardlearn.llm.kernels.ragged import (
    Ragged,
    sizes_to_bounds,
    enumerate_lists,
    find_sorted,
    run_start_mask,
)
from shardlearn.llm.kernels.words import GOLDEN, mix64

# Extra parts make similar sets share many signatures, so sets that share only a few can be pruned.
_SURPLUS_FACTOR, _SURPLUS_PARTS = 1.3, 4
_MATRIX_COLUMNS = 4096


class Signatures(NamedTuple):
    """Signatures for a batch of sets.

    A signing is a (set, band) pair. Each set has one for every band that may contain a larger similar set.
    """

    values: np.ndarray
    parts: np.ndarray
    signings: np.ndarray
    # The fields below have one entry per signing.
    owners: np.ndarray
    bands: np.ndarray
    tolerances: np.ndarray
    least_shared: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a Jaccard ``threshold``, with ``cells`` cells in each part."""

    threshold: Fraction
    cells: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.cells < 2:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a part needs at least two cells"
            )

    def is_similar(self, n_common, size, other_size):
        """Return whether sets sharing ``n_common`` elements meet the threshold. Accepts arrays or columns."""
        return (
            n_common * self.threshold.denominator
            >= (size + other_size - n_common) * self.threshold.numerator
        )

    def sign(self, sets: Ragged) -> Signatures:
        """Compute the signatures of sorted sets of hashes.

        A signing's tolerance is its maximum Hamming distance to a similar set, and ``least_shared`` is
        the minimum number of signatures they must share. Signatures of empty cells are dropped because
        unrelated sets share them, unless differences within the tolerance could change all the others.
        """
        set_idx, bands, tolerances, n_parts = self._signings(sets.sizes)
        signing_idx, element_idx = enumerate_lists(sets.sizes[set_idx])
        elements = sets.values[sets.bounds[set_idx][signing_idx] + element_idx]
        n_cells = n_parts * self.cells
        cell_offsets = sizes_to_bounds(n_cells)
        cell_idx = cell_offsets[signing_idx] + (
            (elements >> 33).astype(np.int64) * n_cells[signing_idx] >> 31
        )
        cell_bounds = sizes_to_bounds(np.bincount(cell_idx, minlength=cell_offsets[-1]))
        cell_sums = Ragged(elements, cell_bounds).sums().reshape(-1, self.cells).T
        subset_sums = sum(cell_sums) - np.ascontiguousarray(cell_sums)

        nonempty = subset_sums != 0
        diffs_to_change_all = Ragged(
            nonempty.any(axis=0).astype(np.int64) + nonempty.all(axis=0),
            sizes_to_bounds(n_parts),
        ).sums()
        is_sparse = diffs_to_change_all <= tolerances
        signing_idx, part_idx = enumerate_lists(n_parts)
        keep_mask = nonempty | is_sparse[signing_idx]
        omitted_cell, column = np.nonzero(keep_mask)
        salts = (
            ((part_idx * 64 + bands[signing_idx]) * self.cells)[column]
            + omitted_cell
            + 1
        )
        min_shared = np.maximum(diffs_to_change_all - tolerances, 1)
        tolerances = np.where(is_sparse, 2 * n_parts, tolerances)
        hashes = mix64(subset_sums[keep_mask] + salts.view(np.uint64) * GOLDEN)
        return Signatures(
            hashes, column, signing_idx[column], set_idx, bands, tolerances, min_shared
        )

    def rarest(self, signatures: Signatures, frequencies: np.ndarray) -> np.ndarray:
        """Return the indices of each signing's rarest signatures, for prefix filtering.

        Selects the shortest prefix in which differences within the tolerance cannot change every signature.
        """
        order = np.argsort(signatures.values)
        order = order[np.lexsort((frequencies[order], signatures.signings[order]))]
        parts = signatures.parts[order]
        signings = signatures.signings[order]
        ranks = np.arange(len(order))
        n_signatures = np.bincount(parts)
        min_rank = np.full(len(n_signatures), len(order))
        max_rank = np.zeros(len(n_signatures), np.int64)
        np.minimum.at(min_rank, parts, ranks)
        np.maximum.at(max_rank, parts, ranks)
        adds_diff = (ranks == min_rank[parts]) | (
            (ranks == max_rank[parts]) & (n_signatures[parts] == self.cells)
        )
        cumulative_diffs = sizes_to_bounds(adds_diff)
        prefix_diffs = (
            cumulative_diffs[:-1]
            - cumulative_diffs[sizes_to_bounds(np.bincount(signings))[signings]]
        )
        return order[prefix_diffs <= signatures.tolerances[signings]]

    def _signings(self, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each signing's set index, band, tolerance and part count. Pairs match in the larger set's band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = sizes * denominator // numerator
        min_band = np.frexp(sizes - 1)[1]
        max_band = np.frexp(max_match_size - 1)[1]
        set_idx, band_offset = enumerate_lists(
            np.where(sizes > 0, max_band - min_band + 1, 0)
        )
        bands = min_band[set_idx] + band_offset
        band_limit = 1 << bands

        def max_distance(total_size: np.ndarray) -> np.ndarray:
            return total_size * (denominator - numerator) // (denominator + numerator)

        tolerances = max_distance(
            sizes[set_idx] + np.minimum(max_match_size[set_idx], band_limit)
        )
        n_parts = (
            np.ceil(_SURPLUS_FACTOR * (max_distance(2 * band_limit) + 1) / 2).astype(
                np.int64
            )
            + _SURPLUS_PARTS
        )
        return set_idx, bands, tolerances, n_parts


def overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets using matrix multiplication."""
    if len(right.values) < len(left.values):
        return overlaps(right, left).T
    elements = np.sort(left.values)
    elements = elements[run_start_mask(elements)]
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for left_matrix, right_matrix in zip(
        _iter_indicator_matrices(left, elements),
        _iter_indicator_matrices(right, elements),
        strict=True,
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _iter_indicator_matrices(
    sets: Ragged, elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set membership matrix for the sorted ``elements`` in chunks of ``_MATRIX_COLUMNS`` columns."""
    match_idx, columns = find_sorted(elements, sets.values)
    rows = sets.owners[match_idx]
    for offset in range(0, len(elements), _MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(sets.sizes), min(len(elements) - offset, _MATRIX_COLUMNS)), np.float32
        )
        in_chunk = (columns >= offset) & (columns < offset + _MATRIX_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - offset] = 1
        yield matrix


def spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return a spanning forest of the bipartite graph between the rows and columns of ``adjacency``."""
    forest = np.zeros_like(adjacency)
    sides = ((adjacency, forest), (adjacency.T, forest.T))
    unvisited = (adjacency.any(axis=1), adjacency.any(axis=0))
    for root in np.flatnonzero(unvisited[0]):
        stack = [(0, root)] if unvisited[0][root] else []
        unvisited[0][root] = False
        while stack:
            side, node = stack.pop()
            edges, forest_edges = sides[side]
            neighbors = np.flatnonzero(edges[node] & unvisited[1 - side])
            forest_edges[node, neighbors], unvisited[1 - side][neighbors] = True, False
            stack.extend((1 - side, neighbor) for neighbor in neighbors)
    return forest
