"""Exact inner-product search, pruned with a table of pivot distances (Micó, Oncina and Vidal, 1994).

By the triangle inequality, d(q, x) >= |d(q, p) - d(x, p)| for every pivot p. Since
2 q.x = |q|^2 + |x|^2 - d(q, x)^2, the largest of these lower bounds gives an upper bound on the inner product.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shardlearn.llm.kernels.ragged import enumerate_lists, from_list_array

# Upper bounds are padded by this fraction of the magnitudes involved, which far exceeds their rounding error.
_ROUNDING_MARGIN = 1e-9


class VectorBlock(NamedTuple):
    """Vectors with their ids, squared norms and pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding each row to ``width``."""
    ragged = from_list_array(lists)
    matrix = np.zeros((len(lists), width), ragged.values.dtype)
    matrix[enumerate_lists(ragged.sizes)] = ragged.values
    return matrix


def to_block(table: pa.Table, pivots: np.ndarray) -> VectorBlock:
    vectors = to_matrix(table["embedding"], pivots.shape[1])
    distances = np.ascontiguousarray(to_matrix(table["distances"], len(pivots)).T)
    return VectorBlock(
        table["vec_id"].to_numpy(),
        vectors,
        np.square(vectors, dtype=float).sum(axis=1),
        distances,
    )


def compute_pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean distances, with one row per vector and one column per pivot."""
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


def select_pivots_farthest_first(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal of the sample, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(float))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def find_top_k(
    queries: VectorBlock, query_idx: int, block: VectorBlock, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of one query's top ``k`` matches, and the number of rows scored.

    Rows are scored in descending order of upper bound, in batches that double in size, until the next bound
    is below the k-th score. An equal bound does not stop the search, since ties go to the smaller id.
    """
    query_distances = queries.distances[:, query_idx, None]
    min_distances = np.abs(block.distances - query_distances).max(axis=0)
    sq_norm_sums = block.squares + queries.squares[query_idx]
    upper_bounds = (sq_norm_sums - min_distances**2) / 2 + _ROUNDING_MARGIN * (
        sq_norm_sums + query_distances.max() ** 2
    )
    order = np.argsort(-upper_bounds)
    if exclude_self:
        order = order[block.ids[order] != queries.ids[query_idx]]

    ids = block.ids[:0]
    scores = np.zeros(0, block.vectors.dtype)
    n_scored = 0
    while n_scored < len(order) and (
        len(ids) < k or upper_bounds[order[n_scored]] >= scores[-1]
    ):
        batch = order[n_scored : 2 * n_scored + max(k, 32)]
        n_scored += len(batch)
        batch_scores = block.vectors[batch] @ queries.vectors[query_idx]
        candidates = batch_scores >= scores[-1] if len(ids) == k else slice(None)
        ids = np.append(ids, block.ids[batch[candidates]])
        scores = np.append(scores, batch_scores[candidates])
        top_k = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[top_k], scores[top_k]
    return ids, scores, n_scored
