"""Matrix multiplication tuned for mini-batch sizes.

BLAS packs both matrices into an internal layout before multiplying them, which for a few dozen
rows costs about as much as the arithmetic. Small products skip that copy, so larger ones are
computed as a batch of tiles. Every element is still a single sum over the whole inner dimension.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np

_CACHE_LINE_BYTES = 64

# The output tile shape, and the largest inner dimension for which a tile is still a small product.
_TILE_ROWS = 32
_TILE_COLUMNS = 64
_MAX_DEPTH = 256

# Products with up to this many multiplications are already small and need no tiling.
_SMALL_MATMUL_THRESHOLD = 1_000_000


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that vector instructions do not cross cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a row-major, cache-line-aligned copy."""
    copy = aligned_empty(values.shape, values.dtype)
    copy[...] = values
    return copy


def product(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right``, writing to ``out`` if given. Only single precision benefits from tiling."""
    if not _should_tile(left, right):
        return np.matmul(left, right, out)
    if out is None:
        out = aligned_empty((len(left), right.shape[1]), right.dtype)
    for call in bind_matmul_calls(left, right, out):
        call()
    return out


def bind_matmul_calls(
    left: np.ndarray, right: np.ndarray, out: np.ndarray
) -> list[Callable]:
    """Return the calls that ``product`` makes, bound to these arrays for reuse when their contents change."""
    if not _should_tile(left, right):
        return [partial(np.matmul, left, right, out)]
    (depth, n_columns), calls = right.shape, []
    if not right.flags.c_contiguous:
        # With a transposed right operand, the small-matrix path requires a transposed left operand too.
        transposed = aligned_empty(left.T.shape, left.dtype)
        calls = [partial(np.copyto, transposed, left.T)]
        left = transposed.T
    rows = left.reshape(-1, 1, _TILE_ROWS, depth)
    columns = right.reshape(depth, -1, _TILE_COLUMNS).swapaxes(0, 1)
    tiles = out.reshape(
        -1, _TILE_ROWS, n_columns // _TILE_COLUMNS, _TILE_COLUMNS
    ).swapaxes(1, 2)
    return [*calls, partial(np.matmul, rows, columns, tiles)]


def _should_tile(left: np.ndarray, right: np.ndarray) -> bool:
    (n_rows, depth), n_columns = left.shape, right.shape[1]
    is_tileable = depth <= _MAX_DEPTH and not (
        n_rows % _TILE_ROWS or n_columns % _TILE_COLUMNS
    )
    return (
        is_tileable
        and left.size * n_columns > _SMALL_MATMUL_THRESHOLD
        and left.dtype == right.dtype == np.float32
    )
