"""Vectorized conversions between Arrow batches and NumPy matrices."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_MAX = 255

# Maximum number of elements a task materializes in one dense matrix: 64 MB in double precision.
MAX_DENSE_ELEMENTS = 1 << 23

# Sparse vectors are densified only if their size grows by at most this factor.
_MAX_EXPANSION = 8


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format; the non-zero entries of row ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> "SparseRows":
        return replace(self, bounds=self.bounds[rows.start : rows.stop + 1])

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices used by any row, and a dense matrix with one column per index."""
        entries = slice(self.bounds[0], self.bounds[-1])
        used_indices, columns = np.unique(self.slots[entries], return_inverse=True)
        matrix = np.zeros((len(self), len(used_indices)), self.values.dtype)
        matrix[np.repeat(np.arange(len(self)), np.diff(self.bounds)), columns] = (
            self.values[entries]
        )
        return used_indices, matrix


def max_dense_rows(width: int, max_elements: int = MAX_DENSE_ELEMENTS) -> int:
    """Return the maximum number of vectors of this width to densify at once."""
    return max(max_elements // max(width, 1), 1)


def _require_width(lengths: pa.Array, width: int) -> None:
    actual_widths = pc.unique(lengths).to_pylist()
    if any(length != width for length in actual_widths):
        raise ValueError(f"expected vectors of width {width}, found {actual_widths}")


def to_matrix(
    column: pa.Array, width: int, dtype: np.dtype | str = "float64"
) -> np.ndarray:
    """Convert a column without nulls to a dense matrix with one row per vector.

    The column may contain dense arrays, sparse vectors or bytes. Bytes are scaled to [0, 1].
    """
    if pa.types.is_struct(column.type):
        _require_width(column.field("size"), width)
        indices = column.field("indices")
        values = column.field("values")
        row_indices = np.repeat(
            np.arange(len(column)), indices.value_lengths().to_numpy()
        )
        matrix = np.zeros((len(column), width), dtype)
        matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy(
            False
        )
        return matrix
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        _require_width(pc.binary_length(column), width)
        packed = column.cast(pa.binary(width))
        raw_bytes = np.frombuffer(
            packed.buffers()[1], np.uint8, len(packed) * width, packed.offset * width
        )
        return np.divide(raw_bytes.reshape(-1, width), BYTE_MAX, dtype=dtype)
    _require_width(column.value_lengths(), width)
    return column.flatten().to_numpy(False).reshape(-1, width).astype(dtype)


def to_inputs(
    column: pa.Array, width: int, dtype: np.dtype | str = "float64"
) -> np.ndarray | SparseRows:
    """Convert like ``to_matrix``, but keep low-density vectors sparse so cost scales with the non-zero entries."""
    if not _should_keep_sparse(column, width):
        return to_matrix(column, width, dtype)
    _require_width(column.field("size"), width)
    indices = column.field("indices")
    values = column.field("values").flatten().to_numpy(False)
    offsets = np.cumulative_sum(
        indices.value_lengths().to_numpy(), include_initial=True
    )
    return SparseRows(offsets, indices.flatten().to_numpy(), values.astype(dtype))


def max_batch_rows(
    column: pa.Array, width: int, max_elements: int = MAX_DENSE_ELEMENTS
) -> int:
    """Return the maximum number of the column's vectors to pass to ``to_inputs`` at once."""
    return (
        len(column)
        if _should_keep_sparse(column, width)
        else max_dense_rows(width, max_elements)
    )


def _should_keep_sparse(column: pa.Array, width: int) -> bool:
    is_sparse = pa.types.is_struct(column.type)
    return (
        is_sparse
        and _MAX_EXPANSION * len(column.field("indices").flatten())
        < len(column) * width
    )


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list array. With ``valid_mask``, rows fill its true positions and the rest are null."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def to_bytes(tensors: pa.Array, width: int) -> pa.Array:
    """Pack nested integer arrays of ``width`` elements into one byte per element; null if an element does not fit."""
    values = (
        pc.list_flatten(tensors, recursive=True)
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, width)
    )
    in_range = (values.min(axis=1) >= 0) & (values.max(axis=1) <= BYTE_MAX)
    valid_mask = tensors.is_valid().to_numpy(False)
    valid_mask[valid_mask] = in_range
    offsets = (np.concatenate([[0], np.cumsum(valid_mask)]) * width).astype(np.int32)
    data = values.astype(np.uint8)[in_range].tobytes()
    buffers = [
        pa.array(valid_mask).buffers()[1],
        pa.py_buffer(offsets),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(tensors), buffers)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[len(keys[0]) > 0], key_changed]))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries and yield ``(key, slice)`` pairs."""
    for batch in batches:
        key_columns = [batch[key].to_numpy(False) for key in keys]
        for start, end in pairwise([*run_starts(*key_columns), batch.num_rows]):
            yield tuple(column[start].item() for column in key_columns), batch.slice(
                start, end - start
            )


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``n_rows``; the last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while n_buffered + batch.num_rows >= n_rows:
            yield pa.concat_batches([*buffer, batch.slice(0, n_rows - n_buffered)])
            batch = batch.slice(n_rows - n_buffered)
            buffer = []
            n_buffered = 0
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows, ending each batch at the first ``key`` boundary after reaching ``n_rows`` or ``n_groups``."""
    buffer, n_buffered, previous_key = [], 0, None
    for current_key, chunk in split_batches_by_key(batches, [key]):
        if (
            n_buffered >= n_rows or len(buffer) >= n_groups
        ) and current_key != previous_key:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
        buffer.append(chunk)
        n_buffered = n_buffered + chunk.num_rows
        previous_key = current_key
    if buffer:
        yield pa.concat_batches(buffer)
