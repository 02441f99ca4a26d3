"""Executor-side conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_array(column: ArrowColumn) -> np.ndarray:
    """Convert a flat column to a NumPy array. The column must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: ArrowColumn, dtype: str = "f8") -> np.ndarray:
    """Convert a column of equal-length, non-null lists to a matrix with one row per list."""
    flat_values = to_array(pc.list_flatten(vectors)).astype(dtype, copy=False)
    return flat_values.reshape(len(vectors), len(flat_values) // max(1, len(vectors)))


def to_unit_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a list column of non-zero vectors to a matrix with L2-normalized rows."""
    matrix = to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_list_matches(
    lists: ArrowColumn, values: ArrowColumn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index in ``values`` of each list element found in ``values``."""
    value_indices = pc.index_in(pc.list_flatten(lists), value_set=values)
    row_indices = pc.list_parent_indices(lists).filter(value_indices.is_valid())
    return to_array(row_indices), to_array(value_indices.drop_null())


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column, with one row of float32 data per value."""
    matrix = np.ascontiguousarray(matrix, "<f4")
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * 4 * matrix.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_bytes(column: ArrowColumn, width: int) -> np.ndarray:
    """Deserialize the output of ``to_bytes``, zero-copy where possible. Nulls become zero rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(bytes(4 * width))
    if not len(column):
        return np.empty((0, width), np.float32)
    _, offsets, data = column.cast(pa.binary()).buffers()
    start = np.frombuffer(offsets, np.int32, column.offset + 1)[-1]
    return np.frombuffer(data, "<f4", len(column) * width, start).reshape(-1, width)
