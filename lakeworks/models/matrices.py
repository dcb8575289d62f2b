"""Conversions between Arrow list columns and NumPy arrays within a task."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or len(vectors.value_lengths().unique()) > 1:
        raise ValueError("the vectors are null or differ in length")
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64, copy=False)
    )


def to_lists(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert a matrix to an Arrow list column, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. ``values`` must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)
