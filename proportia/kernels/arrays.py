"""Conversions between Arrow and NumPy vectors.

All kernels store points as a matrix of shape (n_dims, n_points), so the values of each dimension
are contiguous in memory.
"""

import numpy as np
import pyarrow as pa


def to_coordinate_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to an (n_dims, n_points) matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(vectors), -1).T, dtype=np.float64)


def group_into_lists(
    group_ids: np.ndarray, num_groups: int, values: pa.Array
) -> pa.ListArray:
    """Collect `values` into one list per group. Values must already be sorted by group id."""
    end_offsets = np.cumsum(np.bincount(group_ids, minlength=num_groups))
    return pa.ListArray.from_arrays(
        np.concatenate([[0], end_offsets]).astype(np.int32), values
    )
