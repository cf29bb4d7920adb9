"""Executor-side helpers for working with Arrow vector columns as NumPy matrices.

A vector is either a list of floats or *packed*: the same floats encoded as one binary value. Spark
reads, writes and shuffles packed vectors about ten times faster, so jobs that make multiple passes
over their vectors pack them first.
"""

import numpy as np
import pyarrow as pa

from rolemill.rules import EMBEDDING_DIM

_PAIR_BATCH_SIZE = 128


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, packed_dtype: type | None = None
) -> np.ndarray:
    """Convert one or more equal-length vectors to matrix rows, zero-copy where possible.

    The dtype of packed vectors is inferred from their byte size, assuming `EMBEDDING_DIM` values.
    Other dimensions require `packed_dtype`.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if pa.types.is_nested(vectors.type):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    as_bytes = vectors.cast(pa.large_binary())
    _, offsets, data = as_bytes.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [as_bytes.offset, as_bytes.offset + len(vectors)]
    ]
    dtype = packed_dtype or f"f{(end - start) // len(vectors) // EMBEDDING_DIM}"
    return np.frombuffer(data[start:end], dtype).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one binary value per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def normalize_rows(matrix: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """L2-normalize each row. All rows must be nonzero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
    return np.divide(matrix, norms[:, None], out=np.empty(matrix.shape, dtype))


def cosine_similarities(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each (`left[i]`, `right[j]`) pair in double precision.

    Unlike matrix multiplication, this gives identical results for identical vectors regardless of
    their position in a batch, so exact ties are preserved.
    """
    return _dot_products(left, right, i, j) / np.sqrt(
        _squared_norms(left, i) * _squared_norms(right, j)
    )


def _squared_norms(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    unique_indices, inverse = np.unique(row_indices, return_inverse=True)
    return _dot_products(matrix, matrix, unique_indices, unique_indices)[inverse]


def _dot_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    products = np.empty(len(i))
    for start in range(0, len(i), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.multiply(
            left[i[batch]], right[j[batch]], dtype=np.float64
        ).sum(axis=1)
    return products


def sum_by_key(keys: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of the rows for each key."""
    unique_keys, group_indices = np.unique(keys, return_inverse=True)
    num_columns = matrix.shape[1]
    flat_indices = group_indices[:, None] * num_columns + np.arange(num_columns)
    sums = np.bincount(
        flat_indices.ravel(), matrix.ravel(), len(unique_keys) * num_columns
    )
    return unique_keys, sums.reshape(-1, num_columns)
