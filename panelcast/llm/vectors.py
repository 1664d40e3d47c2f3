"""Helpers for validating embedding columns and converting between Arrow arrays and matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, and that all its components are finite."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (F.exists(vector, lambda x: x != 0) & is_finite).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    is_present = np.arange(max(width, lengths.max(initial=0))) < lengths[:, None]
    matrix = np.zeros(is_present.shape)
    matrix[is_present] = pc.list_flatten(vectors).cast(pa.float64()).to_numpy()
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
