"""Checks and arithmetic on vectors held as ``array<float>``. Arithmetic is in double precision."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from sightline.functions.batches import chunk_by_bytes

# Arithmetic creates several double-precision copies, so tasks process vectors in chunks of this size.
VECTOR_BYTES_PER_CHUNK = 2**21


def vector_defect(vector: Column, dimension: int) -> Column:
    """Return the reason a vector is invalid for search, or null if it has ``dimension`` finite elements."""
    # array_contains returns null when there is no match and the array contains a null element.
    has_nan = array_contains(vector, lit(math.nan).cast("float"))
    return (
        when(vector.isNull(), "missing vector")
        .when(size(vector) != dimension, "wrong dimension")
        .when(has_nan.isNull(), "null element")
        .when(
            has_nan
            | (array_max(vector) == math.inf)
            | (array_min(vector) == -math.inf),
            "not finite",
        )
    )


def is_valid(vector: Column, dimension: int) -> Column:
    return vector_defect(vector, dimension).isNull()


def is_nonzero_vector(vector: Column, dimension: int) -> Column:
    """Return whether the vector is valid and nonzero, as required for cosine similarity."""
    return is_valid(vector, dimension) & (
        (array_max(vector) > 0) | (array_min(vector) < 0)
    )


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def from_matrix(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to Arrow lists. With ``valid_mask``, rows fill its true positions and the rest are null."""
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.append(0, np.cumsum(valid_mask) * matrix.shape[1])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix)).astype(matrix.dtype)[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector. The input must be a valid vector."""

    @arrow_udf("array<float>")
    def normalize_batch(vectors: pa.Array) -> pa.Array:
        return from_matrix(normalize_rows(to_matrix(vectors)).astype(np.float32))

    return normalize_batch(vector)


def concat_normalized(left: Column, right: Column) -> Column:
    """Normalize two vectors and concatenate them with equal weight into a unit vector; null if either is null."""

    @arrow_udf("array<float>")
    def concat_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for first, second in batches:
            for chunk in chunk_by_bytes(
                pa.record_batch({"first": first, "second": second}),
                VECTOR_BYTES_PER_CHUNK,
            ):
                yield _concat_normalized_arrow(*chunk.columns)

    return concat_batches(left, right)


def _concat_normalized_arrow(first: pa.Array, second: pa.Array) -> pa.Array:
    both_valid = pc.and_(first.is_valid(), second.is_valid())
    normalized = [
        normalize_rows(to_matrix(vectors.filter(both_valid)))
        for vectors in (first, second)
    ]
    concatenated = np.hstack(normalized, dtype=np.float32) / np.float32(math.sqrt(2))
    return from_matrix(concatenated, both_valid.to_numpy(zero_copy_only=False))
