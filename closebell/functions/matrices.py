"""NumPy helpers that run on executors, processing one Arrow batch or one bounded tile of vectors at a time."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A vector with a norm below this is treated as zero, since its direction is only rounding error.
_EPSILON = 1e-12

_CHUNK_ROWS = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of vectors."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find ``roots`` (lowest node per component) after adding edges from ``left`` to ``right``."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], shortest: int
) -> Iterator[pa.RecordBatch]:
    """Yield each group of at least ``shortest`` consecutive rows with equal values in the integer columns ``keys``."""

    def iter_key_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key] for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, group in groupby(iter_key_slices(), key=lambda item: item[0]):
        slices = [batch_slice for _, batch_slice in group]
        if sum(map(len, slices)) >= shortest:
            yield pa.concat_batches(slices)


def find_tile_matches(
    tile: pa.Table | pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and dot products of the pairs in a tile that meet the threshold, one chunk at a time.

    Each row has a ``vector``, its ``block``, and the ``partner`` block to compare it against.
    """
    matrix = to_matrix(tile["vector"])
    blocks = tile["block"].to_numpy()
    partners = tile["partner"].to_numpy()
    left_indices = np.flatnonzero(blocks <= partners)
    right_indices = np.flatnonzero(blocks >= partners)
    right_transposed = matrix[right_indices].T
    for start in range(0, len(left_indices), _CHUNK_ROWS):
        chunk_indices = left_indices[start : start + _CHUNK_ROWS]
        dot_products = matrix[chunk_indices] @ right_transposed
        i, j = np.nonzero(dot_products >= threshold)
        is_unique_pair = (blocks[0] != partners[0]) | (
            chunk_indices[i] < right_indices[j]
        )
        if is_unique_pair.any():
            yield chunk_indices[i][is_unique_pair], right_indices[j][
                is_unique_pair
            ], dot_products[i, j][is_unique_pair]
