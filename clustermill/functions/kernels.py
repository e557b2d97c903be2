"""Distance kernels for an Arrow batch of vectors, stored as a matrix with one row per vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EUCLIDEAN = "euclidean"
SQUARED = "sqeuclidean"
METRICS = (EUCLIDEAN, SQUARED)

# Number of entries per intermediate matrix, sized to roughly fit in one core's CPU cache.
_MATRIX_VALUES = 128 * 1024

# A squared distance below this fraction of the squared norms has lost precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-5

# Number of row chunks centred on the same origin. A nearby origin keeps the norms small.
_CHUNKS_PER_ORIGIN = 16

# Up to this many clusters, a matrix product sums rows faster than np.bincount.
_MAX_DENSE_CLUSTERS = 16

_EPSILON = np.finfo(float).eps


def validate_metric(metric: str) -> None:
    """Raise ``ValueError`` if ``metric`` is not one of ``METRICS``."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")


def in_metric(sq_dists: np.ndarray, metric: str) -> np.ndarray:
    """Convert squared distances to ``metric``, in place."""
    return np.sqrt(sq_dists, out=sq_dists) if metric == EUCLIDEAN else sq_dists


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """View an Arrow column of valid vectors as a NumPy matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(float, copy=False).reshape(-1, dim)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_size`` elements that cover ``length``."""
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def paired_squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared distances to ``others``, summed in the same order as in SQL."""
    return sum(np.square(vectors - others).T)


def rounding_error_bound(dim: int) -> float:
    """Return the error bound of a matrix-product distance, relative to the squared norms."""
    return 8 * (dim + 2) * _EPSILON


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between ``vectors`` (rows) and ``others`` (columns).

    All distances come from a single matrix product. The few that lose precision are recomputed
    from element-wise differences, so equal vectors have a distance of exactly 0.
    """
    left, sq_norms = _left_factor(vectors - vectors[0])
    sq_dists = left @ _right_factor(others - vectors[0])
    _recompute_imprecise_distances(sq_dists, vectors, others, sq_norms)
    return sq_dists


def iter_squared_distance_blocks(
    vectors: np.ndarray, others: np.ndarray, chunk_size: int, upper_only: bool = False
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Compute ``squared_distances`` of two large matrices in chunks of ``chunk_size`` rows each.

    Yields both chunk indices and their distance block. The buffer is reused, so each block
    overwrites the previous one. Sorting rows by a high-variance feature is faster: well-separated
    chunks cannot lose precision, so their distances need no check. ``upper_only`` skips the blocks
    below the diagonal.
    """
    other_slices = list(iter_slices(len(others), chunk_size))
    starts = np.arange(0, len(others), chunk_size)
    mins = np.minimum.reduceat(others, starts)
    maxs = np.maximum.reduceat(others, starts)
    buffer = np.empty(min(chunk_size, len(vectors)) * min(chunk_size, len(others)))
    for chunk_idx, rows in enumerate(iter_slices(len(vectors), chunk_size)):
        if chunk_idx % _CHUNKS_PER_ORIGIN == 0:
            origin = np.median(
                vectors[rows.start :][: _CHUNKS_PER_ORIGIN * chunk_size], axis=0
            )
            right = _right_factor(others - origin)
            factors = [right[:, cols] for cols in other_slices]
            is_finite = np.isfinite(right[-1]).all()
        chunk = vectors[rows]
        left, sq_norms = _left_factor(chunk - origin)
        gaps = np.maximum(mins - chunk.max(axis=0), chunk.min(axis=0) - maxs).clip(
            min=0
        )
        is_separated = is_finite & (
            squared_norms(gaps) > _CANCELLATION_THRESHOLD * sq_norms.max()
        )
        for other_idx in range(chunk_idx if upper_only else 0, len(other_slices)):
            factor = factors[other_idx]
            sq_dists = buffer[: len(chunk) * factor.shape[1]].reshape(len(chunk), -1)
            np.matmul(left, factor, out=sq_dists)
            if not is_separated[other_idx]:
                _recompute_imprecise_distances(
                    sq_dists, chunk, others[other_slices[other_idx]], sq_norms
                )
            yield chunk_idx, other_idx, sq_dists


def _left_factor(centred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left factor of the squared-distance matrix product and the squared row norms."""
    sq_norms = squared_norms(centred)
    return np.column_stack([centred, sq_norms, np.ones(len(centred))]), sq_norms


def _right_factor(centred: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [-2 * centred, np.ones(len(centred)), squared_norms(centred)]
    ).T


def _recompute_imprecise_distances(
    sq_dists: np.ndarray, vectors: np.ndarray, others: np.ndarray, sq_norms: np.ndarray
) -> None:
    """Recompute in place, from differences, entries too small relative to their row's norm."""
    if not sq_dists.min() > _CANCELLATION_THRESHOLD * sq_norms.max():
        imprecise = np.flatnonzero(
            ~(sq_dists > _CANCELLATION_THRESHOLD * sq_norms[:, None])
        )
        rows, columns = np.divmod(imprecise, len(others))
        sq_dists[rows, columns] = squared_norms(vectors[rows] - others[columns])


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid, breaking ties by lowest index.

    A matrix product resolves the unambiguous cases. Where rounding could affect the result, the
    distances are summed feature by feature, exactly as in the SQL expressions.
    """
    k, dim = centroids.shape
    centroid_ids = np.arange(k, dtype=np.min_scalar_type(k))[:, None]
    half_sq_norms = squared_norms(centroids)[:, None] / 2
    assignments = np.empty(len(vectors), dtype=np.int32)
    for rows in iter_slices(len(vectors), max(1, _MATRIX_VALUES // k)):
        chunk = vectors[rows]
        scores = centroids @ chunk.T
        scores -= half_sq_norms
        cutoff = scores.max(axis=0) - rounding_error_bound(dim) * (
            squared_norms(chunk) + half_sq_norms.max()
        )
        is_candidate = (scores >= cutoff).view(np.uint8)
        nearest_ids = (is_candidate * centroid_ids).max(axis=0)
        ambiguous = np.flatnonzero(
            is_candidate.sum(axis=0, dtype=centroid_ids.dtype) != 1
        )
        if ambiguous.size:
            exact_sq_dists = sum(
                (chunk[ambiguous, i, None] - centroids[:, i]) ** 2 for i in range(dim)
            )
            nearest_ids[ambiguous] = exact_sq_dists.argmin(axis=1)
        assignments[rows] = nearest_ids
    return assignments


def weighted_sums(
    clusters: np.ndarray, k: int, weights: np.ndarray, *matrices: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of rows per cluster, with the matrices concatenated column-wise."""
    if k <= _MAX_DENSE_CLUSTERS:
        membership = (clusters == np.arange(k, dtype=clusters.dtype)[:, None]) * weights
        return np.hstack([membership @ matrix for matrix in matrices])
    columns = (column for matrix in matrices for column in matrix.T)
    return np.column_stack(
        [np.bincount(clusters, column * weights, k) for column in columns]
    )
