"""Bisecting k-means (Steinbach, Karypis and Kumar, 2000): divisive hierarchical clustering.

Each split runs 2-means on all points in a leaf, initialized along their principal axis. Sibling
leaves share the passes over the data that fit their own splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import (
    SQUARED,
    vectors_to_matrix,
    nearest,
    squared_norms,
)
from clustermill.operators.assignment import Model
from clustermill.operators.batches import Batch, CachedPoints
from clustermill.operators.lloyd import (
    Fit,
    RoundStats,
    StopRule,
    converge_on_parts,
    measure,
)
from clustermill.operators.scaling import Bounds


class _Leaf(NamedTuple):
    """A leaf of the cluster tree.

    ``route`` holds the two centroids of each split on ``path``. ``cost`` is the sum of squared
    distances to ``mean``.
    """

    path: str
    route: tuple[np.ndarray, ...]
    size: int
    mean: np.ndarray
    cost: float

    def members(self, features: np.ndarray) -> np.ndarray:
        """Return the indices of the vectors that belong to this leaf."""
        indices = np.arange(len(features))
        for centroids, branch in zip(self.route, self.path, strict=True):
            indices = indices[nearest(features[indices], centroids) == int(branch)]
        return indices


def bisecting_kmeans(
    points_df: DataFrame,
    dim: int,
    k: int,
    scale: bool = False,
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Split the points into ``k`` leaves, stopping early if no leaf has distinct vectors to split.

    Returns ``point_id``, the ``path`` from the root to its leaf (a 0 or 1 per split), and the
    ``distance`` to the leaf's mean. Each step applies the split with the largest cost reduction.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    with CachedPoints(points_df, dim) as cached:
        bounds = cached.bounds if scale else None
        leaves = _grow_tree(cached, bounds, k, stop) if cached.n_points else []

    @F.arrow_udf("path string, distance double")
    def assign_leaf(features: pa.Array) -> pa.Array:
        matrix = (
            bounds.scale(vectors_to_matrix(features, dim))
            if bounds
            else vectors_to_matrix(features, dim)
        )
        paths = np.empty(len(matrix), object)
        sq_distances = np.empty(len(matrix))
        for leaf in leaves:
            indices = leaf.members(matrix)
            paths[indices], sq_distances[indices] = leaf.path, squared_norms(
                matrix[indices] - leaf.mean
            )
        return pa.StructArray.from_arrays(
            [paths, np.sqrt(sq_distances)], ["path", "distance"]
        )

    return points_df.withColumn("leaf", assign_leaf("features")).select(
        "point_id", "leaf.*"
    )


def _grow_tree(
    points: CachedPoints, bounds: Bounds | None, k: int, stop: StopRule
) -> list[_Leaf]:
    (root_stats,) = measure(points, [Model.of([points.bounds.low], bounds)])
    new_leaves = [_Leaf("", (), *_get_cluster_stats(root_stats)[0])]
    leaves, splits = {"": new_leaves[0]}, {}
    while len(leaves) < k:
        splits |= _bisect_leaves(points, bounds, new_leaves, stop)
        if not splits:
            break
        best_path = max(
            splits,
            key=lambda p: leaves[p].cost - sum(child.cost for child in splits[p]),
        )
        del leaves[best_path]
        new_leaves = splits.pop(best_path)
        leaves |= {child.path: child for child in new_leaves}
    return list(leaves.values())


def _bisect_leaves(
    points: CachedPoints, bounds: Bounds | None, leaves: Sequence[_Leaf], stop: StopRule
) -> dict[str, list[_Leaf]]:
    """Return the two children of each splittable leaf, keyed by the leaf's path."""
    dim = points.dim

    def split_by_leaf(batch: Batch) -> list[Batch]:
        return [batch.take(leaf.members(batch.scaled(bounds))) for leaf in leaves]

    def compute_covariances(batch: Batch) -> np.ndarray:
        centered = (
            p.scaled(bounds) - leaf.mean
            for p, leaf in zip(split_by_leaf(batch), leaves)
        )
        return np.vstack(
            [rows.T @ rows / leaf.size for rows, leaf in zip(centered, leaves)]
        )

    covariances = points.sum(compute_covariances, (len(leaves) * dim, dim)).reshape(
        -1, dim, dim
    )
    fits = [
        Fit(
            Model(
                leaf.mean + np.outer([-1, 1], _principal_axis_offset(covariance)),
                bounds,
            ),
            stop=stop,
        )
        for leaf, covariance in zip(leaves, covariances, strict=True)
    ]
    converge_on_parts(points, fits, split_by_leaf)
    return {
        leaf.path: [
            _Leaf(
                f"{leaf.path}{branch}", (*leaf.route, fit.last.centroids), *child_stats
            )
            for branch, child_stats in enumerate(_get_cluster_stats(fit.last))
        ]
        for leaf, fit in zip(leaves, fits, strict=True)
        if np.count_nonzero(fit.last.sizes) == 2
    }


def _principal_axis_offset(covariance: np.ndarray) -> np.ndarray:
    """Return an offset of one standard deviation along the principal axis.

    The sign is chosen so that the component with the largest magnitude is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axis = eigenvectors[:, -1]
    return (
        np.sqrt(max(eigenvalues[-1], 0)) * axis * np.sign(axis[np.abs(axis).argmax()])
    )


def _get_cluster_stats(stats: RoundStats) -> list[tuple[int, np.ndarray, float]]:
    costs = stats.costs(SQUARED) - stats.sizes * squared_norms(
        stats.means - stats.centroids
    )
    return list(zip(stats.sizes, stats.means, costs, strict=True))
