"""Summarize clusters as a bounded number of cells, with each member in exactly one cell.

A cell is a row of ``cluster_no``, ``weight`` (its member count), ``features`` (the members' mean)
and ``spread`` (their mean squared distance from that mean). The mean squared distance from any
point to a cell's members is exactly its squared distance to the cell's mean, plus the spread.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import kernels, vectors
from clustermill.functions.randomness import uniform
from clustermill.operators.profiling import feature_stats
from clustermill.operators.skew import ROWS_PER_SALT, join_summary
from clustermill.session import materialize

# Exceeds the number of possible binary exponents of a double.
_RINGS_PER_LANDMARK = 4096

_SITES_PER_CHUNK = 128


def build_cluster_cells(members_df: DataFrame, dim: int) -> DataFrame:
    """Aggregate each cluster into a single cell, eagerly and in one pass."""
    return _compute_moments(members_df, ["cluster_no"], dim)


def to_cluster_means(clusters: DataFrame) -> DataFrame:
    """Convert ``build_cluster_cells`` output to the schema of ``separation.cluster_means``."""
    return clusters.selectExpr(
        "cluster_no", "weight AS n_points", "features AS centroid"
    )


def build_fine_cells(
    members_df: DataFrame, clusters: DataFrame, dim: int, landmarks: int, seed: int
) -> DataFrame:
    """Eagerly split each cluster from ``build_cluster_cells`` into a few hundred compact cells.

    About ``landmarks`` members are sampled per cluster. A cell holds the members that have the same
    nearest landmark and the same distance to it, within a factor of two. Outliers therefore never
    share a cell with inliers, and duplicates of a frequent vector get their own cell.

    If there are too many landmarks to broadcast, they are shuffled to salted slices of their
    cluster instead. Both strategies produce the same cells.
    """
    landmarks_df = _sample_landmarks(members_df, clusters, dim, landmarks, seed)
    if landmarks_df.isLocal():
        landmarks_table = landmarks_df.toArrow()

        @F.arrow_udf("bigint")
        def assign_cell(cluster_nos: pa.Array, features: pa.Array) -> pa.Array:
            return _compute_cell_numbers(cluster_nos, features, landmarks_table, dim)

        assigned_df = members_df.withColumn(
            "cell_no", assign_cell("cluster_no", "features")
        )
    else:
        assigned_df = _assign_cells_by_slice(members_df, clusters, landmarks_df, dim)
    return _compute_moments(assigned_df, ["cluster_no", "cell_no"], dim)


def _compute_moments(members_df: DataFrame, by: Sequence[str], dim: int) -> DataFrame:
    if dim > vectors.MAX_UNROLLED_DIM:
        # Hundreds of aggregate expressions are slow to plan and exceed codegen limits.
        moments_df = (
            feature_stats(members_df, by)
            .groupBy(*by)
            .agg(
                F.expr("max(n_points) AS weight"),
                F.expr(
                    "sort_array(collect_list(struct(feature_no, mean_value))).mean_value AS mean"
                ),
                F.expr("sum(variance) AS spread"),
            )
        )
    else:
        # Clamp the mean so that rounding error cannot change it when all values are equal.
        clamped_mean = "least(greatest(sum({0}) / count(*), min({0})), max({0}))".format
        variance_exprs = vectors.unroll_elements("var_pop({})".format, dim, "features")
        moments_df = members_df.groupBy(*by).agg(
            F.expr("count(*) AS weight"),
            F.expr(
                f"{vectors.array(vectors.unroll_elements(clamped_mean, dim, 'features'))} AS mean"
            ),
            F.expr(f"{' + '.join(variance_exprs)} AS spread"),
        )
    return materialize(
        moments_df.withColumnRenamed("mean", "features"), dim + len(by) + 2
    )


def _sample_landmarks(
    members_df: DataFrame, clusters: DataFrame, dim: int, per_cluster: int, seed: int
) -> DataFrame:
    """Sample landmarks, weighted half uniformly and half by squared distance to the centroid.

    Clusters with at most ``per_cluster / 2`` members are sampled in full. A cluster of identical
    vectors gets no landmarks.
    """
    centroids_df = clusters.toDF("cluster_no", "size", "centre", "spread")
    distance_ratio = (
        f"try_divide({vectors.squared_distance('features', 'centre', dim)}, spread)"
    )
    sampled_df = join_summary(members_df, centroids_df, ["cluster_no"], dim + 3).filter(
        f"{uniform('point_id', seed)} * size < {per_cluster} * (1 + {distance_ratio}) / 2"
    )
    return materialize(
        sampled_df.select("cluster_no", "size", "point_id", "features"), dim + 3
    )


def _assign_cells_by_slice(
    members_df: DataFrame, clusters: DataFrame, landmarks_df: DataFrame, dim: int
) -> DataFrame:
    n_slices = f"ceil(size / {ROWS_PER_SALT})"
    sizes_df = clusters.selectExpr("cluster_no", "weight AS size")
    salted_df = join_summary(members_df, sizes_df, ["cluster_no"], 2).selectExpr(
        "cluster_no", f"pmod(xxhash64(point_id), {n_slices}) AS slice", "features"
    )
    replicated_df = landmarks_df.selectExpr(
        "*", f"explode(sequence(0, {n_slices} - 1)) AS slice"
    )

    def assign_cells(members_table: pa.Table, landmarks_table: pa.Table) -> pa.Table:
        cell_nos = _compute_cell_numbers(
            members_table["cluster_no"], members_table["features"], landmarks_table, dim
        )
        return members_table.append_column("cell_no", cell_nos)

    cogrouped = salted_df.groupBy("cluster_no", "slice").cogroup(
        replicated_df.groupBy("cluster_no", "slice")
    )
    return cogrouped.applyInArrow(
        assign_cells, f"{salted_df.schema.toDDL()}, cell_no bigint"
    )


def _compute_cell_numbers(
    cluster_nos: pa.Array, features: pa.Array, landmarks_table: pa.Table, dim: int
) -> pa.Array:
    landmarks_table = landmarks_table.sort_by("point_id")
    landmark_clusters = landmarks_table["cluster_no"].to_numpy()
    all_landmarks = kernels.vectors_to_matrix(landmarks_table["features"], dim)
    member_clusters = cluster_nos.to_numpy()
    matrix = kernels.vectors_to_matrix(features, dim)
    cell_nos = np.zeros(len(matrix), dtype=np.int64)
    for cluster_no in np.intersect1d(landmark_clusters, member_clusters):
        mask = member_clusters == cluster_no
        landmarks = all_landmarks[landmark_clusters == cluster_no]
        # Distance buckets (rings) start at the nearest other landmark; closer members share a cell.
        inner_sq_radii = _distance_to_nearest_site(landmarks)
        nearest_idx = kernels.nearest(matrix[mask], landmarks)
        sq_distances = kernels.squared_norms(matrix[mask] - landmarks[nearest_idx])
        _, exponent = np.frexp(
            np.fmax(sq_distances, inner_sq_radii[nearest_idx]) + np.finfo(float).tiny
        )
        cell_nos[mask] = nearest_idx * _RINGS_PER_LANDMARK + exponent // 2
    return pa.array(cell_nos)


def _distance_to_nearest_site(landmarks: np.ndarray) -> np.ndarray:
    kth = min(1, len(landmarks) - 1)
    chunks = kernels.iter_slices(len(landmarks), _SITES_PER_CHUNK)
    sq_distances = (
        kernels.squared_distances(landmarks[chunk], landmarks) for chunk in chunks
    )
    return np.concatenate([np.partition(block, kth)[:, kth] for block in sq_distances])
