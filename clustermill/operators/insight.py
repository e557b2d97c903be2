"""Cluster reports: centroid usage, exemplars, outliers, distribution, drift and 2D projection."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.dates import utc_week
from clustermill.functions.kernels import EUCLIDEAN
from clustermill.operators.assignment import Model, assign
from clustermill.operators.batches import Batch, PointBatches
from clustermill.operators.lloyd import (
    COUNT,
    DISTANCE,
    FIRST_SUM,
    SQ_DISTANCE,
    Fit,
    compute_batch_totals,
)
from clustermill.operators.scaling import Bounds, scale_features
from clustermill.operators.skew import top_n_per_group
from clustermill.session import create_small_df


def centroid_usage(points: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute the point count and cost for each centroid of each named model in a single pass.

    Returns ``set_name``, ``cluster_no``, ``n_points``, ``euclidean_cost`` and ``squared_cost``,
    with zeros for centroids that have no assigned points.
    """
    model_list = list(models.values())
    totals_df = (
        PointBatches(points, model_list[0].dim)
        .partial_sums(
            lambda batch: np.vstack(
                [
                    compute_batch_totals(batch, model)[:, :FIRST_SUM]
                    for model in model_list
                ]
            )
        )
        .groupBy("row_no")
        .agg(
            F.expr(vectors.aggregate_elementwise("sum", "sums", FIRST_SUM) + " AS sums")
        )
    )
    centroid_keys = [
        (name, i) for name, model in models.items() for i in range(model.k)
    ]
    keys_df = create_small_df(
        points.sparkSession,
        ((row_no, *key) for row_no, key in enumerate(centroid_keys)),
        "row_no bigint, set_name string, cluster_no int",
    )
    return keys_df.join(totals_df, "row_no", "left").selectExpr(
        "set_name",
        "cluster_no",
        f"coalesce(bigint(sums[{COUNT}]), 0L) AS n_points",
        f"coalesce(sums[{DISTANCE}], 0D) AS euclidean_cost",
        f"coalesce(sums[{SQ_DISTANCE}], 0D) AS squared_cost",
    )


def find_exemplars(
    points: DataFrame, model: Model, n_per_cluster: int = 10
) -> DataFrame:
    """Return the members nearest each centroid, with a 1-based rank (``place``) and ``distance``."""
    assigned_df = assign(points, model).select("cluster_no", "point_id", "distance")
    return top_n_per_group(
        assigned_df, "cluster_no", ["distance", "point_id"], n_per_cluster
    )


def find_outliers(points: DataFrame, fit: Fit, factor: float = 3.0) -> DataFrame:
    """Return points more than ``factor`` times their cluster's ``mean_distance`` from its centroid.

    The mean distances come from the training points, whose totals are already stored in the fit.
    """
    mean_distance_sql = vectors.lookup_constant(
        fit.last.mean_costs(EUCLIDEAN), "cluster_no"
    )
    return (
        assign(points, fit.model)
        .selectExpr(
            "point_id",
            "cluster_no",
            "distance",
            f"{mean_distance_sql} AS mean_distance",
        )
        .filter(f"distance > {vectors.number(factor)} * mean_distance")
    )


def cluster_distribution(points: DataFrame, model: Model, group_col: str) -> DataFrame:
    """Return ``cluster_counts``, ``main_cluster`` and ``main_share`` for each non-null group."""
    counts_sql = vectors.array(f"count_if(cluster_no = {i})" for i in range(model.k))
    return (
        assign(points.filter(f"{group_col} IS NOT NULL"), model)
        .groupBy(group_col)
        .agg(F.expr("count(*) AS n_points"), F.expr(f"{counts_sql} AS cluster_counts"))
        .selectExpr(
            "*",
            "int(array_position(cluster_counts, array_max(cluster_counts))) - 1 AS main_cluster",
            "array_max(cluster_counts) / n_points AS main_share",
        )
    )


def weekly_drift(points: DataFrame, model: Model, time_col: str) -> DataFrame:
    """Compute each cluster's week-over-week drift, grouping ``time_col`` by UTC week.

    ``share`` is the cluster's fraction of the week's points. ``drift`` is the distance from its
    weekly mean to its centroid, and ``movement`` is the distance from that mean to its mean in
    the most recent earlier week in which it had points.
    """
    dim = model.dim
    weekly_means = (
        assign(points.filter(f"{time_col} IS NOT NULL"), model)
        .groupBy(F.expr(f"{utc_week(time_col)} AS week_start"), "cluster_no")
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr(
                vectors.aggregate_elementwise("avg", "features", dim) + " AS features"
            ),
        )
    )
    centroids_sql = vectors.array(map(vectors.array, model.centroids))
    return (
        scale_features(weekly_means, model.bounds)
        .selectExpr(
            "*",
            "n_points / sum(n_points) OVER (PARTITION BY week_start) AS share",
            "lag(features) OVER (PARTITION BY cluster_no ORDER BY week_start) AS earlier",
            f"{centroids_sql}[cluster_no] AS centroid",
        )
        .selectExpr(
            "week_start",
            "cluster_no",
            "n_points",
            "share",
            f"{vectors.distance('features', 'centroid', dim)} AS drift",
            f"{vectors.distance('features', 'earlier', dim)} AS movement",
        )
    )


def principal_axes(
    points: PointBatches, bounds: Bounds | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the points and their principal axes, as rows by descending variance.

    Each axis's sign is chosen so that its entry of largest magnitude is positive.
    """

    def compute_gram_matrix(batch: Batch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch.features)), batch.scaled(bounds)]
        )
        return augmented.T @ augmented

    gram = points.sum(compute_gram_matrix, (points.dim + 1, points.dim + 1))
    moments = gram / max(1, gram[0, 0])
    mean = moments[0, 1:]
    axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))[1].T[::-1]
    largest_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return mean, axes * np.sign(largest_entries)


def project_clusters_2d(points: DataFrame, model: Model) -> DataFrame:
    """Return each point's cluster and its first two principal components, ``pc1`` and ``pc2``."""
    if model.dim < 2:
        raise ValueError("a map needs at least two features")
    mean, axes = principal_axes(PointBatches(points, model.dim), model.bounds)
    projection_term = "({} - {}) * {}".format
    return scale_features(assign(points, model), model.bounds).selectExpr(
        "point_id",
        "cluster_no",
        f"{vectors.total(projection_term, model.dim, 'features', mean, axes[0])} AS pc1",
        f"{vectors.total(projection_term, model.dim, 'features', mean, axes[1])} AS pc2",
    )
