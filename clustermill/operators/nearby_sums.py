"""Exact mean distances from each point to its own cluster and to the nearest other cluster.

The mean distance to a cluster is at least the distance ``d`` to its centroid, and at most
``sqrt(d^2 + spread)``. A cluster whose lower bound exceeds another's upper bound cannot be the
nearest, so it is pruned for that point.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import (
    vectors_to_matrix,
    iter_slices,
    squared_distances,
    squared_norms,
)
from clustermill.functions.pruning import BOUND_TOLERANCE
from clustermill.operators import zones
from clustermill.session import checkpoint

logger = logging.getLogger(__name__)

_MATRIX_VALUES = 1 << 20
_CHUNK_SIZE = 384

# Allowed rounding error in a computed centroid, relative to its norm.
_CENTRE_TOLERANCE = 1e-10


def sum_distances_to_nearby_clusters(
    members: DataFrame, clusters: pa.Table, dim: int
) -> DataFrame:
    """Return the ``distance_sums`` columns, except for the sum and size over all other clusters.

    ``clusters`` is the collected output of ``build_cluster_cells`` for ``members``.
    """
    cluster_nos = clusters["cluster_no"].to_numpy()
    spreads = clusters["spread"].to_numpy()[:, None]
    centroids = vectors_to_matrix(clusters["features"], dim)
    error_margins = _CENTRE_TOLERANCE * np.sqrt(squared_norms(centroids))[:, None]

    def build_candidate_mask(
        own_clusters: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        sq_distances = squared_distances(centroids, matrix)
        is_own = cluster_nos[:, None] == own_clusters
        upper_bounds = np.sqrt(sq_distances + spreads) + error_margins
        thresholds = upper_bounds.min(axis=0, where=~is_own, initial=np.inf) * (
            1 + BOUND_TOLERANCE
        )
        return is_own | ~(np.sqrt(sq_distances) - error_margins > thresholds)

    @F.arrow_udf("array<int>")
    def find_candidate_zones(assignments: pa.Array, features: pa.Array) -> pa.Array:
        own_clusters = assignments.to_numpy()
        matrix = vectors_to_matrix(features, dim)
        chunks = iter_slices(len(matrix), _MATRIX_VALUES // len(centroids) + 1)
        return zones.masks_to_zone_lists(
            (
                build_candidate_mask(own_clusters[chunk], matrix[chunk])
                for chunk in chunks
            ),
            cluster_nos,
        )

    def sum_distances(queries: pa.Table, references: pa.Table) -> pa.Table:
        left, right = (
            vectors_to_matrix(table["features"], dim) for table in (queries, references)
        )
        weights = references["weight"].to_numpy().astype(float)
        totals = np.zeros(len(left))
        for rows in iter_slices(len(left), _CHUNK_SIZE):
            for cols in iter_slices(len(right), _CHUNK_SIZE):
                totals[rows] += (
                    np.sqrt(squared_distances(left[rows], right[cols])) @ weights[cols]
                )
        sizes = np.full(len(left), weights.sum())
        return pa.table(
            [*queries.select(key_cols).columns, totals, sizes],
            [*key_cols, "total", "size"],
        )

    key_cols = ["point_id", "cluster_no", "weight", "zone"]
    # Deduplicate identical vectors and sum their weights, so each is compared only once.
    grouped = members.groupBy(F.col("cluster_no").alias("zone"), "features")
    agg_exprs = F.expr("min(point_id) AS point_id"), F.expr("sum(weight) AS weight")
    deduplicated_df = checkpoint(grouped.agg(*agg_exprs))
    cogrouped = zones.cogroup_by_zone(
        members.withColumn("zones", find_candidate_zones("cluster_no", "features")),
        deduplicated_df,
        dict(deduplicated_df.groupBy("zone").count().collect()),
        sum_distances,
        f"{members.select(key_cols[:-1]).schema.toDDL()}, zone int, total double, size double",
    )
    logger.info("the search meets %d pairs", cogrouped.n_pairs)
    return (
        # Repartition once so that both aggregations share a single shuffle.
        cogrouped.results.repartition("point_id")
        .groupBy(*key_cols)
        .agg(F.expr("sum(total) AS total"), F.expr("sum(size) AS size"))
        .groupBy(*key_cols[:-1])
        .agg(
            F.expr("sum(total) FILTER (WHERE zone = cluster_no) AS own_sum"),
            F.expr("sum(size) FILTER (WHERE zone = cluster_no) AS own_size"),
            F.expr("min(total / size) FILTER (WHERE zone != cluster_no) AS least_mean"),
        )
        .withColumn("n_clusters", F.lit(len(cluster_nos)))
    )
