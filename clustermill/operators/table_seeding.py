"""Distributed initialization for ``kmeans_from_table``, for more centroids than fit on one machine.

The first few centroids come from k-means++. Each further pass doubles the count by sampling without
replacement, weighted by squared distance. Each distinct vector's nearest-centroid distance is
carried between passes, so it only needs to be compared with the newly added centroids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.randomness import DEFAULT_SEED, derive_seed
from clustermill.operators.batches import CachedPoints
from clustermill.operators.sampling import large_weighted_sample
from clustermill.operators.search import assign_to_table
from clustermill.operators.seeding import PLUSPLUS, RANDOM, SeedDraw, draw_starts
from clustermill.session import checkpoint, create_small_df

# Number of centroids sampled sequentially before doubling begins. This takes only a few passes.
SINGLE_DRAWS = 64

_START_COLUMNS = "bigint(point_id) AS cluster_no", "features AS centroid"


def draw_start_table(
    points: DataFrame,
    k: int,
    dim: int,
    seeding: str = PLUSPLUS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``k`` points, returning each as a ``centroid`` with its id as ``cluster_no``.

    ``random`` samples uniformly. ``plusplus`` favours points far from the existing centroids and
    never samples the same vector twice. Both return fewer than ``k`` only if no candidates remain.
    The result is deterministic for a given ``seed``, regardless of row order or partitioning.
    """
    initial_draw = SeedDraw(min(k, SINGLE_DRAWS), seeding, seed=seed)
    points = points.select("point_id", "features")
    if seeding == RANDOM:
        return large_weighted_sample(points, "1D", k, seed).selectExpr(*_START_COLUMNS)
    with CachedPoints(points, dim) as cached:
        draw_starts(cached, [initial_draw])
    rows = zip(initial_draw.point_ids, initial_draw.features, strict=True)
    centroids = create_small_df(
        points.sparkSession, rows, "cluster_no bigint, centroid array<double>"
    )

    dedup_aggs = F.expr("min(point_id) AS point_id"), F.expr("count(*) AS n_copies")
    candidates = (
        points.groupBy("features").agg(*dedup_aggs).withColumn("gap", F.lit(math.inf))
    )
    new_centroids = centroids
    n_sampled = len(initial_draw.point_ids)
    n_requested = initial_draw.k
    while n_sampled == n_requested < k:
        assigned = assign_to_table(candidates, new_centroids, dim)
        updated = assigned.withColumn("gap", F.least("gap", "distance")).select(
            candidates.columns
        )
        candidates = checkpoint(updated).filter("gap > 0")
        n_requested = min(k, 2 * n_sampled)
        pass_seed = derive_seed(seed, n_sampled)
        sampled = large_weighted_sample(
            candidates, "n_copies * gap * gap", n_requested - n_sampled, pass_seed
        )
        new_centroids = sampled.selectExpr(*_START_COLUMNS)
        centroids = centroids.unionByName(new_centroids)
        n_sampled = n_sampled + new_centroids.count()
    return centroids
