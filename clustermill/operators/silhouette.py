"""Silhouette scores (Rousseeuw, 1987): how much closer a point is to its own cluster than to others.

For a point, ``a`` is its mean distance to the rest of its cluster. ``b_nearest`` is the minimum of
its mean distances to each other cluster, and ``b_pooled`` is its mean distance to all points outside
its cluster. ``s_nearest`` and ``s_pooled`` are ``(b - a) / max(a, b)``, or 0 for a singleton cluster
or when a and b are both zero. With only one cluster, both b values and both scores are null.

Squared distances to a cluster have a closed form in its size, mean and variance, so the exact
squared silhouette takes linear time. The exact Euclidean silhouette has no closed form and takes
quadratic time. For large tables, ``estimate_silhouette`` approximates it in linear time,
``silhouette_intervals`` gives guaranteed bounds, and ``nearest_silhouettes`` computes exact scores
from few pairs when there are many clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import EUCLIDEAN, SQUARED, validate_metric
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.cells import build_fine_cells, build_cluster_cells
from clustermill.operators.distance_sums import sums_over_pairs, sum_distances_to_cells
from clustermill.operators.nearby_sums import sum_distances_to_nearby_clusters
from clustermill.operators.skew import salted_join, plan_salts_from_counts
from clustermill.session import checkpoint, materialize

FORMS = ("pooled", "nearest")

# Padding added to both ends of an interval to cover floating-point error in the sums.
ROUNDING_TOLERANCE = 1e-9

# All landmarks of a cluster must fit in one task. Above this limit, fall back to comparing all pairs.
MAX_LANDMARKS = 65_536

_INITIAL_LANDMARKS = 64

# Deduplicating vectors and joining their scores back pays off once it saves about this many pairs.
PAIRS_WORTH_MERGING = 2**33


def silhouette_samples(
    members: DataFrame, dim: int, metric: str = EUCLIDEAN, by: Sequence[str] = ()
) -> DataFrame:
    """Return each member's exact a, b and s. Each non-null ``by`` group is scored independently."""
    cells = _build_closed_form_cells(members, dim, metric, by)
    if cells is None and _estimate_duplicate_pairs(members, by) >= PAIRS_WORTH_MERGING:
        return _score_deduplicated(members, dim, metric, by)
    return _compute_scores(
        _with_unit_weights(members, by), cells, dim, metric, by
    ).drop("weight")


def mean_silhouette(
    members: DataFrame, dim: int, metric: str = EUCLIDEAN, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_points``, ``n_clusters`` and exact mean ``s_pooled`` and ``s_nearest``."""
    cells = _build_closed_form_cells(members, dim, metric, by)
    if cells is None:
        # Pairwise distances are expensive, so deduplicate the vectors and weight them by count.
        weighted = members.groupBy(*by, "cluster_no", "features").agg(
            F.expr("min(point_id) AS point_id"), F.expr("count(*) AS weight")
        )
    else:
        weighted = _with_unit_weights(members, by)
    return (
        _compute_scores(weighted, cells, dim, metric, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(weight), 0L) AS n_points"),
            F.expr("coalesce(max(n_clusters), 0) AS n_clusters"),
            F.expr("sum(weight * s_pooled) / sum(weight) AS s_pooled"),
            F.expr("sum(weight * s_nearest) / sum(weight) AS s_nearest"),
        )
    )


def estimate_silhouette(
    members: DataFrame,
    dim: int,
    landmarks: int = 128,
    seed: int = DEFAULT_SEED,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Return each cluster's ``n_points`` and estimated mean Euclidean ``s_pooled`` and ``s_nearest``.

    Each cluster is summarized as cells around roughly ``landmarks`` of its members, and every
    member is scored against all cells. Neither side is subsampled. The only approximation is the
    mean distance to a cell, which typically shifts a score by a few thousandths. The cost is linear
    in the number of members and of clusters, and the same estimator is used at every input size.

    The result is computed eagerly in four passes, or in three if the ``build_cluster_cells`` output
    is passed as ``clusters``. Cache ``members`` if it is expensive to recompute.
    """
    weighted = _with_unit_weights(members, ())
    clusters = build_cluster_cells(members, dim) if clusters is None else clusters
    cells = build_fine_cells(weighted, clusters, dim, landmarks, seed)
    return cluster_silhouettes(_compute_scores(weighted, cells, dim, EUCLIDEAN, ()))


def silhouette_intervals(
    members: DataFrame, dim: int, tolerance: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bound each cluster's exact mean silhouettes with intervals no wider than ``tolerance``.

    Returns ``n_points``, ``pooled_low``, ``pooled_high``, ``nearest_low`` and ``nearest_high``. The
    means of the bounds, weighted by ``n_points``, bound the overall Euclidean silhouette to the same
    tolerance.

    The mean distance to an ``estimate_silhouette`` cell is bounded using the cell's mean and spread,
    so the intervals are guaranteed for any ``seed``. Cells are refined until every interval is
    narrow enough. The cell count depends on the tolerance and the clusters' shape but not on their
    size, so the cost is linear in the number of members. Cache ``members`` if it is expensive to
    recompute.

    Falls back to comparing all pairs if the tolerance requires more cells than the largest cluster
    has members, or more than ``MAX_LANDMARKS``.
    """
    if not tolerance > 4 * ROUNDING_TOLERANCE:
        raise ValueError(
            f"the tolerance must be above {4 * ROUNDING_TOLERANCE}, not {tolerance}"
        )
    weighted = _with_unit_weights(members, ())
    clusters = build_cluster_cells(members, dim)
    (max_cluster_size,) = clusters.selectExpr("coalesce(max(weight), 0)").first()
    widths_sql = ", ".join(f"{form}_high - {form}_low" for form in FORMS)
    landmarks = _INITIAL_LANDMARKS
    while landmarks <= min(max_cluster_size, MAX_LANDMARKS):
        cells = build_fine_cells(weighted, clusters, dim, landmarks, seed)
        sums = sum_distances_to_cells(weighted, cells, dim, EUCLIDEAN, with_lows=True)
        intervals = _compute_score_intervals(sums, "low_")
        (max_width,) = intervals.selectExpr(
            f"coalesce(max(greatest({widths_sql})), 0D)"
        ).first()
        if max_width <= tolerance:
            return intervals
        # Halving the width typically takes four times as many cells.
        target_landmarks = landmarks * min(
            math.ceil((1.2 * max_width / tolerance) ** 2), 32
        )
        landmarks = (
            min(target_landmarks, MAX_LANDMARKS)
            if landmarks < MAX_LANDMARKS
            else target_landmarks
        )
    return _compute_score_intervals(sums_over_pairs(weighted, dim, EUCLIDEAN), "")


def nearest_silhouettes(members: DataFrame, dim: int) -> DataFrame:
    """Return each member's exact Euclidean ``a``, ``b_nearest`` and ``s_nearest``.

    A member is compared only with its own cluster and the few candidate clusters whose centroids
    are close enough to be the nearest. With k balanced clusters, this evaluates about 1/k of all
    pairs per candidate. Falls back to all pairs if there are too many centroids to broadcast.
    """
    weighted = _with_unit_weights(members, ())
    clusters = build_cluster_cells(members, dim)
    if clusters.isLocal():
        sums = sum_distances_to_nearby_clusters(weighted, clusters.toArrow(), dim)
    else:
        sums = sums_over_pairs(weighted, dim, EUCLIDEAN)
    a = _mean_distances_sql()["a"]
    b = _mean_distances_sql()["nearest"]
    score_exprs = f"{a} AS a", f"{b} AS b_nearest", f"{_score_sql(a, b)} AS s_nearest"
    return sums.selectExpr("point_id", "cluster_no", *score_exprs)


def cluster_silhouettes(samples: DataFrame) -> DataFrame:
    """Eagerly aggregate ``silhouette_samples`` into each cluster's ``n_points`` and mean scores."""
    clusters = samples.groupBy("cluster_no").agg(
        F.expr("count(*) AS n_points"),
        F.expr("avg(s_pooled) AS s_pooled"),
        F.expr("avg(s_nearest) AS s_nearest"),
    )
    return materialize(clusters, len(clusters.columns))


def _with_unit_weights(members: DataFrame, by: Sequence[str]) -> DataFrame:
    return members.selectExpr(*by, "point_id", "cluster_no", "1L AS weight", "features")


def _build_closed_form_cells(
    members: DataFrame, dim: int, metric: str, by: Sequence[str]
) -> DataFrame | None:
    """Return cells that give exact closed-form sums for the ungrouped squared metric, else None."""
    validate_metric(metric)
    return build_cluster_cells(members, dim) if metric == SQUARED and not by else None


def _compute_scores(
    weighted: DataFrame,
    cells: DataFrame | None,
    dim: int,
    metric: str,
    by: Sequence[str],
) -> DataFrame:
    if cells is None:
        sums = sums_over_pairs(weighted, dim, metric, by)
    else:
        sums = sum_distances_to_cells(weighted, cells, dim, metric)
    mean_exprs = _mean_distances_sql()
    distance_exprs = f"{mean_exprs['a']} AS a", *(
        f"{mean_exprs[form]} AS b_{form}" for form in FORMS
    )
    keys = *by, "point_id", "cluster_no", "weight", "n_clusters"
    score_exprs = (f"{_score_sql('a', f'b_{form}')} AS s_{form}" for form in FORMS)
    return sums.selectExpr(*keys, *distance_exprs).selectExpr("*", *score_exprs)


def _estimate_duplicate_pairs(members: DataFrame, by: Sequence[str]) -> float:
    """Estimate how many pairs deduplication would save, comparing vectors by hash."""
    n_distinct_sql = "count(DISTINCT xxhash64(cluster_no, features))"
    groups = members.groupBy(*by).agg(
        F.expr(f"(pow(count(*), 2) - pow({n_distinct_sql}, 2)) / 2 AS n")
    )
    (n_pairs,) = groups.selectExpr("coalesce(sum(n), 0D)").first()
    return n_pairs


def _score_deduplicated(
    members: DataFrame, dim: int, metric: str, by: Sequence[str]
) -> DataFrame:
    """Score each cluster's distinct vectors, weighted by count, and join back to the members."""
    dedup_keys = [*by, "cluster_no", "features"]
    checkpointed = checkpoint(members.select("point_id", *dedup_keys))
    vector_counts = checkpointed.groupBy(*dedup_keys).agg(F.expr("count(*) AS weight"))
    deduplicated = checkpoint(
        vector_counts.withColumn("point_id", F.monotonically_increasing_id())
    )
    scores = _compute_scores(deduplicated, None, dim, metric, by).drop("weight")
    # Force sort-merge joins: Spark underestimates array sizes and would broadcast either side.
    vectors = deduplicated.select("point_id", "features").hint("merge")
    vector_scores = scores.join(vectors, "point_id").drop("point_id").hint("merge")
    salts = plan_salts_from_counts(deduplicated, dedup_keys, "weight")
    return salted_join(
        checkpointed, vector_scores, dedup_keys, "point_id", salts=salts
    ).select(*scores.columns)


def _compute_score_intervals(sums: DataFrame, low_prefix: str) -> DataFrame:
    """Compute lower and upper bounds on each cluster's mean scores.

    A score increases with b and decreases with a, so each bound pairs opposite bounds of a and b.
    """
    low = _mean_distances_sql(low_prefix)
    high = _mean_distances_sql()
    bound_exprs = []
    for form in FORMS:
        bound_exprs.append(
            f"avg({_score_sql(high['a'], low[form])}) - {ROUNDING_TOLERANCE} AS {form}_low"
        )
        bound_exprs.append(
            f"avg({_score_sql(low['a'], high[form])}) + {ROUNDING_TOLERANCE} AS {form}_high"
        )
    clusters = sums.groupBy("cluster_no").agg(
        F.expr("count(*) AS n_points"), *map(F.expr, bound_exprs)
    )
    return materialize(clusters, len(clusters.columns))


def _mean_distances_sql(prefix: str = "") -> dict[str, str]:
    """Build the SQL for a and both forms of b from the distance columns named with ``prefix``."""
    return {
        "a": f"try_divide({prefix}own_sum, own_size - 1)",
        "pooled": f"try_divide({prefix}other_sum, other_size)",
        "nearest": f"IF(n_clusters > 1, {prefix}least_mean, NULL)",
    }


def _score_sql(a: str, b: str) -> str:
    return f"""CASE
        WHEN {b} IS NULL THEN NULL
        WHEN {a} IS NULL OR {a} = {b} THEN 0D
        ELSE ({b} - {a}) / greatest({a}, {b}) END"""
