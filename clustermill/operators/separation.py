"""Cluster compactness and separation metrics, including the Davies-Bouldin index (1979).

``by`` lists the columns that identify each clustering, so that one job can score several at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.kernels import EUCLIDEAN, SQUARED
from clustermill.operators.batches import PointBatches
from clustermill.operators.lloyd import Fit, measure
from clustermill.operators.overlaps import worst_overlaps
from clustermill.operators.profiling import feature_stats
from clustermill.operators.skew import join_summary
from clustermill.session import materialize, create_small_df

# Clusterings with up to this many clusters are collected into one array for pairwise comparison.
CLUSTERS_PER_BLOCK = 512

# A centroid's rounding tolerance, relative to its norm plus its scatter. Centroids within their
# combined tolerance are treated as coincident.
COINCIDENCE_TOLERANCE = 1e-13


def cluster_means(members: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's size (``n_points``) and mean vector (``centroid``)."""
    return members.groupBy(*by, "cluster_no").agg(
        F.expr("count(*) AS n_points"),
        F.expr(vectors.aggregate_elementwise("avg", "features", dim) + " AS centroid"),
    )


def cluster_scatter(
    members: DataFrame, dim: int, by: Sequence[str] = (), means: DataFrame | None = None
) -> DataFrame:
    """Return ``cluster_means`` with ``scatter`` and ``sq_scatter`` columns added.

    These are the members' mean distance and mean squared distance to their centroid. The result is
    computed eagerly in two passes, or in one if ``means`` is provided. Cache ``members`` if it is
    expensive to recompute.
    """
    keys = [*by, "cluster_no"]
    width = dim + len(keys) + 3
    means = materialize(
        cluster_means(members, dim, by) if means is None else means, width
    )
    sq_distance_sql = vectors.squared_distance("features", "centroid", dim)
    scatter = (
        join_summary(members.select(*keys, "point_id", "features"), means, keys, width)
        .selectExpr(*keys, f"{sq_distance_sql} AS squared")
        .groupBy(*keys)
        .agg(
            F.expr("avg(sqrt(squared)) AS scatter"),
            F.expr("avg(squared) AS sq_scatter"),
        )
    )
    return materialize(means.join(scatter, keys), width)


def compute_scatter_per_fit(points: PointBatches, fits: Sequence[Fit]) -> DataFrame:
    """Compute ``cluster_scatter`` for each fit's final assignment in one pass, keyed by ``fit_no``."""
    means_by_fit = [fit.last.centroids.copy() for fit in fits]
    for fit, means in zip(fits, means_by_fit, strict=True):
        means[fit.last.sizes > 0] = fit.last.means
    rows = []
    for fit_no, step in enumerate(
        measure(points, [fit.model for fit in fits], means_by_fit)
    ):
        columns = (
            step.sizes,
            means_by_fit[fit_no],
            step.mean_costs(EUCLIDEAN),
            step.mean_costs(SQUARED),
        )
        clusters = enumerate(zip(*columns, strict=True))
        rows += [
            (fit_no, cluster_no, *values)
            for cluster_no, values in clusters
            if values[0]
        ]
    return create_small_df(
        points.spark,
        rows,
        """fit_no int, cluster_no int, n_points bigint, centroid array<double>,
        scatter double, sq_scatter double""",
    )


def cluster_similarity(
    scatter: DataFrame, dim: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each cluster's most similar ``other_cluster`` and their ``ratio``, per ``metric``.

    ``scatter`` is the output of ``cluster_scatter``. The ratio is the sum of the two scatters
    divided by the distance between the centroids; ties go to the lowest cluster number. A coincident
    centroid ranks highest and gives a null ratio. Both columns are null if there is only one cluster.

    Large clusterings use branch and bound, which returns the same rows while comparing few pairs.
    """
    norm_sql = vectors.distance("centroid", [0.0] * dim, dim)
    tolerance_sql = f"{COINCIDENCE_TOLERANCE} * ({norm_sql} + scatter) AS blur"
    clusters = scatter.selectExpr(
        *by, "cluster_no", "centroid", "scatter", "sq_scatter", tolerance_sql
    )
    if _has_large_grouping(scatter, by):
        max_ratios = worst_overlaps(clusters, dim, by)
    else:
        max_ratios = _max_ratio_per_cluster(clusters, dim, by)
    return max_ratios.selectExpr(
        *by,
        "metric",
        "cluster_no",
        f"CAST(~worst.lowness AS {dict(scatter.dtypes)['cluster_no']}) AS other_cluster",
        "nullif(worst.ratio, double('inf')) AS ratio",
    )


def davies_bouldin(scatter: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_clusters`` and the ``davies_bouldin`` index per ``metric``. Lower is better.

    The index is the mean of the ``cluster_similarity`` ratios, or null if any ratio is null.
    """
    return (
        cluster_similarity(scatter, dim, by)
        .groupBy(*by, "metric")
        .agg(
            F.expr("int(count(*)) AS n_clusters"),
            F.expr("IF(count(ratio) = count(*), avg(ratio), NULL) AS davies_bouldin"),
        )
    )


def variance_explained(members: DataFrame) -> DataFrame:
    """Decompose each feature's sum of squares into ``within_ss`` and ``between_ss``.

    ``explained`` is the between-cluster fraction of the total, or null for a constant feature.
    """
    window_sql = "OVER (PARTITION BY feature_no)"
    grand_mean_sql = (
        f"sum(n_points * mean_value) {window_sql} / sum(n_points) {window_sql}"
    )
    means_equal_sql = f"min(mean_value) {window_sql} = max(mean_value) {window_sql}"
    return (
        feature_stats(members, ["cluster_no"])
        .selectExpr(
            "*",
            f"IF({means_equal_sql}, 0D, mean_value - {grand_mean_sql}) AS deviation",
        )
        .groupBy("feature_no")
        .agg(
            F.expr("sum(n_points * variance) AS within_ss"),
            F.expr("sum(n_points * deviation * deviation) AS between_ss"),
        )
        .selectExpr("*", "try_divide(between_ss, within_ss + between_ss) AS explained")
    )


def _has_large_grouping(scatter: DataFrame, by: Sequence[str]) -> bool:
    # Try head() first: on a local DataFrame it does not trigger a Spark job.
    if (
        len(scatter.select("cluster_no").head(CLUSTERS_PER_BLOCK + 1))
        <= CLUSTERS_PER_BLOCK
    ):
        return False
    return (
        not scatter.groupBy(*by)
        .count()
        .filter(F.col("count") > CLUSTERS_PER_BLOCK)
        .isEmpty()
    )


def _max_ratio_per_cluster(
    clusters: DataFrame, dim: int, by: Sequence[str]
) -> DataFrame:
    unpivot_sql = (
        f"stack(2, '{EUCLIDEAN}', scatter, '{SQUARED}', sq_scatter) AS (metric, spread)"
    )
    window_sql = f"OVER (PARTITION BY {', '.join([*by, 'metric'])})"
    others_sql = f"collect_list(struct(cluster_no, centroid, blur, spread)) {window_sql} AS others"
    with_others = clusters.selectExpr("*", unpivot_sql).selectExpr("*", others_sql)
    return with_others.selectExpr(
        *by, "metric", "cluster_no", f"{_max_ratio_sql(dim)} AS worst"
    )


def _max_ratio_sql(dim: int) -> str:
    """Build the SQL for a cluster's maximum ``ratio`` against the clusters in ``others``.

    A coincident centroid gives an infinite ratio. ``lowness`` is the bitwise complement of the
    other cluster's number, so ties go to the lowest number.
    """
    distance_sql = vectors.distance("centroid", "other.centroid", dim)
    pairs_sql = f"""transform(
        filter(others, other -> other.cluster_no != cluster_no),
        other -> named_struct('other', other, 'gap', {distance_sql}))"""
    ratio_sql = f"""CASE
        WHEN pair.gap <= blur + pair.other.blur THEN double('inf')
        WHEN metric = '{SQUARED}' THEN (spread + pair.other.spread) / pair.gap / pair.gap
        ELSE (spread + pair.other.spread) / pair.gap END"""
    sort_key_sql = (
        f"named_struct('ratio', {ratio_sql}, 'lowness', ~bigint(pair.other.cluster_no))"
    )
    return f"array_max(transform({pairs_sql}, pair -> {sort_key_sql}))"
