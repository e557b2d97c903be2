"""Tests for Davies-Bouldin, silhouette and variance metrics on hand-computed examples and edge cases."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from clustermill import (
    cluster_scatter,
    davies_bouldin,
    estimate_silhouette,
    mean_silhouette,
    normalize,
    session,
    silhouette_samples,
)
from clustermill.operators import cells, distance_sums, separation, silhouette
from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_column, make_points_df


@pytest.fixture
def three_pairs(spark):
    points = np.array([[0, 0], [0, 2], [3, 4], [3, 8], [20, 0], [20, 6]], dtype=float)
    return make_points_df(spark, points, [-4, -4, 1, 1, 20, 20])


def indices(clustered_df, dim):
    return collect_column(
        davies_bouldin(cluster_scatter(clustered_df, dim), dim),
        "davies_bouldin",
        "metric",
    )


def test_davies_bouldin_matches_known_values(three_pairs):
    scatter = sorted(
        cluster_scatter(three_pairs, 2).select("scatter", "sq_scatter").collect()
    )
    assert scatter == [(1, 1), (2, 4), (3, 9)]
    assert indices(three_pairs, 2) == pytest.approx([0.439545, 0.112581], abs=1e-6)


@pytest.mark.parametrize(
    ("metric", "pooled", "nearest"),
    [("euclidean", 0.730025, 0.530192), ("sqeuclidean", 0.930269, 0.739143)],
)
def test_silhouette_matches_known_values(three_pairs, metric, pooled, nearest):
    row = mean_silhouette(three_pairs, 2, metric).first()
    assert tuple(row) == pytest.approx((6, 3, pooled, nearest), abs=1e-6)


def test_squared_nearest_silhouette_matches_mllib(three_pairs):
    vector_df = three_pairs.withColumn("features", array_to_vector("features"))
    expected = ClusteringEvaluator(predictionCol="cluster_no").evaluate(vector_df)
    actual = mean_silhouette(three_pairs, 2, "sqeuclidean").first()
    assert actual.s_nearest == pytest.approx(expected)


def test_scores_are_null_for_single_cluster(spark):
    clustered_df = make_points_df(spark, [0, 2], [5, 5])
    assert indices(clustered_df, 1) == [None, None]
    for metric, cohesion in [("euclidean", 2.0), ("sqeuclidean", 4.0)]:
        scores = silhouette_samples(clustered_df, 1, metric).drop("point_id").collect()
        assert set(scores) == {(5, 1, cohesion, None, None, None, None)}


def test_coincident_centroids_rank_most_similar_despite_rounding_error(spark):
    clustered_df = normalize(
        make_points_df(spark, [-1, 1, -2, 2, 9, 11.7], [0, 0, 1, 1, 2, 2]), 1
    )
    similarity_df = separation.cluster_similarity(cluster_scatter(clustered_df, 1), 1)
    rows = sorted(similarity_df.filter("metric = 'euclidean'").drop("metric").collect())
    assert rows == [(0, 1, None), (1, 0, None), (2, 1, pytest.approx(3.35 / 10.35))]
    assert indices(clustered_df, 1) == [None, None]


def test_silhouette_is_zero_for_singleton_and_identical_clusters(spark):
    scores_df = silhouette_samples(make_points_df(spark, [0, 2, 10], [0, 0, 1]), 1)
    scores = sorted(scores_df.select("point_id", "a", "s_pooled").collect())
    assert scores == [(0, 2, 0.8), (1, 2, 0.75), (2, None, 0)]
    identical_df = make_points_df(spark, [0.1] * 10, [0] * 3 + [1] * 7)
    for metric in ("euclidean", "sqeuclidean"):
        assert tuple(mean_silhouette(identical_df, 1, metric).first()) == (10, 2, 0, 0)


def test_scores_match_brute_force_without_broadcast(spark, monkeypatch):
    rng = np.random.default_rng(4)
    clusters = np.minimum(rng.integers(0, 15, 600), 10) * 3
    points = rng.normal(size=(600, 3)).round(1) + clusters[:, None] / 10
    clustered_df = make_points_df(spark, points, clusters)
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 0)
    monkeypatch.setattr(separation, "CLUSTERS_PER_BLOCK", 4)
    monkeypatch.setattr(distance_sums, "MAX_BLOCK", 70)

    expected = [
        plain.davies_bouldin(points, clusters, m) for m in ("euclidean", "sqeuclidean")
    ]
    assert_allclose(indices(clustered_df, 3), expected)
    for metric in ("euclidean", "sqeuclidean"):
        scores = sorted(silhouette_samples(clustered_df, 3, metric).collect())
        actual = [(row.s_pooled, row.s_nearest) for row in scores]
        assert_allclose(
            np.transpose(actual), plain.compute_silhouettes(points, clusters, metric)
        )


@pytest.mark.parametrize("copies_worth_packing", [1, 1_000])
def test_tiled_silhouettes_match_brute_force_for_whole_and_split_clusters(
    spark, monkeypatch, copies_worth_packing
):
    clusters = np.repeat(np.arange(24), [1, 9, 30, 1_400, 2, 1, *range(3, 21)])
    points = (
        np.random.default_rng(5).normal(size=(len(clusters), 3)) + clusters[:, None] / 9
    )
    monkeypatch.setattr(distance_sums, "MIN_BLOCK", 700)
    monkeypatch.setattr(distance_sums, "COPIES_WORTH_PACKING", copies_worth_packing)
    scores = sorted(
        silhouette_samples(make_points_df(spark, points, clusters), 3).collect()
    )
    actual = [(row.s_pooled, row.s_nearest) for row in scores]
    assert_allclose(np.transpose(actual), plain.compute_silhouettes(points, clusters))
    assert {row.n_clusters for row in scores} == {24}


def test_linear_time_silhouettes_never_fall_back_to_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(7)
    clusters = np.minimum(rng.integers(0, 9, 1_500), 5)
    points = rng.normal(size=(1_500, 3)) * (clusters[:, None] > 0) + clusters[:, None]
    clustered_df = make_points_df(spark, points, clusters)
    monkeypatch.setattr(
        silhouette, "sums_over_pairs", lambda *_: pytest.fail("compared all pairs")
    )
    expected_estimate = estimate_silhouette(clustered_df, 3, landmarks=16)
    expected_squared = silhouette_samples(clustered_df, 3, "sqeuclidean").toArrow()

    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 0)
    monkeypatch.setattr(cells, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(distance_sums, "MAX_BLOCK", 400)
    monkeypatch.setattr(distance_sums, "CELLS_PER_BLOCK", 5)
    assert_same_rows(
        estimate_silhouette(clustered_df, 3, landmarks=16), expected_estimate
    )
    assert_same_rows(
        silhouette_samples(clustered_df, 3, "sqeuclidean"), expected_squared
    )


@pytest.mark.parametrize("shape", ["heavy_tails", "mostly_copies", "wide", "nested"])
def test_silhouette_estimate_is_accurate_on_edge_case_distributions(spark, shape):
    rng = np.random.default_rng(6)
    clusters = np.repeat([0, 1, 2, 3], [2500, 1400, 99, 1])
    dim = 40 if shape == "wide" else 8
    points = rng.normal(size=(len(clusters), dim)) + clusters[:, None] / 3
    if shape == "heavy_tails":
        points *= rng.standard_cauchy((len(clusters), 1))
    elif shape == "mostly_copies":
        points[:2000] = points[0]
    elif shape == "nested":
        points[clusters > 0] /= 1000
    pooled, nearest = plain.compute_silhouettes(points, clusters)
    for row in estimate_silhouette(
        make_points_df(spark, points, clusters), dim
    ).collect():
        in_cluster = clusters == row.cluster_no
        expected = (
            in_cluster.sum(),
            pooled[in_cluster].mean(),
            nearest[in_cluster].mean(),
        )
        assert row[1:] == pytest.approx(expected, abs=0.01)


def test_variance_explained_is_null_for_constant_feature(spark):
    clustered_df = make_points_df(
        spark, [[value, 0.1] for value in (0.0, 2.0, 4.0, 10.0)], [0, 0, 0, 1]
    )
    assert sorted(separation.variance_explained(clustered_df).collect()) == [
        (0, 8, 48, pytest.approx(6 / 7)),
        (1, 0, 0, None),
    ]
