"""Tests for seeding, reassignment and resumable fitting with centroids stored in a DataFrame."""

import logging

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

import clustermill as cm
from clustermill.operators import skew, table_lloyd, table_seeding
from clustermill.operators.sampling import large_weighted_sample, weighted_sample
from clustermill.session import configured, create_small_df
from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_column, make_points_df


def make_centroids_df(spark, centroids):
    return create_small_df(
        spark, enumerate(centroids), "cluster_no bigint, centroid array<double>"
    )


def assert_nearest(assigned_df, points, centroids):
    squared_distances = plain.sequential_squared_distances(points, centroids)
    actual = assigned_df.toArrow().sort_by("point_id")
    assert_array_equal(actual["cluster_no"], squared_distances.argmin(axis=1))
    assert_array_equal(actual["distance"], np.sqrt(squared_distances.min(axis=1)))


@pytest.fixture
def n_searched(caplog):
    caplog.set_level(logging.INFO, "clustermill")
    return lambda: [
        record.args[0] for record in caplog.records if "left to search" in record.msg
    ][-1]


def test_most_points_skip_search_after_centroid_update(spark, n_searched):
    points = plain.make_blobs(6_000, 3, seed=1)
    clusters = plain.pairwise_distances(points, points[:600]).argmin(axis=1)
    updated_centroids = np.array(
        [points[clusters == i].mean(axis=0) for i in range(600)]
    )
    assigned_df = cm.reassign(
        make_points_df(spark, points, clusters),
        make_centroids_df(spark, updated_centroids),
        3,
    )
    assert_nearest(assigned_df, points, updated_centroids)
    assert 0 < n_searched() < 0.1 * len(points)


def test_reassign_handles_ties_skew_and_invalid_cluster_ids(spark, monkeypatch):
    centroids, points = np.split(plain.make_blobs(1_200, 2, seed=2).round(), [300])
    centroids[10:30], points[::3] = centroids[5], centroids[5] + 1
    # Start from the highest tied cluster id, then overwrite some with wrong, unknown or null ids.
    clusters = list(
        299 - plain.sequential_squared_distances(points, centroids[::-1]).argmin(axis=1)
    )
    clusters[:300] = [7, 999, None] * 100
    points_df = make_points_df(spark, points, clusters).selectExpr(
        "*", "-point_id AS centroid"
    )
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assigned_df = cm.reassign(
            points_df, make_centroids_df(spark, [*centroids, None]), 2, n_rivals=4
        )
    assert_nearest(assigned_df, points, centroids)
    assert collect_column(assigned_df, "centroid") == [-i for i in range(900)]


def test_few_high_dimensional_centroids_need_no_search(spark, n_searched):
    centroids, points = np.split(plain.make_blobs(53, 30, seed=3), [3])
    points_df = make_points_df(spark, points, [1] * 50)
    centroids_df = make_centroids_df(spark, centroids)
    assert_nearest(cm.reassign(points_df, centroids_df, 30), points, centroids)
    assert n_searched() == 0
    with pytest.raises(ValueError, match="empty"):
        cm.reassign(points_df, centroids_df.limit(0), 30)


def test_interrupted_fit_resumes_without_repeating_iterations(
    spark, tmp_path, monkeypatch
):
    points = plain.make_blobs(200, 2, seed=4)
    original_assign = table_lloyd._assigned
    calls = []
    points_df = make_points_df(spark, points)
    initial_centroids_df = make_centroids_df(spark, points[:90])

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        return original_assign(*args)

    monkeypatch.setattr(table_lloyd, "_assigned", fail_on_second_call)
    with pytest.raises(InterruptedError):
        cm.kmeans_from_table(points_df, initial_centroids_df, 2, folder=str(tmp_path))
    fit = cm.kmeans_from_table(points_df, initial_centroids_df, 2, folder=str(tmp_path))
    expected = plain.run_lloyd(points, points[:90])
    assert fit.rounds == expected.rounds == len(calls) - 2
    assert_allclose(
        collect_column(fit.clusters, "centroid", "cluster_no"), expected.centroids
    )
    with pytest.raises(ValueError, match="other points"):
        cm.kmeans_from_table(
            points_df.limit(9), initial_centroids_df, 2, folder=str(tmp_path)
        )


@pytest.mark.parametrize("size", [1, 700, 5_000])
def test_large_weighted_sample_matches_weighted_sample(spark, size):
    weight_expr = "CASE id % 9 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN 1e-300 ELSE id * id END AS w"
    df = spark.range(2_000).selectExpr("id AS point_id", weight_expr)
    assert_same_rows(
        large_weighted_sample(df, "w", size), weighted_sample(df, "w", size)
    )


def test_batched_seeding_cost_is_close_to_sequential_kmeans_plusplus(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    points = plain.make_blobs(4_000, 3, seed=5) * rng.lognormal(0, 0.5, (4_000, 1))
    points[::3] = points[0]
    monkeypatch.setattr(table_seeding, "SINGLE_DRAWS", 40)
    points_df = make_points_df(spark, points)
    plusplus_ids, coalesced_ids, random_ids = (
        collect_column(
            cm.draw_start_table(df, 150, 3, seeding), "cluster_no", "cluster_no"
        )
        for df, seeding in [
            (points_df, "plusplus"),
            (points_df.coalesce(1), "plusplus"),
            (points_df, "random"),
        ]
    )
    assert (
        plusplus_ids == coalesced_ids
        and len(np.unique(points[plusplus_ids], axis=0)) == len(set(random_ids)) == 150
    )

    def compute_cost(centroids):
        return plain.pairwise_distances(points, centroids).min(axis=1).sum()

    sequential_cost = np.mean(
        [compute_cost(plain.init_kmeans_plusplus(points, 150, rng)) for _ in range(10)]
    )
    assert (
        compute_cost(points[plusplus_ids])
        < 1.25 * sequential_cost
        < 0.7 * compute_cost(points[random_ids])
    )


def test_seeding_stops_when_distinct_vectors_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(table_seeding, "SINGLE_DRAWS", 3)
    points_df = make_points_df(spark, [i % 6 for i in range(60)])
    initial_centroids_df = cm.draw_start_table(points_df, 40, 1)
    assert collect_column(initial_centroids_df, "centroid", "centroid") == [
        [i] for i in range(6)
    ]
    assert cm.draw_start_table(points_df.limit(0), 40, 1).isEmpty()
    assert cm.draw_start_table(points_df.limit(0), 40, 1, "random").isEmpty()
