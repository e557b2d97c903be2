"""Check that pruned searches and fits give exactly the same results as brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from clustermill import Model, StopRule, assign, kmeans_from
from clustermill.functions import kernels, pruning
from clustermill.functions.pruning import NearestNeighbourSearch, ZoneIndex
from clustermill.operators import pruned_lloyd
from clustermill.operators.batches import CachedPoints
from clustermill.operators.durable import ResumableFit
from clustermill.operators.lloyd import Fit, converge
from clustermill.operators.pruned_lloyd import converge_pruned
from tests import brute_force as plain
from tests.helpers import collect_column, make_points_df


@st.composite
def tied_vectors(draw):
    """Generate vectors and queries on a coarse grid, with varying scale and offset."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    dim = draw(st.integers(1, 9))
    n_steps = draw(st.sampled_from([1, 2, 5, 1_000]))
    scale = draw(st.sampled_from([1e-30, 0.1, 1.0, 1e30]))
    offset = draw(st.sampled_from([0, 1e7]))
    sizes = draw(st.integers(1, 300)), draw(st.integers(1, 60))
    vectors, queries = (rng.integers(0, 2 * n_steps, (size, dim)) for size in sizes)
    return (vectors // 2 + offset) * scale, (queries / 2 + offset) * scale


@settings(max_examples=200, deadline=None, derandomize=True)
@given(tied_vectors(), st.integers(1, 7))
def test_tie_breaking_matches_brute_force(sample, n_neighbours):
    vectors, queries = sample
    sq_distances = plain.sequential_squared_distances(queries, vectors)
    index = ZoneIndex(vectors)
    search = NearestNeighbourSearch.of(index, queries)
    assert_array_equal(search.winners, sq_distances.argmin(axis=1))
    neighbours = index.nearest_few(queries, n_neighbours, np.full(len(queries), np.inf))
    assert_array_equal(
        neighbours.positions,
        sq_distances.argsort(kind="stable")[:, :n_neighbours].ravel(),
    )

    sq_distances[np.arange(len(queries)), search.winners] = np.inf
    assert (search.floors[index.owners].T <= np.sqrt(sq_distances) * (1 + 1e-12)).all()


def test_results_do_not_depend_on_matrix_size_limit(monkeypatch):
    vectors, queries = np.split(plain.make_blobs(900, 3, seed=1), [700])
    sq_distances = plain.sequential_squared_distances(queries, vectors)
    monkeypatch.setattr(pruning, "_MATRIX_VALUES", 200)
    index = ZoneIndex(vectors)
    assert_array_equal(index.nearest(queries), sq_distances.argmin(axis=1))
    neighbours = index.nearest_few(queries, 3, np.full(len(queries), np.inf))
    assert_array_equal(neighbours.squared, np.sort(sq_distances)[:, :3].ravel())
    assert index.nearest(queries[:0]).size == 0


def test_search_over_100k_centroids_prunes_over_90_percent_of_distances(spark):
    centroids, points = np.split(
        plain.make_blobs(100_400, 16, seed=2).round(1), [100_000]
    )
    centroids[50_000:51_000], points[:200] = centroids[:1_000], centroids[:200]
    expected = kernels.nearest(points, centroids)
    sq_distances = plain.sequential_squared_distances(points[150:250], centroids)
    assert_array_equal(expected[150:250], sq_distances.argmin(axis=1))
    assigned_df = assign(make_points_df(spark, points), Model(centroids))
    assert_array_equal(collect_column(assigned_df, "cluster_no"), expected)
    assert NearestNeighbourSearch.of(
        ZoneIndex(centroids), points
    ).n_distances < 0.1 * 100_000 * len(points)


@pytest.mark.parametrize("loses_cache", [False, True])
def test_pruned_fit_matches_unpruned_fit_in_every_round(
    spark, monkeypatch, loses_cache
):
    # Integer coordinates make ties common and every sum exact. Some initial centroids are
    # duplicates or have no points assigned.
    points = (4 * plain.make_blobs(6_000, 5, seed=3)).round()
    points[::3] = points[0]
    initial_model = Model(np.vstack([points[:600], points[:5] + 1e4]))
    stop_rule = StopRule(8, 0)
    points_df = (
        make_points_df(spark, points)
        .selectExpr("*", "point_id % 3 + 1 AS w")
        .coalesce(2)
    )
    if loses_cache:
        original_after_move = pruned_lloyd._after_move
        monkeypatch.setattr(
            pruned_lloyd,
            "_after_move",
            lambda previous, last: previous.rows.unpersist(True)
            and original_after_move(previous, last),
        )
    with CachedPoints(points_df, 5, "w") as cached_points:
        (expected_fit,) = converge(cached_points, [Fit(initial_model, stop=stop_rule)])
        pruned_fit = converge_pruned(cached_points, Fit(initial_model, stop=stop_rule))
    assert pruned_fit.rounds == expected_fit.rounds == 8
    for step, expected_step in zip(
        pruned_fit.history, expected_fit.history, strict=True
    ):
        assert_array_equal(step.centroids, expected_step.centroids)
        assert_allclose(step.totals, expected_step.totals)
    computed_fractions = [
        step.n_distances / len(step.centroids) / len(points)
        for step in pruned_fit.history
    ]
    # Round 6 resets the bounds and prunes using only the pivots.
    assert (
        max(computed_fractions) < 0.5
        and np.mean(computed_fractions[2:6]) < 0.6 * computed_fractions[6]
    )


def test_fits_prune_only_for_large_k_and_do_not_leak_cached_rdds(spark):
    points = plain.make_blobs(2_000, 2, seed=4)
    points_df = make_points_df(spark, points)
    n_cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    small_k_fit, large_k_fit = (kmeans_from(points_df, points[:k]) for k in (7, 512))
    assert (
        small_k_fit.last.n_distances is None
        and large_k_fit.last.n_distances < 0.1 * 512 * len(points)
    )
    assert_allclose(
        large_k_fit.model.centroids, plain.run_lloyd(points, points[:512]).centroids
    )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached
    assert kmeans_from(points_df.limit(0), points[:512]).model.k == 0


def test_resumed_fit_prunes_for_large_k(spark, tmp_path):
    points = plain.make_blobs(1_200, 2, seed=5)
    points_df = make_points_df(spark, points)
    n_cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    paused_fit = ResumableFit(spark, str(tmp_path)).begin(
        points_df, points[:512], pause_after=1
    )
    assert (
        paused_fit.rounds == 1
        and len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached
    )
    resumed_fit = ResumableFit(spark, str(tmp_path)).resume(points_df)
    assert resumed_fit.rounds > 1 and resumed_fit.last.n_distances < 0.2 * 512 * len(
        points
    )
    assert_allclose(
        resumed_fit.model.centroids, plain.run_lloyd(points, points[:512]).centroids
    )
