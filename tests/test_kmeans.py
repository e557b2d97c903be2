"""Tests for k-means on small datasets, checked against hand-computed or brute-force results."""

from datetime import UTC, datetime, timedelta
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from clustermill import Fit, Model, StopRule, assign, kmeans, kmeans_from
from clustermill.operators import batches
from clustermill.operators.bisecting import bisecting_kmeans
from clustermill.operators.durable import ResumableFit, refresh_weekly
from clustermill.operators.grouped import kmeans_per_group
from clustermill.operators.kmeans import (
    select_best_fit,
    fit_centroid_sets,
    weighted_kmeans,
)
from clustermill.operators.lloyd import advance, converge
from clustermill.operators.minibatch import minibatch_kmeans
from clustermill.operators.renumbering import max_weight_matching
from clustermill.session import create_small_df
from clustermill.sources.versioned import VersionedFolder
from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_column, make_points_df

SLOW_CONVERGING_POINTS = np.random.default_rng(5).exponential(size=(400, 2))
POOR_INITIAL_CENTROIDS = [[0.0, 0.0], [0.1, 0.0], [0.0, 0.2]]


@pytest.mark.parametrize(
    ("metric", "costs"), [("sqeuclidean", [56, 28, 28]), ("euclidean", [12, 12])]
)
def test_convergence_depends_on_metric(spark, metric, costs):
    fit = kmeans_from(
        make_points_df(spark, [0, 2, 10, 14, 30, 36]), [[0], [10], [30]], metric=metric
    )
    assert fit.costs == costs and fit.model.centroids.tolist() == [[1], [12], [33]]


def test_empty_clusters_are_dropped_and_the_rest_renumbered(spark):
    points_df = make_points_df(spark, [0, 0, 10, 12])
    fit = kmeans_from(points_df, [[0], [0], [1e9], [10]])
    assert fit.model.centroids.tolist() == [[0], [11]]
    assert collect_column(assign(points_df, fit.model), "cluster_no") == [0, 0, 1, 1]


@pytest.mark.parametrize("seeding", ["random", "plusplus", "portable"])
def test_invalid_vectors_are_counted_and_zero_cost_converges(spark, seeding):
    points_df = make_points_df(spark, [0, 5, None, [1.0, 2.0], [float("nan")]])
    fit = kmeans(points_df, 2, seeding=seeding)
    assert (fit.n_skipped, fit.rounds, fit.cost, sorted(fit.start_ids)) == (
        3,
        1,
        0,
        [0, 1],
    )


@pytest.mark.parametrize(
    "arguments",
    [{"k": 0}, {"k": 3}, {"metric": "cosine"}, {"seeding": "best"}, {"max_rounds": 0}],
    ids=str,
)
def test_invalid_arguments_are_rejected(spark, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        kmeans(make_points_df(spark, [0, 5, None]), **({"k": 2, "dim": 1} | arguments))


def test_fit_stops_at_max_rounds_and_shuffle_merge_matches_driver_merge(
    spark, monkeypatch
):
    points_df = make_points_df(spark, SLOW_CONVERGING_POINTS)
    stop_rule = StopRule(max_rounds=2)
    driver_fit = kmeans_from(points_df, POOR_INITIAL_CENTROIDS, stop=stop_rule)
    monkeypatch.setattr(batches, "MAX_UNMERGED_VALUES", 0)
    shuffle_fit = kmeans_from(points_df, POOR_INITIAL_CENTROIDS, stop=stop_rule)
    assert driver_fit.rounds == shuffle_fit.rounds == 2
    assert_allclose(shuffle_fit.last.totals, driver_fit.last.totals)


def test_fit_survives_cache_eviction(spark):
    fit = Fit(Model.of(POOR_INITIAL_CENTROIDS), stop=StopRule(max_rounds=2))
    points_df = make_points_df(spark, SLOW_CONVERGING_POINTS)
    with batches.CachedPoints(points_df, 2) as cached_points:
        advance(cached_points, [fit])
        spark.catalog.clearCache()
        converge(cached_points, [fit])
    assert (
        fit.costs == kmeans_from(points_df, POOR_INITIAL_CENTROIDS, stop=fit.stop).costs
    )


def test_select_best_fit_breaks_cost_ties_by_name(spark):
    centroid_sets = {"c": [[0], [10]], "b": [[11], [1]], "a": [[0], [99]]}
    assert (
        select_best_fit(
            fit_centroid_sets(make_points_df(spark, [0, 1, 10, 11]), centroid_sets)
        )
        == "b"
    )


def test_weights_are_equivalent_to_repeated_points(spark):
    weights = np.arange(len(SLOW_CONVERGING_POINTS)) % 4
    points_df = make_points_df(spark, SLOW_CONVERGING_POINTS).selectExpr(
        "*", "point_id % 4 AS copies"
    )
    fit = weighted_kmeans(points_df, "copies", Model.of(POOR_INITIAL_CENTROIDS))
    expected = plain.run_lloyd(
        np.repeat(SLOW_CONVERGING_POINTS, weights, axis=0), POOR_INITIAL_CENTROIDS
    )
    assert fit.rounds == expected.rounds
    assert_allclose(fit.model.centroids, expected.centroids)


def test_single_task_and_distributed_group_fits_match_brute_force(spark):
    lots = np.repeat([1, 2, 3, 4, 5], [200, 150, 47, 2, 1])
    points = SLOW_CONVERGING_POINTS + 50 * (lots == 2)[:, None]
    points_df = make_points_df(spark, [*points, [1.0, 1.0]], [*lots, None])
    points_df = points_df.withColumnRenamed("cluster_no", "lot")
    initial_centroids = [[0.0, 0.0], [0.0, 0.0], [2.0, 0.5], [0.5, 2.5]]
    fitted_df = kmeans_per_group(
        points_df, "lot", Model.of(initial_centroids), max_points_per_task=100
    )
    expected = []
    for lot in range(1, 6):
        clusters = plain.run_lloyd(points[lots == lot], initial_centroids).clusters
        expected += [
            (lot, cluster_no, (clusters == cluster_no).sum()) for cluster_no in clusters
        ]
    assert [row[1:] for row in sorted(fitted_df.collect())] == expected


def test_minibatch_leaves_centroid_of_empty_cluster_unchanged(spark):
    points = np.random.default_rng(2).normal(size=(4000, 1)) + np.tile(
        [[0], [20]], (2000, 1)
    )
    initial_model = Model.of([[5], [12], [1e6]])
    model = minibatch_kmeans(
        make_points_df(spark, points), initial_model, batch_size=500
    )
    assert_allclose(model.centroids, [[0], [20], [1e6]], atol=0.3)


def test_bisecting_splits_widest_gap_first_and_never_splits_duplicates(spark):
    leaves = sorted(
        bisecting_kmeans(make_points_df(spark, [0, 0, 1, 100, 100]), 1, k=7).collect()
    )
    paths = [row.path for row in leaves]
    assert paths[0] == paths[1] != paths[2] and paths[3] == paths[4]
    assert list(map(len, paths)) == [2, 2, 2, 1, 1] and {
        row.distance for row in leaves
    } == {0}


def test_each_bisecting_split_converges_on_all_points_of_its_parent(spark):
    leaves_df = bisecting_kmeans(
        make_points_df(spark, SLOW_CONVERGING_POINTS),
        2,
        k=3,
        stop=StopRule(tolerance=0),
    )
    paths = np.array(collect_column(leaves_df, "path"))
    for parent in {path[:depth] for path in paths for depth in range(len(path))}:
        children = [
            SLOW_CONVERGING_POINTS[np.char.startswith(paths, parent + side)]
            for side in "01"
        ]
        means = [child.mean(axis=0) for child in children]
        for side, child in enumerate(children):
            assert (plain.pairwise_distances(child, means).argmin(axis=1) == side).all()


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_unpacking_sliced_batch_respects_slice_bounds(binary):
    records = np.array([(i, 1, [i, -i]) for i in range(6)], batches._record_dtype(2))
    packed = pa.array(
        [records[start:end].tobytes() for start, end in [(0, 1), (1, 4), (4, 6)]],
        binary,
    )
    sliced = pa.record_batch({"packed": packed}).slice(1, 1)
    assert batches._records_from_packed(sliced, 2)["point_id"].tolist() == [1, 2, 3]


def test_max_weight_matching_returns_first_optimal_permutation():
    rng = np.random.default_rng(0)
    for _ in range(300):
        n_rows, n_columns = sorted(rng.integers(1, 6, size=2).tolist())
        weights = rng.integers(rng.choice([2, 4, 50]), size=(n_rows, n_columns))
        candidates = permutations(range(n_columns), n_rows)
        expected = max(
            candidates, key=lambda columns: weights[range(n_rows), columns].sum()
        )
        assert max_weight_matching(weights.tolist()) == list(expected)


def test_resumed_fit_skips_saved_rounds_and_ignores_partial_write(spark, tmp_path):
    points_df = make_points_df(spark, SLOW_CONVERGING_POINTS)
    folder = VersionedFolder(spark, tmp_path)
    fit_kwargs = {"metric": "euclidean", "scale": True, "stop": StopRule(max_rounds=3)}
    ResumableFit(spark, tmp_path).begin(
        points_df, POOR_INITIAL_CENTROIDS, pause_after=1, **fit_kwargs
    )
    saved_versions = folder.current()
    with pytest.raises(KeyboardInterrupt), folder.publish(2) as uncommitted_path:
        spark.range(1).write.parquet(uncommitted_path)
        raise KeyboardInterrupt

    with pytest.raises(ValueError, match="other points"):
        ResumableFit(spark, tmp_path).resume(points_df.filter("point_id > 0"))
    resumed_fit = ResumableFit(spark, tmp_path).resume(points_df)
    assert len(saved_versions) == 2 and folder.current()[:2] == saved_versions
    assert [version.number for version in folder.current()] == [0, 1, 2, 3]
    assert (
        resumed_fit.costs
        == kmeans_from(points_df, POOR_INITIAL_CENTROIDS, **fit_kwargs).costs
    )
    assert (
        ResumableFit(spark, tmp_path).resume(points_df.limit(0)).costs
        == resumed_fit.costs
    )
    with pytest.raises(ValueError, match="already holds a fit"):
        ResumableFit(spark, tmp_path).begin(points_df, POOR_INITIAL_CENTROIDS)


def test_weekly_refresh_resumes_after_last_stored_week(spark, tmp_path):
    monday = datetime(2025, 11, 3, tzinfo=UTC)
    weekly_values = [
        (week, value + 4.0 * week) for week in range(3) for value in (0, 1, 10, 11)
    ]
    scans_df = create_small_df(
        spark,
        [
            (scan_id, monday + timedelta(weeks=week), [value])
            for scan_id, (week, value) in enumerate(weekly_values)
        ]
        + [(99, None, [1e6])],
        "scan_id bigint, scanned_at timestamp, features array<double>",
    )
    first_run_df = refresh_weekly(scans_df.filter("scan_id < 8"), [[0], [10]], tmp_path)
    models_df = refresh_weekly(scans_df, [[-1], [-2]], tmp_path)
    assert len(VersionedFolder(spark, tmp_path).current()) == 3
    assert_same_rows(models_df.filter("week_start < '2025-11-17'"), first_run_df)
    centroids = [row.centroid[0] for row in sorted(models_df.collect())]
    assert centroids == [0.5, 10.5, 4.5, 14.5, 8.5, 18.5]


def test_weekly_refresh_with_late_arriving_scans_matches_full_recompute(
    spark, tmp_path
):
    monday = datetime(2025, 11, 3, tzinfo=UTC)
    initial_centroids = [[0], [10], [100]]
    initial_scans = [
        (0, 0),
        (0, 10),
        (0, 100),
        (1, 1),
        (1, 11),
        (2, 2),
        (2, 12),
        (2, 90),
    ]
    indexed_scans = enumerate([*initial_scans, (1, 95), (3, 3)])
    scans_df = create_small_df(
        spark,
        [
            (scan_id, monday + timedelta(weeks=week), [float(value)])
            for scan_id, (week, value) in indexed_scans
        ],
        "scan_id bigint, scanned_at timestamp, features array<double>",
    )
    folder = VersionedFolder(spark, tmp_path / "rerun")
    refresh_weekly(
        scans_df.filter(f"scan_id < {len(initial_scans)}"),
        initial_centroids,
        folder.path,
    )
    rerun_df = refresh_weekly(scans_df, initial_centroids, folder.path)
    assert_same_rows(
        rerun_df, refresh_weekly(scans_df, initial_centroids, tmp_path / "fresh")
    )
    assert len(folder.current()) == 3 + 3
    assert_same_rows(refresh_weekly(scans_df, initial_centroids, folder.path), rerun_df)
    assert len(folder.current()) == 3 + 3
