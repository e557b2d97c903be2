"""Tests for nearest-neighbour search, cluster similarity and silhouettes with candidate-pair pruning."""

import logging

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

import clustermill as cm
from clustermill import session
from clustermill.operators import search, separation, silhouette, zones
from clustermill.session import create_small_df
from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_column, make_points_df

SCATTER_SCHEMA = "part string, cluster_no int, centroid array<double>, scatter double, sq_scatter double"


@pytest.fixture
def pairs_met(caplog):
    caplog.set_level(logging.INFO, "clustermill")
    return lambda: [
        record.args[0] for record in caplog.records if "pairs" in record.msg
    ][-1]


def collect_neighbour_ids(neighbours_df, n_neighbours):
    return np.reshape(
        [row.neighbour_id for row in sorted(neighbours_df.collect())],
        (-1, n_neighbours),
    )


def test_saved_index_finds_exact_neighbours_and_prunes_pairs(
    spark, tmp_path, monkeypatch, pairs_met
):
    monkeypatch.setattr(search, "MIN_ZONED_CENTROIDS", 8)
    points, queries = np.split(plain.make_blobs(15_600, 4, seed=1).round(1), [15_000])
    points[::3], queries[:200], queries[-1] = points[7], points[7], 1e6
    points_df = make_points_df(spark, points).selectExpr(
        "*", "string(-point_id) AS cluster_no"
    )
    cm.save_index(cm.build_index(points_df, 4, max_neighbours=5), tmp_path)
    index = cm.load_index(spark.newSession(), tmp_path)
    assert index.spares.count() == 15_000 - index.points.count() > 4_990

    neighbours_df = cm.nearest_neighbours(
        make_points_df(index.points.sparkSession, queries), index
    ).cache()
    expected = plain.sequential_squared_distances(queries, points).argsort(
        kind="stable"
    )[:, :5]
    assert_array_equal(collect_neighbour_ids(neighbours_df, 5), expected)
    assert neighbours_df.where("cluster_no != string(-neighbour_id)").isEmpty()
    assert pairs_met() < 0.1 * len(points) * len(queries)
    neighbours_df.unpersist()
    with pytest.raises(ValueError, match="1 to 5"):
        cm.nearest_neighbours(points_df, index, 6)


def test_skewed_zones_are_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(zones, "TILE_ROWS", 100)
    points_df = spark.range(900).selectExpr(
        "id AS point_id", "IF(id % 3 = 0, 0, int(id % 20)) AS zone"
    )
    zone_sizes = dict(points_df.groupBy("zone").count().collect())

    def count_tile_rows(queries, points):
        return type(queries).from_pydict(
            {"n": [queries.num_rows], "m": [points.num_rows]}
        )

    queries_df = points_df.selectExpr("point_id", "array(0, 1) AS zones")
    tiles, n_pairs = zones.cogroup_by_zone(
        queries_df, points_df, zone_sizes, count_tile_rows, "n bigint, m bigint"
    )
    tiles = np.array(tiles.collect())
    assert tiles.prod(axis=1).sum() == n_pairs == 900 * (zone_sizes[0] + zone_sizes[1])
    assert tiles.max() < 140


@pytest.mark.parametrize("n_points", [0, 3, 120])
def test_search_handles_tiles_with_fewer_points_than_requested_neighbours(
    spark, monkeypatch, n_points
):
    monkeypatch.setattr(zones, "TILE_ROWS", 6)
    queries, points = np.split(plain.make_blobs(20 + n_points, 2, seed=2).round(), [20])
    index = cm.build_index(make_points_df(spark, points), 2, max_neighbours=5)
    neighbours_df = cm.nearest_neighbours(make_points_df(spark, queries), index)
    expected = plain.sequential_squared_distances(queries, points).argsort(
        kind="stable"
    )[:, :5]
    assert_array_equal(
        collect_neighbour_ids(neighbours_df, 1).ravel(), expected.ravel()
    )


def test_assign_to_table_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch
):
    centroids, points = np.split(plain.make_blobs(900, 3, seed=3).round(), [600])
    cluster_ids = 10**12 - np.arange(600)
    rows = [*zip(cluster_ids, centroids, strict=True), (1, [np.nan] * 3), (2, None)]
    centroids_df = create_small_df(
        spark, rows, "cluster_no bigint, centroid array<double>"
    )
    queries_df = make_points_df(spark, points)
    with pytest.raises(ValueError, match="empty"):
        cm.assign_to_table(queries_df, centroids_df.where("cluster_no < 3"), 3)
    with monkeypatch.context() as patch:
        patch.setattr(
            search, "build_index", lambda *_: pytest.fail("indexed a small table")
        )
        broadcast_result = cm.assign_to_table(queries_df, centroids_df, 3)
    expected = plain.sequential_squared_distances(points, centroids[::-1]).argmin(
        axis=1
    )
    assert_array_equal(
        collect_column(broadcast_result, "cluster_no"), cluster_ids[::-1][expected]
    )
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 1_000)
    assert_same_rows(cm.assign_to_table(queries_df, centroids_df, 3), broadcast_result)


def test_kmeans_matches_brute_force_when_centroids_are_too_large_to_broadcast(
    spark, monkeypatch
):
    points = plain.make_blobs(400, 2, seed=8)
    initial_centroids = np.vstack(
        [plain.run_lloyd(points, points[:40]).centroids, [1e3, 1e3]]
    )
    centroids_df = make_points_df(spark, initial_centroids).selectExpr(
        "3 * point_id cluster_no", "features centroid"
    )
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 100)
    fit = cm.kmeans_from_table(make_points_df(spark, points), centroids_df, 2)
    expected = plain.run_lloyd(points, initial_centroids)
    assert (fit.rounds, fit.costs[-1]) == (
        expected.rounds,
        pytest.approx(expected.cost),
    )
    assert_allclose(
        collect_column(fit.clusters, "centroid", "cluster_no"), expected.centroids
    )
    cluster_ids = collect_column(fit.clusters, "cluster_no", "cluster_no")
    assert cluster_ids == [3 * i for i in range(len(initial_centroids) - 1)]


def test_cluster_similarity_is_exact_and_prunes_pairs_for_50k_clusters(
    spark, pairs_met
):
    centroids = plain.make_blobs(50_000, 4, seed=4)
    scatters = np.random.default_rng(4).lognormal(-2, 0.4, 50_000)
    sample_ids = np.arange(0, 50_000, 123)
    # Make a third of the clusters duplicates of each other. None of them are in sample_ids.
    centroids[1::3], scatters[1::3] = centroids[0] + 0.1, 0.2
    rows = (
        ("", i, centroids[i], scatter, scatter**2) for i, scatter in enumerate(scatters)
    )
    similarity_pdf = separation.cluster_similarity(
        create_small_df(spark, rows, SCATTER_SCHEMA), 4
    ).toPandas()
    assert len(similarity_pdf) == 100_000 and pairs_met() < 0.1 * 50_000**2

    distances = np.sqrt(
        plain.sequential_squared_distances(centroids[sample_ids], centroids)
    )
    distances[np.arange(len(sample_ids)), sample_ids] = np.inf
    for metric, power in [("euclidean", 1), ("sqeuclidean", 2)]:
        ratios = (
            scatters[sample_ids, None] ** power + scatters**power
        ) / distances**power
        actual = (
            similarity_pdf[similarity_pdf.metric == metric]
            .set_index("cluster_no")
            .loc[sample_ids]
        )
        assert_array_equal(actual.other_cluster, ratios.argmax(axis=1))
        assert_allclose(actual.ratio, ratios.max(axis=1))
    duplicates = similarity_pdf[similarity_pdf.cluster_no % 3 == 1]
    assert duplicates.ratio.isna().all()
    assert_array_equal(
        duplicates.other_cluster, np.where(duplicates.cluster_no == 1, 4, 1)
    )


def test_branch_and_bound_matches_all_pairs_with_ties_small_groups_and_null_keys(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    centroids = rng.integers(0, 14, (500, 2)).astype(float)
    scatters = rng.choice([0, 1, 1, 1, 2, 40], 500, p=[0.3, 0.2, 0.2, 0.2, 0.09, 0.01])
    group_keys = ["alone", "pair", "pair", *rng.choice(["a", "b", None], 497)]
    rows = zip(
        group_keys, range(-99, 401), centroids, scatters, scatters**2, strict=True
    )
    scatter_df = create_small_df(spark, rows, SCATTER_SCHEMA)
    expected = separation.cluster_similarity(scatter_df, 2, ["part"]).toArrow()
    monkeypatch.setattr(separation, "CLUSTERS_PER_BLOCK", 10)
    monkeypatch.setattr(zones, "TILE_ROWS", 20)
    assert_same_rows(separation.cluster_similarity(scatter_df, 2, ["part"]), expected)


def test_nearest_silhouettes_are_exact_and_prune_distant_clusters(
    spark, monkeypatch, pairs_met
):
    points = plain.make_blobs(2_500, 3, seed=6).round(1)
    points[1_700:] = points[20]
    clusters = plain.pairwise_distances(points, points[:80]).argmin(axis=1) * 2 - 9
    clusters[:4], points[clusters == 11] = [500, 501, 502, 502], points[9]
    monkeypatch.setattr(zones, "TILE_ROWS", 50)
    clustered_df = make_points_df(spark, points, clusters)
    scores_df = cm.nearest_silhouettes(clustered_df, 3)
    assert_allclose(
        collect_column(scores_df, "s_nearest"),
        plain.compute_silhouettes(points, clusters)[1],
        atol=1e-12,
    )
    assert pairs_met() < 0.1 * len(points) ** 2
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 0)
    assert_same_rows(cm.nearest_silhouettes(clustered_df, 3), scores_df)


@pytest.mark.parametrize(
    "shape, tolerance",
    [("round", 0.02), ("heavy_tails", 0.05), ("copies", 0.05), ("wide", 0.01)],
)
def test_intervals_contain_exact_silhouette(spark, monkeypatch, shape, tolerance):
    rng = np.random.default_rng(7)
    clusters = np.repeat([0, 1, 2, 3], [2_000, 900, 99, 1])
    dim = 30 if shape == "wide" else 3
    points = rng.normal(size=(len(clusters), dim)) + clusters[:, None]
    if shape == "heavy_tails":
        points *= rng.standard_cauchy((len(clusters), 1))
    elif shape == "copies":
        points[:1_500], points[2_000:2_900] = points[0], points[2_000]
    if shape != "wide":
        monkeypatch.setattr(
            silhouette, "sums_over_pairs", lambda *_: pytest.fail("compared pairs")
        )
    pooled, nearest = plain.compute_silhouettes(points, clusters)
    rows = cm.silhouette_intervals(
        make_points_df(spark, points, clusters), dim, tolerance
    ).collect()
    assert len(rows) == 4
    for row in rows:
        in_cluster = clusters == row.cluster_no
        assert row.n_points == in_cluster.sum()
        assert (
            row.pooled_low
            <= pooled[in_cluster].mean()
            <= row.pooled_high
            <= row.pooled_low + tolerance
        )
        assert row.nearest_low <= nearest[in_cluster].mean() <= row.nearest_high
        assert row.nearest_high - row.nearest_low <= tolerance


def test_single_cluster_and_empty_input_have_no_nearest_scores_or_intervals(spark):
    clustered_df = make_points_df(spark, range(100), [5] * 100)
    assert cm.silhouette_intervals(clustered_df, 1).collect() == [
        (5, 100, None, None, None, None)
    ]
    assert min(cm.nearest_silhouettes(clustered_df, 1).collect()) == (
        0,
        5,
        50,
        None,
        None,
    )
    assert cm.silhouette_intervals(clustered_df.limit(0), 1).isEmpty()
    assert cm.nearest_silhouettes(clustered_df.limit(0), 1).isEmpty()
