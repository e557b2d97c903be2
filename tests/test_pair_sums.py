"""Tests for the accuracy and computational cost of exact pairwise distance sums."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from clustermill.functions import kernels
from clustermill.operators import distance_sums, silhouette, skew
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_points_df


def make_single_cluster(points):
    ones = np.ones(len(points), dtype=int)
    table = pa.table(
        {
            "features": kernels.matrix_to_vectors(points),
            "weight": ones,
            "cluster_no": ones,
        }
    )
    return distance_sums._ClusterVectors(table, points.shape[1])


def make_members_df(spark, n_members, n_groups=1):
    return spark.range(n_members).selectExpr(
        f"id % {n_groups} AS lot_id",
        "id AS point_id",
        "int(id % 3) AS cluster_no",
        "1L AS weight",
        "array(double(id)) AS features",
    )


def count_tiles_per_task(members_df, by=()):
    tiles_df = distance_sums._replicate_to_tiles(members_df, by).selectExpr(
        "spark_partition_id() AS no", *by, "tile"
    )
    return [
        n_tiles for _, n_tiles in tiles_df.distinct().groupBy("no").count().collect()
    ]


def test_norms_are_not_recomputed_for_each_block_of_a_tile(monkeypatch):
    left, right = np.random.default_rng(1).normal(size=(2, 3_000, 4))
    row_counts = []
    original_squared_norms = kernels.squared_norms

    def spy_squared_norms(vectors):
        row_counts.append(len(vectors))
        return original_squared_norms(vectors)

    monkeypatch.setattr(kernels, "squared_norms", spy_squared_norms)
    totals = distance_sums._sum_pairwise_distances(
        make_single_cluster(left), make_single_cluster(right), "euclidean"
    )
    expected = plain.pairwise_distances(left, right, "euclidean")
    assert_allclose(
        np.hstack(totals).T, [expected.sum(axis=1), expected.sum(axis=0)], rtol=1e-12
    )
    assert sum(row_counts) < 2 * (len(left) + len(right))


@pytest.mark.parametrize("offset", [0, 1e9])
@pytest.mark.parametrize("remote", [0, 1e12, 1e200])
def test_sorted_block_distances_are_accurate_for_near_and_exact_duplicates(
    offset, remote
):
    rng = np.random.default_rng(2)
    anisotropic = rng.normal(size=(150, 3)) * [1e5, 1, 1e-3] + offset
    points = np.vstack(
        [
            anisotropic,
            anisotropic,
            anisotropic + 1e-4,
            np.repeat(anisotropic[:1], 40, axis=0),
        ]
    )
    points[-2:] += remote
    points = points[points[:, 0].argsort()]
    other_points = points[::2]
    actual = np.full((490, 245), np.nan)
    with np.errstate(over="ignore", invalid="ignore"):
        for row_block, col_block, sq_distances in kernels.iter_squared_distance_blocks(
            points, other_points, 8
        ):
            actual[8 * row_block :, 8 * col_block :][:8, :8] = sq_distances
        assert_allclose(
            actual, plain.pairwise_distances(points, other_points), rtol=1e-9, atol=0
        )


def test_large_tiles_get_dedicated_tasks_and_small_tiles_share_tasks(spark):
    assert set(
        count_tiles_per_task(make_members_df(spark, 600_000).drop("lot_id"))
    ) == {1}
    tiles_per_task = count_tiles_per_task(
        make_members_df(spark, 20_000, n_groups=1_000), ["lot_id"]
    )
    assert sum(tiles_per_task) == 1_000
    assert len(tiles_per_task) <= spark.sparkContext.defaultParallelism


def test_vectors_are_deduplicated_before_pairing_and_all_rows_are_scored(
    spark, monkeypatch
):
    def spy_sums_over_pairs(members_df, *args):
        assert members_df.count() == 6
        return distance_sums.sums_over_pairs(members_df, *args)

    monkeypatch.setattr(silhouette, "sums_over_pairs", spy_sums_over_pairs)
    members_df = make_members_df(spark, 360_000).withColumn(
        "features", F.expr("array(point_id % 6D)")
    )
    scores = silhouette.silhouette_samples(members_df, 1).toArrow().sort_by("point_id")
    assert_array_equal(scores["point_id"], np.arange(360_000))
    assert_allclose(scores["a"], 3 * 60_000 / 119_999, rtol=1e-12)
    assert_allclose(
        scores["b_pooled"], np.tile([3, 2, 1.5, 1.5, 2, 3], 60_000), rtol=1e-12
    )
    assert_allclose(
        scores["b_nearest"], np.tile([2.5, *[1.5] * 4, 2.5], 60_000), rtol=1e-12
    )


@pytest.mark.parametrize("by", [(), ("lot_id",)])
def test_deduplicating_vectors_does_not_change_scores(spark, monkeypatch, by):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 2)).round()
    clusters = rng.integers(0, 3, 398)
    members_df = make_points_df(spark, points, [*clusters, 7, None])
    members_df = members_df.selectExpr("*", "point_id % 2 AS lot_id")
    scores_without_dedup = silhouette.silhouette_samples(members_df, 2, by=by).toArrow()
    monkeypatch.setattr(silhouette, "PAIRS_WORTH_MERGING", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    assert_same_rows(
        silhouette.silhouette_samples(members_df, 2, by=by), scores_without_dedup
    )


def test_symmetric_pairs_within_a_block_are_not_computed_twice(monkeypatch):
    points = np.random.default_rng(4).normal(size=(3_000, 4))
    block = make_single_cluster(points)
    distance_counts = []

    def spy_in_metric(sq_distances, metric):
        distance_counts.append(sq_distances.size)
        return kernels.in_metric(sq_distances, metric)

    monkeypatch.setattr(distance_sums, "in_metric", spy_in_metric)
    totals, _ = distance_sums._sum_pairwise_distances(block, block, "euclidean")
    expected = plain.pairwise_distances(points, points, "euclidean").sum(axis=1)
    assert_allclose(totals[:, 0], expected, rtol=1e-12)
    assert sum(distance_counts) < 0.6 * len(points) ** 2
