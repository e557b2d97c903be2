"""Tests for dimension-sharded k-means against a pure-Python reference using exact integer arithmetic."""

import hashlib
import math
import random

import pytest

from clustermill.llm import sharded_lloyd
from clustermill.llm.sharded_lloyd import cluster_embeddings
from clustermill.session import create_small_df
from tests.llm.corpora import to_multiset, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_lloyd(rows, dim, k, rounds, seed=0):
    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    valid_rows = [
        row for row in rows if len(row[1] or ()) == dim and None not in row[1]
    ]
    valid_rows = sorted(
        (row for row in valid_rows if all(map(math.isfinite, row[1]))), key=sampling_key
    )
    vectors = [[math.floor(256 * x) for x in embedding] for _, embedding in valid_rows]
    centroids = vectors[:k]
    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for vector in vectors]
        for cluster in set(labels):
            members = [
                vector for vector, label in zip(vectors, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (row[0], *find_nearest_centroid(vector))
        for row, vector in zip(valid_rows, vectors)
    ]


def assert_matches_brute_force(spark, rows, dim, k, rounds, **options):
    result = cluster_embeddings(
        table(spark, rows).coalesce(3), dim, k, rounds, **options
    )
    centroids, assignments = brute_force_lloyd(rows, dim, k, rounds)
    assert result.centroids.tolist() == centroids
    assert to_multiset(result.assignments) == to_multiset(assignments)
    return result


def generate_grid_rows(n_rows, dim):
    """Generate vectors on a coarse grid so that ties are common. A third of the rows share one vector."""
    rng = random.Random(dim)
    vectors = [[rng.randint(-3, 2) / 256 for _ in range(dim)] for _ in range(n_rows)]
    return [(i - 50, vectors[i if i % 3 else 0]) for i in range(n_rows)]


@pytest.mark.parametrize("shard_width", [2, 5, 7])
def test_ties_and_empty_clusters_are_independent_of_shard_width(
    spark, monkeypatch, shard_width
):
    monkeypatch.setattr(sharded_lloyd, "_BLOCK_VALUES", 500)
    monkeypatch.setattr(sharded_lloyd, "_SUMS_PER_TASK", shard_width)
    result = assert_matches_brute_force(
        spark, generate_grid_rows(300, 7), 7, k=12, rounds=3, shard_width=shard_width
    )
    clusters = sorted(result.clusters().collect())
    assert [row.centroid for row in clusters] == result.centroids.tolist()
    assert sum(row.n_vectors for row in clusters) == 300
    inertia = sum(row.distance for row in result.assignments.collect())
    assert sum(row.inertia for row in clusters) == inertia


def test_each_partition_holds_one_shard_and_lost_tiles_are_recomputed(
    spark, monkeypatch
):
    original_update = sharded_lloyd._moved
    shards_by_partition = []

    def evict_tiles_then_update(tiles, centroids):
        shards_by_partition.extend(
            tiles.keys().map(lambda key: key % 3).glom().map(set).collect()
        )
        tiles.unpersist(blocking=True).cleanShuffleDependencies(blocking=True)
        return original_update(tiles, centroids)

    monkeypatch.setattr(sharded_lloyd, "_BLOCK_VALUES", 100)
    monkeypatch.setattr(sharded_lloyd, "_moved", evict_tiles_then_update)
    assert_matches_brute_force(
        spark, generate_grid_rows(200, 6), 6, k=4, rounds=2, shard_width=2
    )
    assert {len(shards) for shards in shards_by_partition} == {1}


def test_distances_beyond_double_precision_are_exact(spark):
    rng = random.Random(0)
    rows = [(i, [rng.uniform(-2e6, 2e6) for _ in range(4)]) for i in range(60)]
    result = assert_matches_brute_force(spark, rows, 4, k=1, rounds=1, shard_width=3)
    assert result.clusters().first().inertia is None
    with pytest.raises(ValueError, match="too large"):
        cluster_embeddings(table(spark, [*rows, (99, [1e30] * 4)]), 4, k=3, rounds=1)


def test_edge_case_rows_and_fewer_vectors_than_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [*enumerate(invalid_vectors), (None, [0.5, -0.001]), (None, [0.1, 9.0])]
    rows += [
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (7, [-1.0, 2.0]),
        (-(2**63), [-0.0, 0.5]),
    ]
    assert (
        len(
            assert_matches_brute_force(
                spark, rows, 2, k=40, rounds=1, shard_width=1
            ).centroids
        )
        == 6
    )


def test_selects_initial_centroids_with_few_distinct_ids(spark):
    rows = [([None, 1, 2][i % 3], [i / 7]) for i in range(600)]
    assert_matches_brute_force(spark, rows, 1, k=3, rounds=0)


def test_no_valid_vectors(spark):
    for rows in ([], [(1, None)]):
        assert (
            assert_matches_brute_force(spark, rows, 2, k=3, rounds=2)
            .clusters()
            .isEmpty()
        )


def test_warm_start_resumes_clustering_and_assigns_new_embeddings(spark):
    rows, (initial_centroids, _) = generate_grid_rows(120, 4), brute_force_lloyd(
        generate_grid_rows(120, 4), 4, k=5, rounds=1
    )
    centroids, assignments = brute_force_lloyd(rows, 4, k=5, rounds=2)
    result = cluster_embeddings(
        table(spark, rows).coalesce(2), 4, 5, 1, shard_width=3, starts=initial_centroids
    )
    assert result.centroids.tolist() == centroids != initial_centroids
    subset_result = cluster_embeddings(
        table(spark, rows[:3]).coalesce(1), 4, 5, 0, starts=result.centroids
    )
    assert to_multiset(subset_result.assignments) == to_multiset(
        row for row in assignments if row[0] < rows[3][0]
    )
    assert (
        cluster_embeddings(
            table(spark, []), 4, 5, 1, starts=initial_centroids
        ).centroids.tolist()
        == initial_centroids
    )


@pytest.mark.parametrize("starts", [[[1, 2]], [[0.5], [1.0]], [[0], [-(2**63)]]])
def test_rejects_invalid_initial_centroids(spark, starts):
    with pytest.raises(ValueError, match="starts"):
        cluster_embeddings(table(spark, [(1, [0.0])]), 1, k=2, rounds=1, starts=starts)


def test_stops_early_on_convergence(spark, monkeypatch):
    original_update, calls = sharded_lloyd._moved, []
    monkeypatch.setattr(
        sharded_lloyd, "_moved", lambda *args: calls.append(1) or original_update(*args)
    )
    assert_matches_brute_force(
        spark, [(i, [i / 2]) for i in range(10)], 1, k=1, rounds=30
    )
    assert len(calls) == 2
