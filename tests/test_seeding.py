"""Tests that seeding and sampling follow the expected distributions and depend only on the rows and seed."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from clustermill.functions.randomness import weighted_sort_key
from clustermill.operators import seeding
from clustermill.operators.batches import CachedPoints, PointBatches
from clustermill.operators.sampling import build_coreset, weighted_sample
from clustermill.operators.seeding import SeedDraw, draw_starts
from clustermill.session import create_small_df
from tests import brute_force as plain
from tests.helpers import collect_column, make_points_df


def assert_frequencies(outcomes, probabilities):
    """Assert that each outcome's count is within about four standard deviations of its expected value."""
    counts = Counter(outcomes)
    assert counts.keys() <= probabilities.keys()
    for outcome, probability in probabilities.items():
        expected = counts.total() * probability
        assert abs(counts[outcome] - expected) <= 4 * expected**0.5 + 1, outcome


@pytest.mark.parametrize(
    ("method", "metric", "power"),
    [
        ("random", "euclidean", 0),
        ("plusplus", "euclidean", 1),
        ("plusplus", "sqeuclidean", 2),
    ],
)
def test_initial_centroid_sequences_follow_expected_distribution(
    spark, method, metric, power
):
    values = np.array([0.0, 1.0, 3.0, 7.0])

    def compute_probability(order):
        probability = 1 / len(values)
        for n_drawn in (1, 2):
            weights = (
                np.abs(values[:, None] - values[list(order[:n_drawn])]).min(axis=1)
                ** power
            )
            weights[list(order[:n_drawn])] = 0
            probability *= weights[order[n_drawn]] / weights.sum()
        return probability

    points = PointBatches(make_points_df(spark, values[:, None]).coalesce(2), 1)
    draws = draw_starts(
        points, [SeedDraw(3, method, metric, seed) for seed in range(2000)]
    )
    probabilities = {
        order: compute_probability(order) for order in permutations(range(4), 3)
    }
    assert_frequencies((tuple(draw.point_ids) for draw in draws), probabilities)


def test_seeding_is_independent_of_row_order_partitioning_and_pool_size(
    spark, monkeypatch
):
    points_df = make_points_df(
        spark, np.random.default_rng(0).lognormal(size=(3000, 2))
    )

    def draw_point_ids(batches):
        draws = [
            SeedDraw(8, method, seed=seed)
            for method in ("random", "plusplus")
            for seed in (1, 2)
        ]
        return [tuple(draw.point_ids) for draw in draw_starts(batches, draws)]

    expected_ids = draw_point_ids(PointBatches(points_df, 2))
    # A pool size of 1 forces one pass per initial centroid, as in the standard algorithm.
    monkeypatch.setattr(seeding, "MAX_POOL", 1)
    with CachedPoints(points_df.repartition(3, "features"), 2) as shuffled:
        assert draw_point_ids(shuffled) == expected_ids
    assert len(set(expected_ids)) == 4


def test_plusplus_stops_when_only_duplicates_remain_but_uniform_sampling_continues(
    spark,
):
    with CachedPoints(make_points_df(spark, [7] * 50 + [9] * 50), 1) as points:
        plusplus, uniform = draw_starts(points, [SeedDraw(3), SeedDraw(3, "random")])
    assert sorted(np.ravel(plusplus.features)) == [7, 9] and plusplus.weights == [
        None,
        4.0,
    ]
    assert len(set(uniform.point_ids)) == 3


def test_weighted_sort_key_samples_proportionally_without_replacement(spark):
    trials_df = spark.range(4 * 5000).selectExpr(
        "id", "id DIV 4 AS trial", "int(id % 4 + 1) AS weight"
    )
    keyed_table = trials_df.selectExpr(
        "*", f"{weighted_sort_key('id', 'weight', 7)} AS key"
    ).toArrow()
    sampled_weights = keyed_table.sort_by(
        [("trial", "ascending"), ("key", "ascending")]
    )["weight"].to_numpy()
    probabilities = {
        (a, b): a / 10 * b / (10 - a) for a, b in permutations(range(1, 5), 2)
    }
    assert_frequencies(
        zip(sampled_weights[::4], sampled_weights[1::4], strict=True), probabilities
    )


def test_only_finite_positive_weights_are_sampled(spark):
    weights = [1e-300, None, 0.0, -1.0, float("nan"), float("inf"), 1e300, 1.0]
    weights_df = create_small_df(
        spark, enumerate(weights), "point_id bigint, mass double"
    )
    assert collect_column(
        weighted_sample(weights_df, "mass", 5), "point_id", "draw_no"
    ) == [6, 7, 0]
    with pytest.raises(ValueError, match="sample size"):
        weighted_sample(weights_df, "mass", 0)


def test_coreset_preserves_cost_with_outliers_and_many_duplicates(spark):
    rng = np.random.default_rng(3)
    inliers = rng.normal(size=(6000, 3))
    outliers = rng.normal(500, 20, (5, 3))
    points = np.vstack([np.ones((3000, 3)), inliers, outliers])
    coreset_pdf = (
        build_coreset(make_points_df(spark, points), 3, size=1000).toArrow().to_pandas()
    )
    assert len(coreset_pdf) == 1000 and coreset_pdf.weight.sum() == pytest.approx(
        len(points)
    )
    for _ in range(20):
        costs = plain.pairwise_distances(points, rng.choice(points, 5)).min(axis=1)
        assert coreset_pdf.weight @ costs[coreset_pdf.point_id] == pytest.approx(
            costs.sum(), rel=0.05
        )
