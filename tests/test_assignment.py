"""Tests for assigning points to fixed centroids."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from clustermill import Bounds, Model, assign
from clustermill.operators.assignment import (
    assign_incomplete,
    assign_or_flag,
    assignment_margins,
)
from tests import brute_force as plain
from tests.helpers import make_points_df


@pytest.mark.parametrize(("k", "dim"), [(5, 2), (100, 2), (3, 40)])
def test_tie_breaking_is_consistent_across_model_sizes(spark, k, dim):
    rng = np.random.default_rng(k)
    points, centroids = (rng.integers(0, 4, (n, dim)).astype(float) for n in (200, k))
    model = Model.of(centroids, Bounds(np.zeros(dim), np.full(dim, 4.0)))
    distances = plain.pairwise_distances(points / 4, centroids / 4, "euclidean")
    ranked_clusters = distances.argsort(axis=1, kind="stable")
    points_df = make_points_df(spark, points)

    assigned = sorted(assign(points_df, model).collect())
    assert [row.cluster_no for row in assigned] == list(ranked_clusters[:, 0])
    assert_allclose([row.distance for row in assigned], distances.min(axis=1))
    margins = sorted(assignment_margins(points_df, model).collect())
    assert [[row.cluster_no, row.runner_up] for row in margins] == ranked_clusters[
        :, :2
    ].tolist()


@pytest.mark.parametrize("k", [2, 200])
def test_invalid_vectors_are_flagged_not_dropped(spark, k):
    points_df = make_points_df(spark, [[3.0], None, [], [math.nan], [None], [1.0, 2.0]])
    model = Model.of([[10.0 * i] for i in range(k)])
    flagged = sorted(assign_or_flag(points_df, model, ["point_id"]).collect())
    assert [row[1:] for row in flagged] == [(0, 3.0)] + [(-1, None)] * 5


def test_ambiguity_is_one_for_ties_even_at_zero_distance(spark):
    margins_df = assignment_margins(
        make_points_df(spark, [0, 2, 3, 4]), Model.of([[0], [0], [4]])
    )
    assert [row[1:] for row in sorted(margins_df.collect())] == [
        (0, 1, 0.0, 1.0),
        (0, 1, 2.0, 1.0),
        (2, 0, 1.0, 1 / 3),
        (2, 0, 0.0, 0.0),
    ]


def test_incomplete_points_are_assigned_using_non_missing_features(spark):
    points_df = make_points_df(
        spark, [[9.0, None], [math.inf, 2.0], [1.0, 1.0], [None, math.nan], [1.0]]
    )
    assigned_df = assign_incomplete(points_df, Model.of([[0, 0], [10, 10]]))
    assert sorted(map(tuple, assigned_df.collect())) == [(0, 1, 1, 1.0), (1, 1, 0, 2.0)]


@pytest.mark.parametrize(
    "centroids", [[], [[]], [[1.0], [1.0, 2.0]], [[math.nan]], [[None]]]
)
def test_empty_or_malformed_centroid_sets_are_rejected(centroids):
    with pytest.raises(ValueError, match="centroid"):
        Model.of(centroids)
