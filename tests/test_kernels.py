"""Property tests for the NumPy kernels and random number generation. No Spark session needed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

from clustermill.functions import kernels
from clustermill.functions.randomness import derive_seed, draw_exponentials
from clustermill.operators.lloyd import StopRule
from tests import brute_force as plain

# A coarse grid makes ties common, and a large offset causes precision loss in a matrix product.
grid_strategy = arrays(
    float, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(-3, 3)
)
offset_strategy = st.sampled_from([0, 0.1, 1e5, 1e9])


@settings(deadline=None, database=None)
@given(grid_strategy, grid_strategy, offset_strategy)
def test_nearest_is_exact_and_breaks_ties_by_lowest_index(points, centroids, offset):
    points = points + offset
    centroids = centroids + offset
    expected = plain.pairwise_distances(points, centroids).argmin(axis=1)
    assert_array_equal(kernels.nearest(points, centroids), expected)


@settings(deadline=None, database=None)
@given(grid_strategy, grid_strategy, offset_strategy)
def test_pairwise_distances_stay_accurate_with_outlier(points, other_points, offset):
    points[0] += offset
    expected = plain.pairwise_distances(points, other_points)
    assert_allclose(
        kernels.squared_distances(points, other_points), expected, rtol=1e-9, atol=0
    )


def test_exponential_draws_are_uncorrelated_across_ids_and_seeds():
    ids = np.arange(-50_000, 50_000)
    first, second = (
        draw_exponentials(ids, derive_seed(42, run_no)) for run_no in (1, 2)
    )
    assert first.min() > 0
    assert_allclose([first.mean(), first.std()], 1, atol=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.015
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.015


@pytest.mark.parametrize(
    ("costs", "stops"),
    [
        ([0], False),
        ([100, 98], False),
        ([100, 102], False),
        ([100, 99.5], True),
        ([100, 100.5], True),
        ([100, 0], True),
        ([0, 0], True),
        ([0.5**i for i in range(40)], False),
        ([0.5**i for i in range(41)], True),
    ],
)
def test_stop_rule(costs, stops):
    assert StopRule().is_met(costs) == stops
