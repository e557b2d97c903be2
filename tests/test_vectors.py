"""Tests for vector expressions, validation and scaling."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from clustermill import fit_bounds, normalize, valid_points
from clustermill.functions import dates, vectors
from clustermill.operators.points import infer_dim, integrity_report, lookup_points
from clustermill.operators.profiling import histogram
from clustermill.session import create_small_df
from tests.helpers import collect_column, make_points_df

NAN, INF = math.nan, math.inf

VALIDATION_CASES = [
    ([1.0, -2.0], "valid"),
    ([0.0, 1.7e308], "valid"),
    (None, "null_vector"),
    ([], "wrong_length"),
    ([1.0, None, 3.0], "wrong_length"),
    ([NAN, None], "null_element"),
    ([None, -INF], "null_element"),
    ([1.0, NAN], "not_finite"),
    ([INF, 1.0], "not_finite"),
    ([-INF, 1.0], "not_finite"),
]


@pytest.fixture
def stored(spark):
    return make_points_df(spark, [vector for vector, _ in VALIDATION_CASES])


@pytest.mark.parametrize("repeats", [1, vectors.MAX_UNROLLED_DIM])
def test_arithmetic_is_consistent_for_low_and_high_dimensional_vectors(spark, repeats):
    left = [3.0, 2.5, 0.0] * repeats
    right = [-1.0, 0.5, 0.0] * repeats
    dim = 3 * repeats
    result_df = make_points_df(spark, [left]).selectExpr(
        vectors.add("features", right, dim),
        vectors.subtract("features", right, dim),
        vectors.divide("features", right, dim),
        vectors.multiply("features", -2, dim),
        vectors.squared_distance("features", right, dim),
        vectors.distance("features", left, dim),
    )
    assert tuple(result_df.first()) == (
        [2.0, 3.0, 0.0] * repeats,
        [4.0, 2.0, 0.0] * repeats,
        [-3.0, 5.0, None] * repeats,
        [-6.0, -5.0, 0.0] * repeats,
        20.0 * repeats,
        0.0,
    )


def test_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1 / 3, 5e-324, 1.7976931348623157e308, 1e22, INF, -INF]
    assert spark.sql(f"SELECT {vectors.array(values)}").first()[0] == values


def test_validation_status_reports_first_failed_check(stored):
    status_df = stored.selectExpr(
        "point_id", f"{vectors.validation_status('features', 2)} AS verdict"
    )
    assert collect_column(status_df, "verdict") == [
        status for _, status in VALIDATION_CASES
    ]
    assert collect_column(valid_points(stored, 2), "point_id") == [0, 1]
    assert infer_dim(stored) == 2


def test_integrity_report_distinguishes_missing_matches_from_orphans(spark, stored):
    labels_df = create_small_df(
        spark, [(0, ""), (2, "a"), (77, None)], "point_id bigint, label string"
    )
    bins_df = create_small_df(
        spark, [(0, None), (77, 1), (78, 1)], "point_id bigint, cluster_no int"
    )
    assert dict(integrity_report(stored, labels_df, bins_df, 2).collect()) == {
        "null_vector": 1,
        "wrong_length": 2,
        "null_element": 2,
        "not_finite": 3,
        "valid": 2,
        "no_label": 1,
        "no_bin": 2,
        "orphan_label": 1,
        "orphan_bin": 2,
    }


def test_lookup_points_returns_one_row_per_request(spark, stored):
    requests_df = create_small_df(
        spark, enumerate([0, 0, 7, 99, None]), "request_id long, point_id long"
    )
    assert [
        row[1:] for row in sorted(lookup_points(requests_df, stored, 2).collect())
    ] == [
        (0, "found", [1.0, -2.0]),
        (0, "found", [1.0, -2.0]),
        (7, "invalid", None),
        (99, "unknown", None),
        (None, "unknown", None),
    ]


@pytest.mark.parametrize("dim", [2, 40])
def test_sql_scaling_matches_numpy_and_maps_constant_features_to_zero(spark, dim):
    matrix = np.random.default_rng(1).normal(size=(20, dim)) * 1e4
    matrix[:, 1] = 5
    points_df = make_points_df(spark, matrix)
    scaled = np.array(collect_column(normalize(points_df, dim), "features"))
    bounds = fit_bounds(points_df, dim)
    assert_array_equal(scaled, bounds.scale(matrix))
    assert_allclose(bounds.unscale(scaled), matrix)
    assert (scaled.min(), scaled.max(), scaled[:, 1].max()) == (0, 1, 0)


def test_histogram_keeps_empty_bins_and_includes_maximum_in_last_bin(spark):
    points_df = make_points_df(
        spark, [[9.0, value, 7.0] for value in (0.0, 1.0, 2.0, 8.0)]
    )
    assert sorted(map(tuple, histogram(points_df, [1, 2], bins=4).collect())) == [
        (1, 0, 0.0, 2.0, 2),
        (1, 1, 2.0, 4.0, 1),
        (1, 2, 4.0, 6.0, 0),
        (1, 3, 6.0, 8.0, 1),
        (2, 0, 7.0, 7.0, 4),
        *((2, bin_no, 7.0, 7.0, 0) for bin_no in (1, 2, 3)),
    ]


@pytest.mark.parametrize(
    ("instant", "day", "week"),
    [
        ("2025-11-02 23:59:59.999999Z", "2025-11-02", "2025-10-27"),
        ("2025-11-03 00:00:00Z", "2025-11-03", "2025-11-03"),
        ("1969-12-31 23:59:59.5Z", "1969-12-31", "1969-12-29"),
    ],
)
def test_day_and_week_boundaries_use_utc(spark, instant, day, week):
    timestamp_expr = f"TIMESTAMP '{instant}'"
    row = spark.sql(
        f"SELECT {dates.utc_day(timestamp_expr)}, {dates.utc_week(timestamp_expr)}"
    ).first()
    assert tuple(map(str, row)) == (day, week)
