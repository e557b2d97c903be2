"""Tests for decision tree rules and product quantization on small handcrafted tables."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

import clustermill as cm
from clustermill.operators.batches import PointBatches
from clustermill.operators.rules import (
    fit_decision_tree,
    tree_to_sql,
    tree_to_dataframe,
)
from tests import brute_force as plain
from tests.helpers import collect_column, make_points_df


def test_tree_separates_three_collinear_clusters(spark):
    points_df = make_points_df(spark, [[7.0, value] for value in (0, 1, 2, 10, 11, 20)])
    tree = fit_decision_tree(
        PointBatches(points_df, 2), cm.Model.of([[7, 20], [7, 10], [7, 1]])
    )
    assert tree_to_dataframe(spark, tree).collect() == [
        ("", 1, 2.0, 6, 2, 3),
        ("0", None, None, 3, 2, 3),
        ("1", 1, 11.0, 3, 1, 2),
        ("10", None, None, 2, 1, 2),
        ("11", None, None, 1, 0, 1),
    ]
    predictions_df = points_df.selectExpr(
        "point_id", f"{tree_to_sql(tree)} AS cluster_no"
    )
    assert collect_column(predictions_df, "cluster_no") == [2, 2, 2, 1, 1, 0]


def test_identical_points_or_single_cluster_need_no_split(spark):
    for values in ([3, 3, 3], [1, 2, 3]):
        tree = fit_decision_tree(
            PointBatches(make_points_df(spark, values), 1), cm.Model.of([[99], [0]])
        )
        assert tree_to_dataframe(spark, tree).collect() == [("", None, None, 3, 1, 3)]


def test_tree_is_independent_of_partitioning(spark):
    vectors = plain.make_blobs(3_000, 3, seed=1)
    points_df = make_points_df(spark, vectors)
    model = cm.Model(vectors[:6])
    trees = (
        fit_decision_tree(PointBatches(df, 3), model)
        for df in (points_df, points_df.repartition(3))
    )
    original, repartitioned = (
        tree_to_dataframe(spark, tree).collect() for tree in trees
    )
    assert original == repartitioned and max(len(row.path) for row in original) == 5


def test_each_block_is_quantized_independently_to_one_byte(spark, tmp_path):
    vectors = plain.make_blobs(1_500, 6, seed=2)
    vectors[:, 4:] = vectors[:, 4:] > 0
    points_df = make_points_df(spark, vectors)
    codebook = cm.fit_codebook(points_df, 6, n_blocks=3)
    cm.write_compressed(points_df, codebook, tmp_path)
    rows = sorted(cm.read_compressed(spark, tmp_path).collect())

    fits = [
        plain.run_lloyd(block, block[codebook.start_ids])
        for block in np.hsplit(vectors, 3)
    ]
    assert [list(row.codes) for row in rows] == np.transpose(
        [fit.clusters for fit in fits]
    ).tolist()
    reconstructed = np.hstack([fit.centroids[fit.clusters] for fit in fits])
    assert_allclose([row.restored for row in rows], reconstructed)
    assert max(max(row.codes) for row in rows) > 200 and len(codebook.blocks[2]) == 4
    with pytest.raises(ValueError, match="divide"):
        cm.fit_codebook(points_df, 6, n_blocks=4)
