"""Cross-validation of how well clusters and their majority labels generalize to held-out points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import SQUARED
from clustermill.operators.assignment import Model, assign_to_models
from clustermill.operators.batches import CachedPoints
from clustermill.operators.lloyd import (
    Fit,
    BatchSplitter,
    converge_on_parts,
    measure_parts,
)
from clustermill.operators.profiling import feature_bounds
from clustermill.operators.scaling import Bounds
from clustermill.session import create_small_df

_COST_SCHEMA = (
    "fold_no int, n_train bigint, n_test bigint, train_cost double, test_cost double"
)


def cross_validate(
    points: DataFrame,
    labels: DataFrame,
    centroids: Sequence[Sequence[float]],
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate on the valid ``points``, scaling and fitting on the training folds only.

    A point's fold is its id modulo ``n_folds``. Returns one row per fold with non-empty train and
    test sets: their sizes, their mean squared distances, and the test ``accuracy`` of predicting
    each cluster's most frequent training ``label``. All fits share the same passes over the points.
    """
    dim = Model.of(centroids).dim
    bounds = _compute_training_bounds(points, dim, n_folds)
    if not bounds:
        return create_small_df(
            points.sparkSession, [], f"{_COST_SCHEMA}, accuracy double"
        )
    folds = list(bounds)
    fits = [Fit(Model.of(centroids, bounds[fold])) for fold in folds]

    def make_splitter(held_out: bool) -> BatchSplitter:
        return lambda batch: [
            batch.take((batch.point_ids % n_folds == fold) == held_out)
            for fold in folds
        ]

    with CachedPoints(points, dim) as cached:
        converge_on_parts(cached, fits, make_splitter(held_out=False))
        models = [fit.model for fit in fits]
        test_results = measure_parts(
            cached, dict(enumerate(models)), make_splitter(held_out=True)
        ).values()
    rows = []
    for fold, fit, test_result in zip(folds, fits, test_results, strict=True):
        n_train = fit.last.sizes.sum()
        n_test = test_result.sizes.sum()
        rows.append(
            (
                fold,
                n_train,
                n_test,
                fit.cost / n_train,
                test_result.costs(SQUARED).sum() / n_test,
            )
        )
    labelled = assign_to_models(points, models).join(
        labels.filter("label IS NOT NULL"), "point_id"
    )
    costs = create_small_df(points.sparkSession, rows, _COST_SCHEMA)
    return costs.join(
        _compute_fold_accuracy(labelled, folds, n_folds), "fold_no", "left"
    )


def _compute_training_bounds(
    points: DataFrame, dim: int, n_folds: int
) -> dict[int, Bounds]:
    with_folds = points.selectExpr(f"pmod(point_id, {n_folds}) AS fold_no", "features")
    low = np.full((n_folds, dim), np.inf)
    high = np.full((n_folds, dim), -np.inf)
    for fold, feature, min_value, max_value, _ in feature_bounds(
        with_folds, dim, ["fold_no"]
    ).collect():
        low[fold, feature], high[fold, feature] = min_value, max_value
    non_empty_folds = np.flatnonzero(np.isfinite(low[:, 0])).tolist()
    return {
        fold: Bounds(
            np.delete(low, fold, 0).min(axis=0), np.delete(high, fold, 0).max(axis=0)
        )
        for fold in non_empty_folds
        if len(non_empty_folds) > 1
    }


def _compute_fold_accuracy(
    labelled: DataFrame, folds: list[int], n_folds: int
) -> DataFrame:
    assignments = F.arrays_zip(
        F.lit(folds).alias("fold_no"), F.col("clusters").alias("cluster_no")
    )
    held_out = F.pmod("point_id", F.lit(n_folds)) == F.col("fold_no")
    majority_sql = "min(struct(-votes, label, n_tested)) FILTER (WHERE votes > 0)"
    return (
        labelled.select("point_id", "label", F.inline(assignments))
        .groupBy("fold_no", "cluster_no", "label")
        .agg(
            F.count_if(~held_out).alias("votes"), F.count_if(held_out).alias("n_tested")
        )
        .groupBy("fold_no", "cluster_no")
        .agg(
            F.expr(f"coalesce(({majority_sql}).n_tested, 0) n_right"),
            F.expr("sum(n_tested) n_tested"),
        )
        .groupBy("fold_no")
        .agg(F.expr("try_divide(sum(n_right), sum(n_tested)) AS accuracy"))
    )
