"""Fit k-means to a DataFrame of points and expose the results as DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clustermill.functions import vectors
from clustermill.functions.kernels import SQUARED, vectors_to_matrix
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.assignment import Model, assign
from clustermill.operators.batches import Batch, CachedPoints
from clustermill.operators.lloyd import Fit, StopRule, converge, converge_batch
from clustermill.operators.points import infer_dim, valid_points
from clustermill.operators.pruned_lloyd import converge_pruned
from clustermill.operators.sampling import filter_positive_weights
from clustermill.operators.seeding import (
    PLUSPLUS,
    PORTABLE,
    SeedDraw,
    validate_k,
    draw_starts,
    draw_portable_starts,
)
from clustermill.session import collect_if_small, create_small_df

logger = logging.getLogger(__name__)

# Costs within this relative tolerance differ only by floating-point summation order.
COST_TIE_TOLERANCE = 1e-9

# Pruning with distance bounds roughly breaks even at this many centroids; at 4,096 it saves far
# more than it costs.
MIN_PRUNED_CENTROIDS = 512


def kmeans(
    df: DataFrame,
    k: int,
    *,
    dim: int | None = None,
    seeding: str = PLUSPLUS,
    metric: str = SQUARED,
    scale: bool = False,
    seed: int = DEFAULT_SEED,
    max_rounds: int = StopRule.max_rounds,
    tolerance: float = StopRule.tolerance,
    allow_fewer: bool = False,
) -> Fit:
    """Fit ``k`` clusters to the rows that have a valid feature vector.

    Args:
        df: rows with a unique ``point_id`` and ``features``. Invalid vectors are skipped and
            counted in the result's ``n_skipped``.
        k: the number of initial centroids. Clusters that become empty are dropped.
        dim: the number of features; defaults to the most common vector length.
        seeding: ``plusplus`` (k-means++), ``random`` (uniform) or ``portable`` (uniform, in an
            MD5 order that other engines can reproduce).
        metric: ``sqeuclidean`` or ``euclidean``, used for the cost and the k-means++ sampling
            probabilities.
        scale: whether to min-max scale the features using the bounds of the points.
        seed: the random seed. Initialization is independent of row order and partitioning.
        max_rounds: the maximum number of centroid updates.
        tolerance: the relative change in cost at which the fit stops.
        allow_fewer: use fewer initial centroids instead of raising if there are fewer than ``k``
            points.
    """
    stop = StopRule(max_rounds, tolerance)
    dim = dim or infer_dim(df) or 1
    with CachedPoints(df, dim) as points:
        if points.n_skipped:
            logger.warning("left out %d rows without a valid vector", points.n_skipped)
        if k < 1 or not allow_fewer:
            validate_k(k, points.n_points)
        bounds = points.bounds if scale else None
        if seeding != PORTABLE:
            return seed_and_fit(
                points, [SeedDraw(k, seeding, metric, seed, bounds)], stop
            )[0]
        init_rows = draw_portable_starts(valid_points(df, dim), k, seed).collect()
        init_model = Model.of([row.features for row in init_rows], bounds)
        fit = Fit(
            init_model,
            metric,
            stop,
            [row.point_id for row in init_rows],
            points.n_skipped,
        )
        return _run_fits(points, [fit])[0]


def seed_and_fit(
    points: CachedPoints, draws: Sequence[SeedDraw], stop: StopRule = StopRule()
) -> Sequence[Fit]:
    """Initialize and fit multiple runs, sharing passes over the data."""
    fits = []
    for draw in draw_starts(points, draws):
        init_model = draw.model(points.dim)
        fits.append(
            Fit(
                init_model,
                draw.metric,
                stop,
                draw.point_ids,
                points.n_skipped,
                draw.seconds,
            )
        )
    return _run_fits(points, fits)


def kmeans_from(
    df: DataFrame,
    centroids: Sequence[Sequence[float]],
    *,
    metric: str = SQUARED,
    scale: bool = False,
    stop: StopRule = StopRule(),
) -> Fit:
    """Fit from initial centroids in original units. They may be duplicated or far from the data."""
    return fit_centroid_sets(
        df, {"": centroids}, metric=metric, scale=scale, stop=stop
    )[""]


def fit_centroid_sets(
    df: DataFrame,
    centroid_sets: Mapping[str, Sequence[Sequence[float]]],
    *,
    metric: str = SQUARED,
    scale: bool = False,
    stop: StopRule = StopRule(),
) -> dict[str, Fit]:
    """Run one fit per named centroid set, in only as many passes as the slowest fit needs."""
    dims = {Model.of(centroids).dim for centroids in centroid_sets.values()}
    if len(dims) != 1:
        raise ValueError(
            "give one or more centroid sets, all with the same number of features"
        )
    with CachedPoints(df, dims.pop()) as points:
        bounds = points.bounds if scale else None
        fits = {
            name: Fit(
                Model.of(centroids, bounds), metric, stop, n_skipped=points.n_skipped
            )
            for name, centroids in centroid_sets.items()
        }
        _run_fits(points, list(fits.values()))
    return fits


def weighted_kmeans(
    df: DataFrame, weight_col: str, init_model: Model, stop: StopRule = StopRule()
) -> Fit:
    """Fit with weighted means and cost. Rows without a finite, positive weight are skipped."""
    with CachedPoints(
        filter_positive_weights(df, weight_col), init_model.dim, weight_col
    ) as points:
        return _run_fits(
            points, [Fit(init_model, stop=stop, n_skipped=points.n_skipped)]
        )[0]


def refine_best_restart(
    points: DataFrame,
    coreset_df: DataFrame,
    centroid_sets: Mapping[str, Sequence[Sequence[float]]],
) -> tuple[str, Fit]:
    """Fit each centroid set on a coreset, then refine the lowest-cost result on all points.

    ``coreset_df`` is a scaled coreset of the points, from ``build_coreset``. Returns the best set's
    name and its fit on all points. The restarts run on the driver against the collected coreset,
    so their runtime does not depend on the number of points.
    """
    dim = Model.of(next(iter(centroid_sets.values()))).dim
    table = collect_if_small(coreset_df.orderBy("point_id"), dim + 2)
    if table is None:
        raise ValueError("the coreset is too large to be collected")
    ids = table["point_id"].to_numpy()
    weights = table["weight"].to_numpy()
    batch = Batch(ids, weights, vectors_to_matrix(table["features"], dim))
    with CachedPoints(points, dim) as cached:
        init_models = {
            name: Model.of(centroids, cached.bounds)
            for name, centroids in centroid_sets.items()
        }
        if not cached.n_points:
            return (
                min(init_models),
                converge(cached, [Fit(init_models[min(init_models)])])[0],
            )
        coreset_fits = {
            name: converge_batch(batch, Fit(Model(init_model.centroids)))
            for name, init_model in init_models.items()
        }
        best_name = select_best_fit(coreset_fits)
        init_model = Model(coreset_fits[best_name].model.centroids, cached.bounds)
        return (
            best_name,
            converge(cached, [Fit(init_model, n_skipped=cached.n_skipped)])[0],
        )


def select_best_fit(fits: Mapping[str, Fit]) -> str:
    """Return the name of the fit with the lowest final cost, breaking ties by ascending name."""
    min_cost = min(fit.cost for fit in fits.values())
    return min(
        name
        for name, fit in fits.items()
        if fit.cost <= min_cost * (1 + COST_TIE_TOLERANCE)
    )


def start_number_sql(start_ids: Sequence[int]) -> str:
    """Build SQL for the 0-based index of a row's ``point_id`` in ``start_ids``, null if absent."""
    ids_sql = f"CAST({vectors.array(f'{id_}L' for id_ in start_ids)} AS array<bigint>)"
    return f"int(nullif(array_position({ids_sql}, point_id), 0)) - 1"


def get_fit_assignments(points: DataFrame, fit: Fit) -> DataFrame:
    """Return the output of ``assign`` for a fit, plus its ``rounds`` and ``total_cost``.

    ``start_no`` is the cluster that a point was sampled to initialize, and null for other points.
    """
    return assign(points, fit.model).selectExpr(
        "*",
        f"{start_number_sql(fit.start_ids)} AS start_no",
        f"{fit.rounds} AS rounds",
        f"{vectors.number(fit.cost)} AS total_cost",
    )


def get_fit_centroids(
    spark: SparkSession, fit: Fit, original_units: bool = False
) -> DataFrame:
    """Return one row per final centroid with its size, weight and cost, plus fit-level totals."""
    stats, bounds = fit.last, fit.start.bounds
    centroids = (
        bounds.unscale(stats.centroids)
        if original_units and bounds
        else stats.centroids
    )
    columns = (
        np.arange(len(centroids)),
        centroids,
        stats.sizes,
        stats.weights,
        stats.costs(fit.metric),
    )
    fit_totals = fit.rounds, fit.cost, stats.sizes.sum()
    return create_small_df(
        spark,
        (cluster_row + fit_totals for cluster_row in zip(*columns, strict=True)),
        """cluster_no int, centroid array<double>, n_points bigint, total_weight double,
        cluster_cost double, rounds int, total_cost double, total_points bigint""",
    )


def _run_fits(points: CachedPoints, fits: Sequence[Fit]) -> Sequence[Fit]:
    """Run fits with many centroids sequentially with pruning, and the rest in shared passes."""
    for fit in fits:
        if fit.start.k >= MIN_PRUNED_CENTROIDS:
            converge_pruned(points, fit)
    return converge(points, fits)
