"""Lloyd's algorithm: assign points to centroids, update the centroids to the means, and repeat.

A single pass over the points computes both the current cost and the next centroids for every
unfinished fit. Tasks emit only per-cluster totals.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from clustermill.functions import kernels
from clustermill.functions.kernels import EUCLIDEAN, SQUARED
from clustermill.operators.assignment import Model
from clustermill.operators.batches import Batch, PointBatches

# Splits a batch into one subset of points or features per fit.
BatchSplitter = Callable[[Batch], Sequence[Batch]]

# Column indices of a totals matrix (one row per cluster). Per-feature sums begin at FIRST_SUM.
COUNT, WEIGHT, DISTANCE, SQ_DISTANCE, FIRST_SUM = range(5)


@dataclass(frozen=True)
class StopRule:
    """Stop at ``max_rounds``, at zero cost, or at a relative cost change within ``tolerance``."""

    max_rounds: int = 40
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if self.max_rounds < 1 or not self.tolerance >= 0:
            raise ValueError(
                "a fit needs max_rounds of at least 1 and a tolerance of at least 0"
            )

    def is_met(self, costs: Sequence[float]) -> bool:
        """Return whether to stop, given the initial cost followed by the cost of each round."""
        if len(costs) < 2:
            return False
        prev_cost, cost = costs[-2:]
        max_rounds_reached = len(costs) > self.max_rounds
        return (
            max_rounds_reached
            or 0 in (prev_cost, cost)
            or abs(cost / prev_cost - 1) <= self.tolerance
        )

    def is_met_sql(self, round_no: int, prev_cost: str, cost: str) -> str:
        """Build the SQL equivalent of ``is_met``, for fits whose last two costs are columns."""
        if round_no == 0 or round_no >= self.max_rounds:
            return str(round_no > 0)
        return f"({prev_cost} = 0 OR {cost} = 0 OR abs({cost} / {prev_cost} - 1) <= {self.tolerance}D)"


@dataclass(frozen=True, eq=False)
class RoundStats:
    """The centroids of one round and the per-cluster totals of their assigned points.

    ``n_distances`` is the number of distances computed, for passes that track it.
    """

    centroids: np.ndarray
    totals: np.ndarray
    n_distances: int | None = None

    @property
    def sizes(self) -> np.ndarray:
        """The number of points in each cluster."""
        return self.totals[:, COUNT].astype(np.int64)

    @property
    def weights(self) -> np.ndarray:
        """The total weight of each cluster."""
        return self.totals[:, WEIGHT]

    @property
    def means(self) -> np.ndarray:
        """The mean of each non-empty cluster, in order. These are the next round's centroids."""
        non_empty = self.totals[self.sizes > 0]
        return non_empty[:, FIRST_SUM:] / non_empty[:, [WEIGHT]]

    def costs(self, metric: str) -> np.ndarray:
        """Return the weighted sum of distances for each cluster."""
        return self.totals[:, DISTANCE if metric == EUCLIDEAN else SQ_DISTANCE]

    def mean_costs(self, metric: str) -> np.ndarray:
        """Return the mean distance for each cluster, or 0 for empty clusters."""
        return self.costs(metric) / np.where(self.weights > 0, self.weights, 1)


@dataclass(eq=False)
class Fit:
    """State of one k-means fit. ``history`` holds the initial assignment, then one entry per round.

    ``metric`` defines the cost, and therefore when the fit stops. ``start_ids`` are the points
    sampled as initial centroids, if any. ``seconds`` is this fit's share of the elapsed time of
    the passes it took part in.
    """

    start: Model
    metric: str = SQUARED
    stop: StopRule = StopRule()
    start_ids: Sequence[int] = ()
    n_skipped: int = 0
    seconds: float = 0.0
    history: list[RoundStats] = field(default_factory=list)

    def __post_init__(self) -> None:
        kernels.validate_metric(self.metric)

    @property
    def costs(self) -> list[float]:
        """The total cost of each history entry."""
        return [float(stats.costs(self.metric).sum()) for stats in self.history]

    @property
    def done(self) -> bool:
        """Whether the stop rule is met."""
        return self.stop.is_met(self.costs)

    @property
    def rounds(self) -> int:
        """The number of centroid updates so far."""
        return len(self.history) - 1

    @property
    def last(self) -> RoundStats:
        """The statistics of the latest assignment."""
        return self.history[-1]

    @property
    def cost(self) -> float:
        """The total cost of the latest assignment."""
        return self.costs[-1]

    @property
    def model(self) -> Model:
        """The model used for the latest assignment."""
        return Model(self.last.centroids, self.start.bounds)

    @property
    def next_model(self) -> Model:
        """The model to use for the next assignment."""
        return Model(self.last.means, self.start.bounds) if self.history else self.start


def compute_batch_totals(
    batch: Batch, model: Model, ref_centroids: np.ndarray | None = None
) -> np.ndarray:
    """Compute the totals matrix for one batch.

    Distances are measured to ``ref_centroids``, which defaults to the model's centroids.
    """
    features = batch.scaled(model.bounds)
    ref_centroids = model.centroids if ref_centroids is None else ref_centroids
    return compute_cluster_totals(
        features, batch.weights, model.nearest(features), ref_centroids
    )


def compute_cluster_totals(
    features: np.ndarray,
    weights: np.ndarray,
    clusters: np.ndarray,
    ref_centroids: np.ndarray,
) -> np.ndarray:
    """Compute the totals matrix for points already assigned to ``clusters``."""
    offsets = ref_centroids.T.take(clusters, axis=1).T
    offsets -= features
    sq_distances = kernels.squared_norms(offsets)
    measures = np.array(
        [np.ones(len(sq_distances)), np.sqrt(sq_distances), sq_distances]
    ).T
    sums = kernels.weighted_sums(
        clusters, len(ref_centroids), weights, measures, features
    )
    return np.column_stack([np.bincount(clusters, minlength=len(ref_centroids)), sums])


def measure(
    points: PointBatches,
    models: Sequence[Model],
    ref_centroids: Sequence[np.ndarray] | None = None,
) -> list[RoundStats]:
    """Assign all points to each model in a single pass, and return one ``RoundStats`` per model."""
    model_args = list(zip(models, ref_centroids or [None] * len(models), strict=True))
    end_offsets = np.cumsum([model.k for model in models])
    totals = np.zeros((end_offsets[-1], FIRST_SUM + points.dim))
    if totals.size:
        totals = points.sum(
            lambda batch: np.vstack(
                [compute_batch_totals(batch, *args) for args in model_args]
            ),
            totals.shape,
        )
    model_totals = np.split(totals, end_offsets[:-1])
    return [
        RoundStats(model.centroids, sums)
        for model, sums in zip(models, model_totals, strict=True)
    ]


def advance(points: PointBatches, fits: Sequence[Fit]) -> None:
    """Append one assignment to each fit's history, evaluating identical models only once."""
    start_time = time.perf_counter()
    models = [fit.next_model for fit in fits]
    keys = [(model.bounds, model.centroids.tobytes()) for model in models]
    unique_models = dict(zip(keys, models, strict=True))
    stats_by_key = dict(
        zip(unique_models, measure(points, list(unique_models.values())), strict=True)
    )
    seconds_per_fit = (time.perf_counter() - start_time) / len(fits)
    for fit, key in zip(fits, keys, strict=True):
        fit.history.append(stats_by_key[key])
        fit.seconds += seconds_per_fit


def converge(points: PointBatches, fits: Sequence[Fit]) -> Sequence[Fit]:
    """Run the fits in shared passes until each meets its own stop rule, and return them."""
    while active_fits := [fit for fit in fits if not fit.done]:
        advance(points, active_fits)
    return fits


def plain_rounds(points: PointBatches, fit: Fit) -> Generator[RoundStats]:
    """Run a single fit like ``converge``, yielding the statistics of each round."""
    while not fit.done:
        advance(points, [fit])
        yield fit.last


def measure_parts(
    points: PointBatches, models: Mapping[int, Model], splitter: BatchSplitter
) -> dict[int, RoundStats]:
    """Like ``measure``, but evaluate ``models[i]`` only on subset i from ``splitter``."""

    def compute_totals(batch: Batch) -> np.ndarray:
        subsets = splitter(batch)
        return np.vstack(
            [compute_batch_totals(subsets[i], model) for i, model in models.items()]
        )

    end_offsets = np.cumsum([model.k for model in models.values()])
    (dim,) = {model.dim for model in models.values()}
    model_totals = np.split(
        points.sum(compute_totals, (end_offsets[-1], FIRST_SUM + dim)), end_offsets[:-1]
    )
    return {
        i: RoundStats(models[i].centroids, sums)
        for i, sums in zip(models, model_totals, strict=True)
    }


def converge_on_parts(
    points: PointBatches, fits: Sequence[Fit], splitter: BatchSplitter
) -> None:
    """Like ``converge``, but run ``fits[i]`` only on subset i, which must not be empty."""
    while models := {i: fit.next_model for i, fit in enumerate(fits) if not fit.done}:
        for i, stats in measure_parts(points, models, splitter).items():
            fits[i].history.append(stats)


def converge_batch(batch: Batch, fit: Fit) -> Fit:
    """Run a fit to completion in memory, for data known to fit in a single batch."""
    while not fit.done:
        model = fit.next_model
        fit.history.append(
            RoundStats(model.centroids, compute_batch_totals(batch, model))
        )
    return fit
