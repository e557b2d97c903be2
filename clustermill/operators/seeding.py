"""Random and k-means++ centroid initialization, with passes over the data shared across runs.

k-means++ (Arthur and Vassilvitskii, 2007) is implemented with competing exponential clocks. Each
point has an exponential variate that is consumed at a rate equal to its distance from the nearest
centroid. Its arrival time (``due``) is when the variate reaches zero. The earliest arrival becomes
the next centroid, so each point is selected with probability proportional to that distance.

Rates never increase. Once a pass has fetched a candidate pool of the earliest arrivals, no other
point can arrive before the pool's latest arrival time, so several centroids can be sampled from
the pool alone. The result is identical to one pass per centroid; pool size only affects speed.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import kernels
from clustermill.functions.randomness import (
    DEFAULT_SEED,
    derive_seed,
    draw_exponentials,
    portable_sort_key,
)
from clustermill.operators.assignment import Model
from clustermill.operators.batches import Batch, PointBatches
from clustermill.operators.scaling import Bounds
from clustermill.operators.skew import top_n_per_group

RANDOM = "random"
PLUSPLUS = "plusplus"
PORTABLE = "portable"

# Candidates fetched per requested centroid in a k-means++ pass, capped at MAX_POOL in total.
POOL_SIZE_PER_START = 16
MAX_POOL = 8192

_POOL_SCHEMA = (
    "draw_no bigint, due double, rate double, point_id bigint, features array<double>"
)


@dataclass(eq=False)
class SeedDraw:
    """A request for ``k`` initial centroids, populated in sampling order by ``draw_starts``.

    k-means++ computes distances with ``metric`` on features scaled by ``bounds``. ``weights`` holds
    each centroid's distance at the time it was sampled, or None if it was sampled uniformly. A draw
    ends with fewer than ``k`` centroids if no remaining point has a nonzero probability.
    """

    k: int
    seeding: str = PLUSPLUS
    metric: str = kernels.SQUARED
    seed: int = DEFAULT_SEED
    bounds: Bounds | None = None
    point_ids: list[int] = field(default_factory=list, init=False)
    features: list[np.ndarray] = field(default_factory=list, init=False)
    weights: list[float | None] = field(default_factory=list, init=False)
    seconds: float = field(default=0.0, init=False)
    done: bool = field(default=False, init=False)
    _waits: list[float] = field(default_factory=list, init=False)

    def __post_init__(self) -> None:
        kernels.validate_metric(self.metric)
        if self.seeding not in (RANDOM, PLUSPLUS):
            raise ValueError(f"unknown seeding {self.seeding!r}")
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    def model(self, dim: int) -> Model:
        """Return a model with the sampled points as its centroids."""
        centroids = np.reshape(self.features, (-1, dim))
        return Model(
            self.bounds.scale(centroids) if self.bounds else centroids, self.bounds
        )

    @property
    def is_uniform(self) -> bool:
        """Whether the next centroid is sampled uniformly."""
        return self.seeding == RANDOM or not self.point_ids

    @property
    def pool_size(self) -> int:
        """Number of candidates to fetch in the next pass."""
        if self.is_uniform:
            return self.k if self.seeding == RANDOM else 1
        return min(POOL_SIZE_PER_START * self.k, MAX_POOL)

    def latest_due(self, n_points: int | None) -> float:
        """Return an arrival time cutoff for the next pass, so tasks emit few extra candidates.

        The probability that too few points arrive by the cutoff to fill the pool is below 1e-18.
        """
        fraction = (
            (2 * self.pool_size + 50) / n_points if n_points and self.is_uniform else 1
        )
        return -math.log1p(-fraction) if fraction < 1 else math.inf

    def rates(self, batch: Batch) -> np.ndarray:
        """Return each point's distance to the nearest of the first j + 1 centroids, in row j."""
        centroids = self.model(batch.features.shape[1]).centroids
        sq_distances = kernels.squared_distances(centroids, batch.scaled(self.bounds))
        for row in range(1, len(sq_distances)):
            np.minimum(sq_distances[row], sq_distances[row - 1], out=sq_distances[row])
        return kernels.in_metric(sq_distances, self.metric)

    def schedule(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's arrival time (infinite if its rate is zero) and current rate."""
        if self.is_uniform:
            arrival_times = draw_exponentials(
                batch.point_ids, derive_seed(self.seed, "uniform")
            )
            return arrival_times, np.ones(len(arrival_times))
        rates = self.rates(batch)
        variates = draw_exponentials(batch.point_ids, derive_seed(self.seed, "race"))
        return (
            _time_until_due(variates - np.array(self._waits) @ rates[:-1], rates[-1]),
            rates[-1],
        )

    def take_from(self, pool: pa.Table, dim: int) -> None:
        """Sample as many centroids as possible from ``pool``, which is sorted by arrival time."""
        point_ids = pool["point_id"].to_pylist()
        features = kernels.vectors_to_matrix(pool["features"], dim)
        is_exhaustive = len(pool) < self.pool_size
        if self.is_uniform:
            for point_id, vector in zip(point_ids, features, strict=True):
                self._add(point_id, vector, None)
        elif point_ids:
            arrival_times = pool["due"].to_numpy()
            rates = pool["rate"].to_numpy()
            time_limit = np.finfo(float).max if is_exhaustive else arrival_times[-1]
            self._race(
                Batch(np.array(point_ids), rates, features), arrival_times, time_limit
            )
        self.done = is_exhaustive or len(self.point_ids) == self.k

    def _race(self, pool: Batch, arrival_times: np.ndarray, time_limit: float) -> None:
        """Sample centroids from the pool until a point outside it could arrive first."""
        scaled = pool.scaled(self.bounds)
        rates = pool.weights
        while (
            len(self.point_ids) < self.k and (wait := arrival_times.min()) <= time_limit
        ):
            idx = arrival_times.argmin()
            self._add(int(pool.point_ids[idx]), pool.features[idx], float(rates[idx]))
            self._waits.append(wait)
            time_limit -= wait
            residuals = np.where(rates > 0, arrival_times - wait, 0) * rates
            sq_distances = kernels.squared_norms(scaled - scaled[idx])
            rates = np.minimum(rates, kernels.in_metric(sq_distances, self.metric))
            arrival_times = _time_until_due(residuals, rates)

    def _add(self, point_id: int, vector: np.ndarray, weight: float | None) -> None:
        self.point_ids.append(point_id)
        self.features.append(vector.copy())
        self.weights.append(weight)


def validate_k(k: int, n_points: int) -> None:
    """Raise ``ValueError`` unless ``k`` is between 1 and ``n_points``."""
    if not 1 <= k <= n_points:
        raise ValueError(
            f"k must lie between 1 and the number of points ({n_points}), not {k}"
        )


def draw_starts(points: PointBatches, draws: Sequence[SeedDraw]) -> Sequence[SeedDraw]:
    """Populate all draws in place and return them. Pending draws share each pass over the data."""
    while pending := [draw for draw in draws if not draw.done]:
        start_time = time.perf_counter()
        pools = _fetch_candidate_pools(points, pending)
        offsets = np.searchsorted(pools["draw_no"].to_numpy(), range(len(pending) + 1))
        for draw_no, draw in enumerate(pending):
            candidates = pools[offsets[draw_no] : offsets[draw_no + 1]]
            draw.take_from(candidates[: draw.pool_size], points.dim)
        seconds_per_draw = (time.perf_counter() - start_time) / len(pending)
        for draw in pending:
            draw.seconds += seconds_per_draw
    return draws


def compute_total_weights(
    points: PointBatches, draws: Sequence[SeedDraw]
) -> list[np.ndarray]:
    """For each completed draw, sum the distances to the nearest of its first 1, 2, ... centroids."""
    end_offsets = np.cumsum([len(draw.point_ids) for draw in draws])
    totals = points.sum(
        lambda batch: np.vstack(
            [draw.rates(batch).sum(axis=1, keepdims=True) for draw in draws]
        ),
        (end_offsets[-1], 1),
    )
    return np.split(totals[:, 0], end_offsets[:-1])


def draw_portable_starts(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample ``k`` points uniformly, in an order that any SQL engine can reproduce from the ids."""
    sort_key = F.expr(portable_sort_key("point_id", seed))
    return points.select("point_id", "features").orderBy(sort_key, "point_id").limit(k)


def _time_until_due(residuals: np.ndarray, rates: np.ndarray) -> np.ndarray:
    return np.divide(residuals, rates, out=np.full(len(rates), np.inf), where=rates > 0)


def _fetch_candidate_pools(points: PointBatches, draws: Sequence[SeedDraw]) -> pa.Table:
    """Collect each draw's earliest-arriving points, sorted by draw and arrival time."""
    initial_cutoffs = [draw.latest_due(points.n_points) for draw in draws]

    def select_candidates(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        pools: dict[int, list[np.ndarray]] = {}
        cutoffs = np.array(initial_cutoffs)
        for batch in batches:
            for draw_no, draw in enumerate(draws):
                arrival_times, rates = draw.schedule(batch)
                rows = np.flatnonzero(arrival_times < cutoffs[draw_no])
                if not rows.size:
                    continue
                pool = [
                    column[rows]
                    for column in (
                        arrival_times,
                        rates,
                        batch.point_ids,
                        batch.features,
                    )
                ]
                if draw_no in pools:
                    pool = list(
                        map(np.concatenate, zip(pools[draw_no], pool, strict=True))
                    )
                top_indices = np.argsort(pool[0])[: draw.pool_size]
                pools[draw_no] = [column[top_indices] for column in pool]
                if len(top_indices) == draw.pool_size:
                    cutoffs[draw_no] = pool[0][top_indices[-1]]
        for draw_no, (arrival_times, rates, point_ids, features) in pools.items():
            yield pa.record_batch(
                [
                    np.full(len(arrival_times), draw_no),
                    arrival_times,
                    rates,
                    point_ids,
                    kernels.matrix_to_vectors(features),
                ],
                ["draw_no", "due", "rate", "point_id", "features"],
            )

    pools = points.map(select_candidates, _POOL_SCHEMA)
    pool_sizes = [draw.pool_size for draw in draws]
    if not points.can_collect(sum(pool_sizes) * (points.dim + 4)):
        pools = top_n_per_group(pools, "draw_no", ["due", "point_id"], max(pool_sizes))
    return pools.toArrow().sort_by(
        [(name, "ascending") for name in ("draw_no", "due", "point_id")]
    )
