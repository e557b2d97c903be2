"""Lloyd's algorithm for large k, accelerated by distance bounds cached across iterations.

The centroids are grouped into zones. Each point is cached with its cluster and a lower bound on its
distance to every zone. When the centroids move, each bound decreases by the maximum centroid drift
in its zone, and a point searches only the zones whose bound is within the distance to its assigned
centroid (Yinyang k-means; Ding et al., 2015). After large drifts, the bounds are first tightened
using the zone pivots. The iterations and centroids match those of ``lloyd.converge``.

Each iteration's cache is derived from the previous one, so partitions lost with an executor are
recomputed from lineage. The bounds are reinitialized every few iterations to keep the lineage short.
"""

from __future__ import annotations

import time
from collections.abc import Generator, Iterable, Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustermill.functions.kernels import matrix_to_vectors, squared_norms
from clustermill.functions.pruning import (
    BOUND_TOLERANCE,
    NearestNeighbourSearch,
    ZoneIndex,
)
from clustermill.operators.assignment import Model
from clustermill.operators.batches import (
    Batch,
    PointBatches,
    pack_records,
    unpack_records,
)
from clustermill.operators.lloyd import (
    FIRST_SUM,
    Fit,
    RoundStats,
    compute_cluster_totals,
    plain_rounds,
)

CHECKPOINT_INTERVAL = 6

# A search loops over the zones, so it needs larger batches than a single matrix product does.
_BATCHES_PER_SEARCH = 8

# Each partition holds packed point rows followed by its totals. The last row of the totals holds
# the number of distance computations.
_SCHEMA = "packed binary, row_no bigint, sums array<double>"


class _BoundsState(NamedTuple):
    """The cached rows of one iteration and the zone of each centroid."""

    rows: DataFrame
    owners: np.ndarray


class _AssignedPoints(NamedTuple):
    """A batch of scaled points and their completed nearest-centroid search."""

    features: np.ndarray
    weights: np.ndarray
    search: NearestNeighbourSearch


def converge_pruned(points: PointBatches, fit: Fit) -> Fit:
    """Run a fit until its stop rule is met, recording ``n_distances`` for each new iteration."""
    for _ in pruned_rounds(points, fit):
        pass
    return fit


def pruned_rounds(points: PointBatches, fit: Fit) -> Generator[RoundStats]:
    """Yield each iteration of ``converge_pruned``. Closing early unpersists the cached bounds."""
    cached_states: list[_BoundsState] = []
    try:
        while not fit.done and (model := fit.next_model).k:
            start_time = time.perf_counter()
            if cached_states and len(fit.history) % CHECKPOINT_INTERVAL:
                cached_states.append(_after_move(cached_states[-1], fit.last))
            else:
                cached_states.append(_init_bounds_from_pivots(points, model))
            partials = (
                cached_states[-1]
                .rows.persist()
                .filter("row_no IS NOT NULL")
                .drop("packed")
            )
            totals = points.add_up(partials, (model.k + 1, FIRST_SUM + model.dim))
            fit.history.append(
                RoundStats(model.centroids, totals[:-1], int(totals[-1, 0]))
            )
            fit.seconds += time.perf_counter() - start_time
            if len(cached_states) > 1:
                cached_states.pop(0).rows.unpersist()
            yield fit.last
    finally:
        for state in reversed(cached_states):
            state.rows.unpersist()
    # On empty input the fit has no centroids left by now, but may not have met its stop rule yet.
    yield from plain_rounds(points, fit)


def _init_bounds_from_pivots(points: PointBatches, model: Model) -> _BoundsState:
    zone_index = ZoneIndex(model.centroids)
    bounds = model.bounds

    def assign_batches(batches: Sequence[Batch]) -> Iterator[_AssignedPoints]:
        features = np.concatenate([batch.scaled(bounds) for batch in batches])
        weights = np.concatenate([batch.weights for batch in batches])
        for chunk in zone_index.zones.steps(len(features)):
            yield _AssignedPoints(
                features[chunk],
                weights[chunk],
                NearestNeighbourSearch.of(zone_index, features[chunk]),
            )

    def init_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        assignments = map(assign_batches, batched(batches, _BATCHES_PER_SEARCH))
        return _to_record_batches(chain.from_iterable(assignments), zone_index.vectors)

    return _BoundsState(points.map(init_partition, _SCHEMA), zone_index.owners)


def _after_move(before: _BoundsState, last: RoundStats) -> _BoundsState:
    is_nonempty = last.sizes > 0
    active_zones, centroid_zones = np.unique(
        before.owners[is_nonempty], return_inverse=True
    )
    zone_index = ZoneIndex(last.means, centroid_zones)
    new_cluster_nos = np.cumsum(is_nonempty) - 1
    drifts = np.sqrt(
        squared_norms(zone_index.vectors - last.centroids[is_nonempty])
    ) * (1 + BOUND_TOLERANCE)
    zone_drifts = np.array(
        [[drifts[members].max()] for members in zone_index.members.values()]
    )
    record_type = _record_dtype(zone_index.vectors.shape[1], before.owners.max() + 1)

    def reassign_batch(batch: pa.RecordBatch) -> _AssignedPoints:
        records = unpack_records(batch["packed"], record_type)
        features = np.ascontiguousarray(records["features"])
        lower_bounds = np.fmax(
            records["floors"].T[active_zones] - zone_drifts, 0, order="C"
        )
        search = NearestNeighbourSearch(
            zone_index, features, new_cluster_nos[records["cluster"]], lower_bounds
        )
        return _AssignedPoints(features, records["weight"], search.resume())

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(map(reassign_batch, batches), zone_index.vectors)

    packed_df = before.rows.filter("row_no IS NULL").select("packed")
    return _BoundsState(packed_df.mapInArrow(update_partition, _SCHEMA), centroid_zones)


def _to_record_batches(
    assignments: Iterable[_AssignedPoints], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    (k, dim), column_names = centroids.shape, ["packed", "row_no", "sums"]
    totals = np.zeros((k + 1, FIRST_SUM + dim))
    for features, weights, search in assignments:
        totals[:k] += compute_cluster_totals(
            features, weights, search.winners, centroids
        )
        totals[k, 0] += search.n_distances
        records = np.empty(len(features), _record_dtype(dim, len(search.floors)))
        records["features"], records["weight"] = features, weights
        records["cluster"] = search.winners
        # Store lower bounds as float32 to halve their size. They must always be rounded down.
        bounds_f32 = np.minimum(search.floors, np.finfo(np.float32).max).astype(
            np.float32
        )
        records["floors"] = (
            bounds_f32 * np.float32(1 - BOUND_TOLERANCE) - np.finfo(np.float32).tiny
        ).T
        packed = pack_records(records)
        null_columns = (
            pa.nulls(len(packed), dtype)
            for dtype in (pa.int64(), pa.list_(pa.float64()))
        )
        yield pa.record_batch([packed, *null_columns], column_names)
    nonzero_rows = np.flatnonzero(totals[:, 0])
    yield pa.record_batch(
        [
            pa.nulls(len(nonzero_rows), pa.binary()),
            nonzero_rows,
            matrix_to_vectors(totals[nonzero_rows]),
        ],
        column_names,
    )


def _record_dtype(dim: int, n_zones: int) -> np.dtype:
    point_fields = [("features", "<f8", (dim,)), ("weight", "<f8")]
    return np.dtype(
        [*point_fields, ("cluster", "<i4"), ("floors", "<f4", (n_zones,))], align=True
    )
