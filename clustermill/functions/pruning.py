"""Exact nearest-neighbour search within a task, with pruning to skip most distance computations.

The indexed vectors are partitioned into compact *zones*, each centred on a *pivot*. A query's
distances to the pivots give a lower bound (``floors``) on its distance to any vector in each zone.
Only zones whose lower bound does not exceed the current best distance are scanned.

Matrix products are only used to prune candidates, with a tolerance for rounding error. Results are
decided by distances summed feature by feature, so ties break as they do in a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clustermill.functions import kernels
from clustermill.functions.kernels import (
    paired_squared_distances,
    iter_slices,
    squared_norms,
)

# Relative tolerance used to loosen the bounds; far larger than any rounding error.
BOUND_TOLERANCE = 1e-6

# Number of entries per query-by-zone or query-by-vector matrix.
_MATRIX_VALUES = 1 << 21

_PIVOT_ITERATIONS = 4


class ZoneBounds(NamedTuple):
    """Each zone's pivot and radius (the distance from the pivot to the zone's farthest vector).

    In squared distance, every vector in zone i is at least ``margins[i, j]`` farther from pivot j
    than from its own. Without margins, each vector must be assigned to its nearest pivot.
    """

    pivots: np.ndarray
    radii: np.ndarray
    margins: np.ndarray | None = None

    def floors(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest pivot and a zone-by-query matrix of distance lower bounds.

        Each bound is the tighter of two: one from the zone's bounding ball, and one from the
        hyperplane between its pivot and the query's nearest pivot.
        """
        sq_dists = kernels.squared_distances(self.pivots, queries)
        nearest_zones = sq_dists.argmin(axis=0)
        min_sq_dists = sq_dists[nearest_zones, np.arange(len(nearest_zones))]
        unique_zones, inverse = np.unique(nearest_zones, return_inverse=True)
        pivot_dists = np.sqrt(
            kernels.squared_distances(self.pivots, self.pivots[unique_zones])
        )
        sq_dists *= 1 - BOUND_TOLERANCE
        plane_bounds = sq_dists - min_sq_dists
        if self.margins is not None:
            plane_bounds += self.margins.take(nearest_zones, axis=1)
        plane_bounds *= np.divide(
            0.5, pivot_dists, out=np.zeros_like(pivot_dists), where=pivot_dists > 0
        ).take(inverse, 1)
        ball_bounds = np.sqrt(sq_dists, out=sq_dists)
        ball_bounds -= self.radii[:, None]
        return nearest_zones, np.fmax(
            np.fmax(ball_bounds, plane_bounds, out=ball_bounds), 0, out=ball_bounds
        )

    def steps(self, n_queries: int) -> Iterator[slice]:
        """Split the queries into chunks that limit the size of the lower-bound matrix."""
        return iter_slices(n_queries, max(1, _MATRIX_VALUES // len(self.pivots)))


class ZoneIndex:
    """An index that partitions n vectors into about sqrt(n) zones, unless ``zone_ids`` is given.

    ``zone_ids`` holds each vector's zone. The ids must be contiguous and start at 0.
    """

    def __init__(self, vectors: np.ndarray, zone_ids: np.ndarray | None = None):
        self.vectors = vectors
        self.owners = _assign_zones(vectors) if zone_ids is None else zone_ids
        self.members = group_positions_by_key(self.owners)
        pivots = np.array(
            [vectors[members].mean(axis=0) for members in self.members.values()]
        )
        self.zones = ZoneBounds(
            pivots, np.empty(len(pivots)), np.empty((len(pivots), len(pivots)))
        )
        for zone, members in self.members.items():
            sq_dists = kernels.squared_distances(vectors[members], pivots)
            own_sq_dists = sq_dists[:, [zone]] * (1 + BOUND_TOLERANCE)
            self.zones.radii[zone] = np.sqrt(own_sq_dists.max())
            self.zones.margins[zone] = (
                sq_dists * (1 - BOUND_TOLERANCE) - own_sq_dists
            ).min(axis=0)

    def estimates(
        self, zone: int, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate squared distances from a zone's vectors (rows) to the queries (columns).

        Also returns a rounding error bound for each query.
        """
        vectors = self.vectors[self.members[zone]]
        left = vectors - vectors[0]
        right = queries - vectors[0]
        left_sq_norms = squared_norms(left)
        right_sq_norms = squared_norms(right)
        sq_dists = -2 * left @ right.T
        sq_dists += left_sq_norms[:, None]
        sq_dists += right_sq_norms
        return sq_dists, kernels.rounding_error_bound(left.shape[1]) * (
            right_sq_norms + left_sq_norms.max()
        )

    def steps(self, zone: int, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split query rows into chunks that limit the size of a zone's ``estimates`` matrix."""
        chunk_size = max(1, _MATRIX_VALUES // len(self.members[zone]))
        return (rows[chunk] for chunk in iter_slices(len(rows), chunk_size))

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query's nearest vector, breaking ties by lowest position."""
        results = (
            NearestNeighbourSearch.of(self, queries[chunk]).winners
            for chunk in self.zones.steps(len(queries))
        )
        return np.concatenate([np.empty(0, np.int32), *results])

    def nearest_few(
        self, queries: np.ndarray, n: int, max_sq_dists: np.ndarray
    ) -> NeighbourPairs:
        """Return each query's ``n`` nearest neighbours within its maximum squared distance."""
        neighbours = NeighbourPairs.none()
        for chunk in self.zones.steps(len(queries)):
            rows, *rest = self._nearest_few(
                queries[chunk], n, max_sq_dists[chunk].copy()
            )
            neighbours = NeighbourPairs.joined(
                [neighbours, NeighbourPairs(rows + chunk.start, *rest)]
            )
        return neighbours

    def _nearest_few(
        self, queries: np.ndarray, n: int, max_sq_dists: np.ndarray
    ) -> NeighbourPairs:
        nearest_zones, lower_bounds = self.zones.floors(queries)
        candidates = [NeighbourPairs.none()]

        def scan_zone(zone: int, query_rows: np.ndarray) -> None:
            for rows in self.steps(zone, query_rows):
                sq_dists, error = self.estimates(zone, queries[rows])
                if len(sq_dists) >= n:
                    nth_sq_dists = np.partition(sq_dists, n - 1, axis=0)[n - 1]
                    max_sq_dists[rows] = np.fmin(
                        max_sq_dists[rows], nth_sq_dists + error
                    )
                member_idx, query_idx = np.nonzero(
                    ~(sq_dists > max_sq_dists[rows] + error)
                )
                pairs = rows[query_idx], self.members[zone][member_idx]
                exact_sq_dists = paired_squared_distances(
                    queries[pairs[0]], self.vectors[pairs[1]]
                )
                candidates.append(NeighbourPairs(*pairs, exact_sq_dists).first(n))

        for zone, rows in group_positions_by_key(nearest_zones).items():
            scan_zone(zone, rows)
        for zone in self.members:
            scan_zone(
                zone,
                np.flatnonzero(
                    (lower_bounds[zone] ** 2 <= max_sq_dists) & (nearest_zones != zone)
                ),
            )
        return NeighbourPairs.joined(candidates).first(n)


class NeighbourPairs(NamedTuple):
    """Pairs of query row and vector position, with their squared distances."""

    rows: np.ndarray
    positions: np.ndarray
    squared: np.ndarray

    @staticmethod
    def none() -> NeighbourPairs:
        """Return an empty set of pairs."""
        return NeighbourPairs(np.empty(0, int), np.empty(0, int), np.empty(0))

    @staticmethod
    def joined(parts: list[NeighbourPairs]) -> NeighbourPairs:
        """Concatenate several sets of pairs."""
        return NeighbourPairs(*map(np.concatenate, zip(*parts, strict=True)))

    def first(self, n: int) -> NeighbourPairs:
        """Return the ``n`` nearest pairs per query row, ordered by distance and then position."""
        order = np.lexsort((self.positions, self.squared, self.rows))
        rows = self.rows[order]
        top_n = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < n]
        return NeighbourPairs(*(column[top_n] for column in self))


class NearestNeighbourSearch:
    """Tracks each query's current nearest vector and per-zone lower bounds for all *other* vectors.

    Scanning a zone tightens its lower bound to the true distance. The bounds therefore stay useful
    when the vectors move slightly, which keeps later k-means iterations cheap (Ding et al., 2015).
    ``n_distances`` includes the distances computed to pivots.
    """

    def __init__(
        self,
        index: ZoneIndex,
        queries: np.ndarray,
        best_positions: np.ndarray,
        lower_bounds: np.ndarray,
    ):
        self._among = index
        self._queries = np.ascontiguousarray(queries)
        self.winners = best_positions.astype(np.int32)
        self.floors = lower_bounds
        self.squared = paired_squared_distances(
            self._queries, index.vectors[best_positions]
        )
        self.n_distances = len(queries)

    @classmethod
    def of(cls, index: ZoneIndex, queries: np.ndarray) -> NearestNeighbourSearch:
        """Run a complete search from scratch, using the pivots for the initial bounds."""
        nearest_zones, lower_bounds = index.zones.floors(queries)
        first_members = np.array([members[0] for members in index.members.values()])
        search = cls(index, queries, first_members[nearest_zones], lower_bounds)
        search.n_distances += lower_bounds.size
        for zone, rows in group_positions_by_key(nearest_zones).items():
            search._visit(zone, rows)
        return search._finish()

    def resume(self) -> NearestNeighbourSearch:
        """Complete a search warm-started from an earlier one's results and loosened bounds."""
        # Pivot distances cost as much as one zone scan, so use them only where they may save several.
        n_candidate_zones = np.count_nonzero(
            ~(self.floors > np.sqrt(self.squared)), axis=0
        )
        if (rows_to_refresh := np.flatnonzero(n_candidate_zones > 2)).size:
            _, new_bounds = self._among.zones.floors(self._queries[rows_to_refresh])
            self.floors[:, rows_to_refresh] = np.fmax(
                new_bounds, self.floors[:, rows_to_refresh]
            )
            self.n_distances += new_bounds.size
        return self._finish()

    def _finish(self) -> NearestNeighbourSearch:
        """Scan every zone that could contain a nearer vector."""
        for zone in self._among.members:
            self._visit(zone, np.flatnonzero(~(self.floors[zone] ** 2 > self.squared)))
        return self

    def _visit(self, zone: int, query_rows: np.ndarray) -> None:
        index = self._among
        members = self._among.members[zone]
        for rows in index.steps(zone, query_rows):
            sq_dists, error = index.estimates(zone, self._queries[rows])
            self.n_distances += sq_dists.size
            best_positions = self.winners[rows]
            in_zone = np.flatnonzero(index.owners[best_positions] == zone)
            sq_dists[members.searchsorted(best_positions[in_zone]), in_zone] = np.inf
            sq_bounds = sq_dists.min(axis=0) - error
            self.floors[zone, rows] = np.sqrt(np.fmax(sq_bounds, 0))
            if (unpruned := np.flatnonzero(~(sq_bounds > self.squared[rows]))).size:
                self._challenge(
                    zone, rows[unpruned], sq_dists[:, unpruned], error[unpruned]
                )

    def _challenge(
        self, zone: int, rows: np.ndarray, sq_dists: np.ndarray, error: np.ndarray
    ):
        index = self._among
        members = self._among.members[zone]
        queries = self._queries[rows]
        member_idx = sq_dists.argmin(axis=0)
        min_sq_dists = sq_dists.min(axis=0)
        sq_dists[member_idx, np.arange(len(rows))] = np.inf
        second_sq_dists = sq_dists.min(axis=0)
        if (
            ambiguous := np.flatnonzero(~(second_sq_dists - min_sq_dists > 2 * error))
        ).size:
            member_idx[ambiguous] = kernels.nearest(
                queries[ambiguous], index.vectors[members]
            )
            second_sq_dists[ambiguous] = min_sq_dists[ambiguous]
        candidates = members[member_idx]
        best_positions = self.winners[rows]
        new_sq_dists = paired_squared_distances(queries, index.vectors[candidates])
        best_sq_dists = self.squared[rows]
        is_better = (new_sq_dists < best_sq_dists) | (
            (new_sq_dists == best_sq_dists) & (candidates < best_positions)
        )
        rows = rows[is_better]
        prev_zones = index.owners[best_positions[is_better]]
        self.floors[zone, rows] = np.sqrt(np.fmax(second_sq_dists - error, 0))[
            is_better
        ]
        self.floors[prev_zones, rows] = np.fmin(
            self.floors[prev_zones, rows], np.sqrt(best_sq_dists[is_better])
        )
        self.winners[rows], self.squared[rows] = (
            candidates[is_better],
            new_sq_dists[is_better],
        )


def group_positions_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to its positions, with both keys and positions in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:]), strict=False))


def _assign_zones(vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to a zone using a few k-means iterations."""
    pivots = np.random.default_rng(0).choice(
        vectors, math.isqrt(len(vectors)), replace=False
    )
    for _ in range(_PIVOT_ITERATIONS):
        unique_zones, zone_ids = np.unique(
            kernels.nearest(vectors, pivots), return_inverse=True
        )
        sums = kernels.weighted_sums(
            zone_ids, len(unique_zones), np.ones(len(vectors)), vectors
        )
        pivots = sums / np.bincount(zone_ids)[:, None]
    return zone_ids
