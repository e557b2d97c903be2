"""Exact nearest-neighbour search over a table of any size, using a cluster-based index.

Each query first probes the nearest cluster with enough points to get an upper bound on its
neighbour distances. It then searches only the clusters that could contain a point within that
bound. The clustering affects only performance, never the results.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import vectors_to_matrix
from clustermill.functions.pruning import NeighbourPairs, ZoneIndex, ZoneBounds
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators import zones
from clustermill.operators.assignment import MIN_ZONED_CENTROIDS, Model, assign
from clustermill.operators.points import valid_points
from clustermill.operators.scaling import Bounds, scale_features
from clustermill.session import checkpoint, collect_if_small, persisted, create_small_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class PointIndex:
    """Points in the model's units, each with its cluster as ``zone``, plus the ``aggregate_zones`` output.

    Among duplicate vectors, only the ``max_neighbours`` with the lowest ids can be returned. The
    rest are kept separately in ``spares``, so heavily duplicated vectors add no search cost.
    """

    model: Model
    points: DataFrame
    spares: DataFrame
    clusters: DataFrame
    max_neighbours: int


def build_index(
    points: DataFrame,
    dim: int,
    max_neighbours: int,
    bounds: Bounds | None = None,
    seed: int = DEFAULT_SEED,
) -> PointIndex:
    """Index the points by cluster, scaling by ``bounds`` if given. Extra columns are preserved."""
    if max_neighbours < 1:
        raise ValueError(f"max_neighbours must be at least 1, not {max_neighbours}")
    scaled_df = scale_features(points, bounds)
    # Spark applies this window limit before the shuffle, so no task receives all the duplicates.
    duplicate_rank_sql = (
        "row_number() OVER (PARTITION BY features ORDER BY point_id) AS _copy_no"
    )
    searchable_df = scaled_df.selectExpr("*", duplicate_rank_sql).filter(
        f"_copy_no <= {max_neighbours}"
    )
    searchable_df = checkpoint(searchable_df.drop("_copy_no"))
    pivots = zones.fit_pivots(searchable_df, dim, seed)
    indexed_df = checkpoint(zones.assign_zones(searchable_df, pivots))
    duplicates_df = zones.assign_zones(
        scaled_df.join(searchable_df, "point_id", "left_anti"), pivots
    )
    return PointIndex(
        Model(pivots, bounds),
        indexed_df,
        duplicates_df,
        zones.aggregate_zones(indexed_df),
        max_neighbours,
    )


def nearest_neighbours(
    queries: DataFrame,
    index: PointIndex,
    n: int | None = None,
    known_limit: str | None = None,
) -> DataFrame:
    """Find the ``n`` nearest indexed points for each query, or all of them if there are fewer.

    ``queries`` are points in original units. Returns the query's ``point_id``, the 1-based rank as
    ``place``, the ``neighbour_id`` (ties go to the lowest), the ``distance`` in the index's units,
    and the neighbour's extra columns.

    ``known_limit`` is a SQL expression for an upper bound, possibly infinite, on the squared
    distance to a query's n-th neighbour. Providing it skips the initial probe.
    """
    n = index.max_neighbours if n is None else n
    if not 1 <= n <= index.max_neighbours:
        raise ValueError(
            f"this index finds 1 to {index.max_neighbours} neighbours, not {n}"
        )
    clusters, totals = zones.collect_zones(index.clusters, index.model.centroids)
    scaled_queries = scale_features(queries, index.model.bounds).filter(
        F.lit(index.model.k > 0)
    )
    if known_limit is None:
        bounded_queries = _with_distance_limits(
            scaled_queries.select("point_id", "features"), index, totals["n_points"], n
        )
    else:
        limit_sql = f"double({known_limit}) AS limit"
        bounded_queries = zones.CogroupResult(
            scaled_queries.selectExpr("point_id", "features", limit_sql), 0
        )
    candidates = _search_within_limits(
        bounded_queries.results, index, clusters, totals["n_points"], n
    )
    logger.info(
        "the search meets %d pairs", bounded_queries.n_pairs + candidates.n_pairs
    )
    rank_sql = "row_number() OVER (PARTITION BY point_id ORDER BY squared, neighbour_id) AS place"
    extra_columns = "* EXCEPT (point_id, neighbour_id, squared)"
    columns = (
        "point_id",
        rank_sql,
        "neighbour_id",
        "sqrt(squared) AS distance",
        extra_columns,
    )
    return candidates.results.selectExpr(*columns).filter(f"place <= {n}")


def assign_to_table(
    points: DataFrame, centroids: DataFrame, dim: int, bounds: Bounds | None = None
) -> DataFrame:
    """Add or replace the ``cluster_no`` and ``distance`` of each point's nearest centroid.

    ``centroids`` has a unique integer ``cluster_no`` (ties go to the lowest) and a ``centroid`` in
    original units. A small table is broadcast to avoid a shuffle. A larger one is indexed and
    searched, so it never has to fit on one machine. A table with no valid centroid is rejected.
    """
    points = points.drop("cluster_no", "distance")
    with persisted(centroids_to_points(centroids, dim)) as centroid_points:
        collected = collect_if_small(centroid_points, dim + 2)
        if collected is None:
            neighbours = nearest_neighbours(
                points, build_index(centroid_points, dim, 1, bounds)
            )
            assignments = neighbours.selectExpr(
                "point_id", "neighbour_id AS cluster_no", "distance"
            )
            return points.join(assignments, "point_id")
    collected = collected.sort_by("point_id")
    model = Model.of(vectors_to_matrix(collected["features"], dim), bounds)
    lookup_rows = enumerate(collected["point_id"].to_pylist())
    lookup_df = create_small_df(
        points.sparkSession, lookup_rows, "cluster_no int, _number bigint"
    )
    assigned_df = assign(points, model).join(F.broadcast(lookup_df), "cluster_no")
    passthrough_columns = "* EXCEPT (cluster_no, _number, sq_distance, distance)"
    return assigned_df.selectExpr(
        passthrough_columns, "_number AS cluster_no", "distance"
    )


def centroids_to_points(centroids: DataFrame, dim: int) -> DataFrame:
    """Convert the valid centroids of a table to points, using ``cluster_no`` as ``point_id``."""
    renamed_df = centroids.selectExpr(
        "bigint(cluster_no) AS point_id", "centroid AS features"
    )
    return valid_points(renamed_df, dim)


def _with_distance_limits(
    queries: DataFrame, index: PointIndex, sizes: np.ndarray, n: int
) -> zones.CogroupResult:
    """Add ``limit``: the squared distance to each query's n-th neighbour in one tile, or infinity."""
    dim = index.model.dim
    eligible_zones = np.flatnonzero(sizes >= min(n, sizes.max(initial=0)))
    probe_model = Model(index.model.centroids[eligible_zones])

    @F.arrow_udf("int")
    def find_probe_zone(features: pa.Array) -> pa.Array:
        return pa.array(
            eligible_zones[probe_model.nearest(vectors_to_matrix(features, dim))],
            pa.int32(),
        )

    def compute_limits(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        limits = np.full(tile_queries.num_rows, np.inf)
        query_rows, _, sq_distances = _search_tile(
            tile_queries, tile_points, dim, n, limits
        )
        is_nth = (
            np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
            == n - 1
        )
        limits[query_rows[is_nth]] = sq_distances[is_nth]
        return tile_queries.select(["point_id", "features"]).append_column(
            "limit", pa.array(limits)
        )

    return zones.cogroup_by_zone(
        queries.withColumn("zones", F.array(find_probe_zone("features"))),
        index.points.select("zone", "point_id", "features"),
        dict(enumerate(sizes)),
        compute_limits,
        "point_id bigint, features array<double>, limit double",
        one_tile=True,
    )


def _search_within_limits(
    queries: DataFrame,
    index: PointIndex,
    clusters: ZoneBounds,
    sizes: np.ndarray,
    n: int,
) -> zones.CogroupResult:
    """Find each query's ``n`` nearest points in every tile that may have points within its ``limit``."""
    extra_schema = index.points.drop("point_id", "features", "zone", "reach").schema
    dim = index.model.dim

    @F.arrow_udf("array<int>")
    def find_candidate_zones(features: pa.Array, limits: pa.Array) -> pa.Array:
        matrix, limits = vectors_to_matrix(features, dim), limits.to_numpy()
        return zones.masks_to_zone_lists(
            clusters.floors(matrix[chunk])[1] ** 2 <= limits[chunk]
            for chunk in clusters.steps(len(matrix))
        )

    def find_neighbours(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        tile_points = tile_points.sort_by("point_id")
        limits = tile_queries["limit"].to_numpy()
        query_rows, point_rows, sq_distances = _search_tile(
            tile_queries, tile_points, dim, n, limits
        )
        neighbour_columns = (
            tile_points.select(["point_id", *extra_schema.names])
            .take(point_rows)
            .columns
        )
        column_names = ["point_id", "squared", "neighbour_id", *extra_schema.names]
        return pa.table(
            [
                tile_queries["point_id"].take(query_rows),
                sq_distances,
                *neighbour_columns,
            ],
            column_names,
        )

    schema_parts = (
        "point_id bigint, squared double, neighbour_id bigint",
        extra_schema.toDDL(),
    )
    return zones.cogroup_by_zone(
        queries.withColumn("zones", find_candidate_zones("features", "limit")),
        index.points.drop("reach"),
        dict(enumerate(sizes)),
        find_neighbours,
        ", ".join(filter(None, schema_parts)),
    )


def _search_tile(
    tile_queries: pa.Table, tile_points: pa.Table, dim: int, n: int, limits: np.ndarray
) -> NeighbourPairs:
    if not tile_points.num_rows:
        return NeighbourPairs.none()
    is_large = min(tile_queries.num_rows, tile_points.num_rows) >= MIN_ZONED_CENTROIDS
    single_zone = np.zeros(tile_points.num_rows, int)
    zone_index = ZoneIndex(
        vectors_to_matrix(tile_points["features"], dim),
        None if is_large else single_zone,
    )
    return zone_index.nearest_few(
        vectors_to_matrix(tile_queries["features"], dim), n, limits
    )
