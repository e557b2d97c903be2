"""Reassign points after a centroid table is updated, avoiding a full search where possible.

Each centroid has a candidate list of its nearest centroids (``rivals``); all others are at least
``horizon`` away. A point is compared only with the candidates of its previous centroid (Phillips,
2002). If it is at distance u from that centroid, the triangle inequality puts every unlisted
centroid at least ``horizon - u`` away, so the point is resolved if its best candidate is closer than
that. Only unresolved points need an index search, bounded by the distance to their best candidate.

Candidate lists and points are sorted together by cluster and streamed. This avoids shuffling a copy
of the list with every point, and no task holds a whole cluster in memory.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import vectors_to_matrix, paired_squared_distances
from clustermill.functions.pruning import BOUND_TOLERANCE
from clustermill.operators.search import (
    PointIndex,
    centroids_to_points,
    build_index,
    nearest_neighbours,
)
from clustermill.operators.skew import SALT_COLUMN, plan_salts, with_salts
from clustermill.session import checkpoint

logger = logging.getLogger(__name__)

N_CANDIDATES = 32

_RESULT_COLUMN_TYPES = {
    "cluster_no": "bigint",
    "_squared": "double",
    "_is_settled": "boolean",
}


def reassign(
    points: DataFrame, centroids: DataFrame, dim: int, n_rivals: int = N_CANDIDATES
) -> DataFrame:
    """Return the result of ``assign_to_table``, using each point's previous ``cluster_no`` as a hint.

    The hint affects only performance. It may be null, wrong, or refer to a removed centroid. Points
    and centroids must be in the same units. ``points`` is read twice, so it should be materialized.
    The result is already materialized.
    """
    centroid_points = checkpoint(centroids_to_points(centroids, dim))
    if centroid_points.isEmpty():
        raise ValueError("the centroid set is empty")
    index = build_index(centroid_points, dim, n_rivals)
    points = points.drop("distance").withColumn(
        "cluster_no", F.col("cluster_no").cast("bigint")
    )
    scored_df = checkpoint(
        _with_best_candidate(
            points, _build_candidate_lists(centroid_points, index), dim
        )
    )

    resolved_df = scored_df.filter("_is_settled").selectExpr(
        "* EXCEPT (_squared, _is_settled)", "sqrt(_squared) AS distance"
    )
    unresolved_df = scored_df.filter("NOT _is_settled")
    n_unresolved = unresolved_df.count()
    logger.info("%d points are left to search for", n_unresolved)
    if not n_unresolved:
        return resolved_df
    neighbours = nearest_neighbours(unresolved_df, index, 1, known_limit="_squared")
    assignments = neighbours.selectExpr(
        "point_id", "neighbour_id AS cluster_no", "distance"
    )
    return resolved_df.unionByName(
        checkpoint(
            unresolved_df.drop(*_RESULT_COLUMN_TYPES).join(assignments, "point_id")
        )
    )


def _build_candidate_lists(centroid_points: DataFrame, index: PointIndex) -> DataFrame:
    """Build one candidate ``_list`` per centroid, all of equal length and sorted by cluster number."""
    is_exhaustive_sql = f"count(*) < {index.max_neighbours}"
    index_with_vectors = replace(
        index, points=index.points.withColumn("centroid", F.col("features"))
    )
    candidate_fields = (
        "rivals.neighbour_id AS numbers, flatten(rivals.centroid) AS centroids"
    )
    return (
        nearest_neighbours(centroid_points, index_with_vectors)
        .groupBy("point_id")
        .agg(
            F.expr("min_by(centroid, place) AS own"),
            F.expr(
                "sort_array(collect_list(struct(neighbour_id, centroid))) AS rivals"
            ),
            F.expr(f"IF({is_exhaustive_sql}, double('inf'), max(distance)) AS horizon"),
        )
        .selectExpr(
            "point_id AS cluster_no",
            f"struct(own, horizon, {candidate_fields}) AS _list",
        )
    )


def _with_best_candidate(
    points: DataFrame, candidate_lists: DataFrame, dim: int
) -> DataFrame:
    point_schema = points.drop("cluster_no").schema

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            is_point = batch["_list"].is_null().to_numpy(zero_copy_only=False)
            new_lists = batch["_list"].drop_null()
            available_lists = pa.concat_arrays([*carryover, new_lists])
            # Each point uses the last preceding list. Bounds hold even for another cluster's list.
            list_indices = (
                np.cumsum(~is_point)[is_point]
                + len(available_lists)
                - len(new_lists)
                - 1
            )
            point_batch = batch.select(point_schema.names).filter(is_point)
            carryover = [available_lists[-1:]]
            results = _find_best_candidates(
                vectors_to_matrix(point_batch["features"], dim),
                available_lists,
                list_indices,
            )
            yield pa.record_batch(
                [*point_batch.columns, *results],
                [*point_schema.names, *_RESULT_COLUMN_TYPES],
            )

    keys = ["cluster_no"]
    salted_points, replicated_lists = with_salts(
        points, candidate_lists, keys, "point_id", plan_salts(points, keys)
    )
    combined_df = salted_points.unionByName(
        replicated_lists, allowMissingColumns=True
    ).repartition(*keys, SALT_COLUMN)
    sorted_df = combined_df.sortWithinPartitions(*keys, F.isnull("_list")).drop(
        *keys, SALT_COLUMN
    )
    return sorted_df.mapInArrow(
        score_partition,
        ", ".join([point_schema.toDDL(), *map(" ".join, _RESULT_COLUMN_TYPES.items())]),
    )


def _find_best_candidates(
    features: np.ndarray, lists: pa.StructArray, list_indices: np.ndarray
) -> list[np.ndarray]:
    """Return each point's best candidate, its squared distance, and whether it is provably nearest."""
    n_points, dim = features.shape
    if not len(lists):
        return [
            np.zeros(n_points, np.int64),
            np.full(n_points, np.inf),
            np.zeros(n_points, bool),
        ]
    cluster_nos = lists.field("numbers").flatten().to_numpy().reshape(len(lists), -1)
    candidates = (
        vectors_to_matrix(lists.field("centroids"), dim)
        .reshape(*cluster_nos.shape, dim)
        .swapaxes(0, 1)
    )
    sq_distances = np.array(
        [
            paired_squared_distances(features, candidate.take(list_indices, 0))
            for candidate in candidates
        ]
    )
    min_sq_distance = sq_distances.min(axis=0)
    own_distance = np.sqrt(
        paired_squared_distances(
            features, vectors_to_matrix(lists.field("own"), dim)[list_indices]
        )
    )
    is_resolved = (own_distance + np.sqrt(min_sq_distance)) * (
        1 + BOUND_TOLERANCE
    ) < lists.field("horizon").to_numpy()[list_indices]
    return [
        cluster_nos[list_indices, sq_distances.argmin(axis=0)],
        min_sq_distance,
        is_resolved,
    ]
