"""K-means for high-dimensional embeddings, sharded by dimension, using exact integer arithmetic.

Vectors are split into *tiles*, each covering a block of rows and a *shard* of columns. A task
processes tiles of one shard and loads only that slice of the centroids. Each round has three steps:

1. Each tile computes partial squared distances from its rows to all centroid slices.
2. ``reduceByKey`` sums the partial distances per block, and rows are assigned to the nearest centroid.
3. The assignments are joined back to the block's tiles, and each shard averages its own slice.

The vectors are shuffled only once. Every key is either a bounded-size block or a shard with
pre-aggregated sums, so neither large clusters nor frequent vectors cause skew. Integer arithmetic
makes the result independent of summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.kernels import vectors_to_matrix, iter_slices, squared_norms
from clustermill.llm.documents import materialize_to_parquet
from clustermill.session import MAX_SHARED_VALUES, checkpoint, create_small_df

SHARD_WIDTH = 32

# Maximum number of values in a block's vector matrix, and in its centroid distance matrix.
_BLOCK_VALUES = 1 << 20

# Partial sums are aggregated in two levels, so no task has to read the output of every other task.
_SUMS_PER_TASK = 256

_OVERSAMPLE_MARGIN = 50


class ClusteringResult(NamedTuple):
    """The final integer centroids, and each ``vec_id``'s ``cluster`` and ``distance``."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia``.

        ``inertia`` is the sum of squared distances, or null if that overflows a ``bigint``.
        """
        spark = self.assignments.sparkSession
        schema = "cluster int, centroid array<bigint>"
        totals = self.assignments.groupBy("cluster").agg(
            F.expr("count(*) AS n_vectors"), F.expr("try_sum(distance) AS inertia")
        )
        clusters = create_small_df(spark, enumerate(self.centroids), schema)
        return clusters.join(totals, "cluster", "left").selectExpr(
            "cluster",
            "centroid",
            "coalesce(n_vectors, 0) AS n_vectors",
            "IF(n_vectors IS NULL, 0, inertia) AS inertia",
        )


def cluster_embeddings(
    embeddings: DataFrame,
    dim: int,
    k: int,
    rounds: int,
    seed: int = 0,
    resolution: int = 256,
    shard_width: int = SHARD_WIDTH,
    starts: np.ndarray | None = None,
) -> ClusteringResult:
    """Cluster the ``embedding`` of each ``vec_id``, quantizing each x to floor(resolution * x).

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, in that
    order. Each round assigns every vector to its nearest centroid by squared distance (ties go to
    the lowest index), then updates each centroid to the floor of its vectors' mean. Empty clusters
    keep their centroid. Fitting stops after ``rounds`` rounds, or earlier if no centroid changes,
    and is followed by a final assignment pass.

    To warm-start, pass the ``k`` centroids of an earlier clustering at the same resolution as
    ``starts``. With ``rounds=0``, this only assigns new embeddings to those centroids.

    Embeddings that are not exactly ``dim`` finite numbers are dropped. Duplicate rows all count and
    each get a result. Null IDs are sampled last, and rows with the same ID are ordered by vector.
    With fewer than ``k`` vectors, each becomes an initial centroid; with none, the result is empty.
    Other columns are not read. Raises ``ValueError`` if a component is large enough for a distance
    to overflow 64 bits.
    """
    if min(dim, k, resolution, shard_width) < 1 or rounds < 0:
        raise ValueError("sizes must be at least 1, and rounds at least 0")
    if k * min(shard_width, dim) > MAX_SHARED_VALUES:
        raise ValueError(
            "a slice of the centroids is too large to broadcast; narrow the shards"
        )
    if starts is not None:
        starts = _validate_initial_centroids(starts, k, dim)
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>)"
    )
    vectors_df = vectors_df.toDF("vec_id", "vector").filter(
        vectors.is_valid("vector", dim)
    )
    blocks = checkpoint(
        _build_blocks(vectors_df, dim, max(1, _BLOCK_VALUES // max(dim, k)), resolution)
    )
    max_abs, n_vectors = blocks.selectExpr("max(largest)", "sum(size(ids))").first()
    if max_abs is None:
        empty_df = vectors_df.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance"
        ).limit(0)
        return ClusteringResult(
            np.zeros((0, dim), np.int64) if starts is None else starts, empty_df
        )
    if max_abs > _max_safe_component(dim):
        raise ValueError(
            f"a component of {max_abs:g} is too large; lower the resolution"
        )

    shards = list(iter_slices(dim, shard_width))
    if starts is None:
        starts = np.floor(
            resolution * _sample_initial_centroids(vectors_df, n_vectors, k, seed)
        ).astype(np.int64)
    centroids = [starts[:, shard] for shard in shards]
    indexed_blocks = blocks.rdd.zipWithUniqueId()
    tiles = _build_tiles(indexed_blocks, dim, shards).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for _ in range(rounds):
            previous_centroids, centroids = centroids, _moved(tiles, centroids)
            if all(map(np.array_equal, previous_centroids, centroids)):
                break
        assignments = materialize_to_parquet(
            _build_assignments(
                indexed_blocks, _find_nearest_centroids(tiles, centroids)
            ),
            "assignments",
        )
    finally:
        tiles.unpersist()
    return ClusteringResult(np.hstack(centroids), assignments)


def _max_safe_component(dim: int) -> int:
    return math.isqrt(np.iinfo(np.int64).max // dim) // 2


def _validate_initial_centroids(starts: np.ndarray, k: int, dim: int) -> np.ndarray:
    matrix = np.asarray(starts)
    max_allowed = _max_safe_component(dim)
    if matrix.shape != (k, dim) or not np.issubdtype(matrix.dtype, np.integer):
        raise ValueError(f"starts must be {k} rows of {dim} whole numbers")
    if max(int(matrix.max()), -int(matrix.min())) > max_allowed:
        raise ValueError("a component of the starts is too large")
    return matrix.astype(np.int64)


def _sample_initial_centroids(
    vectors_df: DataFrame, n_vectors: int, k: int, seed: int
) -> np.ndarray:
    """Return the ``k`` vectors with the lowest hashes.

    Pre-filtering by hash avoids merging ``k`` vectors from every task.
    """
    hashed_df = vectors_df.withColumn(
        "draw", F.expr(f"sha2('{seed:d}:' || vec_id, 256)")
    )
    normalized_hash = F.expr(f"double(conv(left(draw, 13), 16, 10)) / {16**13}")
    sample_fraction = (2 * k + _OVERSAMPLE_MARGIN) / n_vectors
    while True:
        candidates = (
            hashed_df
            if sample_fraction >= 1
            else hashed_df.filter(normalized_hash < sample_fraction)
        )
        sampled_rows = (
            candidates.orderBy(F.asc_nulls_last("draw"), "vector").limit(k).collect()
        )
        if len(sampled_rows) == k or sample_fraction >= 1:
            return np.array([row.vector for row in sampled_rows])
        # Duplicate or null IDs can leave too few candidates, so retry with a larger sample.
        sample_fraction *= 64


def _build_blocks(
    vectors_df: DataFrame, dim: int, rows_per_block: int, resolution: int
) -> DataFrame:
    """Return one row per block: its IDs and quantized vectors, in the narrowest dtype that fits."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(len(batch), rows_per_block)
        ):
            matrix = np.floor(resolution * vectors_to_matrix(block["vector"], dim))
            max_abs = np.abs(matrix).max()
            bound = int(min(max_abs, _max_safe_component(dim)))
            downcast = matrix.clip(-bound, bound).astype(np.min_scalar_type(-bound - 1))
            ids = pa.ListArray.from_arrays([0, len(block)], block["vec_id"])
            columns = ids, [downcast.tobytes()], [downcast.dtype.str], [max_abs]
            yield pa.record_batch(list(columns), ["ids", "data", "type", "largest"])

    return vectors_df.mapInArrow(
        pack_blocks, "ids array<bigint>, data binary, type string, largest double"
    )


def _build_tiles(blocks: RDD, dim: int, shards: Sequence[slice]) -> RDD:
    """Split blocks into tiles keyed by block_id * n_shards + shard, so a partition has one shard."""

    def split_block(indexed_block: tuple[Row, int]) -> Iterator[tuple[int, np.ndarray]]:
        block, block_id = indexed_block
        matrix = np.frombuffer(block.data, block.type).reshape(-1, dim)
        return enumerate((matrix[:, shard] for shard in shards), block_id * len(shards))

    return blocks.flatMap(split_block).partitionBy(
        blocks.getNumPartitions() * len(shards)
    )


def _find_nearest_centroids(tiles: RDD, centroids: Sequence[np.ndarray]) -> RDD:
    """Return each row's nearest centroid and squared distance, keyed by block."""
    n_shards = len(centroids)
    centroid_broadcasts = [
        tiles.context.broadcast(centroid_slice) for centroid_slice in centroids
    ]

    def compute_partial_distances(kv: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        block_id, shard = divmod(kv[0], n_shards)
        return block_id, _downcast_counts(
            _squared_distances(kv[1], centroid_broadcasts[shard].value)
        )

    return (
        tiles.map(compute_partial_distances)
        .reduceByKey(
            lambda a, b: a.astype(np.uint64) + b, tiles.getNumPartitions() // n_shards
        )
        .mapValues(
            lambda distances: (
                _downcast_counts(distances.argmin(axis=1)),
                distances.min(axis=1),
            )
        )
    )


def _moved(tiles: RDD, centroids: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Run one k-means round and return the updated centroid slices."""
    n_shards = len(centroids)
    k = len(centroids[0])
    n_partitions = tiles.getNumPartitions()
    n_reducers = n_shards * math.ceil(n_partitions / n_shards / _SUMS_PER_TASK)

    def replicate_to_tiles(kv: tuple[int, tuple]) -> Iterator[tuple[int, np.ndarray]]:
        block_id, (cluster_ids, _) = kv
        return enumerate([cluster_ids] * n_shards, block_id * n_shards)

    def compute_counts_and_sums(kv: tuple[int, tuple]) -> tuple[int, np.ndarray]:
        tile_id, (tile, cluster_ids) = kv
        sums = np.zeros((k, tile.shape[1]), np.int64)
        np.add.at(sums, cluster_ids, tile.astype(np.int64))
        # Use Python integers so the totals cannot overflow, however many tiles are summed.
        totals = np.column_stack([np.bincount(cluster_ids, minlength=k), sums]).astype(
            object
        )
        return tile_id % n_reducers, totals

    def compute_means(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonempty_clusters = np.flatnonzero(totals[:, 0])
        return nonempty_clusters, (
            totals[nonempty_clusters, 1:] // totals[nonempty_clusters, :1]
        ).astype(np.int64)

    # Both sides are co-partitioned, so the join does not shuffle the tiles.
    assignments = (
        _find_nearest_centroids(tiles, centroids)
        .flatMap(replicate_to_tiles)
        .partitionBy(n_partitions)
    )
    totals = (
        tiles.join(assignments, n_partitions)
        .map(compute_counts_and_sums)
        .reduceByKey(np.add, n_reducers)
    )
    if n_reducers > n_shards:
        by_shard = totals.map(lambda kv: (kv[0] % n_shards, kv[1]))
        totals = by_shard.reduceByKey(np.add, n_shards)
    new_centroids = [centroid_slice.copy() for centroid_slice in centroids]
    updates = totals.mapValues(compute_means)
    for shard, (nonempty_clusters, new_means) in updates.collect():
        new_centroids[shard][nonempty_clusters] = new_means
    # Delete shuffle files, or every round's partial distances would accumulate on executor disks.
    updates.cleanShuffleDependencies(blocking=True)
    return new_centroids


def _build_assignments(blocks: RDD, nearest: RDD) -> DataFrame:
    ids = blocks.map(lambda indexed_block: (indexed_block[1], indexed_block[0].ids))
    n_partitions = nearest.getNumPartitions()
    joined = ids.partitionBy(n_partitions).join(nearest, n_partitions).values()
    return (
        joined.map(lambda pair: (pair[0], *(values.tolist() for values in pair[1])))
        .toDF("vec_id array<bigint>, cluster array<int>, distance array<bigint>")
        .selectExpr("inline(arrays_zip(vec_id, cluster, distance))")
    )


def _squared_distances(tile: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    tile = tile.astype(np.int64)
    max_product = int(np.abs(tile).max()) * int(np.abs(centroids).max())
    # Floating-point matrix multiplication is much faster, and exact while all sums fit in 53 bits.
    dtype = float if max_product * tile.shape[1] < 2**53 else np.int64
    dot_products = (tile.astype(dtype) @ centroids.T.astype(dtype)).astype(np.int64)
    return squared_norms(tile)[:, None] + squared_norms(centroids) - 2 * dot_products


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
