"""Per-member sums of intra- and inter-cluster distances, computed without a row per pair.

Each member has a ``weight``: the number of identical vectors it represents. Both public functions
return ``point_id``, ``cluster_no``, ``weight`` and ``n_clusters``; the distance sum and size for
the member's cluster (``own_sum``, ``own_size``) and for all other clusters combined (``other_sum``,
``other_size``); and ``least_mean``, the minimum mean distance to another cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.functions.kernels import (
    vectors_to_matrix,
    matrix_to_vectors,
    in_metric,
    iter_slices,
    iter_squared_distance_blocks,
    squared_distances,
)
from clustermill.operators.skew import join_summary
from clustermill.session import checkpoint, materialize

# A tile holds one or two blocks of members. Blocks grow only once there are tiles for every core.
MIN_BLOCK = 2_048
MAX_BLOCK = 65_536

# Cluster sizes are padded so that a block holds at most this many clusters.
_CLUSTERS_PER_BLOCK = 512

# Members are packed this many per row before being replicated to their tiles. Packing costs an
# extra shuffle, which pays off from a replication factor of about COPIES_WORTH_PACKING.
_MEMBERS_PER_PACKED_ROW = 1_024
COPIES_WORTH_PACKING = 7

CELLS_PER_BLOCK = 65_536

ROWS_PER_TASK = 500_000

# A tile with this many pairs takes seconds. Several in one task would make it a straggler.
MIN_PAIRS_PER_TASK = 2**30

# Rows per side of a distance matrix, and the maximum number of values in a member-cluster matrix.
_CHUNK_SIZE = 384
_MATRIX_VALUES = 2**20

_SUM_COLUMNS = ("own_sum", "own_size", "other_sum", "other_size", "least_mean")
_SUMS_SCHEMA = ", ".join(f"{name} double" for name in _SUM_COLUMNS)


class _ClusterVectors:
    """Weighted vectors from an Arrow table that is sorted by cluster."""

    def __init__(self, table: pa.Table, dim: int):
        self.features = vectors_to_matrix(table["features"], dim)
        self._weights = table["weight"].to_numpy().astype(float)
        self.numbers, self._places = np.unique(
            table["cluster_no"].to_numpy(), return_inverse=True
        )
        self.sizes = np.bincount(self._places, self._weights)

    def steps(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each chunk's row slice, cluster slice and row-by-cluster weight matrix."""
        for rows in iter_slices(len(self.features), _CHUNK_SIZE):
            cluster_idx = self._places[rows]
            start, end = cluster_idx[0], cluster_idx[-1] + 1
            weights = (cluster_idx[:, None] == np.arange(start, end)) * self._weights[
                rows, None
            ]
            yield rows, slice(start, end), weights


def sum_distances_to_cells(
    members_df: DataFrame,
    cells_df: DataFrame,
    dim: int,
    metric: str,
    with_lows: bool = False,
) -> DataFrame:
    """Compute distance sums against ``cells_df``. The sums are exact for the squared metric.

    The mean Euclidean distance to a cell is approximated by the root mean squared distance, which
    is an upper bound. ``with_lows`` adds a lower bound for each sum as ``low_<name>``, based on the
    distance to the cell's mean.

    If there are few enough cells, they are broadcast. Otherwise slices of the members are cogrouped
    with blocks of whole clusters, and the partial sums are aggregated.
    """
    keys = ["point_id", "cluster_no", "weight"]
    sum_names = [*_SUM_COLUMNS, *(f"low_{name}" for name in _SUM_COLUMNS if with_lows)]
    schema = ", ".join(f"{name} double" for name in sum_names)
    if cells_df.isLocal():
        cells_table = cells_df.toArrow()

        @F.arrow_udf(schema)
        def compute_sums(cluster_nos: pa.Array, features: pa.Array) -> pa.Array:
            sums = _sum_distances_to_block(
                cluster_nos, features, cells_table, dim, metric, with_lows
            )
            return pa.StructArray.from_arrays(sums, sum_names)

        sums_df = members_df.withColumn(
            "sums", compute_sums("cluster_no", "features")
        ).select(*keys, "sums.*")
        return sums_df.withColumn(
            "n_clusters", F.lit(len(cells_table["cluster_no"].unique()))
        )

    def reduce_tile(members: pa.Table, block: pa.Table) -> pa.Table:
        sums = _sum_distances_to_block(
            members["cluster_no"], members["features"], block, dim, metric, with_lows
        )
        return pa.table([*members.select(keys).columns, *sums], [*keys, *sum_names])

    n_cells, n_clusters = cells_df.selectExpr(
        "count(*)", "count(DISTINCT cluster_no)"
    ).first()
    n_blocks = n_cells // CELLS_PER_BLOCK + 1
    n_slices = members_df.count() // MAX_BLOCK + 1
    member_slices_df = members_df.selectExpr(
        *keys,
        "features",
        f"pmod(hash(point_id), {n_slices}) AS slice",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
    )
    cell_blocks_df = cells_df.selectExpr(
        "*",
        f"pmod(hash(cluster_no), {n_blocks}) AS block",
        f"explode(sequence(0, {n_slices - 1})) AS slice",
    )
    return (
        member_slices_df.groupBy("slice", "block")
        .cogroup(cell_blocks_df.groupBy("slice", "block"))
        .applyInArrow(
            reduce_tile, f"{members_df.select(*keys).schema.toDDL()}, {schema}"
        )
        .groupBy(*keys)
        .agg(*_build_sum_aggregates(sum_names))
        .withColumn("n_clusters", F.lit(n_clusters))
    )


def sums_over_pairs(
    members_df: DataFrame, dim: int, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact pairwise distance sums within each group of non-null ``by`` columns.

    The output includes the ``by`` columns. Pairs are partitioned into tiles of bounded size, and a
    task reduces each tile to at most three rows per member. The work is quadratic in the group size
    and is distributed evenly across tasks.
    """
    keys = [*by, "point_id", "cluster_no", "weight"]

    def reduce_tile(table: pa.Table) -> pa.Table:
        tile = _sort_tile(_unpack_members(table, dim), dim)
        divided_clusters = (
            tile["cluster_no"].filter(tile["is_divided"]).unique().to_numpy()
        )
        blocks = tile["block"].to_numpy()
        split_idx = np.searchsorted(blocks, blocks[-1])
        left_block, right_block = (
            (tile[:split_idx], tile[split_idx:]) if split_idx else (tile, tile)
        )
        left = _ClusterVectors(left_block, dim)
        right = _ClusterVectors(right_block, dim) if split_idx else left
        left_totals, right_totals = _sum_pairwise_distances(left, right, metric)
        results = list(
            _compute_partial_sums(
                left_block.select(keys), left_totals, right, divided_clusters
            )
        )
        if split_idx:
            results += _compute_partial_sums(
                right_block.select(keys), right_totals, left, divided_clusters
            )
        return pa.concat_tables(results)

    schema = f"{members_df.select(*keys).schema.toDDL()}, {_SUMS_SCHEMA}, divided bigint, n_whole int"
    return (
        _replicate_to_tiles(checkpoint(members_df), by)
        .groupBy("task", *by, "tile")
        .applyInArrow(reduce_tile, schema)
        # Repartition once so that both aggregations share a single shuffle.
        .repartition("point_id")
        .groupBy(*keys, "divided")
        .agg(*_build_sum_aggregates(), F.expr("sum(n_whole) AS n_whole"))
        .withColumn(
            "least_mean",
            F.expr("coalesce(least_mean, try_divide(other_sum, other_size))"),
        )
        .groupBy(*keys)
        .agg(
            *_build_sum_aggregates(),
            F.expr("int(sum(n_whole) + count(divided)) AS n_clusters"),
        )
    )


def _build_sum_aggregates(names: Sequence[str] = _SUM_COLUMNS) -> list[Column]:
    return [
        (F.min if "least_mean" in name else F.sum)(name).alias(name) for name in names
    ]


def _compute_sum_columns(
    cluster_nos: np.ndarray,
    totals: np.ndarray,
    target_cluster_nos: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute ``_SUM_COLUMNS`` from each member's total distance to each target cluster."""
    own_mask = cluster_nos[:, None] == target_cluster_nos
    return (
        totals.sum(axis=1, where=own_mask),
        own_mask @ sizes,
        totals.sum(axis=1, where=~own_mask),
        ~own_mask @ sizes,
        (totals / sizes).min(axis=1, where=~own_mask, initial=np.inf),
    )


def _sum_distances_to_block(
    cluster_nos: pa.Array,
    features: pa.Array,
    cells: pa.Table,
    dim: int,
    metric: str,
    with_lows: bool,
) -> list[np.ndarray]:
    """Compute ``_SUM_COLUMNS``, then optional lower bounds, against the cells of whole clusters."""
    cells = cells.sort_by("cluster_no")
    targets = _ClusterVectors(cells, dim)
    spreads = cells["spread"].to_numpy()
    matrix = vectors_to_matrix(features, dim)
    sizes = targets.sizes
    chunks = list(targets.steps())
    result = np.empty((1 + with_lows, len(_SUM_COLUMNS), len(matrix)))
    for rows in iter_slices(
        len(matrix), min(_CHUNK_SIZE, _MATRIX_VALUES // (len(sizes) + 1) + 1)
    ):
        totals = np.zeros((1 + with_lows, len(matrix[rows]), len(sizes)))
        for cell_rows, clusters, weights in chunks:
            sq_distances = squared_distances(targets.features[cell_rows], matrix[rows])
            if with_lows:
                totals[1, :, clusters] += (
                    in_metric(sq_distances.copy(), metric).T @ weights
                )
            sq_distances += spreads[cell_rows, None]
            totals[0, :, clusters] += in_metric(sq_distances, metric).T @ weights
        member_clusters = cluster_nos[rows].to_numpy()
        result[:, :, rows] = [
            _compute_sum_columns(member_clusters, sums, targets.numbers, sizes)
            for sums in totals
        ]
    return list(np.concatenate(result))


def _replicate_to_tiles(members_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks) that contains its ``block``.

    A group's clusters are concatenated and split into equal-sized blocks, so a tile holds few
    clusters and its size does not depend on the cluster or group size. ``is_divided`` flags
    clusters that span a block boundary, of which there are at most two per block.
    """
    keys = [*by, "cluster_no"]
    n_cores = members_df.sparkSession.sparkContext.defaultParallelism
    min_blocks = f"least(ceil(n_group / {MIN_BLOCK}), {math.isqrt(8 * n_cores)})"
    layout_df = (
        members_df.groupBy(*keys)
        .agg(F.expr(f"count(*) + {MAX_BLOCK // _CLUSTERS_PER_BLOCK} AS n_cluster"))
        # The windows only process one row per cluster. Without ``by``, all rows form one group.
        .selectExpr("*", f"struct({', '.join(by) or 'cluster_no IS NULL'}) AS grouping")
        .selectExpr(
            *keys,
            "n_cluster",
            "sum(n_cluster) OVER (PARTITION BY grouping ORDER BY cluster_no) AS n_through",
            "sum(n_cluster) OVER (PARTITION BY grouping) AS n_group",
            "hash(grouping) AS first_task",
        )
        .selectExpr(
            "*", f"greatest(ceil(n_group / {MAX_BLOCK}), {min_blocks}) AS n_blocks"
        )
    )
    n_columns = len(layout_df.columns)
    layout_df = materialize(layout_df, n_columns)
    is_slow = f"pow(n_group / n_blocks, 2) >= {MIN_PAIRS_PER_TASK}"
    tiles_per_cluster = "n_cluster / n_group * n_blocks * (n_blocks + 1) / 2"
    n_rows, n_replicated_rows, n_slow_tiles = layout_df.selectExpr(
        "sum(n_cluster)",
        "sum(n_cluster * n_blocks)",
        f"bigint(round(sum({tiles_per_cluster}) FILTER (WHERE {is_slow})))",
    ).first()
    n_tasks = max(n_cores, (n_replicated_rows or 0) // ROWS_PER_TASK, n_slow_tiles or 0)
    position = "n_through - 1 - pmod(xxhash64(point_id), n_cluster)"
    block_at = "floor(({}) / n_group * n_blocks)".format
    blocked_df = join_summary(members_df, layout_df, keys, n_columns).selectExpr(
        "*",
        f"{block_at(position)} AS block",
        f"{block_at('n_through - n_cluster')} < {block_at('n_through - 1')} AS is_divided",
        f"({position}) DIV {_MEMBERS_PER_PACKED_ROW} AS pack",
    )
    if n_rows and n_replicated_rows >= COPIES_WORTH_PACKING * n_rows:
        blocked_df = _pack_members(
            blocked_df, [*keys, "n_blocks", "first_task", "is_divided", "block", "pack"]
        )
    low_block = "least(block, partner)"
    high_block = "greatest(block, partner)"
    # Diagonal (single-block) tiles take half as long, so number them last to balance the load.
    tile_row = f"IF(block = partner, n_blocks, {high_block})"
    tile_no = f"{tile_row} * ({tile_row} - 1) DIV 2 + {low_block}"
    return (
        blocked_df.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS partner")
        # Tiles are small but CPU-heavy, so assign them round-robin and never coalesce by size.
        .selectExpr(
            *members_df.columns,
            "is_divided",
            "block",
            f"{tile_no} AS tile",
            f"int(pmod(first_task + {tile_no}, {n_tasks})) AS task",
        ).repartitionById(n_tasks, "task")
    )


def _pack_members(members_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pack each ``by`` group into one row with arrays of member IDs, weights and features."""
    packed_df = members_df.groupBy(*by).agg(
        F.expr("collect_list(struct(point_id, weight, features)) m")
    )
    return packed_df.selectExpr(
        *by, "m.point_id", "m.weight", "flatten(m.features) AS features"
    )


def _unpack_members(packed: pa.Table, dim: int) -> pa.Table:
    """Expand the output of ``_replicate_to_tiles`` to one row per member if it is packed."""
    if not pa.types.is_list(packed["point_id"].type):
        return packed
    flattened = {name: pc.list_flatten(packed[name]) for name in ("point_id", "weight")}
    flattened["features"] = matrix_to_vectors(
        vectors_to_matrix(packed["features"], dim)
    )
    parent_indices = np.repeat(
        np.arange(len(packed)), pc.list_value_length(packed["point_id"])
    )
    repeated = packed.drop_columns(list(flattened)).take(parent_indices)
    return pa.table(
        dict(zip(repeated.column_names, repeated.columns, strict=True)) | flattened
    )


def _sort_tile(tile: pa.Table, dim: int) -> pa.Table:
    """Sort by block, cluster and highest-variance feature, so most chunks are well separated."""
    matrix = vectors_to_matrix(tile["features"], dim)
    sort_feature = matrix[:, matrix.var(axis=0).argmax()]
    return tile.take(
        np.lexsort(
            [sort_feature, tile["cluster_no"].to_numpy(), tile["block"].to_numpy()]
        )
    )


def _sum_pairwise_distances(
    left: _ClusterVectors, right: _ClusterVectors, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for both sides, each vector's total distance to each cluster on the other side.

    Each distance is computed once and added to both vectors' totals, even when ``left is right``.
    """
    is_symmetric = left is right
    left_totals = np.zeros((len(left.features), len(right.numbers)))
    right_totals = (
        left_totals
        if is_symmetric
        else np.zeros((len(right.features), len(left.numbers)))
    )
    left_chunks = list(left.steps())
    right_chunks = list(right.steps())
    distance_blocks = iter_squared_distance_blocks(
        left.features, right.features, _CHUNK_SIZE, upper_only=is_symmetric
    )
    for left_idx, right_idx, sq_distances in distance_blocks:
        rows, left_clusters, left_weights = left_chunks[left_idx]
        columns, right_clusters, right_weights = right_chunks[right_idx]
        distances = in_metric(sq_distances, metric)
        left_totals[rows, right_clusters] += distances @ right_weights
        if not (is_symmetric and left_idx == right_idx):
            right_totals[columns, left_clusters] += distances.T @ left_weights
    return left_totals, right_totals


def _compute_partial_sums(
    members: pa.Table,
    totals: np.ndarray,
    targets: _ClusterVectors,
    divided_clusters: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield per-member ``_SUM_COLUMNS`` over a block's whole clusters, then per divided cluster.

    The mean distance to a divided cluster stays null until all its partial sums are aggregated.
    """
    cluster_nos = members["cluster_no"].to_numpy()
    n_rows = len(members)

    def build_table(mask: np.ndarray, divided_no: int | None) -> pa.Table:
        sums = _compute_sum_columns(
            cluster_nos, totals[:, mask], targets.numbers[mask], targets.sizes[mask]
        )
        columns = dict(
            zip(
                [*members.column_names, *_SUM_COLUMNS],
                [*members.columns, *sums],
                strict=True,
            )
        )
        if divided_no is not None:
            columns["least_mean"] = pa.nulls(n_rows, pa.float64())
        columns["divided"] = pa.repeat(pa.scalar(divided_no, pa.int64()), n_rows)
        columns["n_whole"] = np.full(
            n_rows, mask.sum() if divided_no is None else 0, np.int32
        )
        return pa.table(columns)

    is_whole = ~np.isin(targets.numbers, divided_clusters)
    if is_whole.any():
        yield build_table(is_whole, None)
    for divided_no in targets.numbers[~is_whole].tolist():
        yield build_table(targets.numbers == divided_no, divided_no)
