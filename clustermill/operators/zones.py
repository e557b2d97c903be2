"""Proximity join of two large vector tables, using spatial partitioning to prune distant pairs.

The *reference* table is partitioned into zones, whose pivots and radii are broadcast. Each row of
the *query* table uses them to find its candidate zones. Query and reference rows are then cogrouped
in tiles of bounded size, and no tiles are built for the pruned zones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clustermill.functions.pruning import ZoneBounds
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.assignment import Model, assign
from clustermill.operators.kmeans import kmeans
from clustermill.operators.points import pushdown_filter_sql
from clustermill.operators.seeding import RANDOM
from clustermill.session import MAX_SHARED_VALUES, checkpoint, create_small_df

# Approximate maximum number of rows on each side (query and reference) of a tile.
TILE_ROWS = 32_768

_ROWS_PER_TASK = 500_000

# Zones only need to be compact, so the pivots do not have to converge.
_PIVOT_ROUNDS = 2


class CogroupResult(NamedTuple):
    """The output of ``cogroup_by_zone`` and the number of row pairs in its tiles."""

    results: DataFrame
    n_pairs: int


def fit_pivots(points: DataFrame, dim: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Fit about sqrt(n) centroids to use as pivots, capped so that they can be broadcast.

    Centroids of empty clusters are dropped.
    """
    k = max(1, min(math.isqrt(points.count()), MAX_SHARED_VALUES // (dim + 8)))
    init_options = {"seeding": RANDOM, "seed": seed, "allow_fewer": True}
    last_iteration = kmeans(
        points, k, dim=dim, max_rounds=_PIVOT_ROUNDS, **init_options
    ).last
    return last_iteration.centroids[last_iteration.sizes > 0]


def assign_zones(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each point's nearest pivot as ``zone`` and its distance to that pivot as ``reach``."""
    packed = points.select("features", F.struct("*").alias("row"))
    assigned = assign(packed, Model(pivots))
    return assigned.selectExpr("row.*", "cluster_no AS zone", "distance AS reach")


def aggregate_zones(references: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Compute ``n_points``, ``radius`` and any extra SQL aggregates for each ``zone``."""
    aggregates = ("count(*) AS n_points", "max(reach) AS radius", *extra_aggregates)
    return references.groupBy("zone").agg(*map(F.expr, aggregates))


def collect_zones(
    zone_stats: DataFrame, pivots: np.ndarray
) -> tuple[ZoneBounds, dict[str, np.ndarray]]:
    """Collect ``aggregate_zones`` output as zone bounds and per-column arrays indexed by pivot."""
    table, columns = zone_stats.toArrow(), {}
    for name in zone_stats.columns:
        columns[name] = np.zeros(len(pivots))
        columns[name][table["zone"].to_numpy()] = table[name].to_numpy()
    return ZoneBounds(pivots, columns["radius"]), columns


def masks_to_zone_lists(
    masks: Iterable[np.ndarray], zone_ids: np.ndarray | None = None
) -> pa.Array:
    """Convert boolean masks with one row per zone into a list of selected zones per column."""
    matches = [(mask.sum(axis=0), np.nonzero(mask.T)[1]) for mask in masks]
    counts, zones = map(np.concatenate, zip(*matches, strict=True))
    values = pa.array(zones if zone_ids is None else zone_ids[zones], pa.int32())
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), values)


def cogroup_by_zone(
    queries: DataFrame,
    references: DataFrame,
    zone_sizes: Mapping[int, float],
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    one_tile: bool = False,
) -> CogroupResult:
    """Cogroup query and reference rows into tiles and apply ``tile_fn`` to each tile.

    ``queries`` needs a ``zones`` array, ``references`` needs a ``zone``, and both need a
    ``point_id`` to hash-partition on. ``zone_sizes`` gives the reference row count of each zone.
    A query row is paired exactly once with every reference row in its zones, or with just one tile
    per zone if ``one_tile`` is set. A zone with many rows on either side is split into as many
    tiles as needed. Either side of a tile may be empty.
    """
    spark = queries.sparkSession
    queries = checkpoint(queries)
    query_zones = queries.withColumn("zone", F.explode("zones")).drop("zones")
    layout, n_pairs, n_rows = [], 0, 0
    # Collects only one row per zone.
    for zone, n_queries in query_zones.groupBy("zone").count().collect():
        n_blocks = max(1, math.ceil(zone_sizes[zone] / TILE_ROWS))
        queries_per_block = n_queries / n_blocks if one_tile else n_queries
        layout.append((zone, math.ceil(queries_per_block / TILE_ROWS), n_blocks))
        n_pairs += queries_per_block * zone_sizes[zone]
        n_rows += queries_per_block * n_blocks + zone_sizes[zone] * layout[-1][1]
    layout_df = F.broadcast(
        create_small_df(spark, layout, "zone int, n_slices int, n_blocks int")
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _ROWS_PER_TASK)
    )

    def group_by_tile(df: DataFrame, *replicated_axes: str) -> GroupedData:
        tiled = df.join(layout_df, "zone")
        for axis in ("slice", "block"):
            hash_sql = f"int(pmod(xxhash64('{axis}', point_id), n_{axis}s))"
            explode_sql = f"explode(sequence(0, n_{axis}s - 1))"
            tiled = tiled.withColumn(
                axis, F.expr(explode_sql if axis in replicated_axes else hash_sql)
            )
        # Tiles are small but compute-heavy, so set the partition count rather than size it by bytes.
        partitioned = tiled.drop("n_slices", "n_blocks").repartition(
            n_tasks, "zone", "slice", "block"
        )
        # Both sides may derive from the same table, so re-alias the columns to avoid ambiguity.
        return partitioned.toDF(*partitioned.columns).groupBy("zone", "slice", "block")

    query_tiles = (
        group_by_tile(query_zones) if one_tile else group_by_tile(query_zones, "block")
    )
    reference_tiles = group_by_tile(
        references.filter(pushdown_filter_sql("zone", [zone for zone, _, _ in layout])),
        "slice",
    )
    return CogroupResult(
        query_tiles.cogroup(reference_tiles).applyInArrow(tile_fn, schema),
        round(n_pairs),
    )
