"""Deterministic weighted sampling, and coresets that approximate a full table of points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.kernels import SQUARED
from clustermill.functions.randomness import DEFAULT_SEED, uniform, weighted_sort_key
from clustermill.operators.assignment import Model, assign
from clustermill.operators.batches import CachedPoints, PointBatches
from clustermill.operators.lloyd import DISTANCE, SQ_DISTANCE, measure
from clustermill.operators.numbering import add_row_number
from clustermill.operators.scaling import scale_features
from clustermill.operators.seeding import SeedDraw, draw_starts

# A coreset is stratified by a coarse clustering with one cluster per this many coreset rows.
ROWS_PER_STRATUM = 64

# Single-partition window over the final sample. The sample is small, so the dummy partition key
# suppresses Spark's warning about unpartitioned windows.
_GLOBAL_WINDOW = "PARTITION BY draw_key IS NULL"

# Draw keys are logarithms between -750 and 750, so there are at most 24,000 bins.
_KEY_BIN_SQL = "floor(draw_key * 16)"


def filter_positive_weights(df: DataFrame, weight: str) -> DataFrame:
    """Return the rows whose ``weight`` is finite and positive."""
    return df.filter(f"{weight} > 0 AND {weight} < double('inf')")


def with_draw_key(df: DataFrame, weight: str, row_id: str, seed: int) -> DataFrame:
    """Keep rows with a valid weight and add ``draw_key``, the sort key for ``take_first_draws``."""
    key_sql = weighted_sort_key(row_id, weight, seed)
    return filter_positive_weights(df, weight).selectExpr("*", f"{key_sql} AS draw_key")


def take_first_draws(keyed_df: DataFrame, row_id: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``draw_key``, numbered from 1 as ``draw_no``.

    A first pass hashes the rows into ``2 * size`` buckets and finds each bucket's minimum key. At
    least ``size`` rows, and on average 1.4 times as many, are at or below the median of those
    minima. Only these rows are merged, regardless of the number of input partitions.
    """
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, not {size}")
    buckets = keyed_df.groupBy(F.pmod(F.hash(row_id), 2 * size)).agg(
        F.min("draw_key").alias("least")
    )
    min_keys = sorted(buckets.toArrow()["least"].to_pylist())
    if len(min_keys) >= size:
        keyed_df = keyed_df.filter(F.col("draw_key") <= min_keys[size - 1])
    row_number_sql = f"row_number() OVER ({_GLOBAL_WINDOW} ORDER BY draw_key, {row_id})"
    return (
        keyed_df.orderBy("draw_key", row_id)
        .limit(size)
        .selectExpr(f"{row_number_sql} AS draw_no", "*")
    )


def weighted_sample(
    df: DataFrame,
    weight: str,
    size: int,
    seed: int = DEFAULT_SEED,
    row_id: str = "point_id",
) -> DataFrame:
    """Sample ``size`` rows without replacement, each draw in proportion to ``weight``.

    Adds the 1-based ``draw_no``. Rows without a finite, positive weight are never sampled.
    """
    return take_first_draws(with_draw_key(df, weight, row_id, seed), row_id, size).drop(
        "draw_key"
    )


def large_weighted_sample(
    df: DataFrame,
    weight: str,
    size: int,
    seed: int = DEFAULT_SEED,
    row_id: str = "point_id",
) -> DataFrame:
    """Return the same rows as ``weighted_sample``, for samples too large for a single task.

    A histogram of the draw keys determines a cutoff. Only the rows up to the cutoff, on average 3%
    more than ``size``, are range-partitioned and numbered.
    """
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, not {size}")
    keyed_df = with_draw_key(df, weight, row_id, seed)
    running_count = 0
    for key_bin, n_rows in sorted(
        keyed_df.groupBy(F.expr(_KEY_BIN_SQL)).count().collect()
    ):
        if (running_count := running_count + n_rows) >= size:
            keyed_df = keyed_df.filter(f"{_KEY_BIN_SQL} <= {key_bin}")
            break
    numbered_df = add_row_number(keyed_df, ["draw_key", row_id], "draw_no").filter(
        f"draw_no < {size:d}"
    )
    return numbered_df.withColumn("draw_no", F.col("draw_no") + 1).drop("draw_key")


def compute_seed_weights(points: DataFrame, model: Model) -> DataFrame:
    """Compute each point's probability of being the next k-means++ seed, given the model's centroids.

    ``weight`` is the distance to the nearest centroid and ``share`` is its fraction of the total.
    ``sq_weight`` and ``sq_share`` use squared distances. Shares are null if the total is zero.
    """
    totals = measure(PointBatches(points, model.dim), [model])[0].totals.sum(axis=0)
    return assign(points, model).selectExpr(
        "point_id",
        "distance AS weight",
        f"try_divide(distance, {vectors.number(totals[DISTANCE])}) AS share",
        "sq_distance AS sq_weight",
        f"try_divide(sq_distance, {vectors.number(totals[SQ_DISTANCE])}) AS sq_share",
    )


def build_coreset(
    points: DataFrame,
    dim: int,
    size: int,
    scale: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample at most ``size`` points with a ``weight`` that approximately preserves clustering cost.

    Uses sensitivity sampling (Bachem, Lucic and Krause, 2017). A coarse clustering identifies the
    points with the most influence on the cost: outliers and members of small clusters. These get a
    higher sampling probability and a lower weight. The weights in each coarse cluster sum to its size.
    """
    with CachedPoints(points, dim) as cached:
        bounds = cached.bounds if scale else None
        seed_draw = SeedDraw(max(1, size // ROWS_PER_STRATUM), seed=seed, bounds=bounds)
        coarse_model = draw_starts(cached, [seed_draw])[0].model(dim)
        strata = measure(cached, [coarse_model])[0]
    stratum_size = vectors.lookup_constant(strata.sizes, "cluster_no")
    cost_share = (
        f"try_divide(sq_distance, {vectors.number(strata.costs(SQUARED).sum())})"
    )
    keyed_df = (
        assign(points.select("point_id", "features"), coarse_model)
        .selectExpr(
            "*",
            f"coalesce({cost_share}, 0D) + 1 / ({coarse_model.k} * {stratum_size}) AS sway",
        )
        .selectExpr("*", f"{uniform('point_id', seed)} / sway AS draw_key")
    )
    # Priority sampling: a point is sampled if its key is below that of the first excluded point.
    threshold = f"max(IF(draw_no > {size}, draw_key, NULL)) OVER ({_GLOBAL_WINDOW})"
    sampled_df = (
        take_first_draws(keyed_df, "point_id", size + 1)
        .selectExpr("*", f"1 / least(1D, sway * {threshold}) AS stands_for")
        .filter(f"draw_no <= {size}")
    )
    return scale_features(sampled_df, bounds).selectExpr(
        "point_id",
        "features",
        f"{stratum_size} * stands_for / sum(stands_for) OVER (PARTITION BY cluster_no) AS weight",
    )
