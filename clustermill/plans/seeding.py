"""Centroid initialization and sampling jobs, deterministic per seed regardless of row order."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from clustermill.functions.kernels import METRICS, SQUARED
from clustermill.functions.randomness import DEFAULT_SEED, derive_seed
from clustermill.operators import sampling
from clustermill.operators.batches import CachedPoints, PointBatches
from clustermill.operators.lloyd import measure
from clustermill.operators.seeding import (
    PLUSPLUS,
    RANDOM,
    SeedDraw,
    validate_k,
    draw_starts,
    compute_total_weights,
)
from clustermill.plans.inputs import N_BEAN_VARIETIES, InputTables
from clustermill.session import create_small_df
from clustermill.sources.tables import BEAN_DIM

RUN_NUMBERS = range(1, 21)


def init_random(
    spark: SparkSession,
    data_dir: str,
    k: int = N_BEAN_VARIETIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``k`` distinct beans uniformly as initial centroids for each of 20 runs."""
    beans_df = InputTables(spark, data_dir).beans()
    n_points = beans_df.count()
    validate_k(k, n_points)
    draws = [
        SeedDraw(k, RANDOM, seed=derive_seed(seed, run_no)) for run_no in RUN_NUMBERS
    ]
    draw_starts(PointBatches(beans_df, BEAN_DIM), draws)
    return create_small_df(
        spark,
        (
            (run_no, cluster_no, *centroid, n_points)
            for run_no, draw in zip(RUN_NUMBERS, draws, strict=True)
            for cluster_no, centroid in enumerate(
                zip(draw.point_ids, draw.features, strict=True)
            )
        ),
        "run_no int, cluster_no int, point_id bigint, features array<double>, n_points bigint",
    )


def init_plusplus(
    spark: SparkSession,
    data_dir: str,
    k: int = N_BEAN_VARIETIES,
    metric: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means++ initialization on the scaled beans 20 times, for one metric or both.

    Each centroid after the first includes its ``weight`` and the ``total_weight`` of all beans at
    the time it was sampled; their ratio is its selection probability.
    """
    runs = list(product([metric] if metric else METRICS, RUN_NUMBERS))
    with CachedPoints(
        InputTables(spark, data_dir).table("bean_points"), BEAN_DIM
    ) as beans:
        draws = [
            SeedDraw(k, PLUSPLUS, run[0], derive_seed(seed, *run), beans.bounds)
            for run in runs
        ]
        total_weights = compute_total_weights(beans, draw_starts(beans, draws))
    return create_small_df(
        spark,
        (
            (*run, cluster_no, *centroid)
            for run, draw, run_totals in zip(runs, draws, total_weights, strict=True)
            for cluster_no, centroid in enumerate(
                zip(draw.point_ids, draw.weights, [None, *run_totals])
            )
        ),
        """metric string, run_no int, cluster_no int, point_id bigint, weight double,
        total_weight double""",
    )


def init_many_centroids(
    spark: SparkSession, data_dir: str, k: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` k-means++ centroids in a few passes, and report cluster sizes and total cost."""
    with CachedPoints(
        InputTables(spark, data_dir).table("bean_points"), BEAN_DIM
    ) as beans:
        (draw,) = draw_starts(beans, [SeedDraw(k, seed=seed)])
        (stats,) = measure(beans, [draw.model(BEAN_DIM)])
    centroids = zip(draw.point_ids, draw.features, stats.sizes, strict=True)
    return create_small_df(
        spark,
        (
            (cluster_no, *centroid, stats.costs(SQUARED).sum())
            for cluster_no, centroid in enumerate(centroids)
        ),
        """cluster_no int, point_id bigint, features array<double>, n_points bigint,
        total_cost double""",
    )


def seed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bean's k-means++ selection probability, given three existing centroids."""
    inputs = InputTables(spark, data_dir)
    return sampling.compute_seed_weights(inputs.beans(), inputs.raw_model("sweep_03"))


def weighted_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample beans sequentially without replacement, with probability proportional to mass."""
    masses_df = (
        InputTables(spark, data_dir).table("bean_points").select("point_id", "mass_g")
    )
    total_mass = (
        sampling.filter_positive_weights(masses_df, "mass_g")
        .selectExpr("sum(mass_g)")
        .scalar()
    )
    return sampling.weighted_sample(masses_df, "mass_g", size, seed).withColumn(
        "total_mass", total_mass
    )


def coreset_summary(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a coreset (a small weighted sample) of the scaled beans for cheap repeated fits."""
    return sampling.build_coreset(
        InputTables(spark, data_dir).beans(), BEAN_DIM, size, scale=True, seed=seed
    )
