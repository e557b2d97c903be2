"""Jobs that fit k-means and its variants.

Unless noted otherwise, the cost is the sum of squared distances, and a fit stops once an iteration
changes it by at most 1%, or after 40 iterations.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions.kernels import EUCLIDEAN, METRICS
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators import bisecting, minibatch
from clustermill.operators.agreement import model_agreement
from clustermill.operators.assignment import Model, assign_to_models
from clustermill.operators.batches import CachedPoints, PointBatches
from clustermill.operators.durable import ResumableFit, refresh_weekly
from clustermill.operators.grouped import kmeans_per_group
from clustermill.operators.kmeans import (
    select_best_fit,
    get_fit_assignments,
    get_fit_centroids,
    kmeans,
    fit_centroid_sets,
    refine_best_restart,
    weighted_kmeans,
)
from clustermill.operators.lloyd import Fit, advance, converge
from clustermill.operators.numbering import add_row_number
from clustermill.operators.pruned_lloyd import converge_pruned
from clustermill.operators.renumbering import align_cluster_numbers
from clustermill.operators.sampling import build_coreset
from clustermill.operators.scaling import fit_bounds, scale_features
from clustermill.operators.seeding import PLUSPLUS, PORTABLE, RANDOM
from clustermill.operators.separation import davies_bouldin, compute_scatter_per_fit
from clustermill.operators.skew import join_summary
from clustermill.operators.table_lloyd import kmeans_from_table
from clustermill.operators.table_seeding import draw_start_table
from clustermill.operators.validation import cross_validate
from clustermill.plans.inputs import (
    N_BEAN_VARIETIES,
    HOUSE_SET,
    SWEEP_SETS,
    TRIAL_SETS,
    InputTables,
)
from clustermill.session import checkpoint, persisted, make_temp_path, create_small_df
from clustermill.sources.models import get_fit_parameters, save_model
from clustermill.sources.tables import BEAN_DIM, EMBEDDING_DIM

_SEEDED_FIT_COLUMNS = ("point_id", "start_no", "cluster_no", "rounds", "total_cost")


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means on the embeddings, with an initialization that is reproducible across engines."""
    embeddings = InputTables(spark, data_dir).embedding_rows()
    fit = kmeans(embeddings, k, dim=EMBEDDING_DIM, seeding=PORTABLE, seed=seed)
    centroids = get_fit_centroids(spark, fit)
    return centroids.select(
        "cluster_no", "centroid", "n_points", "rounds", "total_cost"
    )


def kmeans_random(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means on the unscaled beans with uniform random initialization."""
    beans = InputTables(spark, data_dir).beans()
    fit = kmeans(beans, k, dim=BEAN_DIM, seeding=RANDOM, seed=seed)
    return get_fit_assignments(beans, fit).select(*_SEEDED_FIT_COLUMNS)


def kmeans_plusplus(
    spark: SparkSession,
    data_dir: str,
    k: int = N_BEAN_VARIETIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on the scaled beans with k-means++ initialization."""
    beans = InputTables(spark, data_dir).beans()
    fit = kmeans(beans, k, dim=BEAN_DIM, seeding=PLUSPLUS, scale=True, seed=seed)
    return get_fit_assignments(beans, fit).select(*_SEEDED_FIT_COLUMNS)


def kmeans_from_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the scaled beans, initialized from the ``draft`` centroids.

    Some of these centroids are duplicates or produce empty clusters.
    """
    inputs = InputTables(spark, data_dir)
    assignments = get_fit_assignments(inputs.beans(), inputs.scaled_fit("draft"))
    return assignments.select("point_id", "cluster_no", "distance", "rounds")


def kmeans_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost per iteration of an unscaled fit under both distance metrics.

    The two metrics can converge at different iterations.
    """
    inputs = InputTables(spark, data_dir)
    initial_model = inputs.raw_model("draft")
    with CachedPoints(inputs.table("bean_points"), BEAN_DIM) as beans:
        fits = converge(beans, [Fit(initial_model, metric) for metric in METRICS])
    return create_small_df(
        spark,
        (
            (fit.metric, iteration, len(step.centroids), cost, iteration == fit.rounds)
            for fit in fits
            for iteration, (step, cost) in enumerate(
                zip(fit.history, fit.costs, strict=True)
            )
        ),
        "metric string, round_no int, n_centroids int, total_cost double, is_last boolean",
    )


def kmeans_many_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hundreds of centroids that summarize the beans, and return them in original units."""
    fit = InputTables(spark, data_dir).scaled_fit("fine")
    centroids = get_fit_centroids(spark, fit, original_units=True)
    return centroids.select(
        "cluster_no", "centroid", "n_points", "rounds", "total_cost"
    )


def kmeans_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost and fraction of distances computed per iteration of a pruned ``fine`` fit."""
    inputs = InputTables(spark, data_dir)
    with CachedPoints(inputs.table("bean_points"), BEAN_DIM) as beans:
        fit = converge_pruned(
            beans, Fit(Model.of(inputs.centroids("fine"), beans.bounds))
        )
    history = create_small_df(
        spark,
        (
            (iteration, len(step.centroids), cost, step.n_distances)
            for iteration, (step, cost) in enumerate(
                zip(fit.history, fit.costs, strict=True)
            )
        ),
        "round_no int, n_centroids int, total_cost double, n_distances bigint",
    )
    return history.selectExpr(
        "*", f"try_divide(n_distances, n_centroids * {beans.n_points}D) share"
    )


def kmeans_from_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the scaled beans, using each lot's mean vector as an initial centroid."""
    inputs = InputTables(spark, data_dir)
    bounds = fit_bounds(inputs.beans(), BEAN_DIM)
    means = scale_features(
        inputs.lot_means().withColumnRenamed("centroid", "features"), bounds
    )
    with persisted(
        scale_features(inputs.beans().select("point_id", "features"), bounds)
    ) as beans:
        fit = kmeans_from_table(
            beans, means.withColumnRenamed("features", "centroid"), BEAN_DIM
        )
    clusters_by_lot = fit.clusters.withColumnRenamed("cluster_no", "lot_id")
    return add_row_number(clusters_by_lot, ["lot_id"], "cluster_no").select(
        "cluster_no",
        "centroid",
        "n_points",
        F.lit(fit.rounds).alias("rounds"),
        F.lit(float(fit.costs[-1])).alias("total_cost"),
    )


def kmeans_micro_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    beans_per_cluster: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarize the scaled beans with one centroid per ``beans_per_cluster``, with no cap on k.

    Each cluster is identified by the ID of the point it was initialized from. If ``output`` already
    contains saved iterations of this fit, the fit resumes from them.
    """
    beans = InputTables(spark, data_dir).beans().select("point_id", "features")
    with persisted(scale_features(beans, fit_bounds(beans, BEAN_DIM))) as scaled_beans:
        k = max(1, math.ceil(scaled_beans.count() / beans_per_cluster))
        initial_centroids = draw_start_table(scaled_beans, k, BEAN_DIM, seed=seed)
        fit = kmeans_from_table(
            scaled_beans, initial_centroids, BEAN_DIM, folder=output
        )
    return fit.clusters.withColumnRenamed("cluster_no", "start_id").withColumns(
        {"rounds": F.lit(fit.rounds), "total_cost": F.lit(float(fit.costs[-1]))}
    )


def kmeans_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weighted k-means on the scaled beans, using mass as the sample weight.

    Weighted samples and summaries require this kind of fit.
    """
    inputs = InputTables(spark, data_dir)
    fit = weighted_kmeans(inputs.table("bean_points"), "mass_g", inputs.scaled_model())
    centroids = get_fit_centroids(spark, fit)
    return centroids.select(
        "cluster_no", "centroid", "n_points", "total_weight", "rounds"
    )


def kmeans_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate three-cluster model for each lot, regardless of lot size."""
    inputs = InputTables(spark, data_dir)
    return kmeans_per_group(inputs.beans(), "lot_id", inputs.scaled_model("sweep_03"))


def minibatch_kmeans(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Refine the ``house`` centroids with mini-batch k-means, then evaluate them on all beans."""
    inputs = InputTables(spark, data_dir)
    beans = inputs.table("bean_points")
    fit = Fit(minibatch.minibatch_kmeans(beans, inputs.scaled_model(), seed=seed))
    advance(PointBatches(beans, BEAN_DIM), [fit])
    centroids = get_fit_centroids(spark, fit)
    return centroids.select(
        "cluster_no", "centroid", "n_points", "cluster_cost", "total_points"
    )


def bisecting_kmeans(
    spark: SparkSession, data_dir: str, k: int = N_BEAN_VARIETIES
) -> DataFrame:
    """Build a cluster hierarchy over the scaled beans with bisecting k-means."""
    beans = InputTables(spark, data_dir).beans()
    return bisecting.bisecting_kmeans(beans, BEAN_DIM, k, scale=True)


def choose_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep k from 2 to 12, reporting cost and Davies-Bouldin index for model selection."""
    inputs = InputTables(spark, data_dir)
    centroid_sets = inputs.centroid_sets(*SWEEP_SETS).values()
    with CachedPoints(inputs.table("bean_points"), BEAN_DIM) as beans:
        fits = converge(
            beans,
            [Fit(Model.of(centroids, beans.bounds)) for centroids in centroid_sets],
        )
        scores = davies_bouldin(
            compute_scatter_per_fit(beans, fits), BEAN_DIM, ["fit_no"]
        )
    fit_stats = create_small_df(
        spark,
        (
            (i, EUCLIDEAN, fit.start.k, fit.rounds, fit.cost)
            for i, fit in enumerate(fits)
        ),
        "fit_no int, metric string, k int, rounds int, total_cost double",
    )
    # Round so that fits with identical clusters tie regardless of floating-point summation order.
    score_expr = "round(davies_bouldin, 12)"
    rank_expr = (
        f"row_number() OVER (PARTITION BY metric ORDER BY {score_expr} NULLS LAST, k)"
    )
    return fit_stats.join(scores, ["fit_no", "metric"], "left").selectExpr(
        "k",
        "coalesce(n_clusters, 0) AS n_clusters",
        "rounds",
        "total_cost",
        "davies_bouldin",
        f"davies_bouldin IS NOT NULL AND {rank_expr} = 1 AS is_best",
    )


def best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 restarts and return the cluster assignments of the lowest-cost fit."""
    inputs = InputTables(spark, data_dir)
    fits = fit_centroid_sets(
        inputs.table("bean_points"), inputs.centroid_sets(*TRIAL_SETS), scale=True
    )
    best_set_name = select_best_fit(fits)
    return get_fit_assignments(inputs.beans(), fits[best_set_name]).selectExpr(
        "point_id", "cluster_no", f"'{best_set_name}' AS set_name", "total_cost"
    )


def coreset_kmeans(
    spark: SparkSession, data_dir: str, size: int = 2_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run 20 restarts on a weighted coreset, then refine only the lowest-cost fit on all beans."""
    inputs = InputTables(spark, data_dir)
    beans = inputs.beans().select("point_id", "features")
    coreset = checkpoint(build_coreset(beans, BEAN_DIM, size, scale=True, seed=seed))
    best_set_name, fit = refine_best_restart(
        beans, coreset, inputs.centroid_sets(*TRIAL_SETS)
    )
    weights = coreset.select("point_id", "weight")
    return join_summary(
        get_fit_assignments(beans, fit), weights, ["point_id"], 2, "left"
    ).selectExpr(
        "point_id",
        "weight",
        f"'{best_set_name}' AS set_name",
        "cluster_no",
        "rounds",
        "total_cost",
    )


def cross_validate_clusters(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Cross-validate how well the clusters and their variety labels generalize to held-out beans."""
    inputs = InputTables(spark, data_dir)
    return cross_validate(
        inputs.beans(), inputs.bean_labels(), inputs.centroids(), n_folds
    )


def refit_stable_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit and save a model with its cluster numbers aligned to the ``house`` model.

    The alignment maximizes the number of beans that keep their cluster number. The result flags
    the beans that were reassigned.
    """
    inputs = InputTables(spark, data_dir)
    centroid_sets = inputs.centroid_sets(HOUSE_SET, TRIAL_SETS[0])
    with CachedPoints(inputs.table("bean_points"), BEAN_DIM) as beans:
        baseline_model = Model.of(centroid_sets[HOUSE_SET], beans.bounds)
        (fit,) = converge(
            beans, [Fit(Model.of(centroid_sets[TRIAL_SETS[0]], beans.bounds))]
        )
        aligned_numbers = align_cluster_numbers(beans, fit.model, baseline_model)
    aligned_model = Model(
        fit.model.centroids[np.argsort(aligned_numbers)], beans.bounds
    )
    output_dir = output or make_temp_path(spark, "model")
    save_model(
        spark,
        output_dir,
        aligned_model,
        get_fit_parameters(fit),
        sorted(aligned_numbers),
    )
    return (
        assign_to_models(inputs.beans(), [baseline_model, fit.model])
        .selectExpr(
            "point_id", "clusters[0] AS old_cluster", "clusters[1] AS fitted_cluster"
        )
        .withColumn(
            "cluster_no",
            F.get(F.lit(aligned_numbers).cast("array<int>"), "fitted_cluster"),
        )
        .withColumn("moved", F.expr("cluster_no != old_cluster"))
    )


def restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensitivity to initialization as the pairwise agreement between 20 restarts."""
    inputs = InputTables(spark, data_dir)
    fits = fit_centroid_sets(
        inputs.table("bean_points"), inputs.centroid_sets(*TRIAL_SETS), scale=True
    )
    return model_agreement(
        inputs.beans(), {name: fit.model for name, fit in fits.items()}
    )


def scaling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate assignments from unscaled and scaled fits to show the effect of scaling."""
    inputs = InputTables(spark, data_dir)
    centroids = inputs.centroids()
    with CachedPoints(inputs.table("bean_points"), BEAN_DIM) as beans:
        fits = converge(
            beans, [Fit(Model.of(centroids)), Fit(Model.of(centroids, beans.bounds))]
        )
    return (
        assign_to_models(inputs.beans(), [fit.model for fit in fits])
        .selectExpr("clusters[0] AS raw_cluster", "clusters[1] AS scaled_cluster")
        .groupBy("raw_cluster", "scaled_cluster")
        .agg(F.expr("count(*) AS n_points"))
        .selectExpr(
            "*", "n_points / sum(n_points) OVER (PARTITION BY raw_cluster) AS share"
        )
    )


def kmeans_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Checkpoint a fit after each iteration, pause it after iteration 1, then resume it.

    If ``output`` already contains saved iterations, the fit resumes from them.
    """
    inputs = InputTables(spark, data_dir)
    beans = inputs.table("bean_points")
    checkpoint_dir = output or make_temp_path(spark, "fit")
    initial_run = ResumableFit(spark, checkpoint_dir)
    if not initial_run.has_begun():
        initial_run.begin(
            beans, inputs.centroids(TRIAL_SETS[0]), scale=True, pause_after=1
        )
    resumed_run = ResumableFit(spark, checkpoint_dir)
    resumed_run.resume(beans)
    return resumed_run.history()


def weekly_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the ``house`` model on each week's scans, warm-starting from the previous week."""
    inputs = InputTables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "weekly-models")
    return refresh_weekly(inputs.scans(), inputs.centroids(), output_dir)
