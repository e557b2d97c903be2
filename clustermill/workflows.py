"""End-to-end workflows: cluster measurement files, compare configurations and score new scans."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from numbers import Integral
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions.kernels import EUCLIDEAN
from clustermill.functions.randomness import DEFAULT_SEED, derive_seed
from clustermill.operators.agreement import publish_results
from clustermill.operators.assignment import Model, assign, assign_or_flag
from clustermill.operators.batches import CachedPoints
from clustermill.operators.cells import to_cluster_means, build_cluster_cells
from clustermill.operators.kmeans import (
    get_fit_assignments,
    seed_and_fit,
    kmeans,
    kmeans_from,
)
from clustermill.operators.lloyd import Fit, StopRule
from clustermill.operators.points import valid_points
from clustermill.operators.scaling import fit_bounds, out_of_bounds_sql, scale_features
from clustermill.operators.seeding import PLUSPLUS, RANDOM, SeedDraw
from clustermill.operators.separation import (
    cluster_scatter,
    davies_bouldin,
    compute_scatter_per_fit,
)
from clustermill.operators.silhouette import (
    FORMS,
    cluster_silhouettes,
    estimate_silhouette,
    silhouette_intervals,
    silhouette_samples,
)
from clustermill.session import repartition_to_all_cores, persisted, create_small_df
from clustermill.sources import lines as text
from clustermill.sources.loader import Source, load_records
from clustermill.sources.models import load_model
from clustermill.sources.versioned import VersionedFolder, write_table

logger = logging.getLogger(__name__)

# Configuration name -> (seeding method, whether to scale the features).
CONFIGS = {
    "random_raw": (RANDOM, False),
    "random_scaled": (RANDOM, True),
    "plusplus_scaled": (PLUSPLUS, True),
}

# Supported feature spaces for scoring, and methods for computing the silhouette.
SCALED, RAW = SPACES = ("scaled", "raw")
ESTIMATED, BOUNDED, EXACT = SILHOUETTES = ("estimated", "bounded", "exact")


class ClusteringScores(NamedTuple):
    """Euclidean evaluation metrics for a clustering. Undefined metrics are None.

    ``silhouette`` is the overall mean pooled silhouette; ``clusters`` holds the per-cluster means.
    """

    davies_bouldin: float | None
    silhouette: float | None = None
    clusters: DataFrame | None = None


@dataclass(frozen=True)
class ClusteringResult:
    """A fit and its labelled points, with the columns returned by ``get_fit_assignments``."""

    fit: Fit
    members: DataFrame

    def results(self) -> DataFrame:
        """Return each point's label as ``classification`` and its cluster as ``prediction``."""
        return self.members.selectExpr(
            "point_id",
            "label AS classification",
            "1 AS quantity",
            "start_no",
            "bigint(cluster_no) AS prediction",
        )

    def scores(
        self, score_on: str = SCALED, silhouette: str | None = ESTIMATED
    ) -> ClusteringScores:
        """Evaluate the clusters on the ``scaled`` features used for fitting, or the ``raw`` ones.

        ``silhouette`` is ``estimated`` (linear time), ``exact`` (quadratic time), ``bounded``
        (linear time, guaranteed to be within 0.025 of the exact value), or None to skip it.
        """
        if score_on not in SPACES or silhouette not in (*SILHOUETTES, None):
            raise ValueError(
                f"score_on must be in {SPACES}, and silhouette in {SILHOUETTES}"
            )
        dim = self.fit.start.dim
        bounds = self.fit.start.bounds if score_on == SCALED else None
        features_df = scale_features(
            self.members.select("point_id", "cluster_no", "features"), bounds
        )
        with persisted(features_df) as members_df:
            moments = build_cluster_cells(members_df, dim)
            db_index_df = davies_bouldin(
                cluster_scatter(members_df, dim, means=to_cluster_means(moments)), dim
            )
            db_index = {
                row.metric: row.davies_bouldin for row in db_index_df.collect()
            }.get(EUCLIDEAN)
            if silhouette is None:
                return ClusteringScores(db_index)
            if silhouette == EXACT:
                clusters_df = cluster_silhouettes(silhouette_samples(members_df, dim))
            elif silhouette == BOUNDED:
                midpoint_exprs = (
                    f"({form}_low + {form}_high) / 2 AS s_{form}" for form in FORMS
                )
                clusters_df = silhouette_intervals(members_df, dim).selectExpr(
                    "*", *midpoint_exprs
                )
            else:
                clusters_df = estimate_silhouette(members_df, dim, clusters=moments)
        (mean_silhouette,) = clusters_df.selectExpr(
            "sum(n_points * s_pooled) / sum(n_points)"
        ).first()
        return ClusteringScores(db_index, mean_silhouette, clusters_df)


def load_points(
    spark: SparkSession, source: Source, output_path: str, dim: int | None = None
) -> tuple[DataFrame, int]:
    """Run ``load_records``, overwriting ``output_path/quarantine`` with the invalid lines."""
    with VersionedFolder(
        spark, f"{output_path}/quarantine"
    ).publish() as quarantine_path:
        return load_records(spark, source, quarantine_path, dim)


def cluster_files(
    spark: SparkSession,
    source: Source,
    output_path: str,
    k: int | Sequence[Sequence[float]],
    *,
    seed: int = DEFAULT_SEED,
    seeding: str = PLUSPLUS,
    metric: str = EUCLIDEAN,
    dim: int | None = None,
) -> ClusteringResult:
    """Load a directory of measurement files or a table of lines, then scale and fit ``k`` clusters.

    ``k`` may also be the initial centroids, in original units. Uniform seeding requires at least
    ``k`` points; k-means++ allows fewer. Labels are not used for fitting. The results are also
    published as the SQL view ``clustering_results``.
    """
    records_df, dim = load_points(spark, source, output_path, dim)
    points_df = records_df.select("point_id", "features")
    if isinstance(k, Integral):
        seeding_kwargs = {
            "seeding": seeding,
            "seed": seed,
            "allow_fewer": seeding == PLUSPLUS,
        }
        fit = kmeans(points_df, k, dim=dim, metric=metric, scale=True, **seeding_kwargs)
    else:
        fit = kmeans_from(points_df, k, metric=metric, scale=True)
    clustering = ClusteringResult(fit, get_fit_assignments(records_df, fit))
    publish_results(clustering.results())
    return clustering


def compare_configs(
    points_df: DataFrame,
    dim: int,
    k: int,
    *,
    metrics: Sequence[str] = (EUCLIDEAN,),
    runs: int = 20,
    seed: int = DEFAULT_SEED,
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Fit each of ``CONFIGS`` ``runs`` times per metric, scoring each fit in its own feature space.

    Returns one row per ``metric``, ``config`` and ``run_no``, with the run's ``start_ids``,
    ``rounds`` and ``davies_bouldin``, plus the configuration's ``mean_davies_bouldin`` and
    ``mean_fit_seconds``. All fits share passes over the data, and the runtime of each pass is split
    evenly among the fits that used it.
    """
    if runs < 1:
        raise ValueError(f"runs must be at least 1, not {runs}")
    trials = list(product(metrics, CONFIGS, range(1, runs + 1)))
    with CachedPoints(repartition_to_all_cores(points_df, "point_id"), dim) as cached:
        draws = []
        for metric, config, run_no in trials:
            seeding, scale = CONFIGS[config]
            run_seed = derive_seed(seed, metric, config, run_no)
            draws.append(
                SeedDraw(k, seeding, metric, run_seed, cached.bounds if scale else None)
            )
        fits = seed_and_fit(cached, draws, stop)
        scores_df = davies_bouldin(
            compute_scatter_per_fit(cached, fits), dim, ["fit_no"]
        )

    mean_seconds = {}
    for offset in range(0, len(trials), runs):
        metric, config, _ = trials[offset]
        mean_seconds[metric, config] = fmean(
            fit.seconds for fit in fits[offset : offset + runs]
        )
        logger.info(
            "%s, %s: %.4f s per fit on average",
            metric,
            config,
            mean_seconds[metric, config],
        )
    trials_df = create_small_df(
        points_df.sparkSession,
        (
            (
                fit_no,
                *trial,
                cached.n_points,
                fit.start_ids,
                fit.rounds,
                mean_seconds[trial[:2]],
            )
            for fit_no, (trial, fit) in enumerate(zip(trials, fits, strict=True))
        ),
        """fit_no int, metric string, config string, run_no int, n_points bigint,
        start_ids array<bigint>, rounds int, mean_fit_seconds double""",
    )
    return trials_df.join(scores_df, ["fit_no", "metric"], "left").selectExpr(
        "* EXCEPT (fit_no, n_clusters, mean_fit_seconds)",
        "avg(davies_bouldin) OVER (PARTITION BY metric, config) AS mean_davies_bouldin",
        "mean_fit_seconds",
    )


def assign_lines(
    lines_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add a ``status`` column that marks each line as ``point``, ``blank`` or ``rejected``.

    Points also get the ``cluster_no`` of the nearest centroid, after scaling by the points' bounds.
    """
    dim = Model.of(centroids).dim
    parsed_df = text.parse_lines(lines_df)
    model = Model.of(
        centroids, fit_bounds(text.filter_valid_lines(parsed_df, dim), dim)
    )
    status_sql = f"IF({text.is_point_sql(dim)}, 'point', IF({text.IS_BLANK}, 'blank', 'rejected'))"
    passthrough_cols = [*lines_df.columns, "status"]
    assigned_df = assign_or_flag(
        parsed_df.withColumn("status", F.expr(status_sql)), model, passthrough_cols
    )
    return assigned_df.selectExpr(
        *passthrough_cols, "IF(status = 'point', cluster_no, NULL) AS cluster_no"
    )


def score_scans(scans_df: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score valid scans with a saved model, deduplicate and overwrite the table at ``output_path``.

    ``out_of_bounds`` flags scans with a feature outside the model's scaling bounds.
    """
    model, _, _, cluster_numbers = load_model(scans_df.sparkSession, model_path)
    is_out_of_bounds = out_of_bounds_sql(model.bounds) if model.bounds else "false"
    scored_df = assign(valid_points(scans_df, model.dim), model).selectExpr(
        "scan_id", "cluster_no", "distance", f"{is_out_of_bounds} AS out_of_bounds"
    )
    if cluster_numbers:
        scored_df = scored_df.withColumn(
            "cluster_no", F.get(F.lit(cluster_numbers), "cluster_no")
        )
    # Deduplicate after scoring to avoid shuffling the feature vectors.
    return write_table(scored_df.dropDuplicates(["scan_id"]), output_path).read()
