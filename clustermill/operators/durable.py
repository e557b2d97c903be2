"""K-means fits that checkpoint their progress so that an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clustermill.functions.dates import utc_week
from clustermill.functions.kernels import SQUARED
from clustermill.operators.assignment import Model
from clustermill.operators.batches import CachedPoints
from clustermill.operators.kmeans import MIN_PRUNED_CENTROIDS, kmeans_from
from clustermill.operators.lloyd import Fit, RoundStats, StopRule, plain_rounds
from clustermill.operators.pruned_lloyd import pruned_rounds
from clustermill.operators.scaling import Bounds
from clustermill.session import make_temp_path, create_small_df
from clustermill.sources.versioned import VersionedTable

_ROUND_SCHEMA = """round_no int, cluster_no int, centroid array<double>, n_points bigint,
    total_cost double, totals array<double>, low array<double>, high array<double>,
    metric string, max_rounds int, tolerance double"""

_WEEK_SCHEMA = """week_start date, starts array<array<double>>, centroids array<array<double>>,
    sizes array<bigint>, rounds int"""


class ResumableFit:
    """A k-means fit that commits a checkpoint to ``folder`` after every round.

    A checkpoint holds the round's centroids, their totals and the fit's settings, which is enough
    to resume without repeating the round. Partially written rounds are never visible. A fit with
    many centroids keeps distance bounds between rounds and recomputes them on resume.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _ROUND_SCHEMA)

    def has_begun(self) -> bool:
        """Return whether any round has been saved."""
        return bool(self._table.current())

    def begin(
        self,
        points_df: DataFrame,
        centroids: Sequence[Sequence[float]],
        *,
        metric: str = SQUARED,
        scale: bool = False,
        stop: StopRule = StopRule(),
        pause_after: int | None = None,
    ) -> Fit:
        """Start from unscaled centroids and run to completion, or until round ``pause_after``."""
        if self.has_begun():
            raise ValueError(f"{self._table.path} already holds a fit; resume it")
        with CachedPoints(points_df, Model.of(centroids).dim) as points:
            initial_model = Model.of(centroids, points.bounds if scale else None)
            return self._run(points, Fit(initial_model, metric, stop), pause_after)

    def resume(self, points_df: DataFrame, pause_after: int | None = None) -> Fit:
        """Resume the saved fit on the same points. A completed fit is returned unchanged."""
        fit = self._load()
        if fit.done:
            return fit
        with CachedPoints(points_df, fit.start.dim) as points:
            if points.n_points != fit.last.sizes.sum():
                raise ValueError(
                    f"the fit in {self._table.path} was begun on other points"
                )
            return self._run(points, fit, pause_after)

    def history(self) -> DataFrame:
        """Return one row per saved round and centroid. Round 0 is the initial assignment."""
        rounds_df = self._table.read()
        return rounds_df.select(
            "round_no", "cluster_no", "centroid", "n_points", "total_cost"
        )

    def _run(self, points: CachedPoints, fit: Fit, pause_after: int | None) -> Fit:
        iter_rounds = (
            pruned_rounds if fit.start.k >= MIN_PRUNED_CENTROIDS else plain_rounds
        )
        with closing(iter_rounds(points, fit)) as rounds:
            while not fit.done and (pause_after is None or fit.rounds < pause_after):
                self._save(fit, next(rounds))
        return fit

    def _save(self, fit: Fit, stats: RoundStats) -> None:
        bounds = fit.start.bounds
        cost = fit.cost
        sizes = stats.sizes
        limits = (bounds.low, bounds.high) if bounds else (None, None)
        settings = (*limits, fit.metric, fit.stop.max_rounds, fit.stop.tolerance)
        rows = (
            (
                fit.rounds,
                cluster_no,
                centroid,
                sizes[cluster_no],
                cost,
                stats.totals[cluster_no],
                *settings,
            )
            for cluster_no, centroid in enumerate(stats.centroids)
        )
        round_df = create_small_df(self._table.spark, rows, _ROUND_SCHEMA).coalesce(1)
        self._table.append(round_df, version=fit.rounds)

    def _load(self) -> Fit:
        saved_rows = sorted(self._table.read().collect(), key=lambda row: row[:2])
        if not saved_rows:
            raise ValueError(f"{self._table.path} holds no saved round")
        history = []
        for _, rows in groupby(saved_rows, lambda row: row.round_no):
            centroids, totals = zip(
                *((row.centroid, row.totals) for row in rows), strict=True
            )
            history.append(RoundStats(np.array(centroids), np.array(totals)))
        first_row = saved_rows[0]
        bounds = (
            Bounds(np.array(first_row.low), np.array(first_row.high))
            if first_row.low
            else None
        )
        stop = StopRule(first_row.max_rounds, first_row.tolerance)
        return Fit(
            Model(history[0].centroids, bounds), first_row.metric, stop, history=history
        )


def refresh_weekly(
    scans_df: DataFrame,
    centroids: Sequence[Sequence[float]],
    folder: str,
    stop: StopRule = StopRule(),
) -> DataFrame:
    """Fit each UTC week of deduplicated, valid scans, warm-starting from the previous week.

    Each week is upserted atomically into the model table at ``folder``, which is returned with one
    row per centroid. A stored week is refit only if its scan count or the previous week's centroids
    have changed. A rerun therefore picks up late-arriving scans, and refits nothing if there are
    none. Stored weeks whose scans have all expired are left unchanged.
    """
    spark = scans_df.sparkSession
    model_table = VersionedTable(spark, folder, _WEEK_SCHEMA, key=["week_start"])
    weekly_df = scans_df.filter("scanned_at IS NOT NULL").selectExpr(
        "scan_id AS point_id", "features", f"{utc_week('scanned_at')} AS week_start"
    )
    # Partition by week so that partition pruning limits each fit to its own scans.
    staging_path = make_temp_path(spark, "scans-by-week")
    weekly_df.write.partitionBy("week_start").parquet(staging_path)
    weekly_df = spark.read.schema(weekly_df.schema).parquet(staging_path)

    scan_counts = dict(weekly_df.groupBy("week_start").count().collect())
    saved_models = {row.week_start: row for row in model_table.read().collect()}
    prev_centroids = None
    for week in sorted(scan_counts | saved_models):
        saved_model = saved_models.get(week)
        count_unchanged = saved_model and sum(saved_model.sizes) == scan_counts.get(
            week
        )
        if week not in scan_counts or (
            count_unchanged and prev_centroids in (None, saved_model.starts)
        ):
            prev_centroids = saved_model.centroids
            continue
        points_df = weekly_df.filter(f"week_start = DATE '{week}'")
        fit = kmeans_from(points_df, prev_centroids or centroids, stop=stop)
        prev_centroids = fit.model.centroids.tolist()
        row = (
            week,
            fit.start.centroids.tolist(),
            prev_centroids,
            fit.last.sizes,
            fit.rounds,
        )
        model_table.upsert(create_small_df(spark, [row], _WEEK_SCHEMA).coalesce(1))
    clusters_df = model_table.read().selectExpr(
        "*", "posexplode(centroids) AS (cluster_no, centroid)"
    )
    return clusters_df.selectExpr(
        "week_start", "cluster_no", "centroid", "sizes[cluster_no] AS n_scans", "rounds"
    )
