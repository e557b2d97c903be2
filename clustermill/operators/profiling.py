"""Per-feature profiling of points: summary statistics, histograms and quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.operators.scaling import Bounds, fit_bounds

DEFAULT_BINS = 20

# Number of input tasks whose quantile sketches are merged by a single task.
TASKS_PER_SKETCH = 1_024


def feature_values(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode to one row per point and feature, with ``by``, ``feature_no`` and ``value``."""
    return points.selectExpr(*by, "posexplode(features) AS (feature_no, value)")


def feature_stats(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, min, max, mean and population variance of each feature per group."""
    return (
        feature_values(points, by)
        .groupBy(*by, "feature_no")
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("min(value) AS min_value"),
            # Clamp to [min, max] so rounding error cannot shift the mean of identical values.
            F.expr("least(greatest(avg(value), min(value)), max(value)) AS mean_value"),
            F.expr("max(value) AS max_value"),
            F.expr("var_pop(value) AS variance"),
        )
    )


def feature_bounds(points: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``min_value``, ``max_value`` and ``n_points`` of each feature per group."""
    bounds_df = points.groupBy(*by).agg(
        F.expr(vectors.aggregate_elementwise("min", "features", dim) + " AS low"),
        F.expr(vectors.aggregate_elementwise("max", "features", dim) + " AS high"),
        F.expr("count(*) AS n_points"),
    )
    return (
        bounds_df.filter("n_points > 0")
        .selectExpr("*", "posexplode(low) AS (feature_no, min_value)")
        .selectExpr(
            *by, "feature_no", "min_value", "high[feature_no] AS max_value", "n_points"
        )
    )


def bin_counts(
    points: DataFrame, bounds: Bounds, bins: int = DEFAULT_BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_points`` in ``bins`` equal-width bins between each feature's bounds.

    Empty bins are omitted. The maximum falls in the last bin, and a constant feature in the first.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    low = vectors.lookup_constant(bounds.low, "feature_no")
    span = vectors.lookup_constant(bounds.span, "feature_no")
    bin_no_sql = f"IF({span} > 0D, int(least(floor({bins} * (value - {low}) / {span}), {bins - 1})), 0)"
    return (
        feature_values(points, by)
        .groupBy(*by, "feature_no", F.expr(f"{bin_no_sql} AS bin_no"))
        .agg(F.expr("count(*) AS n_points"))
    )


def histogram(
    points: DataFrame, feature_nos: Sequence[int], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the edges and ``n_points`` of every bin, even if empty, for the selected features."""
    features_sql = vectors.array(vectors.element("features", i) for i in feature_nos)
    selected_df = points.selectExpr(f"{features_sql} AS features")
    bounds = fit_bounds(selected_df, len(feature_nos))
    low = vectors.lookup_constant(bounds.low, "feature_no")
    span = vectors.lookup_constant(bounds.span, "feature_no")
    return (
        bin_counts(selected_df, bounds, bins)
        .groupBy("feature_no")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, n_points))) AS counts")
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            f"{vectors.array(map(str, feature_nos))}[feature_no] AS feature_no",
            "bin_no",
            f"{low} + bin_no * {span} / {bins} AS bin_low",
            f"{low} + (bin_no + 1) * {span} / {bins} AS bin_high",
            "coalesce(try_element_at(counts, bin_no), 0L) AS n_points",
        )
    )


def approximate_percentiles(
    df: DataFrame,
    by: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return an ``estimate`` per group and percentile (``pct``), with the exact ``n_points``.

    Each estimate is a value of ``value_col`` whose rank error is at most ``rank_error`` times the
    group's size. Only fixed-size sketches are shuffled, never the raw values. They are merged in
    two levels: each bucket of tasks is reduced to evenly spaced quantiles, and the estimates are
    computed from the quantiles of all buckets.
    """
    # Split the error budget equally between the sketches and the quantile spacing.
    n_quantiles = math.ceil(2 / rank_error)
    probabilities = ",".join(repr(i / n_quantiles) for i in range(1, n_quantiles + 1))
    quantiles_sql = f"percentile_approx({value_col}, CAST(split('{probabilities}', ',') AS array<double>), {n_quantiles})"
    bucketed_df = df.withColumn(
        "run", F.expr(f"spark_partition_id() DIV {TASKS_PER_SKETCH}")
    )
    # Each quantile (`mark`) represents an equal fraction of the rows in its bucket (`run`).
    return (
        bucketed_df.groupBy(by, "run")
        .agg(F.expr("count(*) AS n_run"), F.expr(f"{quantiles_sql} AS marks"))
        .selectExpr("*", f"sum(n_run) OVER (PARTITION BY {by}) AS n_points")
        .selectExpr(by, "n_run", "n_points", "explode(marks) AS mark")
        .selectExpr(
            "*", f"sum(double(n_run)) OVER (PARTITION BY {by} ORDER BY mark) AS through"
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(f"100 * through >= double(pct) * n_points * {n_quantiles}")
        .groupBy(by, "pct", "n_points")
        .agg(F.min("mark").alias("estimate"))
    )
