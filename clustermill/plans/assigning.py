"""Jobs that assign the stored beans to predefined centroids, without fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.operators import assignment, insight
from clustermill.operators.assignment import Model
from clustermill.operators.profiling import approximate_percentiles
from clustermill.plans.inputs import HOUSE_SET, InputTables

RADIUS_PERCENTS = (50, 90, 99)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored bean to its nearest ``house`` centroid, or -1 if its vector is invalid."""
    inputs = InputTables(spark, data_dir)
    return assignment.assign_or_flag(
        inputs.table("bean_points"), inputs.raw_model(), ["point_id"]
    )


def assign_incomplete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign beans with missing measurements to clusters using only their available features."""
    inputs = InputTables(spark, data_dir)
    assigned = assignment.assign_incomplete(
        inputs.table("bean_points"), inputs.scaled_model()
    )
    # The scaling bounds are undefined unless at least one bean has a complete vector.
    return assigned.filter(F.lit(not inputs.beans().isEmpty()))


def assignment_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each assignment's ambiguity by comparing the nearest and second-nearest centroids."""
    inputs = InputTables(spark, data_dir)
    return assignment.assignment_margins(inputs.beans(), inputs.scaled_model())


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the beans assigned to each ``house`` and ``draft`` centroid, including zero counts."""
    usage = _compute_centroid_usage(InputTables(spark, data_dir), HOUSE_SET, "draft")
    return usage.select("set_name", "cluster_no", "n_points")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean and squared Euclidean k-means cost of every candidate centroid set."""
    sums = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("n_points", "euclidean_cost", "squared_cost")
    )
    by_set = _compute_centroid_usage(InputTables(spark, data_dir)).groupBy("set_name")
    return by_set.agg(F.expr("int(count(*)) AS k"), *sums)


def cluster_radius_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's p50, p90 and p99 radius, as thresholds for flagging new beans."""
    inputs = InputTables(spark, data_dir)
    assigned = assignment.assign(inputs.beans(), inputs.scaled_model())
    radii = approximate_percentiles(assigned, "cluster_no", "distance", RADIUS_PERCENTS)
    return radii.withColumnRenamed("estimate", "radius")


def lot_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster distribution of each lot, to distinguish pure lots from mixed ones."""
    inputs = InputTables(spark, data_dir)
    return insight.cluster_distribution(inputs.beans(), inputs.scaled_model(), "lot_id")


def centroid_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each cluster's weekly share and mean, to detect when the model needs refitting."""
    inputs = InputTables(spark, data_dir)
    return insight.weekly_drift(inputs.beans(), inputs.scaled_model(), "measured_at")


def cluster_map_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every bean and its cluster onto the first two principal components, for plotting."""
    inputs = InputTables(spark, data_dir)
    return insight.project_clusters_2d(inputs.beans(), inputs.scaled_model())


def _compute_centroid_usage(inputs: InputTables, *set_names: str) -> DataFrame:
    centroid_sets = inputs.centroid_sets(*set_names)
    models = {name: Model.of(centroids) for name, centroids in centroid_sets.items()}
    return insight.centroid_usage(inputs.table("bean_points"), models)
