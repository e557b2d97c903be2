"""Jobs that evaluate an existing clustering: sorter bins, flower trays or class labels."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from clustermill.functions.kernels import METRICS, SQUARED
from clustermill.operators import separation, silhouette
from clustermill.operators.agreement import (
    RESULTS_VIEW,
    cross_tabulate,
    label_rows,
    publish_results,
)
from clustermill.operators.assignment import assign
from clustermill.operators.cells import to_cluster_means, build_cluster_cells
from clustermill.operators.scaling import normalize, scale_features
from clustermill.plans.inputs import InputTables
from clustermill.session import checkpoint, persisted, create_small_df
from clustermill.sources.tables import BEAN_DIM, EMBEDDING_DIM, FLOWER_DIM

_SILHOUETTE_COLUMNS = (
    "cluster_no",
    "a",
    "b_pooled",
    "b_nearest",
    "s_pooled",
    "s_nearest",
)


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean feature vector of each sorter bin."""
    return separation.cluster_means(
        InputTables(spark, data_dir).sorted_beans(), BEAN_DIM
    )


def cluster_labels_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bean's bin to its variety label, and register the ``clustering_results`` view."""
    inputs = InputTables(spark, data_dir)
    results = label_rows(inputs.table("sorter_bins"), inputs.bean_labels())
    publish_results(results)
    return results


def cluster_labels_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sorter bins against the raw, unnormalized variety labels."""
    return cross_tabulate(cluster_labels_rows(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``clustering_results`` view in Spark SQL for each bin's most frequent variety."""
    cluster_labels_rows(spark, data_dir)
    return spark.sql(f"""
        WITH cells AS (
            SELECT prediction, classification, sum(quantity) AS quantity
            FROM {RESULTS_VIEW} GROUP BY prediction, classification)
        SELECT
            prediction,
            sum(quantity) AS n_points,
            min(struct(-quantity, classification)).classification AS main_class,
            max(quantity) / sum(quantity) AS main_share
        FROM cells GROUP BY prediction""")


def feature_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance as the fraction of variance explained by the sorter bins."""
    return separation.variance_explained(InputTables(spark, data_dir).sorted_beans())


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bin's scatter: the mean distance from its scaled points to their centroid."""
    return _compute_scaled_scatter(InputTables(spark, data_dir)).drop("centroid")


def cluster_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar other bin for each bin, under both distance metrics."""
    return separation.cluster_similarity(
        _compute_scaled_scatter(InputTables(spark, data_dir)), BEAN_DIM
    )


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bins' Davies-Bouldin index on raw and scaled features, under both metrics."""
    with persisted(InputTables(spark, data_dir).sorted_beans()) as points:
        points_by_space = normalize(
            points.selectExpr("*", "features AS raw"), BEAN_DIM
        ).selectExpr(
            "point_id",
            "cluster_no",
            "explode(map('raw', raw, 'scaled', features)) AS (space, features)",
        )
        scatter = separation.cluster_scatter(points_by_space, BEAN_DIM, ["space"])
    combinations = create_small_df(
        spark, product(("raw", "scaled"), METRICS), "space string, metric string"
    )
    scores = separation.davies_bouldin(scatter, BEAN_DIM, ["space"])
    return combinations.join(scores, combinations.columns, "left").fillna(
        {"n_clusters": 0}
    )


def fine_cluster_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bins into subclusters by ``fine`` centroid, and find each one's most similar peer.

    A subcluster's ID is ``bin_no * 1000 + cluster_no``. There are thousands of subclusters.
    """
    inputs = InputTables(spark, data_dir)
    binned_beans = inputs.sorted_beans().withColumnRenamed("cluster_no", "bin_no")
    subcluster_points = _assign_to_fine_centroids(inputs, binned_beans).selectExpr(
        "point_id", "features", "bin_no * 1000L + cluster_no AS cluster_no"
    )
    with persisted(subcluster_points) as points:
        # A subcluster of identical vectors needs exactly that vector as its mean to preserve ties.
        means = to_cluster_means(build_cluster_cells(points, BEAN_DIM))
        scatter = separation.cluster_scatter(points, BEAN_DIM, means=means)
    return separation.cluster_similarity(scatter, BEAN_DIM)


def silhouette_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flower's exact Euclidean cohesion, separation and silhouette, by tray."""
    flowers = InputTables(spark, data_dir).flowers().filter("tray_no IS NOT NULL")
    points = flowers.withColumnRenamed("tray_no", "cluster_no")
    scores = silhouette.silhouette_samples(points, FLOWER_DIM)
    return scores.selectExpr("point_id AS specimen_id", *_SILHOUETTE_COLUMNS)


def silhouette_samples_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scaled bean's exact silhouette in its bin, using squared Euclidean distance."""
    points = normalize(
        checkpoint(InputTables(spark, data_dir).sorted_beans()), BEAN_DIM
    )
    scores = silhouette.silhouette_samples(points, BEAN_DIM, SQUARED)
    return scores.select("point_id", *_SILHOUETTE_COLUMNS)


def silhouette_cohesion(
    spark: SparkSession, data_dir: str, metric: str = SQUARED
) -> DataFrame:
    """Compute each embedding's mean distance to the other embeddings in its class."""
    return _compute_embedding_scores(InputTables(spark, data_dir), metric, "a")


def silhouette_separation(
    spark: SparkSession, data_dir: str, metric: str = SQUARED
) -> DataFrame:
    """Compute each embedding's mean distance to all other classes and to the nearest one."""
    return _compute_embedding_scores(
        InputTables(spark, data_dir), metric, "b_pooled", "b_nearest"
    )


def silhouette_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pooled and nearest-cluster silhouette of the embeddings for both metrics."""
    points = InputTables(spark, data_dir).classed_embeddings()
    euclidean_scores, squared_scores = (
        silhouette.mean_silhouette(points, EMBEDDING_DIM, metric).selectExpr(
            f"'{metric}' AS metric",
            "n_points",
            "stack(2, 'pooled', s_pooled, 'nearest', s_nearest) AS (form, silhouette)",
        )
        for metric in METRICS
    )
    return euclidean_scores.unionByName(squared_scores).select(
        "metric", "form", "n_points", "silhouette"
    )


def silhouette_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pooled silhouette of the bins in each lot, to find poorly sorted lots."""
    with persisted(InputTables(spark, data_dir).sorted_beans("lot_id")) as points:
        lot_points = normalize(points, BEAN_DIM).filter("lot_id IS NOT NULL")
        lot_scores = silhouette.mean_silhouette(lot_points, BEAN_DIM, by=["lot_id"])
    return lot_scores.selectExpr(
        "lot_id", "n_points", "n_clusters", "s_pooled AS silhouette"
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bin's Euclidean silhouette in linear time, when all-pairs is too expensive."""
    with persisted(InputTables(spark, data_dir).sorted_beans()) as points:
        return silhouette.estimate_silhouette(normalize(points, BEAN_DIM), BEAN_DIM)


def silhouette_interval(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Bound each bin's exact Euclidean silhouette to within ``tolerance``, in linear time."""
    with persisted(InputTables(spark, data_dir).sorted_beans()) as points:
        return silhouette.silhouette_intervals(
            normalize(points, BEAN_DIM), BEAN_DIM, tolerance
        )


def silhouette_nearest_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bean's exact silhouette over the hundreds of ``fine`` clusters.

    Only a small fraction of the pairwise distances is computed.
    """
    inputs = InputTables(spark, data_dir)
    points = _assign_to_fine_centroids(inputs, inputs.beans()).select(
        "point_id", "cluster_no", "features"
    )
    return silhouette.nearest_silhouettes(checkpoint(points), BEAN_DIM)


def _assign_to_fine_centroids(inputs: InputTables, beans: DataFrame) -> DataFrame:
    model = inputs.scaled_model("fine")
    return scale_features(assign(beans, model), model.bounds)


def _compute_scaled_scatter(inputs: InputTables) -> DataFrame:
    with persisted(inputs.sorted_beans()) as points:
        return separation.cluster_scatter(normalize(points, BEAN_DIM), BEAN_DIM)


def _compute_embedding_scores(
    inputs: InputTables, metric: str, *columns: str
) -> DataFrame:
    scores = silhouette.silhouette_samples(
        inputs.classed_embeddings(), EMBEDDING_DIM, metric
    )
    return scores.selectExpr("point_id AS vec_id", "cluster_no AS label", *columns)
