"""Streaming jobs that apply a fixed model to incoming scans and incrementally update reports.

Duplicate scans count once and late scans are fully included, so results do not depend on batch
boundaries or arrival order. Jobs with duplicate-insensitive aggregates keep no per-scan state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.dates import utc_day
from clustermill.operators.agreement import cross_tabulate
from clustermill.operators.assignment import Model, assign, assign_or_flag
from clustermill.operators.points import valid_points
from clustermill.operators.profiling import feature_bounds
from clustermill.operators.scaling import scale_features
from clustermill.operators.separation import cluster_means
from clustermill.session import checkpoint, configured
from clustermill.streaming.base import StreamJob, deduplicate_stream


class ModelJob(StreamJob):
    """Base class for jobs that apply a model to a stream of scans.

    ``max_disorder`` bounds the deduplication state; see ``deduplicate_stream``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        max_disorder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.max_disorder = max_disorder

    def once(self, scans_df: DataFrame, *columns: str) -> DataFrame:
        """Select ``scan_id`` and the SQL ``columns`` to limit the shuffle, then deduplicate."""
        watermark_cols = ["received_at"] if self.max_disorder else []
        projected_df = scans_df.selectExpr("scan_id", *columns, *watermark_cols)
        return deduplicate_stream(projected_df, ["scan_id"], self.max_disorder).drop(
            "received_at"
        )

    def assigned(self, scans_df: DataFrame) -> DataFrame:
        """Filter to valid scans and assign each to its nearest centroid."""
        return assign(valid_points(scans_df, self.model.dim), self.model)


class AssignScans(ModelJob):
    """Append each scan's cluster and distance, or -1 and null if its feature vector is invalid."""

    schema = "scan_id bigint, cluster_no int, distance double"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        passthrough_cols = [
            column for column in stream_df.columns if column != "features"
        ]
        return self.once(
            assign_or_flag(stream_df, self.model, passthrough_cols),
            "cluster_no",
            "distance",
        )


class StationBounds(StreamJob):
    """Track the minimum and maximum of each feature per station."""

    schema = "station string, feature_no int, min_value double, max_value double"
    key = ("station", "feature_no")

    def __init__(self, spark: SparkSession, folder: str, dim: int):
        super().__init__(spark, folder)
        self.dim = dim

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scans_df = valid_points(stream_df.filter("station IS NOT NULL"), self.dim)
        return feature_bounds(scans_df, self.dim, ["station"]).drop("n_points")


class DailyCost(ModelJob):
    """Aggregate the squared distance to the nearest centroid by UTC day and station.

    Daily aggregates are never finalized, so late scans still update them.
    """

    schema = "scan_day date, station string, n_scans bigint, mean_cost double, max_cost double"
    key = ("scan_day", "station")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scans_df = stream_df.filter("station IS NOT NULL AND scanned_at IS NOT NULL")
        day_sql = f"{utc_day('scanned_at')} AS scan_day"
        return (
            self.once(self.assigned(scans_df), day_sql, "station", "sq_distance")
            .groupBy(*self.key)
            .agg(
                F.expr("count(*) AS n_scans"),
                F.expr("avg(sq_distance) AS mean_cost"),
                F.expr("max(sq_distance) AS max_cost"),
            )
        )


class CentroidMeans(ModelJob):
    """Track each cluster's size, its mean, and the mean's ``drift`` from the model centroid."""

    schema = "cluster_no int, n_scans bigint, mean_vector array<double>, drift double"
    key = ("cluster_no",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        assigned_df = self.once(self.assigned(stream_df), "cluster_no", "features")
        scaled_df = scale_features(assigned_df, self.model.bounds)
        centroids_sql = vectors.array(map(vectors.array, self.model.centroids))
        return (
            cluster_means(scaled_df, self.model.dim)
            .selectExpr("*", f"{centroids_sql}[cluster_no] AS fixed")
            .selectExpr(
                "cluster_no",
                "n_points AS n_scans",
                "centroid AS mean_vector",
                f"{vectors.distance('centroid', 'fixed', self.model.dim)} AS drift",
            )
        )


class LatestCluster(ModelJob):
    """Track the cluster of each point's latest scan and the point's distinct cluster count.

    Scans are ordered by ``scanned_at`` (nulls first), with ties going to the highest ``scan_id``.
    """

    schema = "point_id bigint, scan_id bigint, cluster_no int, n_clusters int"
    key = ("point_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A bitmap of clusters keeps per-point state a fixed size, regardless of the scan count.
        bitmask_sql = (
            "IF(cluster_no DIV 64 = {}, shiftleft(1L, cluster_no % 64), 0L)".format
        )
        word_indices = range((self.model.k + 63) // 64)
        n_clusters_sql = " + ".join(
            f"bit_count(bit_or({bitmask_sql(i)}))" for i in word_indices
        )
        return (
            self.assigned(stream_df.filter("point_id IS NOT NULL"))
            .groupBy("point_id")
            .agg(
                F.expr("max(struct(scanned_at, scan_id, cluster_no)) AS latest"),
                F.expr(f"{n_clusters_sql} AS n_clusters"),
            )
            .select("point_id", "latest.scan_id", "latest.cluster_no", "n_clusters")
        )


class LabelCounts(ModelJob):
    """Count scans per cluster and non-null label, and expose the counts as the temp view ``view``.

    Labels are read once per job and pre-partitioned by ``point_id``, so no batch shuffles them.
    """

    schema = "prediction bigint, classification string, quantity bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        labels: DataFrame,
        view: str = "scan_label_counts",
        max_disorder: str | None = None,
    ):
        super().__init__(spark, folder, model, max_disorder)
        labelled_df = labels.filter("label IS NOT NULL").select("point_id", "label")
        # A checkpoint preserves partitioning and sort order only when AQE is disabled.
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            self.labels = checkpoint(
                labelled_df.repartition("point_id").sortWithinPartitions("point_id")
            )
        self.view = view
        self.result().createOrReplaceTempView(view)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        assigned_df = self.assigned(stream_df.filter("point_id IS NOT NULL"))
        return self.once(assigned_df, "point_id", "cluster_no")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to avoid join skew: even a hot point_id contributes at most k rows.
        counts_df = (
            batch_df.groupBy("point_id", "cluster_no")
            .count()
            .join(self.labels, "point_id")
            .selectExpr(
                "bigint(cluster_no) AS prediction",
                "label AS classification",
                "count AS quantity",
            )
        )
        self.table.replace(
            cross_tabulate(counts_df.unionByName(self.table.read())), batch_id
        )
        self.result().createOrReplaceTempView(self.view)
