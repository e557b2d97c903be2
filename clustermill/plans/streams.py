"""Jobs that replay the camera scans or the bean lines through a streaming job.

Each table is replayed in about three micro-batches, and ``spark.sql.shuffle.partitions`` sets the
number of state partitions. To run a job on a live stream, pass the stream to the ``start`` method
of the job's class instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.plans.inputs import ARRIVAL_ORDER, InputTables
from clustermill.session import make_temp_path
from clustermill.sources.tables import BEAN_DIM, SCHEMAS, get_table_path
from clustermill.streaming import learning, monitors
from clustermill.streaming.base import StreamJob
from clustermill.streaming.loading import LoadLines
from clustermill.streaming.replay import replay


def stream_load_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming bean lines into points and quarantine tables, with line counts per file."""
    job = LoadLines(spark, _folder(spark, output), BEAN_DIM)
    return replay(
        get_table_path(data_dir, "bean_lines"), SCHEMAS["bean_lines"], "line_no", job
    )


def stream_assign_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale incoming scans by the stored beans' bounds and assign each to a ``house`` centroid."""
    inputs = InputTables(spark, data_dir)
    return _run(
        inputs,
        monitors.AssignScans(spark, _folder(spark, output), inputs.scaled_model()),
    )


def stream_feature_bounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the running minimum and maximum of each feature per station."""
    inputs = InputTables(spark, data_dir)
    return _run(inputs, monitors.StationBounds(spark, _folder(spark, output), BEAN_DIM))


def stream_daily_cost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the ``house`` model's cost per station and day to detect camera drift."""
    inputs = InputTables(spark, data_dir)
    return _run(
        inputs, monitors.DailyCost(spark, _folder(spark, output), inputs.raw_model())
    )


def stream_centroid_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each cluster's running size and mean, for updating the ``house`` centroids."""
    inputs = InputTables(spark, data_dir)
    return _run(
        inputs,
        monitors.CentroidMeans(spark, _folder(spark, output), inputs.raw_model()),
    )


def stream_latest_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an assignment table with the cluster of each bean's latest scan."""
    inputs = InputTables(spark, data_dir)
    return _run(
        inputs,
        monitors.LatestCluster(spark, _folder(spark, output), inputs.raw_model()),
    )


def stream_cluster_label_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain scan counts per cluster and variety in the SQL view ``scan_label_counts``."""
    inputs = InputTables(spark, data_dir)
    job = monitors.LabelCounts(
        spark, _folder(spark, output), inputs.raw_model(), inputs.bean_labels()
    )
    return _run(inputs, job)


def stream_seed_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Maintain a sample of candidate centroids, favouring scans the ``house`` model fits poorly."""
    inputs = InputTables(spark, data_dir)
    job = learning.SeedCandidates(
        spark, _folder(spark, output), inputs.raw_model(), size, seed
    )
    return _run(inputs, job)


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the ``house`` centroids after each micro-batch without reprocessing earlier scans."""
    inputs = InputTables(spark, data_dir)
    return _run(
        inputs, learning.OnlineKMeans(spark, _folder(spark, output), inputs.raw_model())
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or make_temp_path(spark, "stream")


def _run(inputs: InputTables, job: StreamJob) -> DataFrame:
    path = get_table_path(inputs.data_dir, "bean_scans")
    return replay(path, SCHEMAS["bean_scans"], ARRIVAL_ORDER, job)
