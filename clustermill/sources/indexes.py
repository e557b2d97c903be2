"""Save and load search indexes, so that other jobs can query them without refitting."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clustermill.operators.search import PointIndex
from clustermill.sources.models import load_model, save_model
from clustermill.sources.versioned import VersionedFolder


def save_index(index: PointIndex, output: str) -> None:
    """Save the index's model, clusters, points and ``spares`` as a new version of ``output``.

    Points are evenly range-partitioned by cluster, so a small batch of queries reads few files.
    """
    spark = index.points.sparkSession
    with VersionedFolder(spark, output).publish() as version_dir:
        save_model(
            spark,
            f"{version_dir}/model",
            index.model,
            {"max_neighbours": index.max_neighbours},
        )
        index.clusters.write.parquet(f"{version_dir}/clusters")
        partitioned_df = index.points.repartitionByRange("zone", "point_id")
        partitioned_df.sortWithinPartitions("zone").write.parquet(
            f"{version_dir}/points"
        )
        index.spares.sortWithinPartitions("zone").write.parquet(f"{version_dir}/spares")


def load_index(spark: SparkSession, path: str) -> PointIndex:
    """Load the latest version of the index saved at ``path``."""
    version_dir = VersionedFolder(spark, path).latest()
    saved_model = load_model(spark, f"{version_dir}/model")
    tables = (
        spark.read.parquet(f"{version_dir}/{name}")
        for name in ("points", "spares", "clusters")
    )
    return PointIndex(
        saved_model.model, *tables, int(saved_model.parameters["max_neighbours"])
    )
