"""Streaming jobs that learn from incoming scans: online k-means and seed candidate sampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clustermill.functions import vectors
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.assignment import Model
from clustermill.operators.batches import PointBatches
from clustermill.operators.lloyd import measure
from clustermill.operators.points import valid_points
from clustermill.operators.sampling import take_first_draws, with_draw_key
from clustermill.session import create_small_df
from clustermill.streaming.monitors import ModelJob


class OnlineKMeans(ModelJob):
    """Update and save the model's centroids after each micro-batch.

    A new scan is assigned to its nearest current centroid and never reassigned. Each centroid is
    the running mean of its assigned scans, and keeps its initial value until it has any.
    """

    schema = (
        "cluster_no int, centroid array<double>, n_scans bigint, total_scans bigint"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scans_df = self.once(valid_points(stream_df, self.model.dim), "features")
        return scans_df.withColumnRenamed("scan_id", "point_id")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        centroids, sizes = self.model.centroids.copy(), np.zeros(
            self.model.k, dtype=np.int64
        )
        for row in self.table.read().collect():
            centroids[row.cluster_no], sizes[row.cluster_no] = row.centroid, row.n_scans
        current_model = Model(centroids, self.model.bounds)
        stats = measure(PointBatches(batch_df, current_model.dim), [current_model])[0]
        sizes += stats.sizes
        nonempty = stats.sizes > 0
        centroids[nonempty] += (stats.means - centroids[nonempty]) * (
            stats.sizes / sizes.clip(1)
        )[nonempty, None]
        rows = (
            (i, centroid, sizes[i], sizes.sum()) for i, centroid in enumerate(centroids)
        )
        self.table.replace(
            create_small_df(self.spark, rows, self.schema).coalesce(1), batch_id
        )


class SeedCandidates(ModelJob):
    """Maintain a reservoir sample of ``size`` scans, weighted by squared distance to the model.

    A scan's sampling key depends only on its ID, its weight and the seed. The result therefore
    matches a batch sample over all scans, and the sample itself is the only state.
    """

    schema = "draw_no int, scan_id bigint, weight double, features array<double>, draw_key double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        size: int,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, folder, model)
        self.size = size
        self.seed = seed

    def transform(self, stream_df: DataFrame) -> DataFrame:
        weighted_df = self.assigned(stream_df).selectExpr(
            "scan_id", "sq_distance AS weight", "features"
        )
        return with_draw_key(weighted_df, "weight", "scan_id", self.seed)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        sample_df = self.table.read()
        if cutoff_row := sample_df.filter(f"draw_no = {self.size}").first():
            batch_df = batch_df.filter(
                f"draw_key <= {vectors.number(cutoff_row.draw_key)}"
            )
        candidates_df = batch_df.unionByName(sample_df.drop("draw_no")).dropDuplicates(
            ["scan_id"]
        )
        self.table.replace(
            take_first_draws(candidates_df, "scan_id", self.size), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("draw_key")
