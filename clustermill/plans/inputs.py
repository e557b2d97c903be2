"""Readers that load the jobs' input tables with the schemas the operators expect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clustermill.operators.assignment import Model
from clustermill.operators.kmeans import kmeans_from
from clustermill.operators.lloyd import Fit
from clustermill.operators.points import assemble_points, members_of, valid_points
from clustermill.operators.rescans import deduplicate_scans
from clustermill.operators.scaling import fit_bounds
from clustermill.operators.separation import cluster_means
from clustermill.sources.tables import (
    BEAN_DIM,
    EMBEDDING_DIM,
    read_centroid_sets,
    read_table,
)

N_BEAN_VARIETIES = 7
N_FLOWER_SPECIES = 3
FLOWER_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# Set names in start_centroids: the production default, the restart sets and the k-sweep sets.
HOUSE_SET = "house"
TRIAL_SETS = tuple(f"trial_{i:02d}" for i in range(1, 21))
SWEEP_SETS = tuple(f"sweep_{k:02d}" for k in range(2, 13))

ARRIVAL_ORDER = "unix_micros(received_at)"


@dataclass(frozen=True)
class InputTables:
    """Accessors for the input tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def beans(self) -> DataFrame:
        """Return the rows of ``bean_points`` that have a valid feature vector."""
        return valid_points(self.table("bean_points"), BEAN_DIM)

    def bean_labels(self) -> DataFrame:
        """Return ``point_id`` and the manually entered variety as ``label``."""
        return self.table("bean_labels").withColumnRenamed("variety", "label")

    def sorted_beans(self, *columns: str) -> DataFrame:
        """Return the beans binned by the mechanical sorter, with the bin as ``cluster_no``."""
        beans = self.beans().select("point_id", "features", *columns)
        return members_of(beans, self.table("sorter_bins"))

    def lot_means(self) -> DataFrame:
        """Return each lot's mean vector as ``centroid``, with the lot ID as ``cluster_no``."""
        lot_beans = (
            self.beans()
            .filter("lot_id IS NOT NULL")
            .withColumnRenamed("lot_id", "cluster_no")
        )
        return cluster_means(lot_beans, BEAN_DIM)

    def scans(self) -> DataFrame:
        """Return the valid camera scans, deduplicated."""
        return deduplicate_scans(self.table("bean_scans"), BEAN_DIM)

    def flowers(self) -> DataFrame:
        """Return flowers with no missing measurements, including ``species`` and ``tray_no``."""
        return assemble_points(
            self.table("flower_specimens"), "specimen_id", FLOWER_MEASUREMENTS
        )

    def embedding_rows(self) -> DataFrame:
        """Return all embeddings as unvalidated points, with the class label as ``cluster_no``."""
        return self.table("embeddings").selectExpr(
            "vec_id AS point_id",
            "CAST(embedding AS array<double>) AS features",
            "label AS cluster_no",
        )

    def classed_embeddings(self) -> DataFrame:
        """Return the valid, labeled embeddings, with the class label as ``cluster_no``."""
        return valid_points(self.embedding_rows(), EMBEDDING_DIM).filter(
            "cluster_no IS NOT NULL"
        )

    def centroid_sets(self, *names: str) -> dict[str, list[list[float]]]:
        """Return the named sets of initial centroids, or all sets if no names are given."""
        return read_centroid_sets(self.spark, self.data_dir, names)

    def centroids(self, name: str = HOUSE_SET) -> list[list[float]]:
        """Return a single set of initial centroids."""
        return self.centroid_sets(name)[name]

    def raw_model(self, name: str = HOUSE_SET) -> Model:
        """Build a model from the named centroid set, without feature scaling."""
        return Model.of(self.centroids(name))

    def scaled_model(self, name: str = HOUSE_SET) -> Model:
        """Build a model from the named centroid set, min-max scaled using the beans' bounds."""
        return Model.of(self.centroids(name), fit_bounds(self.beans(), BEAN_DIM))

    def scaled_fit(self, name: str = HOUSE_SET) -> Fit:
        """Fit k-means on the scaled beans, initialized from the named centroid set."""
        return kmeans_from(self.table("bean_points"), self.centroids(name), scale=True)
