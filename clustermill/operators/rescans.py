"""Deduplicate, compare and upsert repeated measurements (scans) of stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.operators.points import valid_points
from clustermill.operators.skew import SALT_COLUMN, plan_salts, salted_join
from clustermill.sources.versioned import VersionedTable

_TARGET_SCHEMA = "point_id bigint, scanned_at timestamp, scan_id bigint, features array<double>, outcome string"


def deduplicate_scans(scans: DataFrame, dim: int) -> DataFrame:
    """Return the scans with a valid vector, deduplicated by ``scan_id``."""
    return valid_points(scans, dim).dropDuplicates(["scan_id"])


def compare_with_stored(
    scans: DataFrame, points: DataFrame, dim: int, comparison: str
) -> DataFrame:
    """Evaluate the SQL ``comparison`` on each scan's ``scanned`` and ``stored`` vectors.

    Returns ``scan_id``, ``point_id`` and the comparison, with one row per distinct scan. Invalid and
    unmatched scans are dropped. The join already co-locates duplicate scans, so deduplicating
    afterwards needs no extra shuffle.
    """
    keyed_scans = scans.filter("point_id IS NOT NULL").select(
        "scan_id", "point_id", "features"
    )
    salts = plan_salts(keyed_scans, ["point_id"])
    joined_df = salted_join(
        valid_points(keyed_scans, dim).withColumnRenamed("features", "scanned"),
        points.selectExpr("point_id", "features AS stored"),
        on=["point_id"],
        row_id="scan_id",
        salts=salts,
        keep_salt=True,
    )
    compared_df = joined_df.selectExpr(
        "scan_id", "* EXCEPT (scan_id, scanned, stored)", comparison
    )
    return compared_df.distinct().drop(SALT_COLUMN)


class MergedPoints:
    """A versioned table that holds the latest vector for each point.

    ``outcome`` is ``kept``, ``updated`` or ``inserted``. Merges are idempotent and independent of
    how scans are batched or ordered. Each merge is atomic and writes only the points that change.
    """

    def __init__(self, spark: SparkSession, folder: str, dim: int):
        self._table = VersionedTable(spark, folder, _TARGET_SCHEMA, key=["point_id"])
        self._dim = dim

    def reset(self, points: DataFrame) -> None:
        """Overwrite the table with the valid rows of ``points``."""
        self._table.replace(
            valid_points(points, self._dim).selectExpr(
                "point_id",
                "timestamp(NULL) AS scanned_at",
                "bigint(NULL) AS scan_id",
                "features",
                "'kept' AS outcome",
            )
        )

    def merge(self, scans: DataFrame) -> None:
        """Upsert the latest scan per point, ordered by ``scanned_at`` (nulls first), then ``scan_id``."""
        latest_df = (
            valid_points(scans.filter("point_id IS NOT NULL"), self._dim)
            .groupBy("point_id")
            .agg(F.expr("max(struct(scanned_at, scan_id, features)) AS new"))
        )
        current_df = self._table.read().drop("features")
        self._table.upsert(
            latest_df.join(current_df, "point_id", "left")
            .filter("struct(new.scanned_at, new.scan_id) > struct(scanned_at, scan_id)")
            .selectExpr(
                "point_id",
                "new.*",
                "IF(outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
            )
        )

    def read(self) -> DataFrame:
        """Return ``point_id``, ``features``, the source ``scan_id`` and ``outcome``."""
        return self._table.read().select("point_id", "features", "scan_id", "outcome")
