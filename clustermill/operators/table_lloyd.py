"""Lloyd's algorithm with centroids stored in a DataFrame, for when k grows with the data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.operators.lloyd import StopRule
from clustermill.operators.reassignment import reassign
from clustermill.operators.search import assign_to_table
from clustermill.session import checkpoint, collect_if_small, make_temp_path
from clustermill.sources.versioned import VersionedTable

# One row per round and cluster. ``centroid`` is the cluster mean, used for the next assignment.
_ROUND_SCHEMA = """round_no int, cluster_no bigint, n_points bigint, cost double,
    centroid array<double>"""


class TableFit(NamedTuple):
    """The final clusters (``cluster_no``, ``centroid``, ``n_points``) and the cost of each round."""

    clusters: DataFrame
    costs: list[float]

    @property
    def rounds(self) -> int:
        """Number of centroid updates performed."""
        return len(self.costs) - 1


def kmeans_from_table(
    points: DataFrame,
    centroids: DataFrame,
    dim: int,
    stop: StopRule = StopRule(),
    folder: str | None = None,
) -> TableFit:
    """Like ``kmeans_from``, but from a DataFrame of initial centroids and with squared cost.

    ``centroids`` has the schema that ``assign_to_table`` expects. Clusters keep their initial
    ``cluster_no`` and do not need to fit on one machine. If there are too many to broadcast,
    assignments are carried between rounds so that many points can skip the nearest-centroid search.
    Cache ``points`` if it is expensive to recompute.

    Each round is committed to ``folder``, which defaults to a new temporary path. If it already
    contains rounds for the same points, the fit resumes from them and ignores the initial centroids.
    """
    spark = points.sparkSession
    points = points.select("point_id", "features")
    if points.isEmpty():
        return TableFit(
            centroids.selectExpr("cluster_no", "centroid", "0L n_points").limit(0), [0]
        )
    rounds_table = VersionedTable(
        spark, folder or make_temp_path(spark, "table-fit"), _ROUND_SCHEMA
    )
    costs = _load_saved_costs(rounds_table, points)
    members = None
    mean_sql = vectors.aggregate_elementwise("avg", "features", dim)
    agg_exprs = (
        "count(*) AS n_points",
        "sum(distance * distance) AS cost",
        f"{mean_sql} AS centroid",
    )

    def read_round(round_no: int) -> DataFrame:
        return rounds_table.read().filter(f"round_no = {round_no}")

    while not stop.is_met(costs):
        round_no = len(costs)
        centroids = read_round(round_no - 1) if round_no else centroids
        members = _assigned(points, members, centroids, dim)
        cluster_stats = members.groupBy("cluster_no").agg(*map(F.expr, agg_exprs))
        rounds_table.append(
            cluster_stats.withColumn("round_no", F.lit(round_no)), version=round_no
        )
        costs.append(read_round(round_no).selectExpr("sum(cost)").first()[0])
    last_centroids = read_round(len(costs) - 2).select("cluster_no", "centroid")
    sizes = read_round(len(costs) - 1).select("cluster_no", "n_points")
    return TableFit(
        last_centroids.join(sizes, "cluster_no", "left").fillna({"n_points": 0}), costs
    )


def _assigned(
    points: DataFrame, members: DataFrame | None, centroids: DataFrame, dim: int
) -> DataFrame:
    if collect_if_small(centroids.select("cluster_no"), dim + 2) is not None:
        return assign_to_table(points, centroids, dim)
    if members is None:
        return checkpoint(assign_to_table(points, centroids, dim))
    return reassign(members, centroids, dim)


def _load_saved_costs(rounds_table: VersionedTable, points: DataFrame) -> list[float]:
    if not rounds_table.current():
        return []
    round_totals = (
        rounds_table.read().groupBy("round_no").sum("cost", "n_points").collect()
    )
    if {n_points for _, _, n_points in round_totals} != {points.count()}:
        raise ValueError(f"the fit in {rounds_table.path} was begun on other points")
    return [cost for _, cost, _ in sorted(round_totals)]
