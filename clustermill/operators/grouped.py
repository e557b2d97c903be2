"""Per-group k-means that scales to any number and size of groups.

Group sizes are counted first. Each small group is fitted within one task after a single shuffle.
Large groups are fitted together in iterative Spark jobs, with their centroids in a DataFrame.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import kernels, vectors
from clustermill.operators.assignment import Model, assign_to_vectors
from clustermill.operators.batches import Batch
from clustermill.operators.lloyd import Fit, StopRule, converge_batch
from clustermill.operators.scaling import scale_features
from clustermill.operators.skew import join_summary
from clustermill.session import checkpoint, materialize, persisted

MAX_POINTS_PER_TASK = 100_000


def kmeans_per_group(
    points: DataFrame,
    group_col: str,
    init_model: Model,
    stop: StopRule = StopRule(),
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Fit k-means independently for each non-null ``group_col`` value, from ``init_model``.

    The stop rule is applied to each group's own squared cost. Returns ``point_id``, the group
    column, the ``cluster_no`` within the group, and its ``cluster_size``.
    """
    keyed_df = points.filter(f"{group_col} IS NOT NULL").select(
        "point_id", group_col, "features"
    )
    large_groups = materialize(
        keyed_df.groupBy(group_col).count().filter(f"count > {max_points_per_task}"), 2
    )
    if large_groups.isEmpty():
        return _fit_small_groups(keyed_df, group_col, init_model, stop)
    joined_df = join_summary(keyed_df, large_groups, [group_col], 2, "left")
    small_df, large_df = (
        joined_df.filter(f"count IS {null_check}").select(keyed_df.columns)
        for null_check in ("NULL", "NOT NULL")
    )
    return _fit_small_groups(small_df, group_col, init_model, stop).unionByName(
        _fit_large_groups(large_df, large_groups.select(group_col), init_model, stop)
    )


def _fit_small_groups(
    points: DataFrame, group_col: str, init_model: Model, stop: StopRule
) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("point_id")
        features = kernels.vectors_to_matrix(table["features"], init_model.dim)
        batch = Batch(table["point_id"].to_numpy(), np.ones(len(table)), features)
        final_stats = converge_batch(batch, Fit(init_model, stop=stop)).last
        clusters = kernels.nearest(
            batch.scaled(init_model.bounds), final_stats.centroids
        )
        return (
            table.select(["point_id", group_col])
            .append_column("cluster_no", pa.array(clusters))
            .append_column("cluster_size", pa.array(final_stats.sizes[clusters]))
        )

    key_schema = points.select("point_id", group_col).schema.toDDL()
    return points.groupBy(group_col).applyInArrow(
        fit_group, f"{key_schema}, cluster_no int, cluster_size bigint"
    )


def _fit_large_groups(
    points: DataFrame, groups: DataFrame, init_model: Model, stop: StopRule
) -> DataFrame:
    (group_col,), dim = groups.columns, init_model.dim
    scaled_df = scale_features(points, init_model.bounds)

    def assign_clusters(models_df: DataFrame) -> DataFrame:
        joined_df = join_summary(
            scaled_df, models_df, [group_col], init_model.k * (dim + 2)
        )
        return assign_to_vectors(
            joined_df, [f"get(centroids, {i})" for i in range(init_model.k)], dim
        )

    centroids_sql = vectors.array(map(vectors.array, init_model.centroids))
    active_df = groups.selectExpr(
        group_col, f"{centroids_sql} AS centroids", "double(NULL) AS cost_before"
    )
    finished_dfs = []
    with persisted(scaled_df):
        for round_no in range(stop.max_rounds + 1):
            stats_df = (
                assign_clusters(active_df.drop("cost_before"))
                .groupBy(group_col, "cluster_no")
                .agg(
                    F.expr("count(*) AS size"),
                    F.expr("sum(sq_distance) AS cost"),
                    F.expr(
                        vectors.aggregate_elementwise("avg", "features", dim)
                        + " AS mean"
                    ),
                )
                .groupBy(group_col)
                .agg(
                    F.expr("sum(cost) AS cost"),
                    F.expr(
                        "sort_array(collect_list(struct(cluster_no, mean))).mean AS means"
                    ),
                    F.expr(
                        "map_from_entries(collect_list(struct(cluster_no, size))) AS sizes"
                    ),
                )
            )
            done_sql = stop.is_met_sql(round_no, "cost_before", "cost")
            state_df = checkpoint(
                active_df.join(stats_df, group_col).selectExpr(
                    "*", f"{done_sql} AS done"
                )
            )
            finished_dfs.append(
                state_df.filter("done").select(group_col, "centroids", "sizes")
            )
            active_df = state_df.filter("NOT done").selectExpr(
                group_col, "means AS centroids", "cost AS cost_before"
            )
            if active_df.isEmpty():
                break
    return assign_clusters(reduce(DataFrame.unionByName, finished_dfs)).selectExpr(
        "point_id", group_col, "cluster_no", "sizes[cluster_no] AS cluster_size"
    )
