"""Build, validate and query DataFrames of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.operators.skew import salted_join
from clustermill.session import materialize

VECTOR_STATUSES = ("null_vector", "wrong_length", "null_element", "not_finite", "valid")

# Maximum number of values in a pushed-down IN filter, which lets Parquet skip pages and row groups.
MAX_LISTED_VALUES = 1_000


def valid_points(df: DataFrame, dim: int) -> DataFrame:
    """Return the rows whose ``features`` contain exactly ``dim`` finite numbers."""
    return df.filter(vectors.is_valid("features", dim))


def infer_dim(df: DataFrame) -> int | None:
    """Return the most common length of non-empty ``features`` (the smallest on ties), or None."""
    length_counts = (
        df.filter("size(features) > 0").groupBy(F.expr("size(features) AS dim")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "dim").first()
    return most_common.dim if most_common else None


def assemble_points(
    wide: DataFrame, id_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Build points from a wide table with one column per feature, dropping incomplete rows."""
    features_sql = vectors.array(f"double(`{name}`)" for name in feature_cols)
    df = wide.withColumnRenamed(id_col, "point_id").selectExpr(
        "*", f"{features_sql} AS features"
    )
    return valid_points(df.drop(*feature_cols), len(feature_cols))


def split_labels(
    labelled_df: DataFrame, label: str = "label"
) -> tuple[DataFrame, DataFrame]:
    """Split into points and labels tables keyed by ``point_id``, to prevent label leakage."""
    return (
        labelled_df.select("point_id", "features"),
        labelled_df.selectExpr("point_id", f"{label} AS label"),
    )


def select_feature(points: DataFrame, feature_no: int) -> DataFrame:
    """Return ``point_id`` and the ``value`` of the feature at the given 0-based index."""
    return points.selectExpr(
        "point_id", f"{vectors.element('features', feature_no)} AS value"
    )


def members_of(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join points to their ``cluster_no`` in ``assignments``, dropping unassigned points."""
    assigned_df = assignments.filter("cluster_no IS NOT NULL").select(
        "point_id", "cluster_no"
    )
    return points.join(assigned_df, "point_id")


def pushdown_filter_sql(column: str, values: Sequence[int]) -> str:
    """Build a pushdown-friendly SQL predicate that matches at least the given integers."""
    if len(values) > MAX_LISTED_VALUES:
        return f"{column} BETWEEN {min(values)} AND {max(values)}"
    return f"{column} IN ({', '.join(map(str, values))})" if len(values) else "false"


def distinct_request_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null ``point_id`` values, as a local DataFrame if there are few."""
    return materialize(
        requests.select("point_id").dropna().distinct(), values_per_row=1
    )


def lookup_points(
    requests: DataFrame, stored_df: DataFrame, dim: int, ids: DataFrame | None = None
) -> DataFrame:
    """Return a ``status`` and the stored ``features`` for each (``request_id``, ``point_id``).

    The status is ``found``, ``invalid`` (the stored vector fails validation) or ``unknown``.
    ``ids`` is an optional precomputed result of ``distinct_request_ids``. If there are few ids,
    they are used to filter the scan, so that only the requested vectors are shuffled.
    """
    ids = distinct_request_ids(requests) if ids is None else ids
    if ids.isLocal():
        prefiltered_df = stored_df.filter(
            pushdown_filter_sql("point_id", ids.toArrow()["point_id"].to_numpy())
        )
        stored_df = prefiltered_df.join(F.broadcast(ids), "point_id", "left_semi")
    is_valid_sql = vectors.is_valid("features", dim)
    lookup_df = stored_df.selectExpr(
        "point_id",
        f"IF({is_valid_sql}, 'found', 'invalid') AS status",
        f"IF({is_valid_sql}, features, NULL) AS features",
    )
    return salted_join(
        requests, lookup_df, ["point_id"], "request_id", "left"
    ).selectExpr(
        "request_id", "point_id", "coalesce(status, 'unknown') AS status", "features"
    )


def integrity_report(
    stored_df: DataFrame, labels: DataFrame, assignments: DataFrame, dim: int
) -> DataFrame:
    """Count invalid vectors, valid points that lack a label or a cluster, and orphan ids.

    ``point_id`` must be unique within each table. Every ``finding`` gets a row, even when its
    ``n_rows`` is 0.
    """
    # Encode the status as an integer so all three tables combine in a single hash aggregation.
    statuses_sql = vectors.array(f"'{status}'" for status in VECTOR_STATUSES)
    status_no_sql = f"int(array_position({statuses_sql}, {vectors.validation_status('features', dim)}))"
    status_df = (
        stored_df.selectExpr("point_id", status_no_sql, "NULL", "NULL")
        .union(labels.selectExpr("point_id", "NULL", "label IS NOT NULL", "NULL"))
        .union(
            assignments.selectExpr("point_id", "NULL", "NULL", "cluster_no IS NOT NULL")
        )
        .toDF("point_id", "verdict_no", "labelled", "binned")
        .groupBy("point_id")
        .agg(
            F.expr(f"get({statuses_sql}, max(verdict_no) - 1) AS verdict"),
            F.expr("max(labelled) AS labelled"),
            F.expr("max(binned) AS binned"),
        )
    )
    checks = {status: f"verdict = '{status}'" for status in VECTOR_STATUSES} | {
        "no_label": "verdict = 'valid' AND labelled IS NOT TRUE",
        "no_bin": "verdict = 'valid' AND binned IS NOT TRUE",
        "orphan_label": "verdict IS NULL AND labelled IS NOT NULL",
        "orphan_bin": "verdict IS NULL AND binned IS NOT NULL",
    }
    counts_sql = ", ".join(
        f"'{name}', count_if({predicate})" for name, predicate in checks.items()
    )
    return status_df.selectExpr(f"explode(map({counts_sql})) AS (finding, n_rows)")
