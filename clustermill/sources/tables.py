"""Input tables for the built-in jobs, each a Parquet file or directory in one data directory."""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.session import collect_if_small

BEAN_DIM = 16
FLOWER_DIM = 4
EMBEDDING_DIM = 64

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "bean_lines": LINES_SCHEMA,
    "flower_lines": LINES_SCHEMA,
    "bean_points": """point_id bigint, lot_id bigint, measured_at timestamp, mass_g double,
        features array<double>""",
    "bean_labels": "point_id bigint, variety string",
    "sorter_bins": "point_id bigint, cluster_no int",
    "bean_scans": """scan_id bigint, point_id bigint, station string, scanned_at timestamp,
        received_at timestamp, features array<double>""",
    "flower_specimens": """specimen_id bigint, sepal_length double, sepal_width double,
        petal_length double, petal_width double, species string, tray_no int""",
    "point_requests": "request_id bigint, point_id bigint",
    "start_centroids": "set_name string, cluster_no int, centroid array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "customer": "c_custkey bigint",
    "orders": "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_centroid_sets(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ()
) -> dict[str, list[list[float]]]:
    """Read the named ``start_centroids`` sets (all by default), each sorted by ``cluster_no``."""
    centroids_df = read_table(spark, data_dir, "start_centroids")
    if names:
        centroids_df = centroids_df.filter(F.col("set_name").isin(list(names)))
    collected = collect_if_small(centroids_df, BEAN_DIM + 2)
    if collected is None:
        raise ValueError("start_centroids is too large to be a table of parameters")
    centroid_sets: dict[str, list[list[float]]] = {}
    for row in sorted(collected.to_pylist(), key=itemgetter("set_name", "cluster_no")):
        centroid_sets.setdefault(row["set_name"], []).append(row["centroid"])
    if missing := [name for name in names if name not in centroid_sets]:
        raise ValueError(f"the centroid set is empty: {', '.join(missing)}")
    return centroid_sets
