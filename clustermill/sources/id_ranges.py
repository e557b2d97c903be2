"""Point storage that is range-partitioned by id, so lookups can skip irrelevant files.

A manifest records each file's minimum and maximum id. Unlike Parquet footer statistics, it can be
read without listing or opening any data files.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.operators.points import lookup_points, distinct_request_ids
from clustermill.session import collect_if_small, create_small_df
from clustermill.sources.versioned import VersionedFolder

ROWS_PER_FILE = 1_000_000

_POINTS_SCHEMA = "point_id bigint, features array<double>"
_MANIFEST_SCHEMA = "file_name string, least_id bigint, greatest_id bigint"

# Estimated size of a file name, in 8-byte values.
_VALUES_PER_FILE_NAME = 10


def write_ranged(
    df: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the ids and vectors in ``df``, valid or not, as a new version of ``output``."""
    spark = df.sparkSession
    points_df = df.select(
        F.col("point_id").cast("bigint"), F.col("features").cast("array<double>")
    )
    partitioned_df = points_df.repartitionByRange(
        max(1, math.ceil(df.count() / rows_per_file)), "point_id"
    )
    with VersionedFolder(spark, output).publish() as version_dir:
        partitioned_df.sortWithinPartitions("point_id").write.parquet(
            f"{version_dir}/points"
        )
        grouped_by_file = _scan(spark, f"{version_dir}/points").groupBy(
            "_metadata.file_name"
        )
        id_bounds = F.expr("min(point_id) AS least_id"), F.expr(
            "max(point_id) AS greatest_id"
        )
        grouped_by_file.agg(*id_bounds).write.parquet(f"{version_dir}/manifest")


def fetch_points(requests_df: DataFrame, path: str, dim: int) -> DataFrame:
    """Run ``lookup_points`` against the latest version written to ``path`` by ``write_ranged``.

    Falls back to a full scan only if there are too many requested ids or matching files to collect.
    """
    spark = requests_df.sparkSession
    version_dir = VersionedFolder(spark, path).latest()
    ids_df = distinct_request_ids(requests_df)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")
    file_names = (
        _find_files_for_ids(manifest_df, ids_df.toArrow()["point_id"])
        if ids_df.isLocal()
        else None
    )
    scan_paths = [
        f"{version_dir}/points/{name}"
        for name in ([""] if file_names is None else file_names)
    ]
    return lookup_points(requests_df, _scan(spark, *scan_paths), dim, ids_df)


def _find_files_for_ids(
    manifest_df: DataFrame, ids: pa.ChunkedArray
) -> list[str] | None:
    sorted_ids = np.sort(ids.to_numpy())

    @F.arrow_udf("boolean")
    def has_id_in_range(min_id: pa.Array, max_id: pa.Array) -> pa.Array:
        return pa.array(
            sorted_ids.searchsorted(min_id) < sorted_ids.searchsorted(max_id, "right")
        )

    files_df = manifest_df.filter(has_id_in_range("least_id", "greatest_id")).select(
        "file_name"
    )
    collected = collect_if_small(files_df, _VALUES_PER_FILE_NAME)
    return None if collected is None else collected["file_name"].to_pylist()


def _scan(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.schema(_POINTS_SCHEMA).parquet(*paths)
        if paths
        else create_small_df(spark, [], _POINTS_SCHEMA)
    )
