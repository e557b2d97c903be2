"""Read and write vectors as product-quantized codes, stored together with their codebook."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clustermill.operators.quantizing import Codebook, decode, encode
from clustermill.session import create_small_df
from clustermill.sources.versioned import VersionedFolder

_CODEBOOK_SCHEMA = "block_no int, width int, centroids array<array<double>>"
_CODES_SCHEMA = "point_id bigint, codes binary"


def write_compressed(points_df: DataFrame, codebook: Codebook, output: str) -> None:
    """Write the ``codebook`` and ``codes`` tables as a new version of ``output``.

    The original vectors are not stored.
    """
    spark = points_df.sparkSession
    codebook_rows = (
        (block_no, block.shape[1], block.tolist())
        for block_no, block in enumerate(codebook.blocks)
    )
    with VersionedFolder(spark, output).publish() as version_dir:
        create_small_df(spark, codebook_rows, _CODEBOOK_SCHEMA).coalesce(
            1
        ).write.parquet(f"{version_dir}/codebook")
        encode(points_df.select("point_id", "features"), codebook).write.parquet(
            f"{version_dir}/codes"
        )


def read_compressed(
    spark: SparkSession, path: str, beside: DataFrame | None = None
) -> DataFrame:
    """Return ``point_id``, ``codes`` and the ``restored`` vector from the latest version.

    If given, ``beside`` is joined on ``point_id`` before decoding, so that the join shuffles the
    compact codes rather than the decoded vectors.
    """
    version_dir = VersionedFolder(spark, path).latest()
    codebook_rows = sorted(
        spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{version_dir}/codebook").collect()
    )
    codebook = Codebook(
        [np.reshape(row.centroids, (-1, row.width)) for row in codebook_rows]
    )
    codes_df = spark.read.schema(_CODES_SCHEMA).parquet(f"{version_dir}/codes")
    return decode(
        codes_df if beside is None else codes_df.join(beside, "point_id"), codebook
    )
