"""Jobs that use clustering for efficient vector search and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.operators.kmeans import start_number_sql
from clustermill.operators.points import valid_points
from clustermill.operators.quantizing import unpack_codes_sql, fit_codebook
from clustermill.operators.reassignment import reassign
from clustermill.operators.scaling import fit_bounds, scale_features
from clustermill.operators.search import (
    assign_to_table,
    build_index,
    nearest_neighbours,
)
from clustermill.operators.separation import cluster_means
from clustermill.plans.inputs import InputTables
from clustermill.session import checkpoint, make_temp_path
from clustermill.sources.compressed import read_compressed, write_compressed
from clustermill.sources.id_ranges import ROWS_PER_FILE, fetch_points, write_ranged
from clustermill.sources.indexes import load_index, save_index
from clustermill.sources.tables import BEAN_DIM, EMBEDDING_DIM


def similar_beans_search(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = 5
) -> DataFrame:
    """Build and save a search index of the beans, then find each scan's nearest neighbours."""
    inputs = InputTables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "bean-index")
    beans_df = inputs.beans().select("point_id", "features")
    labelled_df = beans_df.join(inputs.table("bean_labels"), "point_id", "left")
    save_index(
        build_index(labelled_df, BEAN_DIM, n, fit_bounds(beans_df, BEAN_DIM)),
        output_dir,
    )
    neighbours_df = nearest_neighbours(
        _scans_as_points(inputs), load_index(spark, output_dir)
    )
    return neighbours_df.withColumnRenamed("point_id", "scan_id")


def assign_scans_to_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scan to the lot with the nearest centroid. Supports any number of lots."""
    inputs = InputTables(spark, data_dir)
    bounds = fit_bounds(inputs.beans(), BEAN_DIM)
    assigned_df = assign_to_table(
        _scans_as_points(inputs), inputs.lot_means(), BEAN_DIM, bounds
    )
    return assigned_df.selectExpr(
        "point_id AS scan_id", "cluster_no AS lot_id", "distance"
    )


def reassign_after_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign beans to the nearest lot centroid, update the centroids once, and flag reassignments.

    Reassignment starts from each bean's previous cluster, so many beans can skip the search.
    """
    inputs = InputTables(spark, data_dir)
    beans_df = inputs.beans().select("point_id", "features")
    bounds = fit_bounds(beans_df, BEAN_DIM)
    assigned_df = scale_features(
        assign_to_table(beans_df, inputs.lot_means(), BEAN_DIM, bounds), bounds
    )
    members_df = checkpoint(assigned_df.withColumn("old_lot_id", F.col("cluster_no")))
    reassigned_df = reassign(members_df, cluster_means(members_df, BEAN_DIM), BEAN_DIM)
    moved_expr = "cluster_no != old_lot_id AS moved"
    return reassigned_df.selectExpr(
        "point_id", "old_lot_id", "cluster_no AS lot_id", "distance", moved_expr
    )


def lookup_point_ranged(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the beans range-partitioned by id, then look up the requested ids with file pruning."""
    inputs = InputTables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "ranged-beans")
    write_ranged(inputs.table("bean_points"), output_dir, rows_per_file)
    return fetch_points(inputs.table("point_requests"), output_dir, BEAN_DIM)


def compress_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None, n_blocks: int = 8
) -> DataFrame:
    """Store the embeddings as product-quantized codes and compute the reconstruction error."""
    embeddings_df = (
        InputTables(spark, data_dir).embedding_rows().select("point_id", "features")
    )
    valid_df = valid_points(embeddings_df, EMBEDDING_DIM)
    output_dir = output or make_temp_path(spark, "codes")
    codebook = fit_codebook(embeddings_df, EMBEDDING_DIM, n_blocks)
    write_compressed(valid_df, codebook, output_dir)
    error_expr = vectors.squared_distance("features", "restored", EMBEDDING_DIM)
    return read_compressed(spark, output_dir, beside=valid_df).select(
        F.col("point_id").alias("vec_id"),
        F.expr(start_number_sql(codebook.start_ids)).alias("start_no"),
        F.expr(unpack_codes_sql("codes")).alias("codes"),
        "restored",
        F.expr(error_expr).alias("squared_error"),
    )


def _scans_as_points(inputs: InputTables) -> DataFrame:
    return inputs.scans().selectExpr("scan_id AS point_id", "features")
