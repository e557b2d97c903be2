"""K-means clustering and cluster scoring for large tables of vectors, on Spark DataFrames."""

import sys

from pyspark import cloudpickle
from clustermill.operators.assignment import Model, assign
from clustermill.operators.kmeans import kmeans, kmeans_from
from clustermill.operators.lloyd import Fit, StopRule
from clustermill.operators.points import assemble_points, members_of, valid_points
from clustermill.operators.quantizing import fit_codebook
from clustermill.operators.reassignment import reassign
from clustermill.operators.scaling import Bounds, fit_bounds, normalize
from clustermill.operators.search import (
    assign_to_table,
    build_index,
    nearest_neighbours,
)
from clustermill.operators.separation import cluster_scatter, davies_bouldin
from clustermill.operators.silhouette import (
    estimate_silhouette,
    mean_silhouette,
    nearest_silhouettes,
    silhouette_intervals,
    silhouette_samples,
)
from clustermill.operators.table_lloyd import kmeans_from_table
from clustermill.operators.table_seeding import draw_start_table
from clustermill.sources.buckets import BucketedTables
from clustermill.sources.compressed import read_compressed, write_compressed
from clustermill.sources.id_ranges import fetch_points, write_ranged
from clustermill.sources.indexes import load_index, save_index
from clustermill.sources.models import load_model, save_model
from clustermill.workflows import cluster_files, compare_configs

__all__ = [
    "Bounds",
    "BucketedTables",
    "Fit",
    "Model",
    "StopRule",
    "assemble_points",
    "assign",
    "assign_to_table",
    "build_index",
    "cluster_files",
    "cluster_scatter",
    "davies_bouldin",
    "draw_start_table",
    "estimate_silhouette",
    "fetch_points",
    "fit_bounds",
    "fit_codebook",
    "kmeans",
    "kmeans_from",
    "kmeans_from_table",
    "load_index",
    "load_model",
    "mean_silhouette",
    "members_of",
    "nearest_neighbours",
    "nearest_silhouettes",
    "normalize",
    "read_compressed",
    "reassign",
    "save_index",
    "save_model",
    "silhouette_intervals",
    "silhouette_samples",
    "valid_points",
    "write_compressed",
    "write_ranged",
]

# Pickle the few functions that run in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
