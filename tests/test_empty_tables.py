"""Tests that jobs on empty input tables return empty or zero results without failing."""

import pyarrow.parquet as pq
import pytest

from clustermill.plans.catalog import get_all_jobs
from tests.made_up_tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    write_tables(tables_dir)
    for path in tables_dir.iterdir():
        if path.stem != "start_centroids":
            pq.write_table(pq.read_table(path)[:0], path)
    return str(tables_dir)


@pytest.mark.parametrize(
    "job",
    [
        "feature_bounds",
        "feature_histogram",
        "load_flower_files",
        "export_cluster_files",
        "coreset_summary",
        "kmeans_from_centroids",
        "bisecting_kmeans",
        "silhouette_estimate",
        "split_labels",
        "load_text_folder",
        "kmeans_many_clusters",
        "kmeans_micro_clusters",
        "cluster_sorting_rules",
        "similar_beans_search",
        "compress_embeddings",
        "customer_segments",
        "stream_daily_cost",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert get_all_jobs()[job](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "n_rows", "last_values"),
    [
        ("clustering_cost", 34, (0, 0, 0)),
        ("davies_bouldin", 4, (0, None)),
        ("silhouette_coefficient", 4, (0, None)),
        ("cluster_class_agreement", 1, (0, None, None, None)),
    ],
)
def test_fixed_size_reports_keep_row_count_on_empty_input(
    spark, empty_dir, job, n_rows, last_values
):
    rows = get_all_jobs()[job](spark, empty_dir).collect()
    assert [row[-len(last_values) :] for row in rows] == [last_values] * n_rows
