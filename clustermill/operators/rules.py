"""Explain clusters with a shallow decision tree over the unscaled features.

The tree grows by one level per pass over the data. For every active node and feature, each pass
builds a histogram of cluster counts binned by the candidate thresholds. Only those counts are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clustermill.functions import vectors
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.assignment import Model
from clustermill.operators.batches import Batch, PointBatches
from clustermill.operators.seeding import RANDOM, SeedDraw, draw_starts
from clustermill.session import MAX_SHARED_VALUES, create_small_df


@dataclass
class Node:
    """A tree node with its point count per cluster and, unless it is a leaf, its split."""

    counts: np.ndarray
    feature_no: int | None = None
    threshold: float | None = None


# Nodes keyed by path: "" is the root, and each level appends "0" if value <= threshold, else "1".
Tree = Mapping[str, Node]


def fit_decision_tree(
    points: PointBatches,
    model: Model,
    max_depth: int = 5,
    n_thresholds: int = 1_024,
    seed: int = DEFAULT_SEED,
) -> Tree:
    """Fit a decision tree of at most ``max_depth`` levels that predicts the model's clusters.

    Splits minimize Gini impurity, except at the maximum depth, where they minimize misclassified
    points. Ties go to the lowest feature index, then the lowest threshold. No node is empty.

    Candidate thresholds are the feature values of ``n_thresholds`` uniformly sampled points, so they
    follow the data distribution. Every candidate is evaluated on all points.
    """
    n_counts = 2 ** (max_depth - 1) * points.dim * (n_thresholds + 1) * model.k
    if max_depth < 1 or n_counts > MAX_SHARED_VALUES:
        raise ValueError(
            "the depth must be at least 1, and a level's counts few enough to collect"
        )
    (sample,) = draw_starts(points, [SeedDraw(n_thresholds, RANDOM, seed=seed)])
    thresholds = np.sort(sample.model(points.dim).centroids.T)
    tree: dict[str, Node] = {}
    paths = [""] if sample.point_ids else []
    for depth in range(1, max_depth + 1):
        if not paths:
            break
        histograms, children = (
            _compute_histograms(points, model, tree, paths, thresholds),
            [],
        )
        for path, counts in zip(paths, histograms, strict=True):
            tree[path] = Node(total := counts[0].sum(axis=0))
            left_counts = counts.cumsum(axis=1)[:, :-1]
            if split := _find_best_split(
                left_counts, total - left_counts, is_last=depth == max_depth
            ):
                tree[path] = Node(total, int(split[0]), float(thresholds[split]))
                tree[f"{path}0"], tree[f"{path}1"] = Node(left_counts[split]), Node(
                    total - left_counts[split]
                )
                children += [f"{path}0", f"{path}1"]
        paths = [path for path in children if np.count_nonzero(tree[path].counts) > 1]
    return tree


def tree_to_dataframe(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return one row per node, with its majority ``cluster_no`` and that cluster's count, ``n_agree``."""
    rows = (
        (
            path,
            n.feature_no,
            n.threshold,
            n.counts.sum(),
            n.counts.argmax(),
            n.counts.max(),
        )
        for path, n in sorted(tree.items())
    )
    schema = """path string, feature_no int, threshold double, n_points bigint, cluster_no int,
        n_agree bigint"""
    return create_small_df(spark, rows, schema)


def tree_to_sql(tree: Tree, path: str = "") -> str:
    """Return SQL that predicts a row's cluster from its ``features``. The tree must not be empty."""
    node = tree[path]
    if node.feature_no is None:
        return str(node.counts.argmax())
    condition = f"{vectors.element('features', node.feature_no)} <= {vectors.number(node.threshold)}"
    return f"IF({condition}, {tree_to_sql(tree, path + '0')}, {tree_to_sql(tree, path + '1')})"


def _find_best_split(
    left_counts: np.ndarray, right_counts: np.ndarray, is_last: bool
) -> tuple[int, int] | None:
    """Return the feature and threshold indices of the best split, or None if there is no useful one.

    Both count arrays are indexed by feature, candidate threshold and cluster.
    """
    child_counts = np.array([left_counts, right_counts], dtype=float)
    sizes = child_counts.sum(axis=-1)
    total = child_counts[:, 0, 0].sum(axis=0)
    if is_last:
        scores = child_counts.max(axis=-1).sum(axis=0)
        baseline = total.max()
    else:
        scores = (np.square(child_counts).sum(axis=-1) / np.maximum(sizes, 1)).sum(
            axis=0
        )
        baseline = np.inf if np.count_nonzero(total) == 1 else 0
    scores[sizes.min(axis=0) == 0] = 0
    return (
        np.unravel_index(scores.argmax(), scores.shape)
        if scores.max() > baseline
        else None
    )


def _compute_histograms(
    points: PointBatches,
    model: Model,
    tree: Tree,
    paths: list[str],
    thresholds: np.ndarray,
) -> np.ndarray:
    """Count points by node, feature, threshold bin and cluster."""
    shape = len(paths), points.dim, thresholds.shape[1] + 1, model.k

    def find_node_rows(features: np.ndarray, path: str) -> np.ndarray:
        rows = np.arange(len(features))
        for depth, branch in enumerate(path):
            node = tree[path[:depth]]
            rows = rows[
                (features[rows, node.feature_no] > node.threshold) == (branch == "1")
            ]
        return rows

    def count_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        feature_nos = np.arange(shape[1])[:, None]
        for batch in batches:
            clusters = model.nearest(batch.scaled(model.bounds))
            bins = np.array(list(map(np.searchsorted, thresholds, batch.features.T)))
            for node_no, path in enumerate(paths):
                rows = find_node_rows(batch.features, path)
                cells = node_no, feature_nos, bins[:, rows], clusters[rows]
                np.add.at(counts, np.ravel_multi_index(cells, shape).ravel(), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    merged = (
        points.map(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[merged["cell"].to_numpy()] = merged["sum(n)"].to_numpy()
    return counts
