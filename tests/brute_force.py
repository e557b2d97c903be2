"""Single-machine reference implementations used to verify the distributed algorithms."""

from typing import NamedTuple

import numpy as np


class LloydResult(NamedTuple):
    centroids: np.ndarray
    clusters: np.ndarray
    rounds: int
    cost: float


def pairwise_distances(points, others, metric="sqeuclidean"):
    squared = np.stack(
        [((points - other) ** 2).sum(axis=1) for other in others], axis=1
    )
    return np.sqrt(squared) if metric == "euclidean" else squared


def sequential_squared_distances(points, others):
    """Sum squared distances one feature at a time, since summation order decides exact ties."""
    return sum((points[:, i, None] - others[:, i]) ** 2 for i in range(points.shape[1]))


def make_blobs(n_points, dim, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 8, (40, dim))
    return rng.choice(centres, n_points) + rng.normal(size=(n_points, dim))


def count_greedy_tree_correct(points, clusters, depth):
    """Count the points correctly classified by a decision tree that greedily minimises Gini impurity."""
    one_hot = np.eye(clusters.max() + 1)[clusters]
    best_split = (0, None)
    for values in points.T if depth else ():
        order = values.argsort()
        left_counts = one_hot[order].cumsum(axis=0)[:-1]
        scores = sum(
            (n**2).sum(axis=1) / n.sum(axis=1)
            for n in (left_counts, one_hot.sum(axis=0) - left_counts)
        )
        scores = scores * (np.diff(values[order]) > 0)
        if scores.max(initial=0) > best_split[0]:
            best_split = scores.max(), values <= values[order[scores.argmax()]]
    if best_split[1] is None:
        return one_hot.sum(axis=0).max()
    masks = best_split[1], ~best_split[1]
    return sum(
        count_greedy_tree_correct(points[mask], clusters[mask], depth - 1)
        for mask in masks
    )


def scale(values, points=None):
    points = values if points is None else points
    span = np.ptp(points, axis=0)
    return np.divide(
        values - points.min(axis=0), span, out=np.zeros_like(values), where=span > 0
    )


def run_lloyd(points, initial_centroids, metric="sqeuclidean", weights=None):
    weights = np.ones(len(points)) if weights is None else weights
    distances = pairwise_distances(points, initial_centroids, metric)
    for iteration in range(1, 41):
        clusters, previous_cost = distances.argmin(axis=1), weights @ distances.min(
            axis=1
        )
        masks = (clusters == cluster for cluster in np.unique(clusters))
        centroids = np.array(
            [np.average(points[mask], 0, weights[mask]) for mask in masks]
        )
        distances = pairwise_distances(points, centroids, metric)
        result = LloydResult(
            centroids,
            distances.argmin(axis=1),
            iteration,
            weights @ distances.min(axis=1),
        )
        if result.cost == 0 or abs(result.cost - previous_cost) <= 0.01 * previous_cost:
            break
    return result


def init_kmeans_plusplus(points, k, rng):
    centroids = [points[rng.integers(len(points))]]
    weights = np.full(len(points), np.inf)
    while len(centroids) < k:
        weights = np.minimum(weights, pairwise_distances(points, centroids[-1:])[:, 0])
        centroids.append(points[rng.choice(len(points), p=weights / weights.sum())])
    return np.array(centroids)


def davies_bouldin(points, clusters, metric="euclidean"):
    groups = [points[clusters == cluster] for cluster in np.unique(clusters)]
    if len(groups) < 2:
        return np.nan
    centroids = np.array([group.mean(axis=0) for group in groups])
    scatter = np.array(
        [pairwise_distances(g, [g.mean(axis=0)], metric).mean() for g in groups]
    )
    separation = pairwise_distances(centroids, centroids, metric)
    np.fill_diagonal(separation, np.inf)
    return ((scatter[:, None] + scatter) / separation).max(axis=1).mean()


def compute_silhouettes(points, clusters, metric="euclidean"):
    """Return the pooled and nearest-cluster silhouette coefficients of every point."""
    membership = np.asarray(clusters)[:, None] == np.unique(clusters)
    sizes = membership.sum(axis=0)
    distance_sums = np.array(
        [
            pairwise_distances(points, [point], metric)[:, 0] @ membership
            for point in points
        ]
    )
    own_size = membership @ sizes
    a = distance_sums[membership] / np.maximum(own_size - 1, 1)
    pooled = distance_sums.sum(axis=1, where=~membership) / (len(points) - own_size)
    nearest = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return [
        np.divide(
            b - a,
            np.maximum(a, b),
            out=np.zeros_like(a),
            where=(own_size > 1) & (a != b),
        )
        for b in (pooled, nearest)
    ]


def compute_agreement_scores(table):
    """Return purity, adjusted Rand index and normalised mutual information for a contingency table."""
    n = table.sum()
    row_sums = table.sum(axis=1)
    col_sums = table.sum(axis=0)
    cell_pairs, row_pairs, col_pairs = (
        (c * (c - 1) / 2).sum() for c in (table, row_sums, col_sums)
    )
    expected_pairs = row_pairs * col_pairs / (n * (n - 1) / 2)
    joint_entropy, *entropies = (
        -(c[c > 0] / n * np.log(c[c > 0] / n)).sum()
        for c in (table, row_sums, col_sums)
    )
    ari = (cell_pairs - expected_pairs) / ((row_pairs + col_pairs) / 2 - expected_pairs)
    return (
        table.max(axis=1).sum() / n,
        ari,
        (sum(entropies) - joint_entropy) / (sum(entropies) / 2),
    )
