"""Align a new model's cluster numbers with an old model's, so that most points keep their label."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from clustermill.functions.kernels import nearest
from clustermill.operators.assignment import Model
from clustermill.operators.batches import Batch, PointBatches


def align_cluster_numbers(points: PointBatches, new: Model, old: Model) -> list[int]:
    """Map each centroid of ``new`` to a distinct cluster number of ``old``, in one pass.

    Maximizes the number of points that keep their cluster number. Ties are broken by giving lower
    numbers to earlier centroids, with empty clusters ordered last.
    """
    if new.k > old.k:
        raise ValueError(f"{old.k} numbers are too few for {new.k} centroids")
    if new.k == 0:
        return []

    def count_pairs(batch: Batch) -> np.ndarray:
        new_labels, old_labels = (
            nearest(batch.scaled(m.bounds), m.centroids) for m in (new, old)
        )
        return (
            np.bincount(
                new_labels * old.k + old_labels, minlength=new.k * old.k
            ).reshape(new.k, -1)
            * 1.0
        )

    contingency = points.sum(count_pairs, (new.k, old.k)).astype(np.int64)
    row_order = np.argsort(~contingency.any(axis=1), kind="stable")
    matching = max_weight_matching(contingency[row_order].tolist())
    return [matching[position] for position in np.argsort(row_order)]


def max_weight_matching(weights: Sequence[Sequence[int]]) -> list[int]:
    """Assign a distinct column to each row, maximizing the total weight.

    Uses the Hungarian algorithm (Kuhn, 1955), matching each row along a shortest augmenting path.
    Ties go to the lexicographically smallest assignment, which is enforced by encoding the column
    indices in the low-order digits of the costs.
    """
    n_rows, n_columns = len(weights), len(weights[0])
    place_values = [n_columns**exponent for exponent in reversed(range(n_rows))]
    costs = [
        [
            column * place_value - weight * n_columns**n_rows
            for column, weight in enumerate(row)
        ]
        for row, place_value in zip(weights, place_values, strict=True)
    ]
    potentials, row_by_column = [0] * n_columns, {}
    for row in range(n_rows):
        distances = dict.fromkeys(range(n_columns), math.inf)
        predecessors = {}
        visited, current_row, column, base_cost = {}, row, None, 0
        while current_row is not None:
            for other in distances:
                if (
                    distance := base_cost
                    + costs[current_row][other]
                    - potentials[other]
                ) < distances[other]:
                    distances[other], predecessors[other] = distance, column
            column = min(distances, key=distances.get)
            visited[column] = distances.pop(column)
            if (current_row := row_by_column.get(column)) is not None:
                base_cost = (
                    visited[column] - costs[current_row][column] + potentials[column]
                )
        for other, distance in visited.items():
            potentials[other] += distance - visited[column]
        while column is not None:
            row_by_column[column], column = (
                row_by_column.get(predecessors[column], row),
                predecessors[column],
            )
    return sorted(row_by_column, key=row_by_column.get)
