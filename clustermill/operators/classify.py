"""Classifiers that assign each point the class of its nearest centroid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.operators.assignment import Model
from clustermill.operators.scaling import Bounds
from clustermill.session import persisted, create_small_df


@dataclass(frozen=True)
class Classifier:
    """A model with an optional class and confidence score for each centroid."""

    model: Model
    classes: Sequence[str | None]
    confidences: Sequence[float | None]


def normalize_labels(labels_df: DataFrame) -> DataFrame:
    """Return ``point_id`` and ``known_class``, the manually entered label trimmed and lowercased.

    Points with a null or empty label are dropped.
    """
    classes_df = labels_df.selectExpr("point_id", "lower(trim(label)) AS known_class")
    return classes_df.filter("known_class != ''")


def fit_majority_vote(members_df: DataFrame, model: Model) -> Classifier:
    """Label each of the model's clusters with its members' most frequent ``known_class``.

    Ties go to the class that sorts first. The confidence is that class's fraction of the cluster's
    labelled members.
    """
    majority_df = (
        members_df.filter("known_class IS NOT NULL")
        .groupBy("cluster_no", "known_class")
        .agg(F.expr("count(*) AS votes"))
        .groupBy("cluster_no")
        .agg(
            F.expr("min(struct(-votes, known_class)).known_class AS known_class"),
            F.expr("max(votes) / sum(votes) AS confidence"),
        )
    )
    classes = [None] * model.k
    confidences = [None] * model.k
    for cluster_no, known_class, confidence in majority_df.collect():
        classes[cluster_no], confidences[cluster_no] = known_class, confidence
    return Classifier(model, classes, confidences)


def fit_nearest_centroid(
    labelled_df: DataFrame,
    dim: int,
    bounds: Bounds | None = None,
    min_percent: float = 1,
) -> Classifier:
    """Fit one centroid per ``known_class`` with at least ``min_percent`` of the labelled points.

    The threshold filters out typos and limits the model to ``100 / min_percent`` centroids.
    Classes are sorted by code point, so ties go to the class that sorts first.
    """
    if not min_percent > 0:
        raise ValueError(f"min_percent must be above 0, not {min_percent}")
    means_df = labelled_df.groupBy("known_class").agg(
        F.expr("count(*) AS n_points"),
        F.expr(vectors.aggregate_elementwise("avg", "features", dim) + " AS centroid"),
    )
    with persisted(means_df):
        n_labelled = means_df.selectExpr("coalesce(sum(n_points), 0)").first()[0]
        class_rows = sorted(
            means_df.filter(f"100 * n_points >= {min_percent * n_labelled}").collect()
        )
    centroids = [row.centroid for row in class_rows]
    model = (
        Model.of(centroids, bounds) if class_rows else Model(np.empty((0, dim)), bounds)
    )
    return Classifier(
        model, [row.known_class for row in class_rows], [None] * len(class_rows)
    )


def classify(assigned_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``predicted_class`` and ``confidence`` to rows assigned with the classifier's model."""
    lookup_df = create_small_df(
        assigned_df.sparkSession,
        zip(
            range(classifier.model.k),
            classifier.classes,
            classifier.confidences,
            strict=True,
        ),
        "cluster_no int, predicted_class string, confidence double",
    )
    # Safe to broadcast: one row per centroid of a model that is already in memory.
    return assigned_df.join(F.broadcast(lookup_df), "cluster_no", "left")
