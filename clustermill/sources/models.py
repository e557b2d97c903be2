"""Save and load models with their scaling bounds, so other jobs can use them for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from clustermill.operators.assignment import Model
from clustermill.operators.classify import Classifier
from clustermill.operators.lloyd import Fit
from clustermill.operators.scaling import Bounds
from clustermill.session import create_small_df
from clustermill.sources.versioned import VersionedTable

_SCHEMA = """dim int, centroids array<array<double>>, low array<double>, high array<double>,
    classes array<string>, confidences array<double>, parameters map<string, string>,
    numbers array<int>"""


class SavedModel(NamedTuple):
    """A loaded model. ``classifier`` is None unless the model was saved with class names.

    ``numbers`` maps each centroid index to its published cluster number.
    """

    model: Model
    classifier: Classifier | None
    parameters: dict[str, str]
    numbers: list[int]


def save_model(
    spark: SparkSession,
    path: str,
    model: Model | Classifier,
    parameters: Mapping[str, object] | None = None,
    numbers: Sequence[int] | None = None,
) -> None:
    """Atomically overwrite the model at ``path``, storing it as a single Parquet row.

    ``numbers`` holds the published cluster numbers and defaults to the centroid indices.
    """
    class_fields = (None, None)
    if isinstance(model, Classifier):
        model, class_fields = model.model, (model.classes, model.confidences)
    bounds = (model.bounds.low, model.bounds.high) if model.bounds else (None, None)
    param_entries = [(name, str(value)) for name, value in (parameters or {}).items()]
    numbers = list(numbers or range(model.k))
    row = (
        model.dim,
        model.centroids.tolist(),
        *bounds,
        *class_fields,
        param_entries,
        numbers,
    )
    VersionedTable(spark, path, _SCHEMA).replace(create_small_df(spark, [row], _SCHEMA))


def get_fit_parameters(fit: Fit) -> dict[str, object]:
    """Return a fit's hyperparameters and training metrics, to be saved with its model."""
    return {
        "k": fit.start.k,
        "metric": fit.metric,
        "max_rounds": fit.stop.max_rounds,
        "tolerance": fit.stop.tolerance,
        "rounds": fit.rounds,
        "total_cost": fit.cost,
    }


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the latest model saved to ``path``."""
    row = VersionedTable(spark, path, _SCHEMA).read().first()
    if row is None:
        raise FileNotFoundError(f"no model has been saved to {path}")
    bounds = Bounds(np.array(row.low), np.array(row.high)) if row.low else None
    model = Model(np.reshape(row.centroids, (-1, row.dim)), bounds)
    classifier = (
        None if row.classes is None else Classifier(model, row.classes, row.confidences)
    )
    return SavedModel(model, classifier, row.parameters, row.numbers)
