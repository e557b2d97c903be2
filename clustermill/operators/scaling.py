"""Min-max scaling, which keeps features with large ranges from dominating distances."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors


@dataclass(frozen=True, eq=False)
class Bounds:
    """The minimum and maximum of each feature."""

    low: np.ndarray
    high: np.ndarray

    @property
    def span(self) -> np.ndarray:
        """The range of each feature."""
        return self.high - self.low

    def scale(self, matrix: np.ndarray) -> np.ndarray:
        """Scale features so the bounds map to 0 and 1, without clipping. Constant features become 0."""
        is_constant = self.span == 0
        scaled = matrix - self.low
        scaled /= np.where(is_constant, 1, self.span)
        scaled[:, is_constant] = 0
        return scaled

    def unscale(self, matrix: np.ndarray) -> np.ndarray:
        """Convert scaled vectors back to the original units."""
        return self.low + matrix * self.span


def fit_bounds(points: DataFrame, dim: int) -> Bounds:
    """Compute the feature bounds in one pass. All bounds are 0 for empty input."""
    low, high = points.selectExpr(
        vectors.aggregate_elementwise("min", "features", dim) + " AS low",
        vectors.aggregate_elementwise("max", "features", dim) + " AS high",
    ).first()
    return Bounds(*np.nan_to_num(np.array([low, high], dtype=float)))


def scaled_value(value: str, low: str, span: str) -> str:
    """Return SQL that scales one element, equivalent to ``Bounds.scale``."""
    return f"IF({span} > 0D, ({value} - {low}) / {span}, 0D)"


def scale_features(points: DataFrame, bounds: Bounds | None) -> DataFrame:
    """Replace ``features`` with their scaled values. No-op if ``bounds`` is None."""
    if bounds is None:
        return points
    scaled_sql = vectors.map_elements(
        scaled_value, len(bounds.low), "features", bounds.low, bounds.span
    )
    return points.withColumn("features", F.expr(scaled_sql))


def normalize(points: DataFrame, dim: int) -> DataFrame:
    """Scale the points by their own bounds, so that every value lies between 0 and 1."""
    return scale_features(points, fit_bounds(points, dim))


def out_of_bounds_sql(bounds: Bounds) -> str:
    """Return a SQL predicate that is true if any unscaled feature is strictly outside the bounds."""
    not_between = "{} NOT BETWEEN {} AND {}".format
    flags = vectors.map_elements(
        not_between, len(bounds.low), "features", bounds.low, bounds.high
    )
    return f"array_contains({flags}, true)"
