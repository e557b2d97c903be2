"""Centroid models and cluster assignment. All operators are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import kernels, vectors
from clustermill.functions.pruning import ZoneIndex
from clustermill.operators.scaling import Bounds, scaled_value

UNASSIGNED = -1

# Up to this many terms (centroids times features), unrolled SQL is faster than a Python UDF.
MAX_UNROLLED_TERMS = 144

# From roughly this many centroids, a zone index search is faster than a full matrix product.
MIN_ZONED_CENTROIDS = 1_024


@dataclass(frozen=True, eq=False)
class Model:
    """A matrix of centroids, one per row, where the row index is the cluster number.

    With ``bounds``, the centroids and all distances are in scaled units. Points are always passed
    in their original units, and the model scales them itself.
    """

    centroids: np.ndarray
    bounds: Bounds | None = None

    @classmethod
    def of(
        cls, centroids: Sequence[Sequence[float]], bounds: Bounds | None = None
    ) -> Model:
        """Build a model from centroids in original units, rejecting empty or malformed input."""
        if len(centroids) == 0:
            raise ValueError("the centroid set is empty")
        if len({len(centroid) for centroid in centroids}) > 1:
            raise ValueError("centroids differ in length")
        matrix = np.array(centroids, dtype=float)
        if matrix.size == 0 or not np.isfinite(matrix).all():
            raise ValueError("centroids must hold finite numbers")
        return cls(bounds.scale(matrix) if bounds else matrix, bounds)

    @property
    def k(self) -> int:
        """The number of centroids, which is 0 only if the model was fitted on empty input."""
        return self.centroids.shape[0]

    @property
    def dim(self) -> int:
        """The number of features."""
        return self.centroids.shape[1]

    def scale(self, matrix: np.ndarray) -> np.ndarray:
        """Convert vectors from original units to the model's scaled units."""
        return self.bounds.scale(matrix) if self.bounds else matrix

    def nearest(self, scaled: np.ndarray) -> np.ndarray:
        """Return each scaled vector's nearest centroid index, breaking ties by lowest index."""
        if self._zoned is None:
            return kernels.nearest(scaled, self.centroids)
        return self._zoned.nearest(scaled)

    @cached_property
    def _zoned(self) -> ZoneIndex | None:
        return ZoneIndex(self.centroids) if self.k >= MIN_ZONED_CENTROIDS else None

    def __getstate__(self) -> dict:
        # Build the zone index once, before serialization, instead of in every task.
        return vars(self) | {"_zoned": self._zoned}


def assign(points: DataFrame, model: Model) -> DataFrame:
    """Add the nearest centroid's ``cluster_no`` (ties: lowest), ``sq_distance`` and ``distance``.

    Small models run as generated JVM code, larger ones as matrix products over Arrow batches, and
    the largest prune most centroids using the triangle inequality. All strategies pick the same
    centroid. Existing assignment columns are replaced. For centroids that may not fit in memory,
    see ``search.assign_to_table``.
    """
    points = points.drop("cluster_no", "sq_distance", "distance")
    if model.k == 0:
        assigned_df = points.selectExpr(
            "*", f"{UNASSIGNED} AS cluster_no", "double(NULL) AS sq_distance"
        )
    elif _can_unroll(model.k, model.dim):
        assigned_df = assign_to_vectors(
            points, model.centroids, model.dim, model.bounds
        )
    else:
        assigned_df = _assign_with_udf(points, model)
    return assigned_df.selectExpr("*", "sqrt(sq_distance) AS distance")


def assign_to_vectors(
    points: DataFrame,
    centroids: Sequence[vectors.Vector],
    dim: int,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Add ``cluster_no`` and ``sq_distance`` using centroids that may vary per row.

    Each centroid is a constant or a SQL expression. Null centroids are ignored.
    """
    # A generator is evaluated once, whereas a plain column would be inlined into downstream filters.
    nearest_expr = (
        "inline(array(struct(int(array_position(_distances, _least)) - 1, _least)))"
    )
    return _with_distances(points, centroids, dim, bounds).selectExpr(
        "* EXCEPT (_distances, _least)", f"{nearest_expr} AS (cluster_no, sq_distance)"
    )


def assign_or_flag(df: DataFrame, model: Model, keep_cols: Sequence[str]) -> DataFrame:
    """Assign unvalidated rows, returning ``keep_cols`` plus ``cluster_no`` and ``distance``.

    Rows with an invalid vector are retained, with cluster -1 and a null distance.
    """
    flagged_df = df.selectExpr(
        "*", f"{vectors.is_valid('features', model.dim)} AS _valid"
    )
    sanitized_df = flagged_df.selectExpr(
        *keep_cols,
        "_valid",
        f"IF(_valid, features, array_repeat(0D, {model.dim})) AS features",
    )
    return assign(sanitized_df, model).selectExpr(
        *keep_cols,
        f"IF(_valid, cluster_no, {UNASSIGNED}) AS cluster_no",
        "IF(_valid, distance, NULL) AS distance",
    )


def assign_to_models(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``clusters``, an array with the point's cluster under each model, in a single pass."""

    @F.arrow_udf("array<int>")
    def assign_clusters(features: pa.Array) -> pa.Array:
        matrix = kernels.vectors_to_matrix(features, models[0].dim)
        assignments = [model.nearest(model.scale(matrix)) for model in models]
        return kernels.matrix_to_vectors(np.column_stack(assignments))

    return points.withColumn("clusters", assign_clusters("features"))


def assignment_margins(points: DataFrame, model: Model) -> DataFrame:
    """Return each point's ``cluster_no``, ``runner_up``, ``distance`` and ``ambiguity``.

    Ambiguity is the ratio of the nearest to the second-nearest centroid distance: 0 for a point on
    a centroid, and 1 for a tie.
    """
    if model.k < 2:
        raise ValueError("margins need at least two centroids")
    ranked_expr = f"sort_array(arrays_zip(_distances, sequence(0, {model.k - 1})))"
    return (
        _with_distances(points, model.centroids, model.dim, model.bounds)
        .selectExpr(
            "point_id",
            f"inline(array(struct(CAST({ranked_expr} AS array<struct<sq: double, no: int>>), _least)))"
            " AS (ranked, sq_distance)",
        )
        .selectExpr(
            "point_id",
            "ranked[0].no AS cluster_no",
            "ranked[1].no AS runner_up",
            "sqrt(sq_distance) AS distance",
            "coalesce(try_divide(sqrt(sq_distance), sqrt(ranked[1].sq)), 1D) AS ambiguity",
        )
    )


def assign_incomplete(df: DataFrame, model: Model) -> DataFrame:
    """Assign full-length vectors in which some, but not all, values are missing.

    Returns ``point_id``, ``n_known``, ``cluster_no`` and the ``distance`` over known features.
    """
    value_expr = "x"
    if model.bounds:
        low = vectors.lookup_constant(model.bounds.low, "i")
        span = vectors.lookup_constant(model.bounds.span, "i")
        value_expr = scaled_value("x", low, span)
    known_expr = f"transform(features, (x, i) -> IF({vectors.is_finite('x')}, {value_expr}, NULL))"
    distances_expr = f"""transform(
        {vectors.array(map(vectors.array, model.centroids))},
        centroid -> aggregate(
            zip_with(known, centroid, (x, c) -> coalesce((x - c) * (x - c), 0D)),
            0D, (total, term) -> total + term))"""
    return (
        df.filter(f"size(features) = {model.dim}")
        .filter(f"{vectors.is_valid('features', model.dim)} IS NOT TRUE")
        .filter(f"exists(features, x -> {vectors.is_finite('x')})")
        .selectExpr("point_id", f"{known_expr} AS known")
        .selectExpr(
            "point_id",
            "size(array_compact(known)) AS n_known",
            f"{distances_expr} AS sq",
        )
        .selectExpr(
            "point_id",
            "n_known",
            "int(array_position(sq, array_min(sq))) - 1 AS cluster_no",
            "sqrt(array_min(sq)) AS distance",
        )
    )


def _can_unroll(k: int, dim: int) -> bool:
    return dim <= vectors.MAX_UNROLLED_DIM and k * dim <= MAX_UNROLLED_TERMS


def _with_distances(
    points: DataFrame,
    centroids: Sequence[vectors.Vector],
    dim: int,
    bounds: Bounds | None,
) -> DataFrame:
    """Add ``_distances`` (squared distances to all centroids) and ``_least`` (their minimum)."""
    scale_fn, scale_args = (
        (scaled_value, (bounds.low, bounds.span)) if bounds else (str, ())
    )
    if _can_unroll(len(centroids), dim):
        # Non-nullable coordinates avoid a null check for every term in the generated code.
        value_exprs = vectors.unroll_elements(scale_fn, dim, "features", *scale_args)
        temp_cols = {
            f"_x{i}": f"coalesce({expr}, 0D)" for i, expr in enumerate(value_exprs)
        }
        distances_expr = vectors.array(
            vectors.squared_distance(list(temp_cols), centroid, dim)
            for centroid in centroids
        )
    else:
        temp_cols = {"_x": vectors.map_elements(scale_fn, dim, "features", *scale_args)}
        distances_expr = f"""transform(
            {vectors.array(map(vectors.array, centroids))},
            _centroid -> {vectors.squared_distance("_x", "_centroid", dim)})"""
    prepared_df = points.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in temp_cols.items())
    )
    # Subexpression elimination evaluates the repeated expression once, in its own method. That keeps
    # it out of the stage's main loop, which could otherwise grow too large for the JVM to compile.
    return prepared_df.selectExpr(
        f"* EXCEPT ({', '.join(temp_cols)})",
        f"{distances_expr} AS _distances",
        f"array_min({distances_expr}) AS _least",
    )


def _assign_with_udf(points: DataFrame, model: Model) -> DataFrame:
    @F.arrow_udf("cluster_no int, sq_distance double")
    def find_nearest(features: pa.Array) -> pa.Array:
        matrix = model.scale(kernels.vectors_to_matrix(features, model.dim))
        indices = model.nearest(matrix)
        sq_distances = kernels.squared_norms(matrix - model.centroids[indices])
        return pa.StructArray.from_arrays(
            [indices, sq_distances], ["cluster_no", "sq_distance"]
        )

    return points.select("*", F.inline(F.array(find_nearest("features"))))
