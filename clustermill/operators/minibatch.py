"""Mini-batch k-means (Sculley, 2010): each step reads a small random batch of the points.

The full table is scanned only to build the batches, regardless of the number of steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from clustermill.functions.kernels import SQUARED, squared_norms
from clustermill.functions.randomness import DEFAULT_SEED, uniform
from clustermill.operators.assignment import Model
from clustermill.operators.batches import PointBatches
from clustermill.operators.lloyd import measure
from clustermill.session import persisted

# Fraction of a centroid's accumulated point count retained at each step. Early batches were
# assigned to poor centroids and would slow convergence if they kept their full weight.
HISTORY_DECAY = 0.25

# Stop early once moving to a batch's means would reduce its cost by less than this fraction.
MIN_GAIN = 0.003

ROWS_PER_TASK = 500_000


def minibatch_kmeans(
    df: DataFrame,
    init_model: Model,
    batch_size: int = 4096,
    max_batches: int = 40,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Refine the centroids of ``init_model``. Centroids with no assigned points are unchanged.

    Rows are randomly split into batches of about ``batch_size``, and invalid vectors are skipped.
    Batches are reused in order if there are fewer batches than steps.
    """
    if batch_size < 1 or max_batches < 1:
        raise ValueError("batch_size and max_batches must be at least 1")
    n_batches = max(1, df.count() // batch_size)
    n_partitions = batch_size * max_batches // ROWS_PER_TASK + 1
    batch_no_sql = f"floor({uniform('point_id', seed)} * {n_batches}) AS batch_no"
    sampled_df = df.selectExpr("point_id", "features", batch_no_sql).filter(
        f"batch_no < {max_batches}"
    )
    model = init_model
    decayed_counts = np.zeros(init_model.k)
    with persisted(sampled_df.repartition(n_partitions, "point_id")) as batches_df:
        for step_no in range(max_batches):
            batch_df = batches_df.filter(f"batch_no = {step_no % n_batches}")
            stats = measure(
                PointBatches(batch_df, init_model.dim, n_partitions=n_partitions),
                [model],
            )[0]
            non_empty = stats.sizes > 0
            decayed_counts = HISTORY_DECAY * decayed_counts + stats.sizes
            deltas = stats.means - model.centroids[non_empty]
            centroids = model.centroids.copy()
            centroids[non_empty] += (
                deltas * (stats.sizes[non_empty] / decayed_counts[non_empty])[:, None]
            )
            model = Model(centroids, init_model.bounds)
            # From sampling noise alone, a batch mean lowers the cost by about one point's cost
            # compared with the true mean.
            noise_floor = (
                non_empty.sum() / max(1, stats.sizes.sum()) * (1 - 1 / n_batches)
            )
            gain = stats.sizes[non_empty] @ squared_norms(deltas)
            if (
                non_empty.any()
                and gain <= (MIN_GAIN + noise_floor) * stats.costs(SQUARED).sum()
            ):
                break
    return model
