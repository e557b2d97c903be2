"""Product quantization (Jégou, Douze and Schmid, 2011): compress vectors into one-byte codes.

Each vector is split into equal-sized blocks of consecutive features. Every block has its own
centroids and is encoded as the index of the nearest one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import kernels
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.assignment import Model
from clustermill.operators.batches import Batch, CachedPoints, unpack_records
from clustermill.operators.lloyd import Fit, StopRule, converge_on_parts
from clustermill.operators.seeding import RANDOM, SeedDraw, draw_starts

MAX_CENTROIDS = 256


@dataclass(frozen=True, eq=False)
class Codebook:
    """The centroids of each block and the ids of the points used to initialize them."""

    blocks: Sequence[np.ndarray]
    start_ids: Sequence[int] = ()

    @property
    def dim(self) -> int:
        """The dimension of a full vector."""
        return sum(centroids.shape[1] for centroids in self.blocks)


def fit_codebook(
    df: DataFrame,
    dim: int,
    n_blocks: int,
    k: int = MAX_CENTROIDS,
    seed: int = DEFAULT_SEED,
    stop: StopRule = StopRule(),
) -> Codebook:
    """Fit the centroids of every block on all valid vectors.

    Centroids are initialized from ``k`` uniformly sampled vectors, or from all if there are fewer.
    The blocks share each pass over the data, but each converges based on its own cost.
    """
    if n_blocks < 1 or dim % n_blocks or k > MAX_CENTROIDS:
        raise ValueError(
            f"blocks must divide {dim} features, and k be at most {MAX_CENTROIDS}"
        )

    def split_into_blocks(batch: Batch) -> list[Batch]:
        blocks = np.hsplit(batch.features, n_blocks)
        return [Batch(batch.point_ids, batch.weights, block) for block in blocks]

    with CachedPoints(df, dim) as points:
        (sample,) = draw_starts(points, [SeedDraw(k, RANDOM, seed=seed)])
        initial_centroids = np.hsplit(sample.model(dim).centroids, n_blocks)
        fits = [Fit(Model(centroids), stop=stop) for centroids in initial_centroids]
        converge_on_parts(points, fits, split_into_blocks)
    return Codebook([fit.model.centroids for fit in fits], sample.point_ids)


def encode(points: DataFrame, codebook: Codebook) -> DataFrame:
    """Replace ``features`` with binary ``codes``, one byte per block. Does not shuffle."""

    @F.arrow_udf("binary")
    def encode_vectors(features: pa.Array) -> pa.Array:
        blocks = np.hsplit(
            kernels.vectors_to_matrix(features, codebook.dim), len(codebook.blocks)
        )
        codes = np.column_stack(list(map(kernels.nearest, blocks, codebook.blocks)))
        buffers = [None, pa.py_buffer(codes.astype(np.uint8).tobytes())]
        return pa.Array.from_buffers(pa.binary(len(blocks)), len(codes), buffers).cast(
            pa.binary()
        )

    return points.withColumn("codes", encode_vectors("features")).drop("features")


def decode(encoded_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Add ``restored``, the concatenation of the centroids indexed by each row's ``codes``."""

    @F.arrow_udf("array<double>")
    def decode_vectors(codes: pa.Array) -> pa.Array:
        code_matrix = unpack_records(codes, np.dtype(np.uint8)).reshape(len(codes), -1)
        blocks = zip(codebook.blocks, code_matrix.T, strict=True)
        return kernels.matrix_to_vectors(
            np.hstack([centroids[indices] for centroids, indices in blocks])
        )

    return encoded_df.withColumn("restored", decode_vectors("codes"))


def unpack_codes_sql(codes: str) -> str:
    """Return SQL that unpacks a binary value into an array of integers, one per byte."""
    byte_sql = f"int(conv(hex(substring({codes}, _at, 1)), 16, 10))"
    return f"transform(sequence(1, length({codes})), _at -> {byte_sql})"
