"""Scans over a table of points that aggregate each partition to a few rows before any shuffle.

Iterative jobs run many passes, each with different centroids. Generated SQL code would be
recompiled for every pass, so these scans pass Arrow batches to a NumPy function instead. This also
lets any number of models share a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.kernels import (
    vectors_to_matrix,
    matrix_to_vectors,
    iter_slices,
)
from clustermill.operators.scaling import Bounds
from clustermill.session import persisted

# Partition results totalling at most this many values (1 MiB) are collected without a shuffle.
MAX_UNMERGED_VALUES = 128 * 1024

# Number of values per batch, sized so that temporary arrays fit in the CPU cache.
_VALUES_PER_BATCH = 64 * 1024

# Size of one cached row. Spark copies binary values to Arrow in bulk, but arrays element-wise.
_PACKED_BYTES = 1024

_PACKED_SCHEMA = "packed binary, n_points bigint, n_skipped bigint, low array<double>, high array<double>"


@dataclass
class Batch:
    """A batch of points from one partition, stored as parallel arrays."""

    point_ids: np.ndarray
    weights: np.ndarray
    features: np.ndarray
    _scaled: dict = field(default_factory=dict)

    def scaled(self, bounds: Bounds | None) -> np.ndarray:
        """Return the scaled features, cached for all models that share ``bounds``."""
        if bounds is None:
            return self.features
        if bounds not in self._scaled:
            self._scaled[bounds] = bounds.scale(self.features)
        return self._scaled[bounds]

    def take(self, rows: np.ndarray) -> Batch:
        """Return the points selected by an index array or boolean mask."""
        return Batch(self.point_ids[rows], self.weights[rows], self.features[rows])


class PointBatches:
    """Batched access to the valid vectors in a DataFrame, re-read from the source on every pass.

    ``weight`` is the name of the point weight column. Pass ``n_partitions`` if it is known.
    """

    n_points: int | None = None

    def __init__(
        self,
        rows: DataFrame,
        dim: int,
        weight: str | None = None,
        n_partitions: int | None = None,
    ):
        self.spark = rows.sparkSession
        self.dim = dim
        features_expr = "CAST(features AS array<double>)"
        self._frame = rows.selectExpr(
            "bigint(point_id) AS point_id",
            f"double({weight or 1}) AS weight",
            f"IF({vectors.is_valid(features_expr, dim)}, {features_expr}, NULL) AS features",
        )
        self._decode = _records_from_rows
        self._n_partitions = n_partitions

    def map(
        self,
        reduce_fn: Callable[[Iterator[Batch]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each partition's batches and return the resulting rows."""
        decode, dim = self._decode, self.dim

        def process_partition(
            arrow_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoded = (decode(arrow_batch, dim) for arrow_batch in arrow_batches)
            yield from reduce_fn(
                batch
                for records in decoded
                for batch in _split_into_batches(records, dim)
            )

        return self._frame.mapInArrow(process_partition, schema)

    def partial_sums(self, batch_fn: Callable[[Batch], np.ndarray]) -> DataFrame:
        """Sum the matrices from ``batch_fn`` per partition, returning ``row_no`` and ``sums``."""

        def sum_partition(batches: Iterator[Batch]) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches))
            if isinstance(total, np.ndarray):
                yield pa.record_batch(
                    {"row_no": np.arange(len(total)), "sums": matrix_to_vectors(total)}
                )

        return self.map(sum_partition, "row_no bigint, sums array<double>")

    def sum(
        self, batch_fn: Callable[[Batch], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum the matrices of the given shape that ``batch_fn`` returns for each batch."""
        return self.add_up(self.partial_sums(batch_fn), shape)

    def add_up(self, partials_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
        """Merge the output of ``partial_sums`` into one matrix of the given shape."""
        n_rows, width = shape
        if not self.can_collect(n_rows * width):
            sum_expr = F.expr(
                vectors.aggregate_elementwise("sum", "sums", width) + " AS sums"
            )
            partials_df = partials_df.groupBy("row_no").agg(sum_expr)
        collected = partials_df.toArrow()
        total = np.zeros(shape)
        np.add.at(
            total,
            collected["row_no"].to_numpy(),
            vectors_to_matrix(collected["sums"], width),
        )
        return total

    def can_collect(self, values_per_partition: int) -> bool:
        """Return whether the partition results are small enough to merge without a shuffle."""
        if self._n_partitions is None:
            return False
        return self._n_partitions * values_per_partition <= MAX_UNMERGED_VALUES


class CachedPoints(PointBatches):
    """Point batches that are cached for the duration of a ``with`` block.

    The pass that populates the cache also computes ``n_points``, ``n_skipped`` (the invalid vector
    count) and ``bounds``. Lineage is preserved, so partitions on a lost executor are recomputed.
    """

    n_points: int
    n_skipped: int
    bounds: Bounds

    def __enter__(self) -> CachedPoints:
        dim = self.dim
        packed = self._frame.mapInArrow(
            lambda rows: _pack_partition(rows, dim), _PACKED_SCHEMA
        )
        with ExitStack() as stack:
            self._summarize(stack.enter_context(persisted(packed)))
            self._cache = stack.pop_all()
        self._frame, self._decode = packed.select("packed"), _records_from_packed
        return self

    def __exit__(self, *error: object) -> None:
        self._cache.close()

    def _summarize(self, packed: DataFrame) -> None:
        summary_df = packed.filter("n_points IS NOT NULL").selectExpr(
            "count(*) AS n_partitions",
            "coalesce(sum(n_points), 0) AS n_points",
            "coalesce(sum(n_skipped), 0) AS n_skipped",
            vectors.aggregate_elementwise("min", "low", self.dim) + " AS low",
            vectors.aggregate_elementwise("max", "high", self.dim) + " AS high",
        )
        self._n_partitions, self.n_points, self.n_skipped, low, high = (
            summary_df.first()
        )
        limits = np.array([low, high]) if self.n_points else np.zeros((2, self.dim))
        self.bounds = Bounds(*limits)


def _record_dtype(dim: int) -> np.dtype:
    return np.dtype(
        [("point_id", "<i8"), ("weight", "<f8"), ("features", "<f8", (dim,))]
    )


def _records_from_rows(rows: pa.RecordBatch, dim: int) -> np.ndarray:
    valid_mask = rows["features"].is_valid()
    records = np.empty(valid_mask.true_count, _record_dtype(dim))
    records["point_id"] = rows["point_id"].filter(valid_mask).to_numpy()
    records["weight"] = rows["weight"].filter(valid_mask).to_numpy()
    records["features"] = vectors_to_matrix(rows["features"], dim)
    return records


def _records_from_packed(rows: pa.RecordBatch, dim: int) -> np.ndarray:
    return unpack_records(rows["packed"], _record_dtype(dim))


def pack_records(records: np.ndarray) -> pa.Array:
    """Pack a structured array into binary values of a few records each, for cheap caching."""
    chunk_bytes = max(1, _PACKED_BYTES // records.itemsize) * records.itemsize
    offsets = np.append(
        np.arange(0, records.nbytes, chunk_bytes), records.nbytes
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_records(packed: pa.Array, record_type: np.dtype) -> np.ndarray:
    """Return a structured array view of binary values produced by ``pack_records``."""
    _, offsets, data = packed.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    start = np.frombuffer(offsets, offset_type, packed.offset + 1)[-1]
    n_records = packed.total_values_length // record_type.itemsize
    return np.frombuffer(data, record_type, n_records, start)


def _split_into_batches(records: np.ndarray, dim: int) -> Iterator[Batch]:
    for rows in iter_slices(len(records), max(1, _VALUES_PER_BATCH // dim)):
        # Column-major order lets NumPy vectorize over the points instead of the few features.
        yield Batch(
            *(np.asfortranarray(records[name][rows]) for name in records.dtype.names)
        )


def _pack_partition(
    arrow_batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows of packed points, followed by one row of summary statistics for the partition."""
    count_type = pa.int64()
    vector_type = pa.list_(pa.float64())
    summary_types = {
        "n_points": count_type,
        "n_skipped": count_type,
        "low": vector_type,
        "high": vector_type,
    }
    schema = pa.schema({"packed": pa.binary()} | summary_types)
    n_points = 0
    n_skipped = 0
    low = np.full(dim, np.inf)
    high = np.full(dim, -np.inf)
    for rows in arrow_batches:
        records = _records_from_rows(rows, dim)
        n_points = n_points + len(records)
        n_skipped = n_skipped + len(rows) - len(records)
        low = np.minimum(low, records["features"].min(axis=0, initial=np.inf))
        high = np.maximum(high, records["features"].max(axis=0, initial=-np.inf))
        packed = pack_records(records)
        null_columns = (
            pa.nulls(len(packed), dtype) for dtype in summary_types.values()
        )
        yield pa.record_batch([packed, *null_columns], schema=schema)
    summary = {"n_points": n_points, "n_skipped": n_skipped, "low": low, "high": high}
    yield pa.RecordBatch.from_pylist([summary], schema)
