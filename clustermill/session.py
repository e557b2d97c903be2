"""Helpers for Spark sessions, shared storage of intermediate results, and size-limited collects."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maximum number of 8-byte values (32 MiB) that any operator collects or broadcasts at once.
MAX_SHARED_VALUES = 4 * 1024 * 1024


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. On a cluster, set ``master`` and ``conf`` via ``spark-submit``."""
    builder = SparkSession.builder.appName("clustermill").config(map=dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can read and write.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clustermill-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    shared_dir = get_shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return frame.checkpoint()


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. If already cached, it stays cached."""
    if frame.is_cached:
        yield frame
        return
    # Without this, AQE cannot coalesce small shuffle partitions in a cached plan.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with configured(frame.sparkSession, coalesce_conf):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def repartition_to_all_cores(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key if there are fewer partitions than cores, before heavy work."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(n_cores, key)
        if frame.rdd.getNumPartitions() < n_cores
        else frame
    )


def collect_if_small(frame: DataFrame, values_per_row: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it exceeds ``MAX_SHARED_VALUES``."""
    max_rows = MAX_SHARED_VALUES // values_per_row
    head = frame.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def materialize(frame: DataFrame, values_per_row: int) -> DataFrame:
    """Materialize ``frame`` as a local relation if it is small, otherwise as a checkpoint."""
    if frame.isLocal():
        return frame
    with persisted(frame):
        collected = collect_if_small(frame, values_per_row)
        if collected is None:
            return checkpoint(frame)
    return frame.sparkSession.createDataFrame(collected, frame.schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results. Values may be NumPy scalars or vectors."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
