"""Shared support for streaming jobs: checkpointing, output tables and deduplication.

Each micro-batch is committed to the output table with its batch ID as the version. On restart,
Spark replays the last incomplete batch with the same ID and rows, giving exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clustermill.operators.skew import deduplicate_within_batches
from clustermill.session import configured
from clustermill.sources.versioned import VersionedTable

# State grows with key cardinality, so store it on disk in RocksDB and upload only the changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output in ``folder``.

    A new job on the same folder resumes from the checkpoint. Subclasses define the output
    ``schema``. If ``key`` is set, each batch upserts its changed rows; otherwise each batch is
    appended.
    """

    schema: str
    key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/table", self.schema, self.key)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of ``transform`` output as version ``batch_id`` of the table."""
        if self.key:
            self.table.upsert(batch_df, batch_id)
        else:
            self.table.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Defaults to ``availableNow``, which processes all available data and then stops.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update" if self.key else "append")
            .foreachBatch(self._write_once)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with configured(stream_df.sparkSession, STATE_STORE_CONF):
            return writer.start()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Already committed before the restart, but the batch must run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, batch_id)


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], max_disorder: str | None = None
) -> DataFrame:
    """Deduplicate a stream on the non-null ``key`` columns.

    By default rows may arrive in any order, so every key is retained in state. ``max_disorder``,
    such as ``"1 hour"``, sets a watermark on ``received_at``, and new rows must not be further out
    of order than that. Older rows are assumed to be duplicates, so their keys are evicted and the
    state stays bounded.
    """
    batch_deduped_df = deduplicate_within_batches(stream_df, key)
    if max_disorder is None:
        return batch_deduped_df.dropDuplicates(list(key))
    return batch_deduped_df.withWatermark("received_at", max_disorder).dropDuplicates(
        [*key, "received_at"]
    )
