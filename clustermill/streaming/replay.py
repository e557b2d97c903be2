"""Replay a stored table through a streaming job, for backfills and backtesting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from clustermill.operators.numbering import range_bucket_sql
from clustermill.streaming.base import StreamJob


def replay(
    path: str, schema: str, order_by: str, job: StreamJob, n_batches: int = 3
) -> DataFrame:
    """Stream the Parquet table at ``path`` through a job in micro-batches and return its result.

    A multi-file table is streamed in place, oldest files first. Spark cannot split a single file
    into micro-batches, so its rows are range-bucketed on ``order_by`` and staged in the job's inbox
    one bucket at a time. The job resumes from its checkpoint for each bucket, like a scheduled run.
    """
    df = job.spark.read.schema(schema).parquet(path)
    reader = job.spark.readStream.schema(schema)
    if (n_files := len(df.inputFiles())) != 1:
        reader = reader.option(
            "maxFilesPerTrigger", max(1, math.ceil(n_files / n_batches))
        )
        job.start(reader.parquet(path)).awaitTermination()
        return job.result()
    bucket_sql = range_bucket_sql(df, order_by, n_batches)
    inbox_dir = f"{job.folder}/inbox"
    for bucket_no in range(n_batches):
        df.filter(f"{bucket_sql} = {bucket_no}").write.mode("append").parquet(inbox_dir)
        job.start(reader.parquet(inbox_dir)).awaitTermination()
    return job.result()
