"""Streaming ingestion of measurement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.session import persisted
from clustermill.sources import lines as text
from clustermill.sources.versioned import VersionedTable
from clustermill.streaming.base import StreamJob, deduplicate_stream


class LoadLines(StreamJob):
    """Append new lines to ``points`` or ``quarantine``, and track line counts per file."""

    schema = """file_name string, n_points bigint, n_blank bigint, n_rejected bigint,
        last_line_no bigint"""

    def __init__(self, spark: SparkSession, folder: str, dim: int):
        super().__init__(spark, folder)
        self.dim = dim
        self.points = VersionedTable(
            spark,
            f"{folder}/points",
            "file_name string, line_no bigint, features array<double>, label string",
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", text.REJECTED_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return text.parse_lines(deduplicate_stream(stream_df, text.LINE_KEY))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_point = text.is_point_sql(self.dim)
        with persisted(batch_df):
            self.points.append(text.filter_valid_lines(batch_df, self.dim), batch_id)
            self.quarantine.append(
                text.filter_rejected_lines(batch_df, self.dim), batch_id
            )
            counts_df = batch_df.groupBy("file_name").agg(
                F.expr(f"count_if({is_point}) AS n_points"),
                F.expr(f"count_if({text.IS_BLANK}) AS n_blank"),
                F.expr(
                    f"count_if(NOT {is_point} AND NOT {text.IS_BLANK}) AS n_rejected"
                ),
                F.expr("max(line_no) AS last_line_no"),
            )
            # Write the counts last, because their commit marks the batch as complete.
            self.table.append(counts_df, batch_id)

    def result(self) -> DataFrame:
        sum_exprs = (
            F.expr(f"sum({c}) AS {c}") for c in ("n_points", "n_blank", "n_rejected")
        )
        by_file = self.table.read().groupBy("file_name")
        return by_file.agg(*sum_exprs, F.expr("max(last_line_no) AS last_line_no"))
