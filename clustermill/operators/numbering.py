"""Global row numbering and range bucketing without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.session import checkpoint, create_small_df


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 0-based row number when sorted by the unique key ``order_by``.

    Rows are range-partitioned evenly, even if the leading column is skewed, and numbered within
    each partition. Range boundaries are sampled and would change on recomputation, so the data is
    checkpointed before the partition sizes are read.
    """
    return zip_with_index(
        checkpoint(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)),
        output_col,
    )


def zip_with_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a 0-based row index. ``df`` must be a checkpoint, optionally filtered."""
    with_ids_df = df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    partition_stats = sorted(
        with_ids_df.groupBy("_range")
        .agg(F.expr("min(_serial)"), F.expr("count(*)"))
        .collect()
    )
    start_indices = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets_df = create_small_df(
        df.sparkSession,
        (
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
        ),
        "_range int, _shift bigint",
    )
    # The offsets are safe to broadcast: there is only one row per partition.
    joined_df = with_ids_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.selectExpr(
        f"_serial + _shift AS {output_col}", "* EXCEPT (_range, _serial, _shift)"
    )


def range_bucket_sql(df: DataFrame, order_expr: str, n_buckets: int) -> str:
    """Build SQL for a 0-based bucket number over roughly equal-sized ranges of ``order_expr``.

    ``order_expr`` must be a SQL expression that evaluates to a non-null integer.
    """
    if n_buckets < 2:
        raise ValueError(f"parts must be at least 2, not {n_buckets}")
    quantiles = vectors.array(i / n_buckets for i in range(1, n_buckets))
    (boundaries,) = df.selectExpr(
        f"percentile_approx({order_expr}, {quantiles}, 100)"
    ).first()
    return f"({' + '.join(f'int({order_expr} >= {boundary})' for boundary in boundaries or [0])})"
