"""Skew-resistant joins and rankings for data with hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.session import checkpoint, materialize

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000

# Keys outside the top 1,000 each hold under 0.1% of the rows. They are joined unsalted, and
# adaptive query execution splits any of their partitions that are still skewed.
MAX_SALTED_KEYS = 1_000

SALT_COLUMN = "_salt"
_COUNT_COLUMN = "_n_rows"

_RANKING_SALTS = 256


def plan_salts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salts. Reads only the key columns."""
    return plan_salts_from_counts(
        df.groupBy(*on).agg(F.count("*").alias(_COUNT_COLUMN)), on, _COUNT_COLUMN
    )


def plan_salts_from_counts(
    key_counts: DataFrame, on: Sequence[str], count_col: str
) -> dict[int, int]:
    """Like ``plan_salts``, but without a shuffle, given one row per key with its ``count_col``."""
    hot_keys = key_counts.filter(f"{count_col} > {ROWS_PER_SALT}").selectExpr(
        _key_hash_sql(on), count_col
    )
    return {
        key_hash: min(MAX_SALTS, n_rows // ROWS_PER_SALT + 1)
        for key_hash, n_rows in hot_keys.orderBy(F.desc(count_col))
        .limit(MAX_SALTED_KEYS)
        .collect()
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
    salts: Mapping[int, int] | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Inner or left join a possibly skewed ``df`` to ``lookup``, which has one row per key.

    Rows with a hot key are salted by a hash of ``row_id``, and only the lookup rows for hot keys
    are replicated. Pass ``salts`` if ``plan_salts`` can read the keys from a cheaper source. With
    ``keep_salt``, a join that was salted retains ``SALT_COLUMN`` and therefore its partitioning.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join must be 'inner' or 'left', not {how!r}")
    salts = plan_salts(df, on) if salts is None else salts
    if not salts:
        return df.join(lookup, list(on), how)
    salted, replicated_lookup = with_salts(df, lookup, on, row_id, salts)
    joined = salted.join(replicated_lookup, [*on, SALT_COLUMN], how)
    return joined if keep_salt else joined.drop(SALT_COLUMN)


def with_salts(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: str,
    salts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to ``df`` and replicate each ``lookup`` row once per salt of its key."""
    if not salts:
        return df.withColumn(SALT_COLUMN, F.lit(0)), lookup.withColumn(
            SALT_COLUMN, F.lit(0)
        )
    hashes_sql = ", ".join(f"{key_hash}L" for key_hash in salts)
    salt_map_sql = f"map_from_arrays(array({hashes_sql}), array({', '.join(map(str, salts.values()))}))"
    n_salts_sql = f"IF({_key_hash_sql(on)} IN ({hashes_sql}), {salt_map_sql}[{_key_hash_sql(on)}], 1)"
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({row_id}), {n_salts_sql})) AS {SALT_COLUMN}"
    )
    return salted, lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts_sql} - 1)) AS {SALT_COLUMN}"
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    width: int,
    how: str = "inner",
    row_id: str = "point_id",
) -> DataFrame:
    """Join ``df`` to ``summary``, which has one row of ``width`` values per group.

    Uses a broadcast join if the materialized summary is small, and a salted join otherwise.
    """
    summary = materialize(summary, width)
    if summary.isLocal():
        return df.join(F.broadcast(summary), list(on), how)
    return salted_join(df, summary, on, row_id, how)


def with_group_totals(
    df: DataFrame, on: Sequence[str], row_id: str, *agg_exprs: str
) -> DataFrame:
    """Add the per-group SQL aggregates ``agg_exprs`` to each row with a non-null key.

    A window function would send an entire group to one task. This pre-aggregates before the shuffle
    and uses a salted join instead. ``df`` is read twice, so it should be cached or checkpointed.
    """
    group_totals = checkpoint(
        df.groupBy(*on).agg(F.count("*").alias(_COUNT_COLUMN), *map(F.expr, agg_exprs))
    )
    salts = plan_salts_from_counts(group_totals, on, _COUNT_COLUMN)
    return salted_join(df, group_totals.drop(_COUNT_COLUMN), on, row_id, salts=salts)


def top_n_per_group(df: DataFrame, by: str, order: Sequence[str], n: int) -> DataFrame:
    """Return each group's first ``n`` rows in ascending ``order``, with a 1-based rank in ``place``.

    Ranks in two stages, salting the first by partition id, so no task receives an entire group.
    """
    order_by = ", ".join(order)

    def take_top_n(frame: DataFrame, partition_by: str) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
        return frame.selectExpr("*", rank_sql).filter(f"place <= {n}")

    salted = df.selectExpr("*", f"spark_partition_id() % {_RANKING_SALTS} AS _salt")
    return take_top_n(take_top_n(salted, f"{by}, _salt").drop("place", "_salt"), by)


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch, without a shuffle.

    Use this before a shuffle that Spark does not pre-aggregate, so that a heavily duplicated row
    cannot overload a single task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {name: batch[name] for name in key} | {"row": np.arange(len(batch))}
            )
            first_rows = keys.group_by(list(key), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def _key_hash_sql(on: Sequence[str]) -> str:
    # Cast to string so that equal int and bigint join keys hash to the same value.
    return f"xxhash64({', '.join(f'string({column})' for column in on)})"
