"""Assign documents to shards with jump consistent hashing, using only DataFrame operations.

See Lamping and Veach (2014), *A Fast, Minimal Memory, Consistent Hash Algorithm*. A row's shard
depends only on its key and the number of shards. Going from n to n + 1 shards moves about
1 / (n + 1) of the rows, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.llm.documents import materialize_to_parquet, unpack_rows, pack_rows
from clustermill.operators.numbering import add_row_number
from clustermill.operators.skew import join_summary
from clustermill.sources.versioned import VersionedFolder

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key takes about ln(n_shards) jumps. The chance that any 64-bit key exceeds this cap is below 1e-30.
_MAX_JUMPS = 128

_LOW_32_BITS_MASK = 0xFFFFFFFF


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a non-null ``bigint`` key, interpreted as unsigned."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive int, not {n_shards}")

    def jump(state: Column, _: Column) -> Column:
        jump_factor = F.lit(float(2**31)) / (F.shiftrightunsigned(state.random, 33) + 1)
        next_state = _state(
            _next_random(state.random),
            state.target,
            F.floor((state.target + 1) * jump_factor),
        )
        return F.when(state.target < n_shards, next_state).otherwise(state)

    iterations = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        iterations, _state(_next_random(key), zero, zero), jump
    ).shard.cast("int")


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return each row's shard based on column ``key``, which may be of any type and may be null."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``shard int`` and ``slot bigint``, the row's zero-based index in its shard.

    Slots are ordered by key hash, giving each shard a reproducible pseudorandom order. Rows with the
    same key, including null, share a shard and get consecutive slots in no particular order. Only
    the key column is interpreted, and empty input produces empty output.

    Rows are numbered in balanced ranges, so no task has to hold a whole shard or all rows of a key.
    """
    keyed = pack_rows(
        docs,
        shard_for_key(key, n_shards).alias("shard"),
        F.xxhash64(key).alias("key_hash"),
        F.monotonically_increasing_id().alias("tie"),
    )
    numbered = add_row_number(
        materialize_to_parquet(keyed, "shard-rows"),
        ["shard", "key_hash", "tie"],
        "number",
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    with_offsets = join_summary(
        numbered, shard_offsets, ["shard"], width=2, row_id="number"
    )
    return unpack_rows(
        with_offsets.withColumn("slot", F.expr("number - first")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output: str) -> str:
    """Write the result of ``assign_shards`` as a new version of ``output``, partitioned by shard.

    Returns the parent of the ``shard=N`` folders. Each file holds a sorted, contiguous slot range.
    """
    with VersionedFolder(sharded.sparkSession, output).publish() as folder:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)
    return folder


def _state(rng_state: Column, shard: Column, target: Column) -> Column:
    return F.struct(
        rng_state.alias("random"), shard.alias("shard"), target.alias("target")
    )


def _next_random(value: Column) -> Column:
    """Compute ``value * multiplier + 1`` modulo 2**64 in 32-bit halves, as SQL raises on overflow."""
    high_factor = round(_LCG_MULTIPLIER / 2**32)
    low_factor = _LCG_MULTIPLIER - (high_factor << 32)
    high = F.shiftright(value, 32)
    low = value.bitwiseAND(_LOW_32_BITS_MASK)
    low_product = low * low_factor + 1
    high_product = F.shiftright(low_product, 32) + high * low_factor + low * high_factor
    return F.shiftleft(high_product, 32).bitwiseOR(
        low_product.bitwiseAND(_LOW_32_BITS_MASK)
    )
