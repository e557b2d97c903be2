"""Tests for jump consistent hashing, slot assignment and writing shards."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clustermill.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from clustermill.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 8, 9, 1_000, 2**31 - 1]
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1, 2**32 - 1 - 2**63, 2**63 - 2**32]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(2_000)]
    keys_df = create_small_df(spark, [(key,) for key in keys], "key bigint")
    shards_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert to_multiset(shards_df) == to_multiset(
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys]
    )


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    transitions = (
        spark.range(45_000)
        .groupBy(shard_for_key("id", 8), shard_for_key("id", 9))
        .count()
        .collect()
    )
    assert all(new_shard in (old_shard, 8) for old_shard, new_shard, _ in transitions)
    for _, new_shard, count in transitions:
        assert count == pytest.approx(625 if new_shard == 8 else 5_000, rel=0.15)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = spark.range(3_000).withColumnRenamed("id", "doc_id")
    rows = assign_shards(docs, 5).collect()
    assert_contiguous_slots(rows)
    assert to_multiset(rows) == to_multiset(assign_shards(docs.repartition(7), 5))


def test_edge_case_rows_and_skewed_key(spark):
    rows = [*EDGE_CASE_ROWS, *[(None, "flood")] * 500]
    result = assign_shards(with_conflicting_columns(make_documents_df(spark, rows)), 3)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(rows)
    assert_contiguous_slots(result.collect())
    assert result.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_only_replaced(result, "shard", "slot")
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [f"text {i}" for i in range(200)]), 4
    )
    written_df = spark.read.parquet(write_shards(sharded_df, str(tmp_path)))
    assert to_multiset(written_df.select(*sharded_df.columns)) == to_multiset(
        sharded_df
    )
