"""Find candidate near-duplicate shingle sets using an inverted index of sketch values.

Prefix filtering indexes only each sketch's rarest values, just enough for any matching pair to share
a posting list. Frequent values are indexed in pairs, which limits collisions between unrelated
documents in a large corpus. Members of a list are compared by signature within a task, and the task
emits a spanning forest of the passing pairs rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.llm.components import EDGE_SCHEMA
from clustermill.llm.documents import materialize_to_parquet
from clustermill.llm.sketches import Sketcher
from clustermill.operators.skew import (
    salted_join,
    plan_salts_from_counts,
    with_group_totals,
)

# Frequent values are paired only within a bin. Among any _NUM_BINS + 1 values, two must share a bin.
_NUM_BINS = 16

_BIN_PAIRS_EXPR = f"""flatten(transform(paired, (second, n_before) -> transform(
    filter(slice(paired, 1, n_before), one -> (one.value ^ second.value) % {_NUM_BINS} = 0),
    one -> struct(one.frequency AS frequency, xxhash64(one.value, second.value) AS value))))"""

_HEAD_HAMMING_DISTANCE_EXPR = """aggregate(
    zip_with(signature, head.signature, (a, b) -> bit_count(a ^ b)), 0, (n, bits) -> n + bits)"""


def candidate_edges(
    nodes: DataFrame, sketcher: Sketcher, list_length: int, crowd_size: int = 1_000
) -> DataFrame:
    """Return edges connecting all ``nodes`` (set summaries with IDs) that may be near duplicates.

    A value is frequent if it occurs in more than ``list_length`` sketches. Posting lists for
    frequent values have unbounded length, so they are split into tiles.

    A *crowd* is a group of more than ``crowd_size`` nodes that are all similar to one node. Its
    members are connected and compared with all nodes outside crowds, but not with other crowds.
    ``compute_exact_components`` finds the edges between large neighbourhoods separately.
    """
    postings = materialize_to_parquet(
        build_inverted_lists(nodes, list_length), "sketch-lists"
    )
    short_lists = postings.filter(F.col("frequency") <= list_length).drop("frequency")
    long_lists = postings.filter(F.col("frequency") > list_length).drop("frequency")
    agg_exprs = "min(struct(node, signature)) AS head", "count(*) AS length"
    long_lists = with_group_totals(long_lists, ["value"], "node", *agg_exprs).filter(
        "length > 1"
    )
    is_similar_expr = f"{_HEAD_HAMMING_DISTANCE_EXPR} <= 2 * (least(n_shingles, {sketcher.sketch_size}) - overlap)"
    long_lists = long_lists.selectExpr(
        "* EXCEPT (head, length)", f"IF({is_similar_expr}, head.node, NULL) AS root"
    )
    long_lists = materialize_to_parquet(long_lists, "long-lists")
    crowd_edges = materialize_to_parquet(
        _group_by_similar_head(long_lists, crowd_size), "crowds"
    )
    node_roots = crowd_edges.groupBy("node").agg(F.min("root").alias("root"))
    long_lists = materialize_to_parquet(
        long_lists.drop("root").join(node_roots, "node", "left"), "crowded-lists"
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for posting_lists in _rebatch_by_value(batches):
            yield from sketcher.candidate_edges(posting_lists).to_batches()

    entries = short_lists.unionByName(_as_tiles(long_lists, list_length))
    sorted_entries = entries.repartition("value").sortWithinPartitions(
        "value", "n_shingles"
    )
    return sorted_entries.mapInArrow(generate_edges, EDGE_SCHEMA).unionByName(
        crowd_edges
    )


def build_inverted_lists(nodes: DataFrame, list_length: int) -> DataFrame:
    """Build postings so that two sketches share a list if they meet each other's ``overlap``.

    ``value`` is the list key, and ``frequency`` is an upper bound on the list's length.

    The rarest shared value survives dropping each sketch's ``overlap - 1`` most frequent values. If
    it is frequent, so are all shared values. Extending the prefix by one value per bin then ensures
    that both prefixes contain two shared values in the same bin, so both sketches appear in that
    pair's list. Sketches whose overlap is too small for this also index frequent values individually.
    """
    prefix_expr = "slice(ranked, 1, greatest(size(ranked) - overlap + 1, 0))"
    singles_expr = f"filter({prefix_expr}, one -> one.frequency <= {list_length} OR overlap <= {_NUM_BINS})"
    slack_expr = f"size(frequent) - greatest(overlap, {_NUM_BINS + 1})"
    pair_prefix_expr = (
        f"slice(frequent, 1, IF({slack_expr} < 0, 0, {slack_expr} + {_NUM_BINS + 1}))"
    )
    postings_expr = f"inline(concat({singles_expr}, {_BIN_PAIRS_EXPR}))"
    return (
        nodes.join(_rank_values_by_frequency(nodes), "node")
        .withColumn(
            "frequent", F.expr(f"filter(ranked, one -> one.frequency > {list_length})")
        )
        .withColumn("paired", F.expr(pair_prefix_expr))
        .selectExpr("node", "n_shingles", "overlap", "signature", postings_expr)
    )


def _rank_values_by_frequency(nodes: DataFrame) -> DataFrame:
    """Return each node's sketch values and their frequencies as ``ranked``, sorted rarest first.

    Values that occur in only one sketch would rank first, but need no posting list and are dropped.
    """
    values = nodes.select("node", F.explode("sketch").alias("value"))
    frequencies = values.groupBy("value").agg(F.count("*").alias("frequency"))
    frequencies = materialize_to_parquet(
        frequencies.filter("frequency > 1"), "sketch-values"
    )
    salts = plan_salts_from_counts(frequencies, ["value"], "frequency")
    shared_values = salted_join(values, frequencies, ["value"], "node", salts=salts)
    # The collected list is bounded by the sketch size.
    return shared_values.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(frequency, value))) AS ranked")
    )


def _group_by_similar_head(entries: DataFrame, crowd_size: int) -> DataFrame:
    """Return each ``node`` with the ``root`` of each of its crowds: a similar head of any list.

    A group of near duplicates gets its own head from the lists for its unique content. That
    assignment then also applies in the lists for any text it shares with other groups.
    """
    head_edges = materialize_to_parquet(
        entries.select("node", "root").dropna().distinct(), "followers"
    )
    with_group_sizes = with_group_totals(
        head_edges, ["root"], "node", "count(*) AS n_followers"
    )
    return with_group_sizes.filter(F.col("n_followers") > crowd_size).select(
        "node", "root"
    )


def _as_tiles(entries: DataFrame, block_length: int) -> DataFrame:
    """Split long posting lists into tiles of two blocks, each tile with its own ``value`` key.

    Crowd members take their root's ID and go into separate blocks, which are not compared with
    each other.
    """
    n_unassigned_blocks_expr = (
        f"ceil(count_if(root IS NULL) / {block_length}) AS n_open"
    )
    n_assigned_blocks_expr = f"ceil(count(root) / {block_length}) AS n_settled"
    hash_expr = "xxhash64(node)"
    return (
        with_group_totals(
            entries, ["value"], "node", n_unassigned_blocks_expr, n_assigned_blocks_expr
        )
        .filter("n_open > 0")
        .selectExpr(
            "*",
            f"IF(root IS NULL, pmod({hash_expr}, n_open), n_open + pmod({hash_expr}, n_settled)) AS block",
            "explode(sequence(0, n_open + IF(root IS NULL, n_settled, 0) - 1)) AS other",
        )
        .filter("block != other OR n_open + n_settled = 1")
        .selectExpr(
            "xxhash64(value, least(block, other), greatest(block, other)) AS value",
            "coalesce(root, node) AS node",
            "n_shingles",
            "overlap",
            "signature",
        )
    )


def _rebatch_by_value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``value`` so that no posting list spans two tables."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        values = table["value"].to_numpy()
        last_list_start = np.searchsorted(values, values[-1])
        yield table[:last_list_start]
        pending_batches = table[last_list_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
