"""Near-duplicate document grouping with bottom-k MinHash, without enumerating a group's pairs.

1. Sketch each text and deduplicate identical shingle sets into a single *node*.
2. Find overlapping sketches with an inverted index on sketch values. This yields candidate groups,
   called *neighbourhoods*; most documents belong to none.
3. Shuffle the full shingle sets of the candidate nodes to their neighbourhoods in tiles of bounded
   size. Prefilter each pair with the sketch of its union, then verify it by exact Jaccard
   similarity.

Cost is linear in the size of duplicate groups, even when groups share text. It is quadratic, but
evenly distributed, in two cases: documents that consist mostly of frequent shingles and share two
of the rarest (one 512-bit comparison per pair), and documents that consist almost entirely of one
another's shingles but still fall below the threshold.

Digests, sketch values and components can be heavily skewed keys. They are pre-aggregated before the
shuffle and salted when their aggregates are joined back.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.llm.components import connected_components
from clustermill.llm.documents import (
    document_key,
    make_batch_function,
    materialize_to_parquet,
    unpack_rows,
    sanitize_text,
    with_computed_columns,
    pack_rows,
)
from clustermill.llm.neighbourhoods import compute_exact_components
from clustermill.llm.sketch_lists import candidate_edges
from clustermill.llm.sketches import SUMMARY_SCHEMA, SimilarityConfig, Sketcher
from clustermill.operators.skew import salted_join, with_group_totals
from clustermill.session import checkpoint


class TaskLimits(NamedTuple):
    """Limits on how much of a group one task processes. They affect the plan, never the result."""

    list_length: int = 1_000
    block_sets: int = 1_000
    block_shingles: int = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. Pairs at or above the similarity threshold are linked. ``component_id``
    is the lowest ID in the connected component, and rows with that ID are marked ``kept``.

    Null, empty or blank texts have no shingles and no links. Duplicate rows are preserved. Rows
    that share an ID are each grouped by their own text, and ``component_id`` is null only if all
    IDs in the component are null. Other columns are not read, and empty input yields empty output.
    """
    assignments = _assign_components(docs, Sketcher(similarity), limits)
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return exactly one unchanged row per component of ``find_near_duplicate_groups``.

    Keeps the row with the lowest ID, breaks ties by text hash and drops duplicates of that row.
    """
    representatives = _assign_components(docs, Sketcher(similarity), limits).filter(
        "doc_key = first.doc_key"
    )
    packed = pack_rows(docs, document_key().alias("doc_key"))
    keys_to_keep = representatives.select("doc_key").distinct()
    return unpack_rows(packed.dropDuplicates(["doc_key"]).join(keys_to_keep, "doc_key"))


def _assign_components(
    docs: DataFrame, sketcher: Sketcher, limits: TaskLimits
) -> DataFrame:
    """Return each row's ID, key and shingle count with its component's ``first`` document."""
    texts = docs.select("doc_id", document_key().alias("doc_key"), "text")
    sketched = with_computed_columns(
        texts, _text_bytes(), make_batch_function(sketcher.summary), SUMMARY_SCHEMA
    )
    sketches = materialize_to_parquet(sketched.drop("text"), "sketches")
    nodes = materialize_to_parquet(_deduplicate_shingle_sets(sketches), "sketch-nodes")
    candidates = candidate_edges(nodes, sketcher, limits.list_length, limits.block_sets)
    neighbourhoods = connected_components(candidates)
    shingle_sets = materialize_to_parquet(
        _build_shingle_sets(texts, nodes, neighbourhoods, sketcher, limits),
        "shingle-sets",
    )
    node_roots = compute_exact_components(shingle_sets, sketcher)

    components = nodes.join(node_roots, "node", "left").selectExpr(
        "digest", "first", "coalesce(root, node) AS component"
    )
    labels = with_group_totals(
        checkpoint(components), ["component"], "digest", "min(first) eldest"
    )
    labels = labels.selectExpr("digest", "eldest AS first")
    return salted_join(sketches, labels, ["digest"], "doc_key", "left").select(
        "doc_id",
        "doc_key",
        "n_shingles",
        F.coalesce("first", _document_sort_key()).alias("first"),
    )


def _text_bytes() -> Column:
    return sanitize_text().cast("binary")


def _document_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "doc_key")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "sketch", "overlap", "signature")
    ]
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min(_document_sort_key()).alias("first"), *sketch_aggs
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _build_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    neighbourhoods: DataFrame,
    sketcher: Sketcher,
    limits: TaskLimits,
) -> DataFrame:
    """Return each candidate node's ``shingles`` and ``load``, its fraction of a block's capacity."""
    roots = neighbourhoods.selectExpr("root AS node", "root").distinct()
    candidate_nodes = nodes.join(neighbourhoods.unionByName(roots), "node").selectExpr(
        "first.doc_key", "node", "root AS neighbourhood"
    )
    compute_shingles = make_batch_function(lambda text: (sketcher.shingles(text),))
    candidate_texts = texts.join(candidate_nodes, "doc_key")
    shingle_sets = with_computed_columns(
        candidate_texts, _text_bytes(), compute_shingles, "shingles array<bigint>"
    )
    load = F.greatest(
        F.size("shingles") / limits.block_shingles, F.lit(1 / limits.block_sets)
    )
    sets_with_load = shingle_sets.select(
        "neighbourhood", "node", "shingles", load.alias("load")
    )
    return sets_with_load.dropDuplicates(["node"])
