"""Corpus-level line deduplication using only DataFrame operations.

Line hashes are range-partitioned and sorted by document and position, so a single pass over each
partition finds a line's first occurrence in the corpus and in every document. The result for each
document is a *keep bitmap*: a map from the index of each 64-line block to a bitmask whose set bits
mark the lines to keep. Blocks and documents with no dropped lines are omitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustermill.llm.documents import (
    WHITESPACE,
    ascii_lower,
    document_key,
    materialize_to_parquet,
    sanitize_text,
    join_document_results,
)
from clustermill.operators.skew import salted_join
from clustermill.session import MAX_SHARED_VALUES, checkpoint

MIN_DOCUMENTS = 10

# A line is a hot key if it reaches this fraction of all lines or this number of occurrences. The
# absolute cap keeps the window partitions of all other lines bounded as the corpus grows.
HOT_KEY_FRACTION = 1e-4
HOT_PLACES = 100_000

# Expected number of sampled occurrences for a line at the hot-key threshold. Missing a hot key
# can cause partition skew but never affects correctness.
_SAMPLED_POSITIONS = 100

# Maximum number of hot lines to broadcast, at eight values per line.
MAX_SHARED_LINES = MAX_SHARED_VALUES // 8

_BLOCK_LINES = 64


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from each ``text``.

    Lines are compared after trimming whitespace and lowercasing A-Z; blank lines are always kept.
    With ``keep_first``, each such line is kept once, at its first occurrence in the document with
    the lowest id. Null ids sort last, and a hash of the text breaks ties.

    Adds or replaces ``n_lines`` (the count before deduplication) and ``n_dropped``. Null or empty
    text counts as one blank line. The output text is an empty string if the input is null or empty,
    or if every line is dropped. Duplicate rows count as one document and all receive the same
    result. Other columns pass through unchanged.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    hot_share: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Return ``doc_key`` and ``keep_bitmap`` for documents that ``dedup_lines`` drops lines from."""
    if min_documents < 1:
        raise ValueError(f"min_documents must be at least 1, not {min_documents}")
    lines = _with_line_stats(
        materialize_to_parquet(_hash_lines(docs), "line-hashes"), hot_share
    )
    dropped_lines = lines.filter(F.col("n_documents") >= min_documents)
    if keep_first:
        dropped_lines = dropped_lines.filter("place != first_place")
    block_masks = dropped_lines.groupBy(
        "place.doc_key", F.expr(f"int(place.position DIV {_BLOCK_LINES}) AS block")
    ).agg(F.expr(f"~bit_or(shiftleft(1L, place.position % {_BLOCK_LINES})) AS bits"))
    bitmap = F.map_from_entries(F.sort_array(F.collect_list(F.struct("block", "bits"))))
    # Checkpoint because range partition boundaries are sampled and would change on recomputation.
    return checkpoint(block_masks.groupBy("doc_key").agg(bitmap.alias("keep_bitmap")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` using ``build_keep_bitmaps`` output and add ``n_lines`` and ``n_dropped``."""

    def build_output_struct(doc_result: Column) -> Column:
        lines = F.split(sanitize_text(), "\n")
        bitmap = doc_result["keep_bitmap"]
        text = F.when(bitmap.isNull(), sanitize_text()).otherwise(
            _filter_text_by_bitmap(lines, bitmap)
        )
        n_dropped = F.aggregate(
            F.map_values(bitmap),
            F.lit(0),
            lambda acc, mask: acc + F.bit_count(F.bitwise_not(mask)),
        )
        return F.struct(
            text.alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce(n_dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
        )

    return join_document_results(docs, bitmaps, build_output_struct)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the 128-bit ``line_hash`` and the ``place`` of each non-blank line.

    ``place`` is a struct that sorts by document id (nulls last), document key and line position.
    """
    lines = docs.select("doc_id", document_key().alias("doc_key"), "text").select(
        "doc_id",
        "doc_key",
        F.posexplode(F.split(ascii_lower(sanitize_text()), "\n")).alias(
            "position", "line"
        ),
    )
    place = "struct(doc_id IS NULL AS no_id, coalesce(doc_id, 0) AS id, doc_key, position) AS place"
    trimmed_line = F.btrim("line", F.lit(WHITESPACE))
    return lines.filter(F.col("line").rlike(f"[^{WHITESPACE}]")).select(
        F.unhex(F.md5(trimmed_line)).alias("line_hash"),
        F.expr(place),
        F.spark_partition_id().alias("split"),
    )


def _with_line_stats(lines: DataFrame, hot_share: float) -> DataFrame:
    """Return each ``place`` with the ``n_documents`` and ``first_place`` of its line.

    Hot lines are salted by document and input split to spread them across range partitions. Their
    statistics come from a partial aggregation instead of the window functions.
    """
    salted_lines = _join_hot_lines(
        lines, _aggregate_hot_lines(lines, hot_share), "left"
    ).withColumn(
        "part", F.expr("IF(hot_documents IS NULL, 0, hash(place.doc_key, split))")
    )
    sorted_lines = salted_lines.repartitionByRange(
        "line_hash", "part"
    ).sortWithinPartitions("line_hash", "part", "place")
    window = Window.partitionBy("line_hash", "part").orderBy("place")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_in_document = (
        ~F.lag("place.doc_key").over(window).eqNullSafe(F.col("place.doc_key"))
    )
    return sorted_lines.withColumn("is_first", first_in_document).select(
        "place",
        F.coalesce("hot_documents", F.count_if("is_first").over(full_window)).alias(
            "n_documents"
        ),
        F.coalesce("hot_first", F.first("place").over(window)).alias("first_place"),
    )


def _aggregate_hot_lines(lines: DataFrame, hot_share: float) -> DataFrame:
    hot_threshold = max(2, min(hot_share * lines.count(), HOT_PLACES))
    fraction = min(1.0, _SAMPLED_POSITIONS / hot_threshold)
    sample_counts = lines.sample(fraction, seed=0).groupBy("line_hash").count()
    hot_lines = sample_counts.filter(F.col("count") >= hot_threshold * fraction).select(
        "line_hash"
    )
    per_document = (
        _join_hot_lines(lines, hot_lines, "inner")
        .groupBy("line_hash", "place.doc_key")
        .agg(F.min("place").alias("place"))
    )
    return per_document.groupBy("line_hash").agg(
        F.count("*").alias("hot_documents"), F.min("place").alias("hot_first")
    )


def _join_hot_lines(lines: DataFrame, hot_lines: DataFrame, how: str) -> DataFrame:
    hot_lines = checkpoint(hot_lines)
    if hot_lines.count() <= MAX_SHARED_LINES:
        return lines.join(F.broadcast(hot_lines), "line_hash", how)
    return salted_join(lines, hot_lines, ["line_hash"], "place, split", how)


def _filter_text_by_bitmap(lines: Column, bitmap: Column) -> Column:
    def filter_block(all_lines: Column, block: Column) -> Column:
        block_lines = F.slice(all_lines, block * _BLOCK_LINES + 1, _BLOCK_LINES)
        keep_mask = F.coalesce(
            F.try_element_at(bitmap, block), F.lit(-1).cast("bigint")
        )
        return _let(
            keep_mask,
            lambda mask: F.filter(block_lines, lambda _, i: F.getbit(mask, i) == 1),
        )

    def build_filtered_text(all_lines: Column) -> Column:
        block_indices = F.sequence(
            F.lit(0), (F.size(all_lines) / _BLOCK_LINES).cast("int")
        )
        filtered_blocks = F.transform(
            block_indices, lambda block: filter_block(all_lines, block)
        )
        return F.array_join(F.flatten(filtered_blocks), "\n")

    return _let(lines, build_filtered_text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]
