"""Prebuilt jobs over a directory of corpus tables such as ``documents``, ``pages`` and ``labels``.

Each job applies one operator to a full table and returns a per-row report. Large outputs are
reduced to SHA-256 digests so that two runs or two systems can be compared row by row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.llm import bpe
from clustermill.llm.decontamination import find_contamination
from clustermill.llm.documents import sanitize_text
from clustermill.llm.language import fit_language_model, identify_language
from clustermill.llm.license_templates import KEY_PHRASES, TEMPLATES
from clustermill.llm.licenses import scan_licenses
from clustermill.llm.line_dedup import dedup_lines
from clustermill.llm.near_dedup import find_near_duplicate_groups
from clustermill.llm.secret_scan import GENERIC_RULES, scan_secrets
from clustermill.llm.sharded_lloyd import cluster_embeddings
from clustermill.llm.sharding import assign_shards, shard_for_key
from clustermill.llm.sketches import SimilarityConfig
from clustermill.llm.toxicity import fit_toxicity_model, score_toxicity
from clustermill.llm.warc import archive_pages, read_page_metadata
from clustermill.operators.skew import join_summary
from clustermill.session import materialize, make_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(path: str | None = None) -> bpe.BpeTokenizer:
    """Load the tokenizer at ``path``, or the default tokenizer from ``$TOKENIZER_DIR``."""
    return bpe.BpeTokenizer(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_tokenizer(tokenizer_path)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key license phrase positions, license labels and best match score."""

    def labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    key_phrase_matches = F.filter(
        "matches", lambda match: match.template_no.isin(key_phrase_ids)
    )
    return scanned.withColumn("base", key_phrase_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        f"{labels_expr('base')} AS base_labels",
        f"{labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return a digest of each remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's generic secrets by kind, and list the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Report each document's size, checksum, shard, slot and shard under ``n_shards + 1``."""
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("bigint") + 1).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", n_shards + 1)
    return assign_shards(entries, n_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8, keeping each group's lowest ID."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def build_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, n_folds=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def build_toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of 80% of the documents and score all of them."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(0, n_folds=5)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archive_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to the new directory ``output`` and read back their metadata."""
    output_dir = output or make_temp_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return read_page_metadata(spark, output_dir)


def embedding_cluster_report(
    spark: SparkSession, data_dir: str, k: int = 40, rounds: int = 5, seed: int = 2
) -> DataFrame:
    """Run exact k-means and report each embedding's centroid distance and cluster statistics."""
    result = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), 64, k, rounds, seed
    )
    digest_expr = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    clusters = result.clusters().selectExpr(
        "cluster", "inertia AS cluster_inertia", digest_expr
    )
    clusters = materialize(clusters, values_per_row=10)
    (inertia,) = result.assignments.selectExpr("try_sum(distance)").first()
    return join_summary(
        result.assignments, clusters, ["cluster"], 10, row_id="vec_id"
    ).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(inertia).cast("bigint").alias("inertia"),
        "centroid_sha256",
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
