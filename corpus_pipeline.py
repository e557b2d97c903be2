"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is materialized as Parquet in shared storage and read back as the next stage's ``docs``, so
losing an executor never recomputes an earlier stage.

Every stage processes the full text without truncation and accepts an empty table. All but the last
preserve their input columns, including nulls, even when a column name collides with an operator's
output column.
"""

from __future__ import annotations

import argparse
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.llm import bpe
from clustermill.llm.decontamination import MAX_INDEX_BYTES, drop_contaminated
from clustermill.llm.documents import (
    WHITESPACE,
    materialize_to_parquet,
    unpack_rows,
    pack_rows,
)
from clustermill.llm.jobs import load_tokenizer, read_table
from clustermill.llm.language import drop_unidentified, fit_language_model
from clustermill.llm.line_dedup import dedup_lines
from clustermill.llm.near_dedup import drop_near_duplicates
from clustermill.llm.sketches import SimilarityConfig
from clustermill.session import get_session
from clustermill.sources.versioned import write_table


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Train a language ID model on rows that have a ``lang``, and drop unidentified documents.

    A text is unidentified if it is null, empty or has no letters, or if no single known language
    covers at least half of it (unknown scripts or languages, dumps of codes, mixed-language text).
    If ``languages`` is set, only those languages are kept. Rows without a ``lang`` are classified
    like any other. Duplicate rows count once in training and are kept or dropped together.
    """
    return drop_unidentified(docs, fit_language_model(docs), languages=languages)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents.

    A document that loses lines has ``n_chars`` recomputed, or is dropped if only whitespace
    remains. Other rows are unchanged, including those with null or empty text. The first occurrence
    is in the lowest ``doc_id``. Duplicate rows count as one document and all get the same result.
    """
    deduped_df = dedup_lines(pack_rows(docs, "doc_id", "text"), keep_first=True)
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_dropped") == 0
    filtered_df = deduped_df.filter(
        is_unchanged | F.col("text").rlike(f"[^{WHITESPACE}]")
    )
    return unpack_rows(
        filtered_df.withColumn(
            "row", F.when(is_unchanged, F.col("row")).otherwise(updated_row)
        )
    )


def remove_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group of documents sharing 80% of their 5-word shingles.

    Duplicate rows are removed, and texts without words are never grouped. Configure shorter
    shingles in ``similarity`` to also detect more heavily edited near-duplicates.
    """
    return drop_near_duplicates(docs, similarity)


def remove_benchmark_leaks(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any item in the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, max_index_bytes=max_index_bytes)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token count, ``token_ids`` and the decoded text's SHA-256 hash.

    Null or empty text yields no tokens. Duplicate rows are preserved; other columns are dropped.
    """
    return bpe.round_trip(docs, load_tokenizer()).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    settings: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    ``settings`` holds extra kwargs per stage, e.g. ``{"language_id": {"languages": ["en"]}}``.
    """
    docs = read_table(spark, sf_dir, "documents")
    settings = settings or {}
    if unknown_stages := settings.keys() - dict(STAGES).keys():
        raise ValueError(f"there is no stage {', '.join(sorted(unknown_stages))}")
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir, **settings.get(name, {})), name
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the token ids; a rerun adds a new version"
    )
    parser.add_argument(
        "--languages", nargs="+", help="the languages to keep (default: all known)"
    )
    parser.add_argument(
        "--shingle-words", type=int, default=SimilarityConfig.shingle_words
    )
    parser.add_argument("--max-index-bytes", type=int, default=MAX_INDEX_BYTES)
    args = parser.parse_args()
    settings = {
        "language_id": {"languages": args.languages},
        "near_dedup": {"similarity": SimilarityConfig(args.shingle_words)},
        "decontamination": {"max_index_bytes": args.max_index_bytes},
    }
    tokens_df = run(get_session(), args.tables, settings)
    print(f"Wrote {write_table(tokens_df, args.output).latest()}")


if __name__ == "__main__":
    main()
