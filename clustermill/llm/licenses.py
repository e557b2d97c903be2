"""License phrase and notice detection by diagonal voting, using only DataFrame operations.

Each word n-gram is hashed and joined to an index of template n-grams. A hit votes for a *diagonal*:
its position in the text minus its offset in the template. All hits of a verbatim copy fall on one
diagonal, and each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals
are therefore merged into bands, and the words in each resulting span are verified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clustermill.llm.documents import WORD_PATTERN, ascii_lower, sanitize_text
from clustermill.llm.license_templates import TEMPLATES, Template
from clustermill.session import materialize, create_small_df

NGRAM_SIZE = 3

# Including the input partition ID keeps heavily duplicated rows from skewing a single task.
_DOCUMENT_COLUMNS = ("split", "doc_id", "text_hash", "n_words")
_TEMPLATE_COLUMNS = (
    "template_no",
    "label",
    "min_score",
    "template_words",
    "gram_words",
)

# Sentinel position emitted for every input row. It matches nothing but keeps the row in the output.
_ROW_SENTINEL = -1

# Row size of the template n-gram index, in 8-byte values.
_VALUES_PER_NGRAM = 24

# Folds over a span's verified n-grams in text order and counts the words they cover.
# N-grams that do not also advance the template offset are skipped.
_ALIGNMENT_EXPR = """aggregate(
    grams,
    named_struct('position', grams[0].position, 'offset', grams[0].offset, 'matched', gram_words),
    (last, gram) -> IF(
        gram.position > last.position AND gram.offset > last.offset,
        named_struct('position', gram.position, 'offset', gram.offset, 'matched', last.matched
            + least(gram_words, gram.position - last.position, gram.offset - last.offset)),
        last))"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by start position) for each row.

    Each match has a zero-based ``first_word``, an exclusive ``end_word``, its template's
    ``template_no`` and ``label``, and a ``score``: the number of matched words divided by the span
    or template length, whichever is greater. Matching ignores punctuation, whitespace and ASCII
    case. Matches may overlap.

    Null or empty texts have no words and no matches. Duplicate rows are preserved, IDs may be null
    or non-unique, and other columns are not read. Texts are scanned once and are not shuffled. If
    the templates are too large to broadcast (about 170,000 words), the text n-grams are shuffled.
    """
    index = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    sizes = sorted(size for (size,) in index.select("gram_words").distinct().collect())
    spans = _verify_matches(
        _merge_diagonals(
            _find_diagonal_hits(
                _explode_text_ngrams(docs, sizes or [ngram_size]), index
            )
        )
    )
    match = F.struct("first_word", "end_word", "template_no", "label", "score")
    per_document = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.when(F.expr("score >= min_score"), match))).alias(
            "matches"
        ),
        F.sum("n_rows").alias("n_rows"),
    )
    with_duplicates = per_document.select(
        "*", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.select("doc_id", F.col("n_words").cast("bigint"), "matches")


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD_PATTERN), 0)


def _ngram_hash(start_col: str, max_ngram_size: int) -> Column:
    # xxhash64 ignores null inputs, so padding shorter n-grams with nulls does not affect the hash.
    word_exprs = (
        f"IF({i} < gram_words, get(words, {start_col} + {i}), NULL)"
        for i in range(max_ngram_size)
    )
    return F.xxhash64("gram_words", *map(F.expr, word_exprs))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], max_ngram_size: int
) -> DataFrame:
    """Return one row per template n-gram. A template with fewer than n words is a single n-gram."""
    if max_ngram_size < 1 or not all(
        0 < template.min_score <= 1 for template in templates
    ):
        raise ValueError(
            "gram_words must be positive, and each min_score above 0 and at most 1"
        )
    rows = ((template_no, *template) for template_no, template in enumerate(templates))
    ngrams = (
        create_small_df(
            spark, rows, "template_no int, label string, text string, min_score double"
        )
        .withColumn("words", _words())
        .withColumn("template_words", F.size("words"))
        .filter("template_words > 0")
        .withColumn("gram_words", F.least("template_words", F.lit(max_ngram_size)))
        .withColumn(
            "offset", F.expr("explode(sequence(0, template_words - gram_words))")
        )
        .withColumn("gram_hash", _ngram_hash("offset", max_ngram_size))
        .selectExpr(
            *_TEMPLATE_COLUMNS,
            "offset",
            "gram_hash",
            "slice(words, offset + 1, gram_words) gram",
        )
    )
    return materialize(ngrams, _VALUES_PER_NGRAM)


def _explode_text_ngrams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per n-gram ``position`` and ``length``, with the full ``words`` array."""
    key_cols = (
        F.spark_partition_id().alias("split"),
        "doc_id",
        F.expr("xxhash64(text) text_hash"),
    )
    return (
        docs.select(*key_cols, _words().alias("words"))
        .withColumn(
            "position", F.expr(f"explode(sequence({_ROW_SENTINEL}, size(words) - 1))")
        )
        .withColumn("gram_words", F.explode(F.lit(sizes)))
        .withColumn("gram_hash", _ngram_hash("position", sizes[-1]))
        .withColumn(
            "is_mark", F.expr(f"position = {_ROW_SENTINEL} AND gram_words = {sizes[0]}")
        )
        .withColumnRenamed("gram_words", "length")
    )


def _find_diagonal_hits(ngrams: DataFrame, index: DataFrame) -> DataFrame:
    """Group index hits by diagonal, comparing the actual words to rule out hash collisions."""

    def extract_ngram_words(df: DataFrame) -> DataFrame:
        ngram_expr = (
            "IF(position < 0, NULL, slice(words, position + 1, length)) AS seen"
        )
        return df.selectExpr("* EXCEPT (words)", "size(words) AS n_words", ngram_expr)

    if index.isLocal():
        joined = ngrams.join(F.broadcast(index), "gram_hash", "left")
        hits = extract_ngram_words(joined.filter("is_mark OR gram IS NOT NULL"))
    else:
        # Slice before the join to avoid shuffling the full text with every n-gram.
        hits = extract_ngram_words(ngrams).join(index, "gram_hash", "left")
    hits = hits.filter("is_mark OR seen = gram").selectExpr(
        "*", "position - offset AS diagonal"
    )
    # The collected set is bounded: a diagonal has at most one n-gram per template word.
    return hits.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal").agg(
        F.collect_set(F.struct("position", "offset")).alias("grams"),
        F.count_if("is_mark").alias("n_rows"),
    )


def _merge_diagonals(diagonal_hits: DataFrame) -> DataFrame:
    """Merge diagonals whose gap is within the number of mismatched words the template allows."""
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template_no").orderBy(
        "diagonal"
    )
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    starts_band = gap > F.expr("template_words * (1 - min_score)")
    return (
        diagonal_hits.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("band", F.count_if(starts_band).over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(
            F.expr("sort_array(flatten(collect_list(grams))) grams"),
            F.expr("sum(n_rows) n_rows"),
        )
    )


def _verify_matches(bands: DataFrame) -> DataFrame:
    max_length_expr = "greatest(template_words, end_word - first_word)"
    return (
        bands.withColumn("alignment", F.expr(_ALIGNMENT_EXPR))
        .selectExpr(
            "*",
            "grams[0].position first_word",
            "alignment.position + gram_words end_word",
        )
        .selectExpr("*", f"alignment.matched / {max_length_expr} AS score")
    )
