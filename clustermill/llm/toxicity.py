"""Score documents for toxicity with gradient-boosted trees and isotonic calibration."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustermill.llm.documents import (
    make_batch_function,
    materialize_to_parquet,
    unpack_rows,
    sanitize_text,
    with_computed_columns,
    pack_rows,
)
from clustermill.llm.toxicity_features import FeatureExtractor, count_terms
from clustermill.session import checkpoint, materialize, create_small_df

SAMPLE_SIZE = 20_000
N_TREES = 20

# Significance threshold for lexicon terms: a skew this strong towards toxic texts occurs by chance
# about once in e**12.
_MIN_LOG_LIKELIHOOD_RATIO = 12.0

# Cap on a term's frequency within a single text.
_MAX_REPEATS = 3

_VOTES_PER_TEXT = 2
_CALIBRATION_FOLDS = 4
_ROWS_PER_TASK = 5_000


class ToxicityModel(NamedTuple):
    """The learned lexicon, trees and calibration. Fitting trees requires labels of both classes."""

    lexicon: list[str]
    toxic_share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    n_trees: int = N_TREES,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

    Samples at most ``sample_size`` labelled documents by a hash of the id. Three quarters of them
    are used to mine the lexicon and fit the trees, and the rest are held out for calibration. The
    lexicon has at most two terms per toxic document, and no other size limit.

    Labels with a null in either column, or without a matching document, are ignored. An id with
    conflicting labels is treated as toxic, and identical texts are deduplicated.
    """
    sample_df = materialize_to_parquet(
        _sample_labelled_docs(docs, labels, sample_size, seed), "toxicity-sample"
    )
    n_rows, toxic_rate = sample_df.agg(F.count("*"), F.avg("label")).first()
    if toxic_rate in (None, 0, 1):
        return ToxicityModel([], toxic_rate or 0.0)
    is_holdout = F.pmod("text_hash", F.lit(_CALIBRATION_FOLDS)) == 0
    lexicon = _mine_lexicon(sample_df.filter(~is_holdout))
    features_df = _with_features(sample_df, lexicon).select(
        "text_hash", "label", "features"
    )
    # Fix the partitioning and row order to make training reproducible.
    features_df = features_df.repartition(n_rows // _ROWS_PER_TASK + 1, "text_hash")
    features_df = checkpoint(features_df.sortWithinPartitions("text_hash"))
    train_df = features_df.filter(~is_holdout)
    if train_df.isEmpty():
        return ToxicityModel(lexicon, toxic_rate)
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=3, maxBins=128, stepSize=0.2, seed=seed
    )
    gbt_model = gbt.fit(train_df)
    # Add both endpoints so the calibration is defined for scores the holdout set does not cover.
    endpoints_df = create_small_df(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    holdout_df = _with_raw_score(features_df.filter(is_holdout), gbt_model).select(
        "raw_score", "label"
    )
    isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
    return ToxicityModel(
        lexicon,
        toxic_rate,
        gbt_model,
        isotonic.fit(holdout_df.unionByName(endpoints_df)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (the toxicity probability) and ``predicted``, without a shuffle.

    ``predicted`` is 1 when the score is at least 0.5. Only the text is read, and null is scored as
    an empty string. A model without trees scores every text with the toxic rate of its labels, or 0
    if there were none. Duplicate rows, null ids and other columns pass through.
    """
    if model.trees is None:
        scored_df = pack_rows(docs).withColumn("score", F.lit(model.toxic_share))
    else:
        features_df = _with_features(pack_rows(docs, "text"), model.lexicon)
        scored_df = model.calibration.transform(
            _with_raw_score(features_df, model.trees)
        )
    return unpack_rows(
        scored_df.withColumn("predicted", F.expr("int(score >= 0.5)")),
        "score",
        "predicted",
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    labels_df = labels.selectExpr("doc_id", "int(toxic) AS label")
    labels_df = labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    labels_df = labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    labels_df = labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    labels_df = materialize_to_parquet(
        labels_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")),
        "toxicity-labels",
    )
    # Downsample first so the top-k does not merge ``sample_size`` rows from every partition.
    downsampled_df = labels_df.filter(
        F.col("draw") / 2.0**64 + 0.5
        <= (2 * sample_size + 100) / max(labels_df.count(), 1)
    )
    sample_df = materialize(
        downsampled_df.orderBy("draw").limit(sample_size).drop("draw"), values_per_row=2
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.join(
        F.broadcast(sample_df) if sample_df.isLocal() else sample_df, "doc_id"
    )
    deduplicated_df = texts_df.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated_df.groupBy(F.xxhash64("text").alias("text_hash")).agg(
        F.first("text").alias("text"), F.max("label").alias("label")
    )


def _mine_lexicon(sample_df: DataFrame) -> list[str]:
    """Return the words and stems that are most predictive of toxicity.

    Each term is scored by the log-likelihood ratio of its toxic rate against the base rate of all
    terms. Each toxic text votes for its top-scoring terms, which excludes words that merely
    co-occur with toxic ones.
    """

    def extract_weighted_terms(text: str) -> tuple[list[str], list[int]]:
        counts = count_terms(text)
        return list(counts), [min(count, _MAX_REPEATS) for count in counts.values()]

    def explode_terms(texts_df: DataFrame) -> DataFrame:
        schema = "term array<string>, weight array<int>"
        terms_df = with_computed_columns(
            texts_df, F.col("text"), make_batch_function(extract_weighted_terms), schema
        )
        return terms_df.selectExpr(
            "text_hash", "label", "inline(arrays_zip(term, weight))"
        )

    term_counts_df = (
        explode_terms(sample_df)
        .groupBy("term")
        .agg(
            F.expr("sum(weight * label) AS toxic"),
            F.expr("sum(weight * (1 - label)) AS clean"),
        )
    )
    term_counts_df = materialize_to_parquet(term_counts_df, "toxicity-terms")
    (base_rate,) = term_counts_df.selectExpr("sum(toxic) / sum(toxic + clean)").first()
    if base_rate in (None, 0, 1):
        return []
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    toxic_rate = F.expr("toxic / (toxic + clean)")
    llr = n_toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
        n_clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates_df = term_counts_df.filter(
        (toxic_rate > (1 + base_rate) / 2) & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    rank_window = Window.partitionBy("text_hash").orderBy(F.desc("best"))
    votes_df = (
        explode_terms(sample_df.filter("label = 1"))
        .join(candidates_df.select("term", llr.alias("evidence")), "term")
        # Treat terms with the same prefix as variants of one word, which share a single vote.
        .groupBy("text_hash", F.substring("term", 1, 4))
        .agg(F.expr("max(struct(evidence, term)) AS best"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _VOTES_PER_TEXT)
        .select("best.term")
    )
    return sorted(row.term for row in votes_df.distinct().collect())


def _with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    extractor = FeatureExtractor(lexicon)
    extract_features = make_batch_function(
        lambda text: (list(extractor.measure(text)),)
    )
    features_df = with_computed_columns(
        docs, sanitize_text(), extract_features, "features array<double>"
    )
    return features_df.withColumn("features", array_to_vector(F.col("features")))


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "raw_score", vector_to_array(F.col("probability"))[1]
    )
