"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.randomness import uniform
from clustermill.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    pad_windows,
    train_network,
)
from clustermill.llm.documents import (
    unpack_rows,
    sanitize_text,
    with_computed_columns,
    pack_rows,
)
from clustermill.llm.language_noise import generate_noise_windows
from clustermill.session import create_small_df

UNDETERMINED = "und"

SAMPLE_WINDOWS = 40_000
TRAINING_STEPS = 1_500
MAX_LANGUAGES = 1_000
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    """A classifier with one class per language plus a noise class.

    ``network`` is None if ``languages`` is empty.
    """

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled_docs: DataFrame,
    sample_windows: int = SAMPLE_WINDOWS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with null ``lang`` or no letters.

    Collects at most ``sample_windows`` distinct 128-byte windows for training. The sample is
    stratified: each language gets an equal quota, filled with the lowest-hash windows from anywhere
    in its texts. The model is therefore independent of row order and duplicate texts, and covers
    every language. Raises ``ValueError`` if the number of languages exceeds ``max_languages`` or
    ``sample_windows``.
    """
    sample = _sample_training_windows(
        labelled_docs, sample_windows, min(max_languages, sample_windows), seed
    )
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    # Oversample languages with few windows to balance the classes.
    class_indices = [np.flatnonzero(labels == label) for label in range(len(languages))]
    balanced_indices = np.concatenate(
        [np.resize(idx, max(map(len, class_indices))) for idx in class_indices]
    )
    windows = sample["piece"].take(balanced_indices).to_pylist()
    noise = generate_noise_windows(windows, max(len(windows) // 3, 1), seed)
    padded_windows = pad_windows(_augment_by_truncation(windows, seed) + noise)
    labels = np.append(labels[balanced_indices], [len(languages)] * len(noise))
    network = train_network(padded_windows, labels, len(languages) + 1, steps, seed)
    return LanguageModel(list(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1) using only ``text``, without a shuffle.

    The score is the language's probability averaged over the text's windows, weighted by window
    length. Text that resembles no known language still gets the most likely one, with a score near
    0. Ties go to the first language in sorted order. Null texts and texts without letters get
    ``und`` and a score of 0, as do all texts if the model has no languages. Duplicate rows, null
    IDs and other columns are preserved.
    """
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, sanitize_text(), lambda texts: _predict(model, texts), schema
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter ``docs`` to rows predicted as one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages; passing an
    unknown one raises ``ValueError``. A model with no languages cannot score texts, so only texts
    without letters are dropped.
    """
    target_languages = model.languages if languages is None else list(languages)
    if unknown := set(target_languages) - set(model.languages):
        raise ValueError(f"the model does not know {', '.join(sorted(unknown))}")
    if model.network is None:
        return docs.filter(sanitize_text().rlike(_LETTER_PATTERN))
    scored = identify_language(pack_rows(docs, "text"), model)
    return unpack_rows(
        scored.filter(
            F.col("lang_pred").isin(target_languages) & (F.col("score") >= min_score)
        )
    )


def _sample_training_windows(
    labelled_docs: DataFrame, n_windows: int, max_languages: int, seed: int
) -> pa.Table:
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & sanitize_text().rlike(_LETTER_PATTERN)
    ).select(F.col("lang").cast("string"), sanitize_text().cast("binary").alias("data"))
    windows = texts.selectExpr(
        "*", f"explode(sequence(1, length(data), {WINDOW_BYTES})) AS start"
    )
    windows = windows.selectExpr(
        "lang", f"substring(data, start, {WINDOW_BYTES}) AS piece"
    )
    counts = windows.groupBy("lang").agg(F.approx_count_distinct("piece"))
    counts = counts.limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    quota = n_windows // max(len(counts), 1)
    # Downsample first, with ample margin over the quota, so that few windows are shuffled.
    rates = ((lang, (1.5 * quota + 100) / n_distinct) for lang, n_distinct in counts)
    rates = create_small_df(texts.sparkSession, rates, "lang string, rate double")
    uniform_expr = uniform("piece", seed)
    return (
        windows.join(F.broadcast(rates), "lang")
        .filter(f"{uniform_expr} < rate")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY lang ORDER BY {uniform_expr}, piece) AS place",
        )
        .filter(f"place <= {quota}")
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _augment_by_truncation(windows: list[bytes], seed: int) -> list[bytes]:
    """Truncate every fourth window so that the network also learns to classify short texts."""
    rng = np.random.default_rng(seed)
    return [
        window if index % 4 else window[: rng.integers(4, WINDOW_BYTES // 2)]
        for index, window in enumerate(windows, 1)
    ]


def _predict(model: LanguageModel, texts: pa.Array) -> Iterator[tuple[str, float]]:
    texts = texts.to_pylist()
    if model.network is None:
        yield from [(UNDETERMINED, 0.0)] * len(texts)
        return
    windows_by_text = [split_into_windows(text.encode()) for text in texts]
    windows = [window for text_windows in windows_by_text for window in text_windows]
    lengths = np.array([len(window) for window in windows])
    weighted_probs = (
        model.network.probabilities(pad_windows(windows)) * lengths[:, None]
    )
    scores_by_text = np.add.reduceat(
        weighted_probs, np.cumsum([0, *map(len, windows_by_text[:-1])])
    )
    for text, scores in zip(texts, scores_by_text, strict=True):
        if any(map(str.isalpha, text)):
            yield model.languages[scores[:-1].argmax()], scores[
                :-1
            ].max() / scores.sum()
        else:
            yield UNDETERMINED, 0.0
