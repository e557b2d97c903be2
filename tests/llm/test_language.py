"""Tests for language identification: network gradients and accuracy on held-out texts."""

import math
import random
import string

import numpy as np
import pytest

from clustermill.llm import byte_network
from clustermill.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from clustermill.llm.language_noise import generate_noise_windows
from clustermill.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "front": "ka lo mi ne su tra".split(),
    "back": "akk oll imm enn uss art".split(),
    "wide": "жа ро ми ñé ß 中".split(),
}


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


def generate_corpus(seed, n_rows):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=n_rows)
    return [
        (lang, generate_text(rng, rng.randint(3, 120), SYLLABLES[lang]))
        for lang in languages
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (None, "no language"),
        ("digits", "123 456"),
        ("missing", None),
        ("blank", ""),
    ]
    return with_conflicting_columns(
        make_labelled_df(spark, generate_corpus(0, 400) + invalid_rows)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, sample_windows=600, steps=300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (6, byte_network.WINDOW_BYTES), dtype=np.uint8)
    classes = rng.integers(3, size=6)
    trained = byte_network.train_network(windows, classes, 3, steps=1, seed=0)
    network = byte_network.ByteNetwork(*(param.astype(float) for param in trained))

    def compute_loss(net):
        return -np.log(net.probabilities(windows)[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_delta = compute_loss(
            network._replace(**{name: getattr(network, name) + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 253, 254, 1_000])
def test_windows_cover_every_byte_ngram_of_max_filter_width(length):
    data = random.Random(0).randbytes(length)
    max_width = max(byte_network.FILTER_WIDTHS)
    windows = byte_network.split_into_windows(data)
    assert all(
        any(data[i : i + max_width] in window for window in windows)
        for i in range(length)
    )


def reference_probabilities(network, window):
    """Return the class probabilities for one window using a pure-Python forward pass."""
    embedding, filters, filter_bias, weights, bias = (
        param.tolist() for param in network
    )
    embedded = [
        embedding[byte]
        for byte in window.lower().ljust(byte_network.WINDOW_BYTES, b"\xff")
    ]
    logits = list(bias)
    for channel, channel_bias in enumerate(filter_bias):
        conv_outputs = (
            sum(
                x * w[channel]
                for offset, row in enumerate(filters)
                for x, w in zip(embedded[i + offset], row)
            )
            for i in range(len(embedded) - len(filters) + 1)
        )
        hidden = max(max(conv_outputs) + channel_bias, 0)
        logits = [
            logit + hidden * weight for logit, weight in zip(logits, weights[channel])
        ]
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def test_scores_match_reference_forward_pass(spark, model):
    rng = random.Random(4)
    texts = [
        "Ka",
        "MIOLL ß",
        " ".join(generate_text(rng, 12, syllables) for syllables in SYLLABLES.values()),
    ]
    for row in identify_language(make_documents_df(spark, texts), model).collect():
        windows = byte_network.split_into_windows(row.text.encode())
        window_probs = [
            reference_probabilities(model.network, window) for window in windows
        ]
        *language_probs, _ = np.average(
            window_probs, axis=0, weights=list(map(len, windows))
        )
        assert row.lang_pred == model.languages[np.argmax(language_probs)]
        assert row.score == pytest.approx(max(language_probs), rel=1e-3)


def test_held_out_texts_are_identified(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = identify_language(
        make_labelled_df(spark, generate_corpus(1, 300)), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 297


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 3_000, SYLLABLES['front'])} {generate_text(rng, 9_000, SYLLABLES['back'])}"
    row = identify_language(make_documents_df(spark, [text]), model).first()
    assert (row.lang_pred, row.score) == ("back", pytest.approx(0.8, abs=0.05))


def test_model_is_independent_of_partitioning(training, model):
    refitted = fit_language_model(
        training.repartition(5), sample_windows=600, steps=300
    )
    assert all(map(np.array_equal, refitted.network, model.network))


def test_duplicate_training_rows_do_not_change_model(spark, training):
    def fit_with_copies(n_copies):
        copies_df = spark.range(n_copies).selectExpr(
            "'rare' AS lang", "'ένα μόνο κείμενο' AS text"
        )
        return fit_language_model(
            training.select("lang", "text").union(copies_df), 600, steps=20
        )

    baseline = fit_with_copies(1)
    with_duplicates = fit_with_copies(2_000_000)
    assert "rare" in with_duplicates.languages and all(
        map(np.array_equal, baseline.network, with_duplicates.network)
    )
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(training, max_languages=2)


def test_drops_unseen_scripts_and_random_strings_but_keeps_clean_texts(spark, model):
    rng = random.Random(5)
    alphabets = [
        "ابتثجحخدذرسشصع ",
        "कखगचजटडतदनपबमयरल ",
        "αβγδεζηθικλμ ",
        "q",
        "0123456789abcdef",
    ]
    alphabets += [string.ascii_lowercase + "    ", string.ascii_letters + string.digits]
    noise_df = make_documents_df(
        spark, ["".join(rng.choices(letters, k=500)) for letters in alphabets]
    )
    assert {row.lang_pred for row in identify_language(noise_df, model).collect()} <= {
        *SYLLABLES
    }
    assert drop_unidentified(noise_df, model).isEmpty()
    clean_df = make_labelled_df(spark, generate_corpus(6, 300))
    assert drop_unidentified(clean_df, model).count() >= 297
    filtered_df = drop_unidentified(clean_df, model, languages=["back", "wide"])
    assert {row.lang for row in filtered_df.collect()} == {"back", "wide"}


def test_noise_windows_exclude_real_non_ascii_windows():
    windows = [
        generate_text(random.Random(seed), 5, SYLLABLES["wide"]).encode()
        for seed in range(50)
    ]
    assert not set(generate_noise_windows(windows, 500, seed=0)) & set(windows)


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (5, "12 + 3 = 15 ½ 😀")])
    )
    result = identify_language(docs, model)
    rows = result.select("doc_id", "lang_pred", "score").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    undetermined = [row for row in rows if row.lang_pred not in SYLLABLES]
    assert to_multiset(undetermined) == to_multiset(
        [(doc_id, "und", 0) for doc_id in (1, 2, 3, None, 5)]
    )
    assert_only_replaced(result, "lang_pred", "score")
    assert identify_language(docs.limit(0), model).isEmpty()


def test_drops_mixed_language_and_undetermined_texts(spark, model):
    rng = random.Random(3)
    mixed_text = " ".join(
        generate_text(rng, 300, syllables) for syllables in SYLLABLES.values()
    )
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [generate_text(rng, 30, SYLLABLES["back"]), mixed_text, "42", None]
        )
    )
    assert to_multiset(drop_unidentified(docs, model)) == to_multiset(
        docs.filter("doc_id = 0")
    )


def test_model_without_training_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    docs = make_documents_df(spark, ["words", "42"])
    assert [
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    ] == ["und", "und"]
    assert [row.text for row in drop_unidentified(docs, empty_model).collect()] == [
        "words"
    ]
