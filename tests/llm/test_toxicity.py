"""Tests for toxicity scoring on held-out texts. All insults and texts are synthetic."""

import math
import random
import re

import numpy as np
import pytest

from clustermill.llm.toxicity import fit_toxicity_model, score_toxicity
from clustermill.llm.toxicity_features import (
    INSULTS,
    SECOND_PERSON,
    SWEARING,
    THREATS,
    FeatureExtractor,
)
from clustermill.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def generate_corpus(seed, n_rows):
    """Generate labeled texts. Toxic ones contain fake slurs from two stems or a direct insult."""
    rng, rows = random.Random(seed), []
    for doc_id in range(100, 100 + n_rows):
        slurs = " ".join(
            rng.choice(["grux", "grux", "zork"]) + generate_text(rng, 1)
            for _ in range(3)
        )
        toxic = doc_id % 4 == 0
        phrase = rng.choice(
            [slurs, "you are trash"] if toxic else ["", "", "the trash went out"]
        )
        text = f"{generate_text(rng, rng.randrange(40))} {phrase} {generate_text(rng, rng.randrange(40))}"
        rows.append((doc_id, text, int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_corpus(0, 600)
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 0),
        (3, 7),
        (4, 0),
        (99, 1),
        (100, 0),
    ]
    docs_df = make_documents_df(spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS])
    labels_df = make_labels_df(spark, [*(row[::2] for row in rows), *edge_case_labels])
    return fit_toxicity_model(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_features_detect_obfuscation_and_emphasis():
    features = FeatureExtractor(["grux"]).measure(
        "YOU are an 1d10t!!! sooo gruxy, st*pid f.o.o.l"
    )
    assert (features.hits, features.hits_near_second_person) == (2, 2)
    assert features.insult_density == features.learned_density == pytest.approx(1 / 12)
    assert features.exclamation_rate == pytest.approx(3 / 12)
    assert min(features.capital_run_rate, features.masked_letter_rate) > 0
    assert min(features.dotted_letter_rate, features.stretched_letter_rate) > 0
    assert set(FeatureExtractor([]).measure("")) == {0}


def reference_features(text, lexicon):
    normalized = text.lower().translate(str.maketrans("013457@$", "oieastas"))
    words = re.sub(r"[!-/:-@\[-`{-~]", " ", normalized).split()
    n_words = max(len(words), 1)
    n_bytes = max(len(text.encode()), 1)
    builtin_lexicons = (INSULTS, SWEARING, THREATS)
    term_lists = [
        [f"{word}{suffix} " for word in terms for suffix in ("", "s")]
        for terms in builtin_lexicons
    ]
    match_positions = [
        [i for i, word in enumerate(words) if f"{word} ".startswith(tuple(terms))]
        for terms in (*term_lists, lexicon)
    ]
    hits = set().union(*match_positions)
    pronoun_positions = [i for i, word in enumerate(words) if word in SECOND_PERSON]

    def match_rate(pattern, denominator=n_words):
        return len(re.findall(pattern, text)) / denominator

    return [
        math.log(n_words),
        *(len(positions) / n_words for positions in (*match_positions, hits)),
        len(hits),
        max((sum(abs(i - j) <= 50 for j in hits) for i in hits), default=0),
        len(pronoun_positions) / n_words,
        sum(any(abs(i - j) <= 5 for j in pronoun_positions) for i in hits),
        match_rate("[A-Z]", n_bytes),
        match_rate("[A-Z]{3}"),
        match_rate(r"(?![!?@$*#])[!-/:-@\[-`{-~]", n_bytes),
        match_rate("[!?]"),
        match_rate("[a-z][0-9@$*#][a-z]") + match_rate("[a-z][0-9@$*#]{2}[a-z]"),
        match_rate("(?:[.,-][a-z]){2}"),
        match_rate(r"(?i)(?=([a-z])\1\1)"),
    ]


def evaluate_tree(lines, features):
    """Evaluate a decision tree from the lines of its MLlib debug string."""
    if leaf := re.search("Predict: (.*)", lines[0]):
        return float(leaf[1])
    indent, feature_index, threshold = re.match(
        r"( *)If \(feature (\d+) <= (.*)\)", lines[0]
    ).groups()
    else_index = next(
        i for i, line in enumerate(lines) if line.startswith(f"{indent}Else")
    )
    start = 1 if features[int(feature_index)] <= float(threshold) else else_index + 1
    return evaluate_tree(lines[start:], features)


def test_features_and_scores_match_reference_implementation(spark, model):
    rng = random.Random(2)
    tokens = "YOU your 1d10t fools HATE damn sooo gruxa zorky trash f.o.o.l st*pid ?! é".split()
    texts = [
        " ".join(rng.choices(tokens, k=k)) + f" {generate_text(rng, k % 30)}"
        for k in range(120)
    ]
    texts += [row[1] for row in generate_corpus(3, 60)]
    trees = [tree.toDebugString.splitlines()[1:] for tree in model.trees.trees]
    calibration_curve = (
        model.calibration.boundaries.toArray(),
        model.calibration.predictions.toArray(),
    )
    weights = model.trees.treeWeights
    for row in score_toxicity(make_documents_df(spark, texts), model).collect():
        features = reference_features(row.text, model.lexicon)
        assert FeatureExtractor(model.lexicon).measure(row.text) == pytest.approx(
            features
        )
        margin = np.dot(weights, [evaluate_tree(lines, features) for lines in trees])
        assert row.score == pytest.approx(
            np.interp(1 / (1 + math.exp(-2 * margin)), *calibration_curve)
        )


def test_calibration_rows_do_not_leak_into_lexicon(spark):
    rows = [(i, ["kalo ", "grux ", "zork "][i % 3] * 3 + str(i)) for i in range(900)]
    # Keep one slur only in the training split and the other only in the calibration split.
    is_calibration = "pmod(xxhash64(text), 4) = 0"
    docs_df = make_documents_df(spark, rows).filter(
        f"doc_id % 3 = 0 OR (doc_id % 3 = 2) = ({is_calibration})"
    )
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [(i, min(i % 3, 1)) for i, _ in rows]), n_trees=1
    )
    assert {term.strip() for term in model.lexicon} == {"grux"}


def test_lexicon_learns_stems_of_unseen_words(model):
    assert {"grux", "zork"} <= set(model.lexicon)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    rows = generate_corpus(1, 400)
    scored = sorted(
        score_toxicity(
            make_documents_df(spark, [row[:2] for row in rows]), model
        ).collect()
    )
    assert (
        sum(
            actual.predicted == row[2] for actual, row in zip(scored, rows, strict=True)
        )
        >= 392
    )
    assert sum(row.score for row in scored) == pytest.approx(100, abs=8)


def test_scores_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    rows = scored_df.collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert_only_replaced(scored_df, "score", "predicted")
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1), (0, 0), (1, 1)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, ["one text", "another", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert to_multiset(scored_df.select("score", "predicted")) == to_multiset(
        [(score, score)] * 3
    )


def test_two_labeled_rows_produce_valid_scores(spark):
    docs_df = make_documents_df(spark, ["you idiot", ""])
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [(0, 1), (1, 0)]), n_trees=2
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
