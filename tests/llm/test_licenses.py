"""Tests for license scanning: comparison with a brute-force phrase search, and reworded notices."""

import random

import pytest

from clustermill import session
from clustermill.llm.license_templates import (
    KEY_PHRASES,
    LICENSE_NAMES,
    NOTICES,
    Template,
)
from clustermill.llm.licenses import scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)

PHRASES = (
    *KEY_PHRASES,
    *LICENSE_NAMES,
    Template("one", "Copyleft"),
    Template("by", "by by by by"),
)

MIT_NOTICE = next(notice for notice in NOTICES if notice.label == "mit")


def brute_force_license_matches(rows):
    for doc_id, text in rows:
        words, matches = split_words(text), []
        for template_idx, template in enumerate(PHRASES):
            phrase = split_words(template.text)
            starts = (
                i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            )
            matches += [
                (i, i + len(phrase), template_idx, template.label, 1.0) for i in starts
            ]
        yield doc_id, len(words), sorted(matches)


def collect_matches(spark, texts, templates):
    rows = scan_licenses(make_documents_df(spark, texts), templates).collect()
    return [row.matches for row in sorted(rows)]


@pytest.mark.parametrize("gram_words", [2, 3])
def test_finds_all_phrase_occurrences(spark, gram_words):
    rng = random.Random(gram_words)
    fragments = "CC by by BY-NC all rights reserved. general public License MIT é copyleft".split()
    fragments += [
        "All Rights\nReserved",
        "GNU General-Public License, version 3",
        "cc bÿ",
        "ccby",
    ]
    rows = [
        (i + 10, " ".join(rng.choices(fragments, k=rng.randrange(60))))
        for i in range(100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "cc by cc by"),
        (None, "cc by cc by"),
        (5, LONG_TEXT + " CC BY"),
    ]
    rows += [(6, "by " * 9), (6, "copyleft"), (7, "general public")]
    result = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), PHRASES, gram_words
    )
    assert to_multiset(result) == to_multiset(brute_force_license_matches(rows))


def test_long_text_matches_brute_force_without_broadcasting_templates(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 0)
    rows = [*EDGE_CASE_ROWS, (5, f"cc by {LONG_TEXT} MIT License")]
    with session.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(
            scan_licenses(make_documents_df(spark, rows), PHRASES)
        ) == to_multiset(brute_force_license_matches(rows))


def test_reworded_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    n_words = len(split_words(MIT_NOTICE.text))
    reworded = MIT_NOTICE.text.replace("person", "natural or legal person").replace(
        "associated", ""
    )
    texts = [
        f"Intro words. {MIT_NOTICE.text}",
        f"Intro. {reworded} and so on",
        f"{MIT_NOTICE.text} {MIT_NOTICE.text}",
    ]
    (exact_match,), (fuzzy_match,), repeated_matches = collect_matches(
        spark, texts, [MIT_NOTICE]
    )
    assert (exact_match.first_word, exact_match.end_word, exact_match.score) == (
        2,
        2 + n_words,
        1,
    )
    assert (fuzzy_match.first_word, fuzzy_match.end_word) == (1, 1 + n_words + 2)
    assert fuzzy_match.score == pytest.approx((n_words - 1) / (n_words + 2))
    assert [match.first_word for match in repeated_matches] == [0, n_words]


def test_scattered_or_reordered_notice_fragments_do_not_match(spark):
    words = split_words(MIT_NOTICE.text)
    fragments = [" ".join(words[i : i + 5]) for i in range(0, len(words), 5)]
    texts = [
        (" filler" * 20 + " ").join(fragments),
        " ".join(reversed(fragments)),
        " ".join(fragments[:2]),
    ]
    assert collect_matches(spark, texts, [MIT_NOTICE]) == [[], [], []]


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert collect_matches(spark, ["cc by", None], [Template("blank", "...")]) == [
        [],
        [],
    ]
