"""Tests for line deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from clustermill.llm import line_dedup
from clustermill.llm.documents import WHITESPACE
from clustermill.llm.line_dedup import apply_bitmaps, dedup_lines, build_keep_bitmaps
from clustermill.operators import skew
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    lower,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, min_documents, keep_first=False):
    def normalize_lines(text):
        return [line.strip(WHITESPACE) for line in lower(text).split("\n")]

    docs_by_key = defaultdict(set)
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        for position, key in enumerate(normalize_lines(text)):
            docs_by_key[key].add((doc_id, text))
            occurrences[key].append((doc_id is None, doc_id or 0, position))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            lines[position]
            for position, key in enumerate(normalize_lines(text))
            if not key
            or len(docs_by_key[key]) < min_documents
            or (
                keep_first
                and min(occurrences[key]) == (doc_id is None, doc_id or 0, position)
            )
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize(
    "hot_share", [1e-4, 0.05, 2.0], ids=["all hot", "some hot", "none hot"]
)
def test_result_is_independent_of_hot_line_threshold(spark, keep_first, hot_share):
    rng = random.Random(1)
    common_lines = [
        "Menu",
        " menu\t\r",
        "MENU\x0b",
        "École",
        "école",
        "éCOLE",
        "",
        " ",
        "\xa0menu",
    ]

    def generate_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.4
            else f"line {rng.randrange(200)}"
        )

    line_counts = [1, 2, 5, 63, 64, 65, 128, 200] * 5
    rows = [
        (i - 7, "\n".join(generate_line() for _ in range(n_lines)))
        for i, n_lines in enumerate(line_counts)
    ]
    rows += [(None, "Menu\nonly here"), rows[3], (99, "again\n" * 30)]
    docs = make_documents_df(spark, rows)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, 7, keep_first, hot_share))
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_line_dedup(rows, 7, keep_first)
    )


def test_line_with_many_occurrences_is_hot_regardless_of_share(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_PLACES", 20)
    monkeypatch.setattr(line_dedup, "MAX_SHARED_LINES", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 30)
    rows = [(i, f"own {i}\nfooter\nmenu {i % 3}\nrare {i % 9}") for i in range(99)]
    docs = make_documents_df(spark, rows)
    hot_lines = line_dedup._aggregate_hot_lines(
        line_dedup._hash_lines(docs), hot_share=1.0
    )
    assert sorted(row.hot_documents for row in hot_lines.collect()) == [33, 33, 33, 99]
    result = apply_bitmaps(
        docs, build_keep_bitmaps(docs, keep_first=True, hot_share=1.0)
    )
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_line_dedup(rows, 10, keep_first=True)
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, LONG_TEXT[1_000:250_000]),
        (None, "THE SAME ID with another text "),
    ]
    result = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, rows)), min_documents=2
    )
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_line_dedup(rows, 2)
    )
    assert_only_replaced(result, *RESULT_COLUMNS)


def test_drops_lines_in_at_least_ten_documents_by_default(spark):
    texts = [f"own {i}\nin ten" + "\nin nine" * (i > 0) for i in range(10)]
    deduped_texts = [
        row.text
        for row in sorted(dedup_lines(make_documents_df(spark, texts)).collect())
    ]
    assert deduped_texts == [text.replace("\nin ten", "") for text in texts]


def test_bitmaps_store_only_blocks_with_dropped_lines(spark):
    texts = [
        "\n".join("shared" if i == 130 else f"{i}" for i in range(500)),
        "shared",
        "alone",
    ]
    bitmaps = build_keep_bitmaps(
        make_documents_df(spark, texts), min_documents=2
    ).collect()
    assert sorted(list(row.keep_bitmap.items()) for row in bitmaps) == [
        [(0, ~1)],
        [(2, ~4)],
    ]


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
