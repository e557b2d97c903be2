"""Test benchmark decontamination against a brute-force sliding-window n-gram search."""

import pickle
import random
import re
from itertools import groupby

import numpy as np
import pytest

from clustermill.llm import decontamination
from clustermill.llm.decontamination import drop_contaminated, find_contamination
from clustermill.llm.documents import WORD_PATTERN
from clustermill.llm.phrase_automaton import PhraseAutomaton
from clustermill.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    lower,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated")

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (None, "WITHOUT an"),
    (10, "word for word"),
    (10, "word for word"),
    (9, "word"),
    (3, "😀 中文, end"),
    (4, "école"),
    (5, "line 8000 of a very long text word184 and more line 8001"),
]


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items, window):
    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, ids_by_ngram))
    for doc_id, text in rows:
        word_matches, words = list(re.finditer(WORD_PATTERN, lower(text))), split_words(
            text
        )
        hits, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ids_by_ngram:
                    hits.update(range(start, start + size))
                    matched_ids |= ids_by_ngram[ngram]
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hits.__contains__)
            if is_hit
        ]
        spans = [
            (r[0], r[-1] + 1, word_matches[r[0]].start(), word_matches[r[-1]].end())
            for r in runs
        ]
        yield doc_id, len(words), len(hits), spans, sorted(
            map(str, matched_ids - {None})
        ), bool(hits)


@pytest.mark.parametrize("window", [1, 2, 4, 10, 30])
def test_finds_all_overlapping_ngrams_with_small_vocabulary(spark, window):
    rng = random.Random(window)

    def random_text(n_words):
        words = rng.choices(["a", "B", "b", "é", "É", "c7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (item_id, random_text(rng.choice([3, 3, 4, 6, 12, 25])))
        for item_id in range(30)
    ]
    texts = (
        random_text(rng.randrange(90)) + rng.choice(items)[1][2:] + random_text(i % 3)
        for i in range(80)
    )
    rows = list(enumerate(texts))
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_contamination(rows, items, window)
    )


def test_edge_case_rows_and_items_match_brute_force(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result_df = find_contamination(docs_df, make_benchmark_df(spark, EDGE_CASE_ITEMS))
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_contamination(EDGE_CASE_ROWS, EDGE_CASE_ITEMS, 10)
    )
    assert_only_replaced(result_df, *RESULT_COLUMNS)


def test_automaton_finds_all_ngrams_and_their_offsets():
    rng = random.Random(0)
    for _ in range(300):
        window, words, ngrams = rng.randint(1, 6), [0], []
        for length in rng.choices(range(12), k=rng.randint(0, 6)):
            size = min(length, window)
            ngrams += [
                (len(words) + i, size) for i in range(length - size + 1) if length
            ]
            words += [*rng.choices([1, 1, 2, 3], k=length), 0]
        text, automaton = rng.choices(words, k=150), PhraseAutomaton(
            np.array(words), window
        )
        matches = [
            (last_pos, size, offset)
            for last_pos, size, state in zip(
                *automaton.scan(np.array(text)), strict=True
            )
            for offset in automaton.places_of(np.array([state]))
        ]
        assert sorted(matches) == sorted(
            (end - 1, size, offset)
            for offset, size in ngrams
            for end in range(size, len(text) + 1)
            if text[end - size : end] == words[offset : offset + size]
        )


def test_32_mib_benchmark_uses_one_compact_automaton_and_single_scan(
    spark, monkeypatch, capsys
):
    word_expr = (
        "conv(string(pmod(hash(id, n), 1 + pmod(hash(n, id), 200000)) * 7919), 10, 36)"
    )
    text_expr = f"array_join(transform(sequence(1, 60), n -> {word_expr}), ' ') AS text"
    items_df = spark.range(84_000).selectExpr("id AS item_id", text_expr)
    assert items_df.selectExpr("sum(length(text))").first()[0] > 32 << 20
    sampled_items = items_df.filter("item_id % 1000 = 999").collect()
    rows = [
        (i, f"So {text[i : 4 * i]} and {text[:30]}")
        for i, (_, text) in enumerate(sampled_items)
    ]

    pickled_sizes = []
    original_share = decontamination.share
    monkeypatch.setattr(
        decontamination,
        "share",
        lambda *args: pickled_sizes.append(len(pickle.dumps(args[1])))
        or original_share(*args),
    )
    result_df = find_contamination(make_documents_df(spark, rows).coalesce(1), items_df)
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_contamination(rows, sampled_items, 10)
    )
    assert len(pickled_sizes) == 1 and pickled_sizes[0] < 4 * (32 << 20)
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("Scan"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_rejects_benchmark_exceeding_max_index_bytes(spark):
    with pytest.raises(ValueError, match="max_index_bytes"):
        drop_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, EDGE_CASE_ITEMS),
            max_index_bytes=500,
        )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(
        spark, ["ends with alpha", "beta starts this"]
    ).coalesce(1)
    assert (
        drop_contaminated(
            docs_df, make_benchmark_df(spark, [(1, "alpha beta")])
        ).count()
        == 2
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "Word for word!")])
    )
    assert to_multiset(clean_df) == to_multiset(
        docs_df.filter("NOT coalesce(text, '') LIKE 'Said%'")
    )


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = find_contamination(docs_df, make_benchmark_df(spark, []))
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_contamination(EDGE_CASE_ROWS, [], 10)
    )
    assert find_contamination(
        docs_df.limit(0), make_benchmark_df(spark, EDGE_CASE_ITEMS)
    ).isEmpty()
