"""Test homomorphic fingerprints: computed values, incremental updates and similarity."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from clustermill.llm import fingerprints as fp
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)


def compute_lane_sums(text, lanes):
    paragraphs = filter(None, (text or "").split("\n"))
    hashes = (
        hashlib.shake_128(paragraph.encode()).digest(2 * lanes)
        for paragraph in paragraphs
    )
    vectors = [struct.unpack(f"<{lanes}h", digest) for digest in hashes]
    return [sum(vector[lane] for vector in vectors) for lane in range(lanes)]


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def of(text):
    return fp.fingerprint(F.lit(text))


def test_edge_case_fingerprints_equal_sum_of_paragraph_vectors(spark):
    result_df = fp.add_fingerprints(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), lanes=8
    )
    expected = [(doc_id, compute_lane_sums(text, 8)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(result_df.select("doc_id", "fingerprint")) == to_multiset(
        expected
    )
    assert_only_replaced(result_df, "fingerprint")
    assert fp.add_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_checksum_ignores_paragraph_order_but_not_count_or_case(spark):
    texts = ["one\ntwo\none", "two\n\none\none\n", "one\ntwo", "one\ntwo\nOne"]
    original, reordered, deduplicated, case_changed = evaluate(
        spark, *(fp.checksum(of(text)) for text in texts)
    )
    assert original == reordered
    assert len({original, deduplicated, case_changed}) == 3


def test_incremental_insert_and_delete_match_full_recompute(spark):
    edited = fp.insert(fp.delete(of("one\ntwo\nthree"), of("two")), of("four\nfive"))
    incremental, recomputed = evaluate(spark, edited, of("one\nthree\nfour\nfive"))
    assert incremental == recomputed


def test_sums_stay_homomorphic_on_overflow(spark):
    half, whole = (
        fp.fingerprint(F.repeat(F.lit("x\n"), n)) for n in (100_000, 200_000)
    )
    columns = fp.insert(half, half), whole, fp.delete(whole, half), half
    doubled, expected_whole, halved, expected_half = evaluate(spark, *columns)
    assert (doubled, halved) == (expected_whole, expected_half)


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def fingerprint_paragraphs(start):
        return of("\n".join(f"paragraph {i}" for i in range(start, start + 40)))

    pairs = [
        (fingerprint_paragraphs(0), fingerprint_paragraphs(shift))
        for shift in (0, 10, 20, 40)
    ]
    pairs += [(of(""), of("\n")), (of(""), fingerprint_paragraphs(0))]
    *scores, both_empty, one_empty = evaluate(
        spark, *(fp.fingerprint_similarity(a, b) for a, b in pairs)
    )
    assert scores == pytest.approx([1, 0.75, 0.5, 0], abs=0.15)
    assert (scores[0], both_empty, one_empty) == (1, 1, 0)
