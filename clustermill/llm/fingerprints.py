"""Homomorphic fingerprints of the multiset of a document's paragraphs.

Each paragraph (a non-empty line) is hashed to a vector of signed 16-bit lanes, and a fingerprint is
the sum of those vectors modulo 2**32 (Bellare and Micciancio, 1997). Fingerprints are independent
of paragraph order and can be updated incrementally, without reading the other paragraphs. Because
the vectors are random and their sums have headroom before overflowing, the cosine similarity of two
fingerprints also estimates their paragraph overlap.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.llm.documents import sanitize_text

LANES = 256

_MODULUS = 1 << 32
_PARAGRAPH_BATCH_SIZE = 1024


def add_fingerprints(docs: DataFrame, lanes: int = LANES) -> DataFrame:
    """Add or replace ``fingerprint array<int>``, in one pass without a shuffle.

    A null, empty or newline-only text produces all zeros. Texts of any length are hashed in
    bounded batches of paragraphs. Duplicate rows, null ids and other columns pass through.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), lanes))


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text column. Calls in one ``select`` share a Python worker."""

    @F.arrow_udf("array<int>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [_compute_fingerprint(value.as_py(), lanes) for value in texts]
        return pa.array(fingerprints, pa.list_(pa.int32()))

    return fingerprint_udf(sanitize_text(text))


def insert(fingerprint: Column, delta: Column) -> Column:
    """Return ``fingerprint`` after adding the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(
        fingerprint, delta, lambda a, b: _wrap_to_int32(a.cast("bigint") + b)
    )


def delete(fingerprint: Column, delta: Column) -> Column:
    """Return ``fingerprint`` after removing the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(
        fingerprint, delta, lambda a, b: _wrap_to_int32(a.cast("bigint") - b)
    )


def checksum(fingerprint: Column) -> Column:
    """Return the hex SHA-256 of the comma-joined lanes, as a compact value for equality checks."""
    return F.sha2(F.array_join(fingerprint.cast("array<string>"), ","), 256)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two paragraph multisets from their fingerprints.

    Equal fingerprints score exactly 1, and an empty text scores 0 against any other. The standard
    error is at most 1 / sqrt(lanes). Lanes overflow once a paragraph is repeated 65,536 times;
    equality checks still work then, but the estimate is no longer valid.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    cosine = F.try_divide(
        dot(first, second), F.sqrt(dot(first, first) * dot(second, second))
    )
    clipped = F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    return F.when(first == second, 1.0).otherwise(clipped)


def _compute_fingerprint(text: str, lanes: int) -> np.ndarray:
    total = np.zeros(lanes, np.int64)
    for batch in batched(
        Counter(filter(None, text.split("\n"))).items(), _PARAGRAPH_BATCH_SIZE
    ):
        paragraphs, counts = zip(*batch, strict=True)
        hashes = b"".join(
            hashlib.shake_128(p.encode()).digest(2 * lanes) for p in paragraphs
        )
        total += np.array(counts) @ np.frombuffer(hashes, "<i2").reshape(-1, lanes)
    return total.astype(np.int32)


def _wrap_to_int32(lane: Column) -> Column:
    return (F.pmod(lane + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("int")
