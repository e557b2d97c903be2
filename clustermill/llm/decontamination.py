"""Detect n-gram overlap between documents and benchmarks, to keep test data out of training."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.llm.documents import (
    WORD_PATTERN,
    ascii_lower,
    iter_bounded_slices,
    share,
    unpack_rows,
    sanitize_text,
    with_computed_columns,
    pack_rows,
)
from clustermill.llm.phrase_automaton import UNKNOWN_WORD_ID, PhraseAutomaton

WINDOW_WORDS = 10

# Memory budget for the automaton in each Python worker; enough to index about 140 MiB of prose.
MAX_INDEX_BYTES = 1 << 30

# Upper bounds on the overhead per word (automaton and vocabulary) and per item, excluding the text.
_BYTES_PER_WORD = 40
_BYTES_PER_ITEM = 48

_SCHEMA = """n_words bigint,
    hit_spans array<struct<first_word: int, end_word: int, start: int, end: int>>,
    item_ids array<string>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Flag every n-gram of ``window`` words that a document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; pass an item's question and answer as two rows. An
    item shorter than ``window`` must match in full. Punctuation, whitespace and ASCII case are
    ignored. Adds or replaces these columns:

    - ``n_words`` and ``n_hit``: the word count, and the number of words in any matched n-gram;
    - ``hit_spans``: the contiguous spans of matched words, as word and code point offsets into the
      original text, with exclusive ends;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: whether any word matched.

    A null or empty text has no words, and such an item matches nothing. An item with a null id
    still matches but is not listed. Items are deduplicated, and an empty benchmark flags nothing.
    Duplicate documents, null ids and other columns pass through.

    Each text is scanned once by a single automaton, without a shuffle. The automaton is about four
    times the size of the benchmark. If it could exceed ``max_index_bytes``, a ``ValueError`` is
    raised before the benchmark is collected to the driver.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    index = share(
        docs.sparkSession,
        _BenchmarkIndex(_collect_benchmark_items(benchmark, max_index_bytes), window),
    )
    scanned = with_computed_columns(
        docs, sanitize_text(), lambda texts: index.value.scan(texts), _SCHEMA
    )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    return scanned.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    flagged = find_contamination(
        pack_rows(docs, "text"), benchmark, window, max_index_bytes
    )
    return unpack_rows(flagged.filter("NOT contaminated"))


class _TokenizedTexts:
    """The normalised words of a batch of texts, with byte offsets into the joined ``data``."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join(encoded)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        codes = np.frombuffer(self.data.lower(), np.uint8)
        in_word = (codes - ord("a") < 26) | (codes - ord("0") < 10) | (codes >= 0x80)
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        # The words of text t are at indices bounds[t]:bounds[t + 1].
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes[in_word])]
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        )

    def separated(self, vocabulary: _Vocabulary) -> np.ndarray:
        """Return the word ids, with ``UNKNOWN_WORD_ID`` as a separator after each text."""
        return np.insert(
            vocabulary.numbers(self.values), self.bounds[1:], UNKNOWN_WORD_ID
        )

    def spans(self, text: int, starts: np.ndarray, ends: np.ndarray) -> list[tuple]:
        """Merge word ranges of the text at index ``text``, returning word and code point spans."""
        base = self.bounds[text]
        size = self.bounds[text + 1] - self.bounds[text] + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        spans = []
        byte_offset = self.text_starts[text]
        char_offset = 0
        for first_word, end_word in np.flatnonzero(
            np.diff(coverage > 0, prepend=False)
        ).reshape(-1, 2):
            start_byte = self.starts[base + first_word]
            end_byte = self.ends[base + end_word - 1]
            start_char = char_offset + len(self.data[byte_offset:start_byte].decode())
            byte_offset = end_byte
            char_offset = start_char + len(self.data[start_byte:end_byte].decode())
            spans.append((first_word, end_word, start_char, char_offset))
        return spans


class _Vocabulary:
    """Distinct words sorted by hash, so lookups use binary search and build no hash table."""

    def __init__(self, words: pa.Array):
        rng = np.random.default_rng(0)
        max_length = pc.max(pc.binary_length(words)).as_py()
        order = np.empty(0, int)
        while len(order) < len(words):
            self._multipliers = rng.integers(2**64, size=max_length, dtype=np.uint64)
            hashes = np.concatenate(
                [self._hashed(batch) for batch in iter_bounded_slices(words)]
            )
            self._hashes, order = np.unique(hashes, return_index=True)
        self._words = words.take(order)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based id, or ``UNKNOWN_WORD_ID`` if it is out of vocabulary."""
        if not len(self._words) or not len(words):
            return np.full(len(words), UNKNOWN_WORD_ID, np.int32)
        encoded = words.dictionary_encode()
        candidates = self._hashes.searchsorted(self._hashed(encoded.dictionary)) % len(
            self._words
        )
        is_known = pc.equal(self._words.take(candidates), encoded.dictionary)
        return np.where(is_known, candidates + 1, UNKNOWN_WORD_ID).astype(np.int32)[
            encoded.indices
        ]

    def _hashed(self, words: pa.Array) -> np.ndarray:
        """Hash each word as the dot product of its bytes and random per-position multipliers."""
        prefixes = pc.binary_slice(words, 0, len(self._multipliers))
        lengths = pc.binary_length(prefixes).to_numpy()
        starts = np.cumsum(lengths) - lengths
        terms = self._multipliers[np.arange(lengths.sum()) - np.repeat(starts, lengths)]
        terms *= np.frombuffer(prefixes.buffers()[2], np.uint8, len(terms))
        return np.add.reduceat(terms, starts)


class _BenchmarkIndex:
    """An automaton over all benchmark n-grams, with a mapping from matches to item ids."""

    def __init__(self, items: pa.Table, window: int):
        batches = list(iter_bounded_slices(items["text"].combine_chunks()))
        distinct_words = pa.chunked_array(
            [_TokenizedTexts(b).values.unique() for b in batches], pa.large_binary()
        )
        self._vocabulary = _Vocabulary(distinct_words.unique())
        id_batches = (
            _TokenizedTexts(batch).separated(self._vocabulary) for batch in batches
        )
        word_ids = np.concatenate([np.full(1, UNKNOWN_WORD_ID, np.int32), *id_batches])
        self._automaton = PhraseAutomaton(word_ids, window)
        self._item_ends = np.flatnonzero(word_ids == UNKNOWN_WORD_ID)[1:]
        self._item_ids = items["item_id"].combine_chunks()

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple], list[str]]]:
        """Yield the word count, hit spans and matched item ids for each text."""
        tokenized = _TokenizedTexts(texts)
        text_starts = tokenized.bounds + np.arange(len(tokenized.bounds))
        matches = self._automaton.scan(tokenized.separated(self._vocabulary))
        order = np.argsort(matches.lasts)
        last_positions, lengths, states = (column[order] for column in matches)
        n_words = np.diff(tokenized.bounds).tolist()
        for i, (low, high) in enumerate(
            pairwise(np.searchsorted(last_positions, text_starts).tolist())
        ):
            if low == high:
                yield n_words[i], [], []
                continue
            ends = last_positions[low:high] - text_starts[i] + 1
            spans = tokenized.spans(i, ends - lengths[low:high], ends)
            yield n_words[i], spans, self._owners(np.unique(states[low:high]))

    def _owners(self, states: np.ndarray) -> list[str]:
        item_indices = np.unique(
            self._item_ends.searchsorted(self._automaton.places_of(states))
        )
        return sorted(set(self._item_ids.take(item_indices).drop_null().to_pylist()))


def _collect_benchmark_items(benchmark: DataFrame, max_index_bytes: int) -> pa.Table:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_words = F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    n_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    (estimated_bytes,) = items.agg(
        F.sum(_BYTES_PER_WORD * n_words + _BYTES_PER_ITEM + n_bytes)
    ).first()
    if (estimated_bytes or 0) > max_index_bytes:
        raise ValueError(
            f"the benchmark's automaton may take {estimated_bytes} bytes; raise max_index_bytes"
        )
    return items.toArrow()
