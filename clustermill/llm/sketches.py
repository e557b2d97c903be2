"""Shingle sets, bottom-k sketches, and the similarity comparisons run within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from clustermill.llm.components import contract_edges, compute_star_edges

SUMMARY_SCHEMA = """n_shingles bigint, digest binary, sketch array<bigint>, overlap int,
    signature array<bigint>"""

_SIGNATURE_BITS = 512
_PADDING = np.iinfo(np.int64).max

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Each sketch filter is tuned to a false negative rate of at most ``miss_rate`` for a pair exactly
    at the threshold. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of small integers, so that boundary comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def slack(self) -> int:
        """The maximum number of mismatches allowed in a matching pair's sketch or union sketch."""
        k = self.sketch_size
        mismatch_prob = 1 - self.threshold
        tail_prob = 0.0
        for mismatches in range(k, 0, -1):
            tail_prob += (
                math.comb(k, mismatches)
                * mismatch_prob**mismatches
                * (1 - mismatch_prob) ** (k - mismatches)
            )
            if tail_prob > self.miss_rate:
                return min(mismatches, k - 1)
        return 0


class Sketcher:
    """Builds and compares text sketches according to a ``SimilarityConfig``."""

    def __init__(self, similarity: SimilarityConfig):
        self._words = similarity.shingle_words
        self.sketch_size = similarity.sketch_size
        self._shared, self._of = similarity.ratio.as_integer_ratio()
        self._slack = similarity.slack

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self._words, len(word_hashes))):
            hashes = _mix_bits(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(_mix_bits(hashes).view(np.int64))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def summary(self, text: bytes) -> tuple[int, bytes, np.ndarray, int, np.ndarray]:
        """Return a ``SUMMARY_SCHEMA`` row: set size, set digest, sketch, overlap and signature.

        ``overlap`` is the minimum number of values the sketch shares with any matching sketch.
        Each value toggles one bit of ``signature``, so the Hamming distance between two signatures
        is a lower bound on the number of values in which their sketches differ.
        """
        shingles = self.shingles(text)
        sketch = shingles[: self.sketch_size]
        if len(shingles) * self._of <= self.sketch_size * self._shared:
            # Even the union with a matching set fits in a sketch, so the bound is deterministic.
            min_overlap = -(-len(shingles) * self._shared // self._of)
        else:
            min_overlap = max(len(sketch) - self._slack, 1)
        bit_counts = np.bincount(sketch % _SIGNATURE_BITS, minlength=_SIGNATURE_BITS)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return (
            len(shingles),
            digest,
            sketch,
            min_overlap,
            np.packbits(bit_counts % 2).view(np.int64),
        )

    def candidate_edges(self, postings: pa.Table) -> pa.Table:
        """Return edges that connect every candidate pair within each posting list.

        ``postings`` must hold complete posting lists, sorted by ``value`` and then ``n_shingles``.
        """
        values, nodes, sizes, min_overlaps = (
            postings[name].to_numpy()
            for name in ("value", "node", "n_shingles", "overlap")
        )
        signatures = (
            postings["signature"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        signatures = signatures.reshape(-1, _SIGNATURE_BITS // 64)
        sketch_lengths = np.minimum(sizes, self.sketch_size)
        edges = compute_star_edges(nodes[:0], nodes[:0])
        active = np.arange(len(nodes))
        for offset in range(1, len(nodes)):
            active = active[active + offset < len(nodes)]
            in_same_list = values[active] == values[active + offset]
            active = active[
                in_same_list & self.reaches(sizes[active], sizes[active + offset])
            ]
            if not len(active):
                break
            left = active[nodes[active] != nodes[active + offset]]
            right = left + offset
            hamming_distance = np.bitwise_count(
                signatures[left] ^ signatures[right]
            ).sum(axis=1)
            required_overlap = np.maximum(min_overlaps[left], min_overlaps[right])
            is_candidate = (
                hamming_distance
                <= sketch_lengths[left] + sketch_lengths[right] - 2 * required_overlap
            )
            if is_candidate.any():
                new_edges = pa.table(
                    {
                        "node": nodes[left[is_candidate]],
                        "root": nodes[right[is_candidate]],
                    }
                )
                edges = pa.concat_tables([edges, new_edges])
            if edges.num_rows > 4 * len(nodes):
                edges = contract_edges(edges)
        return contract_edges(edges)

    def verified_edges(self, tile: pa.Table) -> pa.Table:
        """Return edges that connect the ``component`` ids of every matching pair of sets in a tile.

        If the tile has two values of ``block``, only sets from different blocks are compared.
        Pairs that are already connected are skipped.
        """
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        blocks = tile["block"].to_numpy()
        initial_labels = tile["component"].to_numpy()
        sets = _IndexedShingleSets(tile["shingles"].combine_chunks(), self.sketch_size)

        def filter_by_jaccard(
            probe: int, candidates: np.ndarray, overlaps: np.ndarray
        ) -> np.ndarray:
            return candidates[
                self.reaches(
                    overlaps, sets.sizes[probe] + sets.sizes[candidates] - overlaps
                )
            ]

        labels = initial_labels.copy()
        first_block_size = np.searchsorted(blocks, blocks[0], side="right")
        for probe in range(first_block_size):
            candidates = np.arange(
                probe + 1 if first_block_size == len(blocks) else first_block_size,
                len(blocks),
            )
            candidates = candidates[labels[candidates] != labels[probe]]
            max_overlaps = np.minimum(sets.n_common[probe], sets.n_common[candidates])
            candidates = filter_by_jaccard(probe, candidates, max_overlaps)
            if len(candidates):
                mismatches = _count_union_sketch_mismatches(
                    sets.sketches[probe], sets.sketches[candidates]
                )
                candidates = candidates[mismatches <= self._slack]
            if len(candidates):
                matches = filter_by_jaccard(
                    probe, candidates, sets.intersections(probe, candidates)
                )
                labels[np.isin(labels, labels[matches])] = labels[probe]
        return compute_star_edges(initial_labels, labels)

    def reaches[Counts](self, numerator: Counts, denominator: Counts) -> Counts:
        """Test whether ``numerator / denominator`` meets the threshold, for arrays or columns."""
        return numerator * self._of >= denominator * self._shared


class _IndexedShingleSets:
    """Sorted shingle sets with their sketches and an index of shingles found in multiple sets."""

    def __init__(self, sets: pa.ListArray, k: int):
        values = sets.flatten().to_numpy()
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(self.sizes) - self.sizes
        bottom_k = values.take(offsets[:, None] + np.arange(k), mode="clip")
        self.sketches = np.where(np.arange(k) < self.sizes[:, None], bottom_k, _PADDING)
        _, shingle_ids, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_common = counts[shingle_ids] > 1
        self.n_common = np.add.reduceat(is_common, offsets)
        self._common = np.split(shingle_ids[is_common], np.cumsum(self.n_common)[:-1])
        self._marks = np.full(len(counts), -1, np.int32)

    def intersections(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size with each candidate. All need ``n_common > 0``."""
        self._marks[self._common[probe]] = probe
        in_probe = (
            self._marks[
                np.concatenate([self._common[candidate] for candidate in candidates])
            ]
            == probe
        )
        return np.add.reduceat(
            in_probe, np.cumsum(self.n_common[candidates]) - self.n_common[candidates]
        )


def _count_union_sketch_mismatches(
    sketch: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """For each candidate sketch, count the union's bottom-k values that are not in both sets.

    One minus the fraction of mismatches estimates the Jaccard similarity.
    """
    k, is_valid = len(sketch), candidates != _PADDING
    n_smaller = np.searchsorted(sketch, candidates)
    in_both = (sketch.take(n_smaller, mode="clip") == candidates) & is_valid
    union_rank = np.arange(k) + n_smaller - (np.cumsum(in_both, axis=1) - in_both)
    union_size = (
        np.count_nonzero(sketch != _PADDING)
        + is_valid.sum(axis=1)
        - in_both.sum(axis=1)
    )
    return np.minimum(union_size, k) - (in_both & (union_rank < k)).sum(axis=1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
