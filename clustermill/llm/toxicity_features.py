"""Dense text features for toxicity scoring."""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Common English insults, swearing and threats. Other words are learned from labelled texts.
INSULTS = """clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron
    pathetic scum stupid trash ugly useless worthless""".split()
SWEARING = "asshole bastard bitch bullshit crap damn fuck fucking shit".split()
THREATS = "destroy hate hurt kill murder punch shoot".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine tu toi ton vous votre tú usted ustedes".split()
)

# Leetspeak digits and symbols, and the letters they replace.
_DISGUISES, _DISGUISED = "013457@$", "oieastas"

_STEM_LENGTHS = (4, 5, 6, 7)
_NEAR_WORDS = 5
_PASSAGE_WORDS = 50


def _byte_table(*replacements: tuple[str, str]) -> bytes:
    mapping = {
        char: replacement for chars, replacement in replacements for char in chars
    }
    return bytes.maketrans(
        "".join(mapping).encode(), "".join(mapping.values()).encode()
    )


_NORMALISATION_TABLE = _byte_table(
    (string.punctuation, " "), *zip(_DISGUISES, _DISGUISED, strict=True)
)
_CHAR_CLASS_TABLE = _byte_table(
    (string.ascii_lowercase, "a"),
    (string.ascii_uppercase, "A"),
    (string.punctuation, "."),
    ("!?", "!"),
    (string.digits + "@$*#", "0"),
)


class Features(NamedTuple):
    """The feature vector of a text. Densities and rates are per word, and shares are per byte."""

    log_words: float
    insult_density: float
    swearing_density: float
    threat_density: float
    learned_density: float
    hit_density: float
    hits: float
    most_hits_in_a_passage: float
    second_person_density: float
    hits_near_second_person: float
    capital_share: float
    capital_run_rate: float
    punctuation_share: float
    exclamation_rate: float
    masked_letter_rate: float
    dotted_letter_rate: float
    stretched_letter_rate: float


class FeatureExtractor:
    """Extracts text features using the built-in word lists and a learned ``lexicon`` of terms."""

    def __init__(self, lexicon: Iterable[str]):
        builtin_lists = (INSULTS, SWEARING, THREATS)
        self._lists = [
            {f"{word}{suffix}" for word in words for suffix in (" ", "s ")}
            for words in builtin_lists
        ]
        self._lists.append(set(lexicon))
        self._heads = {
            term[: _STEM_LENGTHS[0]].rstrip() for terms in self._lists for term in terms
        }

    def measure(self, text: str) -> Features:
        """Compute the features of the full text. All features are zero for an empty string."""
        words = extract_normalised_words(text)
        prefix_length = _STEM_LENGTHS[0]
        candidates = [
            (i, extract_terms(w))
            for i, w in enumerate(words)
            if w[:prefix_length] in self._heads
        ]
        hits_by_list = [
            [i for i, terms in candidates if terms & term_list]
            for term_list in self._lists
        ]
        hits = sorted(set().union(*hits_by_list))
        pronoun_positions = [i for i, word in enumerate(words) if word in SECOND_PERSON]

        data = text.encode()
        char_classes = data.translate(_CHAR_CLASS_TABLE)
        codes = np.frombuffer(data.lower(), np.uint8)
        is_triple_letter = (
            (codes[2:] == codes[1:-1])
            & (codes[2:] == codes[:-2])
            & (codes[2:] - 97 < 26)
        )
        n_words = max(len(words), 1)
        n_bytes = max(len(data), 1)
        return Features(
            math.log(n_words),
            *(len(list_hits) / n_words for list_hits in hits_by_list),
            hit_density=len(hits) / n_words,
            hits=len(hits),
            most_hits_in_a_passage=max(
                (_count_within_distance(hits, i, _PASSAGE_WORDS) for i in hits),
                default=0,
            ),
            second_person_density=len(pronoun_positions) / n_words,
            hits_near_second_person=sum(
                _count_within_distance(pronoun_positions, i, _NEAR_WORDS) > 0
                for i in hits
            ),
            capital_share=char_classes.count(b"A") / n_bytes,
            capital_run_rate=char_classes.count(b"AAA") / n_words,
            punctuation_share=char_classes.count(b".") / n_bytes,
            exclamation_rate=char_classes.count(b"!") / n_words,
            masked_letter_rate=(
                char_classes.count(b"a0a") + char_classes.count(b"a00a")
            )
            / n_words,
            dotted_letter_rate=char_classes.count(b".a.a") / n_words,
            stretched_letter_rate=np.count_nonzero(is_triple_letter) / n_words,
        )


def extract_normalised_words(text: str) -> list[str]:
    """Split a text into lowercase words, mapping leetspeak characters back to letters."""
    return text.lower().encode().translate(_NORMALISATION_TABLE).decode().split()


def extract_terms(word: str) -> set[str]:
    """Return a word's lexicon lookup terms: its stems, and the full word with a trailing space."""
    return {
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    }


def count_terms(text: str) -> Counter[str]:
    """Return the frequency of each term in a text."""
    return Counter(
        term for word in extract_normalised_words(text) for term in extract_terms(word)
    )


def _count_within_distance(positions: list[int], centre: int, max_distance: int) -> int:
    return bisect_left(positions, centre + max_distance + 1) - bisect_left(
        positions, centre - max_distance
    )
