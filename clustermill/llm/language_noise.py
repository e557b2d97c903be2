"""Synthetic negative examples that train the language classifier to reject unknown input.

A softmax over languages alone assigns any byte sequence to one of them, so these windows provide
training data for an extra noise class. They are derived from real windows, so word structure and
punctuation look the same and only the letters differ.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Sequence

_VOWELS = "aeiou"
_CONSONANTS = "".join(sorted(set(string.ascii_lowercase) - set(_VOWELS)))

# Alphabets for hexadecimal, base36, base64 and plain lowercase strings.
_CODE_ALPHABETS = (
    string.hexdigits[:16],
    string.digits + string.ascii_lowercase,
    string.ascii_letters + string.digits + "+/",
    string.ascii_lowercase,
)

# Each Unicode script occupies one or more pages of this many code points.
_UNICODE_PAGE_SIZE = 128

# Code point ranges for the scripts from Greek to Khmer, and East Asian syllables and ideographs.
_SCRIPT_RANGES = ((0x0380, 0x1800), (0x3000, 0xD780))

# A page counts as a known script if more than this fraction of the training windows use it.
_KNOWN_SCRIPT_MIN_FRACTION = 0.002


def generate_noise_windows(
    windows: Sequence[bytes], n_windows: int, seed: int
) -> list[bytes]:
    """Generate noise from ``windows``: unseen scripts, ciphers, random codes, repeated letters."""
    rng = random.Random(seed)
    texts = [window.decode(errors="ignore").lower() for window in windows]
    page_counts = Counter(
        page
        for text in texts
        for page in {ord(char) // _UNICODE_PAGE_SIZE for char in set(text)}
    )
    unseen_scripts = [
        [
            letters
            for page in range(start // _UNICODE_PAGE_SIZE, end // _UNICODE_PAGE_SIZE)
            if page_counts[page] <= _KNOWN_SCRIPT_MIN_FRACTION * len(texts)
            and (letters := _get_page_letters(page))
        ]
        for start, end in _SCRIPT_RANGES
    ]

    def substitute_letters(text: str, alphabet: Sequence[str]) -> str:
        letters = sorted(filter(str.isalpha, set(text)))
        return text.translate({ord(letter): rng.choice(alphabet) for letter in letters})

    def make_unseen_script(text: str) -> str:
        return substitute_letters(
            text,
            rng.choice(rng.choices(unseen_scripts, (4, 1))[0] or [_CODE_ALPHABETS[0]]),
        )

    def make_ciphertext(text: str) -> str:
        # A substitution cipher over a-z would leave non-Latin text unchanged.
        if 2 * sum(char in string.ascii_lowercase for char in text) < len(text):
            return make_unseen_script(text)
        shuffled = (rng.sample(group, len(group)) for group in (_VOWELS, _CONSONANTS))
        return text.translate(
            str.maketrans(_VOWELS + _CONSONANTS, "".join(map("".join, shuffled)))
        )

    def make_random_code(text: str) -> str:
        alphabet = rng.choice(_CODE_ALPHABETS) + " " * rng.choice((0, 0, 1, 4))
        return "".join(rng.choices(alphabet, k=len(text)))

    def make_repeated_letters(text: str) -> str:
        source_text = (
            text if rng.random() < 0.5 else "".join(filter(str.isalpha, text)) * 2
        )
        return substitute_letters(
            source_text, rng.sample(string.ascii_lowercase, rng.randint(1, 3))
        )

    generators = rng.choices(
        [make_unseen_script, make_ciphertext, make_random_code, make_repeated_letters],
        (3, 4, 2, 1),
        k=n_windows,
    )
    max_length = max(map(len, windows))
    # Short windows could be in any language, so only the longer ones are used as templates.
    templates = [
        text
        for text, window in zip(texts, windows, strict=True)
        if 2 * len(window) > max_length
    ]
    noise_texts = (generate(rng.choice(templates)) for generate in generators)
    return [noise.encode()[:max_length] for noise in noise_texts]


def _get_page_letters(page: int) -> list[str]:
    return list(
        filter(
            str.isalpha,
            map(chr, range(page * _UNICODE_PAGE_SIZE, (page + 1) * _UNICODE_PAGE_SIZE)),
        )
    )
