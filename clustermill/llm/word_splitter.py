"""Text normalization and pre-tokenization, as configured by a tokenizer file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

# The pattern used by the byte-level pre-tokenizer when ``use_regex`` is set.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The usual pattern for vocabularies with an end-of-word suffix. Matches never contain whitespace.
_NO_WHITESPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Matches the character classes used in the two word patterns above.
_CHAR_CLASS_RE = re.compile(r"\[[^]]+\]|\\p\{\w+\}|\\[sS]")

# Latin letters and general punctuation are the same in every Unicode version since 6.3.
_LATIN_CHARS = "".join(map(chr, (*range(0x180), *range(0x2000, 0x2070))))
_NON_LATIN_RE = re.compile(f"[^{re.escape(_LATIN_CHARS)}]")


class WordSplitter:
    """Applies the ``normalizer`` and ``pre_tokenizer`` of a parsed tokenizer file.

    Latin text takes a fast path that uses Python's Unicode tables. Other text falls back to the
    tokenizers library, which is slower but authoritative for classifying newer characters.
    """

    def __init__(self, config: dict):
        pattern = _get_word_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        steps = _drop_redundant_normalizers(
            _steps(config["normalizer"], "normalizers"), pattern
        )
        self._normalizers = [_build_normalizer(step) for step in steps]
        self._words = _compile_for_latin(pattern)
        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._any_script_normalizer = tokenizer.normalizer
        self._any_script_words = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )

    def split(self, text: str) -> list[str]:
        """Normalize ``text`` and split it into words."""
        if _is_latin(text):
            normalized = text
            for normalize in self._normalizers:
                normalized = normalize(normalized)
            # Normalization can introduce combining marks, e.g. when lowercasing U+0130.
            if _is_latin(normalized):
                return self._words.findall(normalized)
        if self._any_script_normalizer is not None:
            text = self._any_script_normalizer.normalize_str(text)
        return [word for word, _ in self._any_script_words.pre_tokenize_str(text)]


def _is_latin(text: str) -> bool:
    return text.isascii() or not _NON_LATIN_RE.search(text)


def _steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return step[children_key] if step["type"] == "Sequence" else [step]


def _drop_redundant_normalizers(normalizers: list[dict], pattern: str) -> list[dict]:
    """Drop the whitespace-collapsing step if it cannot affect the words or any other step."""
    other_steps = [step for step in normalizers if step != _COLLAPSE_WHITESPACE_STEP]
    is_redundant = pattern == _NO_WHITESPACE_WORD_PATTERN and all(
        step["type"] != "Replace" for step in other_steps
    )
    return other_steps if is_redundant else normalizers


def _compile_for_latin(pattern: str) -> re.Pattern | regex.Pattern:
    """Compile ``pattern``, expanding known patterns' character classes to use the faster ``re``."""
    if pattern not in (_BYTE_LEVEL_WORD_PATTERN, _NO_WHITESPACE_WORD_PATTERN):
        return regex.compile(pattern)

    def expand_char_class(match: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(match[0], _LATIN_CHARS)))}]"

    return re.compile(_CHAR_CLASS_RE.sub(expand_char_class, pattern))


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
