"""Encode documents to BPE token ids and decode them, using a compiled token automaton.

Ids are stored in a ``token_ids binary`` column as little-endian unsigned 32-bit integers, the
format that training jobs memory-map.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.llm.documents import (
    make_batch_function,
    share,
    sanitize_text,
    with_computed_columns,
)
from clustermill.llm.token_automaton import TokenAutomaton
from clustermill.llm.word_splitter import WordSplitter

TOKEN_ID_DTYPE = np.dtype("<u4")

# The lookup tables are broadcast: about 15 MB for 50,000 tokens, and under 200 MB at this limit.
MAX_TOKENS = 150_000

_ENCODED_SCHEMA = "token_ids binary, n_tokens bigint"
_DECODED_SCHEMA = "decoded_text string"

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32

# In a byte-level vocabulary these bytes map to themselves; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The automaton reads each byte as a code point, adding this offset to the last byte of a word.
_WORD_END = 0x100


class BpeTokenizer:
    """A byte-level BPE tokenizer, compiled from a Hugging Face ``tokenizers`` JSON file.

    The file is read only on the driver. Truncation, padding and post-processing are not applied,
    and files with other settings that would change the ids are rejected. Vocabularies larger than
    ``max_tokens`` are also rejected, which limits the size of the broadcast tables.
    """

    def __init__(self, path: str | Path, max_tokens: int = MAX_TOKENS):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec, max_tokens)
        self.encoder = Encoder(spec)
        self.decoder = Decoder(spec)


def encode(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns in a single pass, without a shuffle.

    Null or empty text produces no tokens, and runtime is linear in both text and word length.
    Special tokens in the text are encoded as their ids; none are inserted. Duplicate rows, null ids
    and other columns pass through, but existing columns with the two output names are overwritten.
    """
    broadcast_encoder = share(docs_df.sparkSession, tokenizer.encoder)

    def encode_text(text: str) -> tuple[bytes, int]:
        ids = broadcast_encoder.value.encode(text)
        return ids, len(ids) // TOKEN_ID_DTYPE.itemsize

    return with_computed_columns(
        docs_df, sanitize_text(), make_batch_function(encode_text), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded_text``, overwriting any existing column.

    Null or empty ids give an empty string. Special tokens are kept and unknown ids are skipped.
    """
    broadcast_decoder = share(encoded_df.sparkSession, tokenizer.decoder)

    def decode_batch(batch: pa.Array) -> list[tuple[str]]:
        return [(text,) for text in broadcast_decoder.value.decode(batch.to_pylist())]

    return with_computed_columns(
        encoded_df, F.coalesce("token_ids", F.lit(b"")), decode_batch, _DECODED_SCHEMA
    )


def round_trip(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    broadcast_tokenizer = share(docs_df.sparkSession, tokenizer)

    def round_trip_batch(texts: pa.Array) -> Iterator[tuple[bytes, int, str]]:
        rows = [
            broadcast_tokenizer.value.encoder.encode(text) for text in texts.to_pylist()
        ]
        token_counts = (len(ids) // TOKEN_ID_DTYPE.itemsize for ids in rows)
        return zip(
            rows,
            token_counts,
            broadcast_tokenizer.value.decoder.decode(rows),
            strict=True,
        )

    return with_computed_columns(
        docs_df,
        sanitize_text(),
        round_trip_batch,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
    )


class Encoder:
    """Splits text into special tokens and words, and encodes each word with the automaton."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix")
        id_to_char = {
            vocab[symbol]: chr(byte) for symbol, byte in _byte_alphabet().items()
        }
        if suffix:
            id_to_char |= {
                vocab[s + suffix]: chr(_WORD_END + b)
                for s, b in _byte_alphabet().items()
            }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._automaton = TokenAutomaton(id_to_char, merges)
        self._word_end = _WORD_END if suffix else 0
        self._splitter = WordSplitter(spec)
        self._special_ids = {
            t["content"]: _pack_token_ids([t["id"]]) for t in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_ids = _WordCache(self._encode_word)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids."""
        ids = []
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                ids.append(self._special_ids[part])
            else:
                ids.extend(map(self._word_ids.__getitem__, self._splitter.split(part)))
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        chars = word_bytes[:-1].decode("latin-1") + chr(self._word_end + word_bytes[-1])
        return _pack_token_ids(self._automaton.encode(chars))


class Decoder:
    """Decodes ids to their bytes, or to space-separated token strings if the spec has no decoder."""

    def __init__(self, spec: dict):
        alphabet = _byte_alphabet()
        as_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: (
                bytes(map(alphabet.__getitem__, token)) if as_bytes else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._is_known = self._labels.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if as_bytes else b" "

    def decode(self, rows: list[bytes]) -> list[str]:
        """Decode each row of packed token ids to text."""
        ids = np.minimum(
            np.frombuffer(b"".join(rows), TOKEN_ID_DTYPE), len(self._labels) - 1
        )
        known_positions = np.flatnonzero(self._is_known[ids])
        offsets = np.searchsorted(
            known_positions, np.cumsum([0, *map(len, rows)]) // TOKEN_ID_DTYPE.itemsize
        )
        token_bytes = pa.LargeListArray.from_arrays(
            offsets, self._labels.take(ids[known_positions])
        )
        joined = pc.binary_join(
            token_bytes, pa.scalar(self._separator, pa.large_binary())
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]


class _WordCache(dict):
    """A cache of token ids for short words, cleared whenever it is full."""

    def __init__(self, encode_word: Callable[[str], bytes]):
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self._encode_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _byte_alphabet() -> dict[str, int]:
    non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    remapped = {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped


def _check_supported(spec: dict, max_tokens: int) -> None:
    model, decoder = spec["model"], spec["decoder"]
    if model["type"] != "BPE" or (decoder and decoder["type"] != "ByteLevel"):
        raise ValueError("the tokenizer is not byte-level BPE")
    if len(model["vocab"]) > max_tokens:
        raise ValueError(f"the tokenizer has more than {max_tokens} tokens")
    settings = {
        name: model.get(name) for name in ("dropout", "continuing_subword_prefix")
    }
    settings["ignore_merges"] = model.get("ignore_merges")
    for name in ("single_word", "lstrip", "rstrip", "normalized"):
        settings[name] = any(token[name] for token in spec["added_tokens"])
    if unsupported := [name for name, value in settings.items() if value]:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
