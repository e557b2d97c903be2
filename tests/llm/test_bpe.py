"""Test the token automaton against naive BPE, and the operators against the tokenizers library."""

import json
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clustermill.llm import bpe
from clustermill.llm.token_automaton import TokenAutomaton
from clustermill.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's WE'RE don't 'tis ''s 12345 ½ ²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "é é Å ẞ ΣΑΣ İ ſ \u200b  \u3000\x1c\x1f\x85\xa0 end",
    "a" * 5_001 + " " + "ab" * 3_000 + "!" * 777 + " " * 99 + "\n\n\nz",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return bpe.BpeTokenizer(path), Tokenizer.from_file(str(path))


def encode_packed_ids(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, bpe.TOKEN_ID_DTYPE).tobytes()


def apply_merges_in_order(word, merges):
    tokens = ["abc".index(letter) for letter in word]
    for left, right, merged in merges:
        result = []
        for token in tokens:
            if result and (result[-1], token) == (left, right):
                result[-1] = merged
            else:
                result.append(token)
        tokens = result
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b", "c"]
    merges = []
    while len(merges) < (20 if seed % 2 else 700):
        left, right = (int(rng.random() ** 3 * len(vocab)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(dict(enumerate("abc")), merges)
    words = ["".join(letters) for letters in product("abc", repeat=5)]
    words += ["".join(rng.choices(vocab, k=6)) for _ in range(100)]
    for word in words:
        assert automaton.encode(word) == apply_merges_in_order(word, merges)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="two earlier ones"):
        TokenAutomaton({0: "a"}, [(1, 0, 2), (0, 0, 1)])


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(st.characters(max_codepoint=0x17F)))
def test_token_ids_match_reference_for_arbitrary_text(both, text):
    tokenizer, reference = both
    assert tokenizer.encoder.encode(text) == encode_packed_ids(reference, text)


def test_fast_path_matches_reference_for_every_character(both):
    tokenizer, reference = both
    for codepoint in (*range(0x180), *range(0x2000, 0x2070)):
        text = "a{0}B {0}{0}1{0}'s.{0} ".format(chr(codepoint))
        assert tokenizer.encoder.encode(text) == encode_packed_ids(
            reference, text
        ), hex(codepoint)


@pytest.mark.parametrize("change", ["split", "normalizer"])
def test_collapses_whitespace_when_it_affects_token_ids(
    tokenizer_dir, tmp_path, change
):
    spec = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text())
    if change == "split":
        spec["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
            "Regex": r"\p{L}+|\P{L}+"
        }
    else:
        space_to_underscore = {
            "type": "Replace",
            "pattern": {"Regex": " "},
            "content": "_",
        }
        spec["normalizer"]["normalizers"].append(space_to_underscore)
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(spec))
    tokenizer = bpe.BpeTokenizer(path)
    reference = Tokenizer.from_file(str(path))
    text = "Far \t apart,\n\nand\xa0close"
    assert tokenizer.encoder.encode(text) == encode_packed_ids(reference, text)


def test_edge_case_round_trip_matches_reference(spark, both):
    tokenizer, reference = both
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert to_multiset(bpe.round_trip(docs_df, tokenizer)) == to_multiset(result_df)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), encode_packed_ids(reference, text), decoded))
    assert to_multiset(
        result_df.select("doc_id", "n_tokens", "token_ids", "decoded_text")
    ) == to_multiset(expected)
    assert_only_replaced(result_df, "token_ids", "n_tokens")
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_decode_returns_empty_string_for_null_and_skips_unknown_ids(spark, both):
    tokenizer, reference = both
    ids = [300, 4_000_000_000, 301]
    rows = [(None,), (np.array(ids, bpe.TOKEN_ID_DTYPE).tobytes(),)]
    decoded_df = bpe.decode(create_small_df(spark, rows, "token_ids binary"), tokenizer)
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "",
        reference.decode(ids),
    ]


def test_rejects_settings_that_change_token_ids(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeTokenizer(tmp_path / "dropout.json")


def test_rejects_vocabulary_exceeding_max_tokens(tokenizer_dir):
    with pytest.raises(ValueError, match="more than 1000 tokens"):
        bpe.BpeTokenizer(tokenizer_dir / "byte_bpe_50k.json", max_tokens=1_000)
