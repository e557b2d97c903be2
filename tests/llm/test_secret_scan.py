"""Tests for secret scanning against Python's `re` module. All credentials here are fake."""

import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clustermill.llm.byte_automaton import compile_matcher
from clustermill.llm.secret_scan import RULES, Rule, SecretScanner, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)

# Fragments of fake credentials, concatenated at random to build fuzz inputs.
TEXT_FRAGMENTS = [
    *"password PassWD secret TOKEN api_key ApiKey api__key AKIA akia Bearer ghp_ xoxb- eyJ".split(),
    *"= = : \" ' . - _ é 😀 K abc ABCDEFGH 0123456789 deadbeefcafe sk_live_ AIza .eyJ".split(),
    *(" ", "  ", "\n", "-----BEGIN ", "RSA ", "PRIVATE KEY-----"),
]

REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:a)", "(?i:[^b])", ""]),
    lambda children: st.builds("{}{}".format, children, children)
    | st.builds("(?:{}|{})".format, children, children)
    | st.builds(
        "({}){}".format,
        children,
        st.sampled_from(["*", "+", "?", "{2}", "{1,3}", "{2,}"]),
    ),
    max_leaves=6,
)


def brute_force_secret_scan(text):
    matches = []
    for rule_idx, rule in enumerate(RULES):
        for match in re.finditer(
            f"(?:{rule.lead})({rule.secret})", text or "", re.ASCII
        ):
            if len(match[1]) >= rule.min_length:
                matches.append((match.start(), rule_idx, match.start(1), match.end()))
    return [
        (RULES[rule_idx].kind, start, *secret_span)
        for start, rule_idx, *secret_span in sorted(matches)
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(REGEX_STRATEGY, st.text("abA\n", max_size=6))
def test_compiled_patterns_agree_with_python_re(pattern, text):
    expected_ends = [
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    ]
    assert list(compile_matcher(pattern).match_ends(text.encode(), 0)) == expected_ends


def test_equivalent_patterns_compile_to_same_minimal_dfa_size():
    patterns = ["(a|b)*abb", "(a*b*)*ab{2}", "[ab]*(abb|aabb)"]
    assert [len(compile_matcher(pattern).transitions) for pattern in patterns] == [
        5,
        5,
        5,
    ]


@pytest.mark.parametrize("secret", [r"\bkey", "a+?", "é", "(?i)key", "(?=a)a", "a*"])
def test_rejects_unsupported_rules(secret):
    with pytest.raises((ValueError, re.error)):
        SecretScanner([Rule("odd", secret)])


def test_scan_matches_per_rule_regex_search_on_fuzzed_text():
    rng = random.Random(0)
    scanner = SecretScanner(RULES)
    matched_kinds = set()
    for _ in range(6_000):
        text = "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 7), k=rng.randrange(40)))
        assert scanner.scan(text) == brute_force_secret_scan(text), text
        matched_kinds |= {match[0] for match in brute_force_secret_scan(text)}
    assert matched_kinds == {rule.kind for rule in RULES}


@pytest.mark.parametrize("start, filler", [("é", "0"), ("token=", " ")])
def test_long_match_has_bounded_memory_per_input_byte(start, filler):
    text = start + filler * 50_000 + random.Random(0).randbytes(75_000).hex()
    scanner = SecretScanner(RULES)
    tracemalloc.start()
    matches = scanner.scan(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == brute_force_secret_scan(text) and peak_bytes < 4 * len(text)


def test_raises_when_max_states_is_exceeded():
    with pytest.raises(ValueError, match="more than 50 states"):
        SecretScanner(RULES, max_states=50)


def test_match_below_min_length_still_consumes_input():
    assert SecretScanner(RULES).scan("token=token: madeupvalue") == []


def test_edge_case_rows(spark):
    texts = ['😀é Token = "' + "0a" * 20 + '"', "secret:AKIA" + "X" * 16]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), (5, "token=" + "f" * 300_000)]
    result = scan_secrets(with_conflicting_columns(make_documents_df(spark, rows)))
    assert to_multiset(result.select("doc_id", "secrets")) == to_multiset(
        [(doc_id, brute_force_secret_scan(text)) for doc_id, text in rows]
    )
    assert_only_replaced(result, "secrets")
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()
