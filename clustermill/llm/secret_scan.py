"""Detect credentials in documents using a single deterministic automaton (DFA) for all rules."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from clustermill.llm.byte_automaton import (
    MAX_STATES,
    compile_matcher,
    compile_start_finder,
)
from clustermill.llm.documents import (
    make_batch_function,
    share,
    sanitize_text,
    with_computed_columns,
)


class Rule(NamedTuple):
    """A detection rule that matches the prefix pattern ``lead`` followed by ``secret``.

    A match is reported only if the secret is at least ``min_length`` bytes long. Using
    ``min_length`` instead of counted repetition in the pattern keeps the automaton small.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, lead=r"Bearer\x20+"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)

_SCHEMA = "secrets array<struct<kind: string, start: int, secret_start: int, end: int>>"

# UTF-8 bytes that never start a character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, max_states: int = MAX_STATES
) -> DataFrame:
    """Add or replace ``secrets``: each match's ``kind``, ``start``, ``secret_start`` and ``end``.

    Offsets are in code points, and ends are exclusive. Each rule finds non-overlapping,
    leftmost-longest matches. A match that is too short is dropped but still consumes its text.
    Matches from different rules may overlap. Results are sorted by start, then by rule order.

    Null or empty text yields no secrets. Duplicate rows, null IDs and other columns pass through.
    The scan takes one transition per byte regardless of the number of rules, and needs no shuffle.
    Memory use does not grow with match length. Raises ``ValueError`` if the rules need more than
    ``max_states`` states.
    """
    scanner = share(docs.sparkSession, SecretScanner(rules, max_states))
    return with_computed_columns(
        docs,
        sanitize_text(),
        make_batch_function(lambda text: (scanner.value.scan(text),)),
        _SCHEMA,
    )


class SecretScanner:
    """Find match starts in one reverse pass, then match forward from those offsets only."""

    def __init__(self, rules: Sequence[Rule], max_states: int = MAX_STATES):
        self._rules = list(rules)
        full_patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self._finder = compile_start_finder(full_patterns, max_states)
        self._leads = [compile_matcher(rule.lead, max_states) for rule in rules]
        self._secrets = [compile_matcher(rule.secret, max_states) for rule in rules]
        if any(matcher.accepted[matcher.start] for matcher in self._secrets):
            raise ValueError("a rule's secret must not match the empty text")

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return ``(kind, start, secret_start, end)`` for each match in ``text``."""
        data, matches = text.encode(), []
        consumed_until = [0] * len(self._rules)
        for run_first, run_last, state in self._runs_of_starts(data):
            for rule_index in self._finder.accepted[state]:
                while (start := max(run_first, consumed_until[rule_index])) <= run_last:
                    secret_start, consumed_until[rule_index] = self._longest(
                        rule_index, data, start
                    )
                    if (
                        consumed_until[rule_index] - secret_start
                        >= self._rules[rule_index].min_length
                    ):
                        matches.append(
                            (
                                start,
                                rule_index,
                                secret_start,
                                consumed_until[rule_index],
                            )
                        )
        byte_offsets = sorted(
            {offset for start, _, *rest in matches for offset in (start, *rest)}
        )
        char_counts = (
            len(data[a:b].translate(None, _UTF8_CONTINUATION_BYTES))
            for a, b in pairwise([0, *byte_offsets])
        )
        char_offsets = dict(zip(byte_offsets, accumulate(char_counts), strict=True))
        return [
            (
                self._rules[rule_index].kind,
                char_offsets[start],
                char_offsets[secret_start],
                char_offsets[end],
            )
            for start, rule_index, secret_start, end in sorted(matches)
        ]

    def _runs_of_starts(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Return ``(first, last, state)`` per run of consecutive offsets where the same rules start."""
        transitions, accepted, state, first_accepting, _ = self._finder
        first_offsets = array("I")
        last_offsets = array("I")
        states = array("I")
        for n_read, byte in enumerate(data[::-1], 1):
            state = transitions[state][byte]
            if state >= first_accepting:
                start = len(data) - n_read
                if (
                    states
                    and first_offsets[-1] == start + 1
                    and accepted[states[-1]] == accepted[state]
                ):
                    first_offsets[-1] = start
                else:
                    first_offsets.append(start)
                    last_offsets.append(start)
                    states.append(state)
        return zip(
            reversed(first_offsets),
            reversed(last_offsets),
            reversed(states),
            strict=True,
        )

    def _longest(self, rule_index: int, data: bytes, start: int) -> tuple[int, int]:
        return next(
            (secret_start, end)
            for secret_start in reversed(
                array("I", self._leads[rule_index].match_ends(data, start))
            )
            if (
                end := max(
                    self._secrets[rule_index].match_ends(data, secret_start),
                    default=None,
                )
            )
        )
