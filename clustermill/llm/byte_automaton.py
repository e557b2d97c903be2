"""Compile byte-level regular expressions into a minimal deterministic finite automaton (DFA).

Patterns are parsed by Python's ``re`` module. Supported syntax: ASCII literals, character classes
and ranges, ``.``, groups, alternation, greedy quantifiers and ``(?i:...)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# Limits the size of the broadcast transition table, which has 256 entries per state.
MAX_STATES = 10_000

_ALL_BYTES = frozenset(range(256))


class ByteAutomaton(NamedTuple):
    """A DFA over bytes.

    ``transitions[state][byte]`` is the next state, and ``accepted[state]`` holds the indices of the
    patterns accepted in that state. Non-accepting states are numbered below ``first_accepting``.
    ``dead`` is the state from which no match is possible, or None if there is no such state.
    """

    transitions: list[list[int]]
    accepted: list[tuple[int, ...]]
    start: int
    first_accepting: int
    dead: int | None

    def match_ends(self, data: bytes, position: int) -> Iterator[int]:
        """Yield the end offset of every match starting at ``position``, in ascending order."""
        transitions, accepted, state, first_accepting, dead = self
        if accepted[state]:
            yield position
        for end, byte in enumerate(memoryview(data)[position:], position + 1):
            state = transitions[state][byte]
            if state == dead:
                break
            if state >= first_accepting:
                yield end


def compile_matcher(pattern: str, max_states: int = MAX_STATES) -> ByteAutomaton:
    """Compile a DFA that accepts exactly the byte strings matched by ``pattern``."""
    nfa = _NfaBuilder(backward=False)
    return nfa.to_automaton([nfa.add(syntax.parse(pattern), nfa.start)], max_states)


def compile_start_finder(
    patterns: Sequence[str], max_states: int = MAX_STATES
) -> ByteAutomaton:
    """Compile a DFA that scans text backwards and accepts pattern i wherever its matches start."""
    nfa = _NfaBuilder(backward=True)
    nfa.moves[nfa.start].append((_ALL_BYTES, nfa.start))
    final_nodes = [nfa.add(syntax.parse(pattern), nfa.start) for pattern in patterns]
    return nfa.to_automaton(final_nodes, max_states)


class _NfaBuilder:
    """Builds an NFA, with byte transitions in ``moves`` and epsilon transitions in ``free``."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.start = self._node()

    def add(
        self, pattern: syntax.SubPattern, node: int, ignore_case: bool = False
    ) -> int:
        """Add an NFA fragment for ``pattern`` starting at ``node``, and return its end node."""
        if pattern.state.flags & ~re.UNICODE:
            raise ValueError("flags must be given for a group, as in (?i:...)")
        for opcode, value in reversed(pattern.data) if self.backward else pattern.data:
            node = self._add_item(opcode, value, node, ignore_case)
        return node

    def to_automaton(
        self, final_nodes: Sequence[int], max_states: int
    ) -> ByteAutomaton:
        """Build a minimal DFA by subset construction. Pattern i ends at ``final_nodes[i]``."""
        byte_sets = {allowed for moves in self.moves for allowed, _ in moves} | {
            _ALL_BYTES
        }
        membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
        # Bytes that no pattern distinguishes share one table column until after minimisation.
        _, representatives, byte_classes = np.unique(
            membership, axis=0, return_index=True, return_inverse=True
        )
        subsets = [self._closure([self.start])]
        state_ids, table = {subsets[0]: 0}, []
        for subset in subsets:
            moves = [move for node in subset for move in self.moves[node]]
            row = []
            for byte in representatives.tolist():
                next_subset = self._closure(
                    node for allowed, node in moves if byte in allowed
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                row.append(state_ids[next_subset])
            table.append(row)
            if len(subsets) > max_states:
                raise ValueError(f"the patterns need more than {max_states} states")
        accepted = [
            tuple(i for i, node in enumerate(final_nodes) if node in s) for s in subsets
        ]
        return _minimise_dfa(np.array(table), accepted, byte_classes)

    def _add_item(self, opcode, value, node: int, ignore_case: bool) -> int:
        if opcode is syntax.SUBPATTERN:
            _, flags_on, flags_off, body = value
            if flags_on & ~re.IGNORECASE or flags_off:
                raise ValueError("the only supported flag is (?i:...)")
            return self.add(body, node, ignore_case or bool(flags_on))
        if opcode is syntax.BRANCH:
            return self._node(
                *(
                    self.add(branch, self._node(node), ignore_case)
                    for branch in value[1]
                )
            )
        if opcode is syntax.MAX_REPEAT:
            min_repeats, max_repeats, body = value
            for _ in range(min_repeats):
                node = self.add(body, node, ignore_case)
            if max_repeats is syntax.MAXREPEAT:
                loop = self._node(node)
                self.free[self.add(body, loop, ignore_case)].append(loop)
                return self._node(loop)
            exits = [node]
            for _ in range(max_repeats - min_repeats):
                exits.append(self.add(body, exits[-1], ignore_case))
            return self._node(*exits)
        end = self._node()
        self.moves[node].append((_byte_set(opcode, value, ignore_case), end))
        return end

    def _node(self, *sources: int) -> int:
        self.moves.append([])
        self.free.append([])
        for source in sources:
            self.free[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def _closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited = set(nodes)
        stack = list(visited)
        while stack:
            for node in self.free[stack.pop()]:
                if node not in visited:
                    visited.add(node)
                    stack.append(node)
        return frozenset(visited)


def _byte_set(opcode, value, ignore_case: bool) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _ALL_BYTES - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _byte_set(syntax.LITERAL, value, ignore_case)
    if opcode is syntax.IN:
        if value[0][0] is syntax.NEGATE:
            return _ALL_BYTES - _byte_set(opcode, value[1:], ignore_case)
        return frozenset().union(*(_byte_set(*member, ignore_case) for member in value))
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high < 0x80:
            members = bytes(range(low, high + 1))
            return frozenset(members + members.swapcase() if ignore_case else members)
    raise ValueError(f"unsupported in a byte pattern: {opcode} {value}")


def _minimise_dfa(
    table: np.ndarray, accepted: list[tuple], byte_classes: np.ndarray
) -> ByteAutomaton:
    """Partition states by accepted patterns, then refine by transitions until stable (Moore)."""
    accept_sets = sorted(set(accepted))
    classes = np.array([accept_sets.index(patterns) for patterns in accepted])
    n_classes = 0
    while n_classes <= classes.max():
        n_classes = classes.max() + 1
        signatures = np.column_stack([classes, classes[table]])
        _, representatives, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    transitions = classes[table[representatives]][:, byte_classes].tolist()
    accepted = [accepted[state] for state in representatives]
    first_accepting = accepted.count(())
    dead_states = (
        state for state in range(first_accepting) if set(transitions[state]) == {state}
    )
    return ByteAutomaton(
        transitions, accepted, int(classes[0]), first_accepting, next(dead_states, None)
    )
