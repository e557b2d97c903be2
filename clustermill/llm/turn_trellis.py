"""Find the minimum-cost edits that make a turn sequence well-formed, using online Viterbi decoding.

A conversation is well-formed if the initials of its roles match ``(s?(ua)+)?``. This needs four
states, so there are at most four *survivor paths*: the best edit sequence so far for each state.
They are the leaves of a reference-counted backpointer tree. Once all survivors share an ancestor,
the edits up to it are final and are removed from the tree (Šrámek, Brejová and Vinař, 2007).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")


class EditCosts(NamedTuple):
    """The integer cost of each edit. ``truncated`` is the penalty for keeping a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edit(NamedTuple):
    """A single edit. ``role`` is the role it assigns to the turn, or None if it assigns none."""

    kind: str
    role: str | None
    cost: int


class Move(NamedTuple):
    """A transition that consumes one input step. Ties are broken by the lowest ``order``."""

    target: int
    cost: int
    order: Any
    label: Any


# The moves of one step, indexed by source state.
Step = Sequence[Sequence[Move]]


class Trellis:
    """Builds and caches the Viterbi steps for a given set of edit costs.

    ``ending`` is the step that completes a conversation after its last turn. It leads to ``START``.
    """

    def __init__(self, costs: EditCosts):
        if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )
        self.costs = costs
        # Any state can match another's continuation with two inserts and one deleted system turn.
        self.margin = 2 * costs.insert + costs.delete
        self.ending = [
            [
                _build_move(START, edits)
                for end_state, edits in self._inserts(state)
                if end_state in ACCEPTING_STATES
            ]
            for state in STATES
        ]
        self._steps: dict[tuple, Step] = {}

    def turn(self, role: str | None, fault: str | None) -> Step:
        """Return the moves that consume one turn, each labelled with its edits."""
        key = (role or "")[:1], fault
        if key not in self._steps:
            self._steps[key] = [list(self._moves(state, *key)) for state in STATES]
        return self._steps[key]

    def _moves(
        self, state: int, role_initial: str, fault: str | None
    ) -> Iterator[Move]:
        penalty = self.costs.truncated if fault == TRUNCATED else 0
        # Inserting after a deletion costs the same as inserting before it, and sorts first.
        yield _build_move(state, [Edit(DELETE, None, self.costs.delete)])
        if fault in (BLANK, DUPLICATE):
            return
        keep = Edit(KEEP, None, penalty)
        if (state, role_initial) == (START, "s"):
            yield _build_move(AFTER_SYSTEM, [keep])
        for state_after_inserts, inserts in self._inserts(state):
            role, target = _expected_role_and_state(state_after_inserts)
            rerole = Edit(REROLE, role, self.costs.rerole + penalty)
            yield _build_move(
                target, [*inserts, keep if role_initial == role[0] else rerole]
            )

    def _inserts(self, state: int) -> Iterator[tuple[int, list[Edit]]]:
        """Yield the state and edits after zero to two inserts. A third would repeat a state."""
        edits = []
        for _ in range(3):
            yield state, edits
            role, state = _expected_role_and_state(state)
            edits = [*edits, Edit(INSERT, role, self.costs.insert)]


class _PathNode:
    __slots__ = ("parent", "label", "children")

    def __init__(self, parent: _PathNode | None, label: Any):
        self.parent = parent
        self.label = label
        self.children = []
        if parent:
            parent.children.append(self)

    @property
    def references(self) -> int:
        return len(self.children)


class SurvivorPaths:
    """Tracks the best path from ``entry_state`` to each state over the steps consumed so far.

    A path whose cost exceeds the best by more than ``margin`` can never be optimal and is pruned.
    Without pruning, the path that deletes every turn would prevent the tree from ever coalescing.
    """

    def __init__(self, entry_state: int, margin: int):
        self._root = _PathNode(None, None)
        self._margin = margin
        # Ordered by each path's full sequence of pending edits, so that rank can break ties.
        self._paths = {entry_state: (0, self._root)}

    def advance(self, step: Step) -> list:
        """Consume one step and return the labels of the moves that became final."""
        best = {}
        for rank, (state, (cost, node)) in enumerate(self._paths.items()):
            for move in step[state]:
                candidate = cost + move.cost, rank, move.order, node, move
                if move.target not in best or candidate[:3] < best[move.target][:3]:
                    best[move.target] = candidate
        max_cost = min(candidate[0] for candidate in best.values()) + self._margin
        previous_paths, self._paths = self._paths, {}
        for cost, _, _, node, move in sorted(
            best.values(), key=lambda candidate: candidate[1:3]
        ):
            if cost <= max_cost:
                self._paths[move.target] = cost, _PathNode(node, move.label)
        for _, node in previous_paths.values():
            while not node.references:
                node.parent.children.remove(node)
                node = node.parent
        final_labels = []
        while self._root.references == 1:
            self._root = self._root.children.pop()
            self._root.parent = None
            final_labels.append(self._root.label)
        return final_labels

    def remainder(self, state: int) -> list:
        """Return the labels of the pending moves on the survivor path that ends in ``state``."""
        labels, node = [], self._paths[state][1]
        while node is not self._root:
            labels.append(node.label)
            node = node.parent
        return labels[::-1]

    def outcomes(self) -> list[tuple[int, int]]:
        """Return the end state and cost of each survivor path, ordered by edit sequence."""
        return [(state, cost) for state, (cost, _) in self._paths.items()]


def decode(
    steps: Iterable[Step],
    margin: int,
    entry_state: int = START,
    exit_state: int = START,
) -> Iterator:
    """Yield each step's label on the best path between two states, as soon as it is final."""
    survivors = SurvivorPaths(entry_state, margin)
    for step in steps:
        yield from survivors.advance(step)
    yield from survivors.remainder(exit_state)


def compute_segment_transitions(
    steps: Iterable[Step], margin: int
) -> list[list[tuple[int, int]]]:
    """For each entry state, return the ``outcomes`` (exit state, cost) after all of ``steps``."""
    survivors_by_entry = [SurvivorPaths(entry_state, margin) for entry_state in STATES]
    for step in steps:
        for survivors in survivors_by_entry:
            survivors.advance(step)
    return [survivors.outcomes() for survivors in survivors_by_entry]


def transitions_to_step(transitions: Sequence[Collection[tuple[int, int]]]) -> Step:
    """Convert ``compute_segment_transitions`` output to a step with (entry, exit) state labels."""
    return [
        [
            Move(exit_state, cost, rank, (entry_state, exit_state))
            for rank, (exit_state, cost) in enumerate(outcomes)
        ]
        for entry_state, outcomes in enumerate(transitions)
    ]


def _expected_role_and_state(state: int) -> tuple[str, int]:
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _build_move(target: int, edits: list[Edit]) -> Move:
    return Move(
        target, sum(e.cost for e in edits), "".join(e.kind for e in edits), edits
    )
