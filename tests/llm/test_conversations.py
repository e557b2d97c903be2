"""Test conversation repair against an exhaustive search over edits. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest

from clustermill.llm import turn_trellis
from clustermill.llm.conversations import repair_conversations, build_repair_report
from clustermill.llm.documents import WHITESPACE
from clustermill.llm.turn_trellis import EditCosts, SurvivorPaths, Trellis
from clustermill.session import create_small_df
from tests.llm.corpora import LONG_TEXT, to_multiset, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPEAKERS = ("user", "assistant")

EDGE_CASE_TURNS = [
    (None, None, None, None),
    (None, 3, "assistant", "Nobody asked."),
    (1, 0, "system", "Only instructions."),
    (2, None, "user", "No number?"),
    (2, None, "assistant", "None at all!"),
    (3, 0, "user", LONG_TEXT),
    (3, 1, "assistant", "Too long. \t\r\n"),
    (3, 9, "user", LONG_TEXT),
    (3, 9, "user", f"{LONG_TEXT}."),
    (4, 5, "", "\xa0"),
    (4, 5, "User", "😀"),
    (4, 5, "User", "～"),
    (4, 6, "agent", "Ends well?\x1c"),
    *[(5, 1, "user", "Again.")] * 9,
    (6, 0, "user", " \x0b\x0c"),
]


def find_turn_faults(turns):
    seen = set()
    for role, text in turns:
        last_char = text.strip(WHITESPACE)[-1:]
        duplicate_fault = "duplicate" if (role, text) in seen else None
        yield (
            "blank"
            if not last_char
            else duplicate_fault or (None if last_char in ".!?" else "truncated")
        )
        seen.add((role, text))


def find_min_cost_repair(roles, faults, costs=EditCosts()):
    """Return the cost, edit codes and new roles of the cheapest repair with a valid role sequence."""

    @cache
    def search(pos, role_prefix, n_inserts):
        if not any(
            re.fullmatch("s?(ua)+", role_prefix + suffix) for suffix in ("", "a", "ua")
        ):
            return None
        role_prefix = role_prefix.replace("uaua", "ua")
        options = [
            ("I", new_role, costs.insert, 0) for new_role in SPEAKERS if n_inserts < 3
        ]
        if pos < len(roles):
            options.append(("D", "", costs.delete, 1))
            if faults[pos] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[pos])
                options.append(("K", roles[pos] or "?", penalty, 1))
                options += [
                    ("R", new_role, costs.rerole + penalty, 1) for new_role in SPEAKERS
                ]
        candidates = (
            [(0, "", ())]
            if pos == len(roles) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else []
        )
        for edit_code, role, cost, n_consumed in options:
            if tail := search(
                pos + n_consumed,
                role_prefix + role[:1],
                0 if n_consumed else n_inserts + 1,
            ):
                candidates.append(
                    (cost + tail[0], edit_code + tail[1], (role, *tail[2]))
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def brute_force_repair(rows, costs=EditCosts()):
    """Yield the expected report row and repaired turns for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_number, turn, _, _ in conv_rows if has_number}
        roles, faults = [role for role, _ in turns], list(find_turn_faults(turns))
        cost, edit_codes, new_roles = find_min_cost_repair(roles, faults, costs)
        texts = iter(text for _, text in turns)
        edited = [
            (role, "" if code == "I" else next(texts))
            for code, role in zip(edit_codes, new_roles)
        ]
        repaired = [(role, text) for role, text in edited if role]
        report = (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)),
            cost,
            edit_codes,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
        yield report, repaired


def assert_matches_brute_force(spark, rows, costs=EditCosts(), **kwargs):
    turns_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA)
    ).selectExpr("*", "1 AS segment", "2 cost")
    expected = list(brute_force_repair(rows, costs))
    assert to_multiset(build_repair_report(turns_df, costs, **kwargs)) == to_multiset(
        report for report, _ in expected
    )
    edits = (
        repair_conversations(turns_df, costs, **kwargs).filter("edit != 'D'").collect()
    )
    repaired = defaultdict(list)
    for row in sorted(edits, key=lambda row: (row.segment, row.step)):
        repaired[row.conv_id].append((row.role, row.text))
    assert repaired == {report[0]: turns for report, turns in expected if turns}


def decode_repair(roles, faults, costs):
    trellis = Trellis(costs)
    steps = [*map(trellis.turn, roles, faults), trellis.ending]
    edits = [
        edit
        for transition in turn_trellis.decode(steps, trellis.margin)
        for edit in transition
    ]
    return sum(edit.cost for edit in edits), "".join(edit.kind for edit in edits)


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 2, 1, 3), EditCosts(1, 9, 4)],
)
def test_decode_finds_min_cost_edits_with_lexicographic_tie_break(costs):
    turn_types = [
        *product(["system", *SPEAKERS], [None, "truncated"]),
        ("tool", None),
        ("", "blank"),
    ]
    rng = random.Random(0)
    sequences = [
        turns for length in range(1, 4) for turns in product(turn_types, repeat=length)
    ]
    sequences += [
        rng.choices(rng.sample(turn_types, 3), k=rng.randint(4, 40)) for _ in range(300)
    ]
    for turns in sequences:
        roles, faults = zip(*turns, strict=True)
        assert (
            decode_repair(roles, faults, costs)
            == find_min_cost_repair(roles, faults, costs)[:2]
        ), turns


def test_edits_are_finalized_incrementally():
    rng = random.Random(1)
    trellis = Trellis(EditCosts())
    survivors = SurvivorPaths(turn_trellis.START, trellis.margin)
    n_pending = 0
    max_pending = 0
    for i in range(20_000):
        role = (
            SPEAKERS[i % 2] if rng.random() < 0.8 else rng.choice(["system", *SPEAKERS])
        )
        n_pending += 1 - len(survivors.advance(trellis.turn(role, None)))
        max_pending = max(max_pending, n_pending)
    assert max_pending < 40


@pytest.mark.parametrize("n_turns", [5_000, 5_001])
def test_defers_tie_resolved_only_by_last_turn(n_turns):
    prefix = "KI" * (n_turns % 2)
    assert (
        decode_repair(["user"] * n_turns, [None] * n_turns, EditCosts())[1]
        == prefix + "KR" * 2_500
    )


@pytest.mark.parametrize("segment_turns", [1, 7, 50_000])
def test_repairs_are_independent_of_segment_size(spark, segment_turns):
    rng, rows = random.Random(2), []
    for conv_id, length in enumerate([150, *(rng.randint(1, 12) for _ in range(45))]):
        for turn in range(length):
            role = rng.choice([SPEAKERS[turn % 2]] * 5 + ["system", "user", None])
            text = rng.choice(
                [f"Point {turn}.", f"Point {turn}?", f"Point {turn}", "Yes.", " "]
            )
            rows.append(
                (conv_id, rng.choice([turn] * 8 + [None, 2 * turn]), role, text)
            )
    rows += [(-1, turn, "user", f"Hello {turn}?") for turn in range(31)]
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, segment_turns=segment_turns)


@pytest.mark.parametrize("segment_turns", [1, 50_000])
def test_edge_case_rows_match_brute_force(spark, segment_turns):
    assert_matches_brute_force(
        spark, EDGE_CASE_TURNS, EditCosts(delete=4), segment_turns=segment_turns
    )


def test_edits_include_original_turn_details(spark):
    rows = [
        ("a", 4, "assistant", "First"),
        ("a", 5, "tool", "Second."),
        ("a", 7, "user", ""),
    ]
    turns_df = create_small_df(
        spark, rows, SCHEMA.replace("conv_id bigint", "conv_id string")
    )
    assert [row[3:] for row in sorted(repair_conversations(turns_df).collect())] == [
        ("R", 3, 4, "truncated", "assistant", "user", "First"),
        ("R", 2, 5, None, "tool", "assistant", "Second."),
        ("D", 3, 7, "blank", "user", None, ""),
    ]


def test_gap_count_is_null_on_bigint_overflow(spark):
    rows = [(0, -(2**63), "user", "First."), (0, 2**63 - 1, "assistant", "Last.")]
    assert build_repair_report(create_small_df(spark, rows, SCHEMA)).first()[1:8] == (
        None,
        *[0] * 5,
        "KK",
    )


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    assert_matches_brute_force(spark, [])
    with pytest.raises(ValueError, match="cost"):
        build_repair_report(create_small_df(spark, [], SCHEMA), EditCosts(insert=0))
