"""Repair the structure of chat conversations with minimum-cost edits.

A *turns* table has the columns ``conv_id``, ``turn``, ``role`` and ``text``. A repaired
conversation is either empty, or an optional system turn followed by user/assistant pairs. Roles are
identified by their first letter.

Turns are shuffled once and streamed through the ``turn_trellis`` search. A conversation that is too
long for one task is split into segments. Each segment's transition costs are computed from every
entry state, a search over those costs determines the boundary states, and the segments are then
decoded in parallel. Segmentation does not change the edits.
"""

from __future__ import annotations

import hashlib
import io
from collections import Counter, deque, namedtuple
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clustermill.llm import turn_trellis as trellis
from clustermill.llm.documents import WHITESPACE, materialize_to_parquet, sanitize_text
from clustermill.llm.turn_trellis import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    START,
    TRUNCATED,
    EditCosts,
)
from clustermill.operators.numbering import add_row_number
from clustermill.operators.skew import join_summary, with_group_totals
from clustermill.session import materialize

SEGMENT_TURNS = 50_000

# Allowed pairs of consecutive roles, by first letter.
VALID_ROLE_PAIRS = ("su", "ua", "au")

_EDIT_SCHEMA = """segment bigint, step bigint, edit string, cost bigint, turn bigint, fault string,
    old_role string, role string, text string"""
_REPORT_SCHEMA = """gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired_sha256 string"""
_TRANSITION_SCHEMA = "segment bigint, ways array<array<array<bigint>>>"
_BOUNDARY_SCHEMA = "segment bigint, entry int, exit int"

_SORT_COLUMNS = ("conv_id", "turn", "role", "text")

# Output batches are flushed at about this size, regardless of the length of individual texts.
_BATCH_CHARS = 1 << 20
_CHARS_PER_ROW = 100


class _EditRow(NamedTuple):
    conv_id: object
    segment: int
    step: int
    edit: str
    cost: int
    turn: int | None
    fault: str | None
    old_role: str | None
    role: str | None
    text: str


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the minimum-cost edits for each conversation, one row per original or inserted turn.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A turn's ``fault`` is the
    first that applies of ``blank`` (whitespace only), ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``), or null if none does.

    ``edit`` is K (keep), R (relabel with the expected role), D (delete; the only edit for a blank
    or duplicate turn) or I (insert a turn with empty text). Ties in cost go to the
    lexicographically smallest edit sequence. The repaired conversation is the ``role`` and ``text``
    of all non-deleted rows, ordered by ``segment`` and ``step``. Each row also has its ``cost``,
    its original ``turn`` and its ``old_role``.

    A null text is blank, and a null role becomes the empty string, which is never an expected role.
    Rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates, and texts
    are compared in full. Other columns are ignored, and empty input produces empty output.
    ``segment_turns`` limits the turns of one conversation per task and does not affect the edits.
    """
    short_df, long_df = _segment_conversations(turns, costs, segment_turns)
    segmented_df = short_df if long_df is None else short_df.unionByName(long_df)
    return _map_partition_rows(
        segmented_df, partial(_iter_edit_rows, trellis.Trellis(costs)), _EDIT_SCHEMA
    )


def build_repair_report(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Summarise the faults and edits from ``repair_conversations``, one row per conversation.

    - ``gaps``: the count of missing turn numbers between the first and last ``turn``; null if it
      overflows a ``bigint``;
    - ``blank``, ``duplicate`` and ``truncated``: the number of turns with each fault;
    - ``illegal``: the number of invalid role transitions between consecutive turns;
    - ``cost`` and ``audit``: the total edit cost, and the edit codes in order;
    - ``repaired_sha256``: the digest of the repaired turns as lines of ``role:text``.

    The digest must be computed sequentially, so one task streams all edits of a conversation,
    keeping one character per edit in memory. Nulls, ties and duplicates are handled as in
    ``repair_conversations``.
    """
    iter_edits = partial(_iter_edit_rows, trellis.Trellis(costs))
    short_df, long_df = _segment_conversations(turns, costs, segment_turns)
    report = _map_partition_rows(
        short_df, lambda rows: _iter_report_rows(iter_edits(rows)), _REPORT_SCHEMA
    )
    if long_df is None:
        return report
    edits = _repartition_and_sort(
        _map_partition_rows(long_df, iter_edits, _EDIT_SCHEMA),
        ["conv_id"],
        "segment",
        "step",
    )
    return report.unionByName(
        _map_partition_rows(edits, _iter_report_rows, _REPORT_SCHEMA)
    )


def _segment_conversations(
    turns: DataFrame, costs: EditCosts, segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of short and of long conversations (or None), sorted within segments.

    Each turn has its ``fault``, its ``segment``, and that segment's ``entry`` and ``exit`` states.
    ``exit`` is null for the last segment of a conversation.
    """
    if segment_turns < 1:
        raise ValueError(f"segment_turns must be at least 1, not {segment_turns}")
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        # Wrapping the id in a struct makes it a null-safe join key.
        F.struct("conv_id").alias("conversation"),
    )
    turn_counts = rows.groupBy("conversation").agg(F.expr("count(*) AS n_turns"))
    turn_counts = materialize(
        turn_counts.where(F.col("n_turns") > segment_turns), values_per_row=8
    )
    if turn_counts.isEmpty():
        return _prepare_short_conversations(rows), None
    rows = join_summary(
        rows, turn_counts, ["conversation"], 8, "left", row_id="turn, text"
    )
    long_df = _split_long_conversations(
        rows.where("n_turns IS NOT NULL"), trellis.Trellis(costs), segment_turns
    )
    return _prepare_short_conversations(rows.where("n_turns IS NULL")), long_df


def _prepare_short_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    )
    flagged = rows.repartition("conv_id").selectExpr(
        *_SORT_COLUMNS,
        _fault_expr(is_duplicate),
        "0L AS segment",
        f"{START} AS entry",
        "int(NULL) AS exit",
    )
    return flagged.sortWithinPartitions(*_SORT_COLUMNS)


def _split_long_conversations(
    rows: DataFrame, search: trellis.Trellis, segment_turns: int
) -> DataFrame:
    # Salt the sort key with the partition id to spread identical rows across range partitions.
    rows = rows.selectExpr(
        *_SORT_COLUMNS, "conversation", "spark_partition_id() AS split"
    )
    numbered = add_row_number(rows, [*_SORT_COLUMNS, "split"], "position").selectExpr(
        "*", f"position DIV {segment_turns} AS segment"
    )
    content_hash = "unhex(sha2(concat(sha2(role, 256), text), 256)) AS content"
    hashes = materialize_to_parquet(
        numbered.selectExpr("conversation", "position", content_hash), "turn-contents"
    )
    hashes = with_group_totals(
        hashes, ["conversation", "content"], "position", "min(position) first"
    )
    duplicates = hashes.where("position > first").select("position", "first")
    flagged = numbered.join(duplicates, "position", "left").selectExpr(
        "*", _fault_expr("first IS NOT NULL")
    )
    flagged = materialize_to_parquet(flagged, "long-conversations")

    def compute_transitions(rows: Iterator) -> Iterator[tuple]:
        for key, segment in groupby(rows, attrgetter("conv_id", "segment")):
            steps = (search.turn(row.role, row.fault) for row in segment)
            yield *key, trellis.compute_segment_transitions(steps, search.margin)

    def resolve_boundaries(rows: Iterator) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, attrgetter("conv_id")):
            path = _iter_best_moves(
                search,
                segments,
                lambda row: trellis.transitions_to_step(row.ways),
                START,
                None,
            )
            for (row, (entry_state, exit_state)), (next_row, _) in pairwise(path):
                yield conv_id, row.segment, entry_state, (
                    exit_state if next_row else None
                )

    key = ["conv_id", "segment"]
    roles = flagged.select(*key, "position", "role", "fault")
    transitions = _map_partition_rows(
        _repartition_and_sort(roles, key, "position"),
        compute_transitions,
        _TRANSITION_SCHEMA,
    )
    boundaries = _map_partition_rows(
        _repartition_and_sort(transitions, ["conv_id"], "segment"),
        resolve_boundaries,
        _BOUNDARY_SCHEMA,
    )
    boundaries = boundaries.selectExpr(
        "struct(conv_id) AS conversation", "segment", "entry", "exit"
    )
    segmented = _repartition_and_sort(
        flagged.join(boundaries, ["conversation", "segment"]), key, "position"
    )
    return segmented.select(*_SORT_COLUMNS, "fault", "segment", "entry", "exit")


def _fault_expr(is_duplicate: str) -> str:
    last_char = f"right(btrim(text, '{WHITESPACE}'), 1)"
    return f"""CASE
        WHEN {last_char} = '' THEN '{BLANK}'
        WHEN {is_duplicate} THEN '{DUPLICATE}'
        WHEN {last_char} NOT IN ('.', '!', '?') THEN '{TRUNCATED}' END AS fault"""


def _iter_best_moves(
    search: trellis.Trellis,
    rows: Iterable,
    to_step: Callable,
    entry_state: int,
    exit_state: int | None,
) -> Iterator[tuple]:
    """Yield each row with the label of its move on the minimum-cost path.

    If ``exit_state`` is None, also yield a final ``(None, label)`` for the ending step.
    """
    pending_rows = deque()

    def iter_steps() -> Iterator[trellis.Step]:
        for row in rows:
            pending_rows.append(row)
            yield to_step(row)
        if exit_state is None:
            pending_rows.append(None)
            yield search.ending

    for label in trellis.decode(
        iter_steps(),
        search.margin,
        entry_state,
        START if exit_state is None else exit_state,
    ):
        yield pending_rows.popleft(), label


def _iter_edit_rows(search: trellis.Trellis, rows: Iterator) -> Iterator[_EditRow]:
    segments = groupby(rows, attrgetter("conv_id", "segment", "entry", "exit"))
    for (*key, entry_state, exit_state), turns in segments:
        moves = _iter_best_moves(
            search,
            turns,
            lambda row: search.turn(row.role, row.fault),
            entry_state,
            exit_state,
        )
        edits = ((row, edit) for row, turn_edits in moves for edit in turn_edits)
        for step, (row, (edit_type, role, cost)) in enumerate(edits):
            if edit_type == INSERT:
                yield _EditRow(*key, step, edit_type, cost, None, None, None, role, "")
            else:
                roles = row.role, None if edit_type == DELETE else role or row.role
                yield _EditRow(
                    *key, step, edit_type, cost, row.turn, row.fault, *roles, row.text
                )


def _iter_report_rows(rows: Iterator[_EditRow]) -> Iterator[tuple]:
    for conv_id, edits in groupby(rows, attrgetter("conv_id")):
        counts, audit, digest = Counter(), io.StringIO(), hashlib.sha256()
        previous, separator = None, ""
        for row in edits:
            audit.write(row.edit)
            counts["cost"] += row.cost
            if row.edit != DELETE:
                digest.update(f"{separator}{row.role}:{row.text}".encode())
                separator = "\n"
            if row.edit == INSERT:
                continue
            counts[row.fault] += 1
            if previous:
                counts["illegal"] += (
                    previous.old_role[:1] + row.old_role[:1] not in VALID_ROLE_PAIRS
                )
                if previous.turn is not None:
                    counts["gaps"] += max(row.turn - previous.turn - 1, 0)
            previous = row
        gaps = counts["gaps"] if counts["gaps"] < 2**63 else None
        totals = (counts[name] for name in (*trellis.FAULTS, "illegal", "cost"))
        yield conv_id, gaps, *totals, audit.getvalue(), digest.hexdigest()


def _repartition_and_sort(
    rows: DataFrame, partition_cols: list[str], *sort_cols: str
) -> DataFrame:
    return rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )


def _map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema_ddl: str
) -> DataFrame:
    """Apply ``transform`` to the rows of each partition.

    ``transform`` yields tuples of ``conv_id`` followed by the columns in ``schema_ddl``.
    """
    input_columns = df.columns
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    arrow_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", input_columns)
        rows = chain.from_iterable(
            map(row_type, *b.to_pydict().values()) for b in batches
        )
        for results in _iter_batches(transform(rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, schema)


def _iter_batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _CHARS_PER_ROW + len(getattr(row, "text", ""))
        if size >= _BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
