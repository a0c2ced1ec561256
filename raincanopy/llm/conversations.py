"""Repair of the turn structure of conversations at the least cost.

A conversation is in order when an optional system turn is followed by pairs
of a user and an assistant turn.  Rows can be kept, given another role or
deleted, and empty turns can be put in.  An iterative-deepening A* search
finds the cheapest edits, a few rows at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits, by their initials: delete, insert, keep, rerole.  A truncated row that isn't deleted adds one.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED = 1
#: Rows that are searched together.  Longer conversations are put together from such blocks, without loss.
BLOCK = 8

#: What may follow: the next state by role initial.  A conversation starts in "start" and can end there or after an answer.
STATES = {
    "start": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "assistant"},
    "assistant": {"u": "user"},
}
ENDS = ("start", "assistant")
#: Role pairs that may stand next to each other.
LEGAL = ("su", "ua", "au")


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: tuple[tuple[str, str], ...], start: str, goal: str | None) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from one state to another.

    ``rows`` holds each row's role initial and fault.  With a ``goal`` the last
    edit consumes the last row; without one the conversation ends here, and
    turns may be added after it.  Of equally cheap edits the first in ASCII
    order win.  Depth-first search tries edits in that order under a cost
    bound, which grows until a path fits, so the first path is the answer.
    ``None`` if no edits lead there.
    """
    # What the rows from each place on cost at least.
    least = [0] * (len(rows) + 1)
    for at in range(len(rows) - 1, -1, -1):
        role, fault = rows[at]
        cost = COSTS["D"] if fault in ("blank", "duplicate") else TRUNCATED * (fault == "truncated")
        least[at] = least[at + 1] + max(cost, 0 if role in "sua" and role else COSTS["R"])
    failed: dict[tuple[int, str], int] = {}
    beyond = 0

    def search(at: int, state: str, left: int) -> str | None:
        nonlocal beyond
        if least[at] > left:
            beyond = min(beyond, least[at] - left)
            return None
        if at == len(rows) and (state == goal if goal else state in ENDS):
            return ""
        if failed.get((at, state), -1) >= left or (goal and at == len(rows)):
            beyond = min(beyond, 1)
            return None
        for edit, cost, further, then in _edits(rows[at] if at < len(rows) else None, at, state):
            rest = search(further, then, left - cost) if cost <= left else None
            if rest is not None:
                return edit + rest
            if cost > left:
                beyond = min(beyond, cost - left)
        failed[at, state] = left
        return None

    bound = least[0]
    # No way costs more than deleting all rows and adding a few turns.
    while bound <= COSTS["D"] * len(rows) + 3 * COSTS["I"] + TRUNCATED * len(rows) + COSTS["R"]:
        beyond = 1 << 30
        path = search(0, start, bound)
        if path is not None:
            return bound, path
        bound += beyond
    return None


def _edits(row: tuple[str, str] | None, at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
    """The possible edits in ASCII order: initial, cost, next row and next state."""
    follows = STATES[state]
    if row:
        yield "D", COSTS["D"], at + 1, state
    added = next(follows[role] for role in "ua" if role in follows)
    yield "I", COSTS["I"], at, added
    if row and row[1] not in ("blank", "duplicate"):
        extra = TRUNCATED * (row[1] == "truncated")
        if row[0] in follows:
            yield "K", COSTS["K"] + extra, at + 1, follows[row[0]]
        yield "R", COSTS["R"] + extra, at + 1, added


Turn = tuple[str, str, str]
#: States that each state can lead to.
GOALS = {
    "start": tuple(STATES),
    "system": ("system", "user", "assistant"),
    "user": ("user", "assistant"),
    "assistant": ("user", "assistant"),
}


def repair_turns(turns: Iterable[Turn]) -> Iterator[tuple[str, int, str, str]]:
    """The cheapest edits of one conversation, in order.

    ``turns`` gives each row's role, text and fault (``blank``, ``duplicate``,
    ``truncated`` or none).  Every edit comes as its initial, cost, role and
    text; a deleted row keeps its own.  Only rows whose edits aren't settled
    yet are held, so a conversation may be of any length.
    """
    # The cheapest way into each state: its cost, its rank in ASCII order, and its edits of the blocks in hand.
    ways: dict[str, tuple[int, int, tuple[str, ...]]] = {"start": (0, 0, ())}
    held: list[list[Turn]] = []
    state = "start"
    for block, last in _blocks(turns):
        held.append(block)
        rows = tuple((role[:1], fault) for role, _, fault in block)
        found = {}
        for start, (cost, rank, edits) in ways.items():
            for goal in (None,) if last else GOALS[start]:
                more = cheapest_edits(rows, start, goal)
                if more:
                    # Ways of one cost into one state are never beginnings of each other, so ranks decide before new edits.
                    way = (cost + more[0], rank, more[1], edits)
                    found[goal] = min(found.get(goal, way), way)
        order = sorted({way[1:3] for way in found.values()})
        ways = {goal: (cost, order.index((rank, new)), (*edits, new)) for goal, (cost, rank, new, edits) in found.items()}
        while held and len({edits[0] for _, _, edits in ways.values()}) == 1:
            settled = next(iter(ways.values()))[2][0]
            for edit in _carry_out(settled, held.pop(0), state):
                yield edit[:4]
                state = edit[4]
            ways = {goal: (cost, rank, edits[1:]) for goal, (cost, rank, edits) in ways.items()}


def _blocks(turns: Iterable[Turn]) -> Iterator[tuple[list[Turn], bool]]:
    """Rows in blocks, and whether a block is the last one."""
    block: list[Turn] = []
    for turn in turns:
        if len(block) == BLOCK:
            yield block, False
            block = []
        block.append(turn)
    if block:
        yield block, True


def _carry_out(edits: str, block: list[Turn], state: str) -> Iterator[tuple[str, int, str, str, str]]:
    """The edits of one block as their initial, cost, role, text and the state after them."""
    rows = iter(block)
    for edit in edits:
        role, text, fault = ("", "", "") if edit == "I" else next(rows)
        cost = COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit in "IR":
            role = next(STATES[state][x] for x in "ua" if x in STATES[state])
        if edit != "D":
            state = STATES[state][role[:1]]
        yield edit, cost, role, text, state


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation's rows together and in order, with their first fault.

    Rows are dealt out once, by conversation; both sorts happen within the
    tasks and may spill.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    text = F.col("text")
    fault: Column = (
        F.when(~text.rlike(r"[^ \t-\r]"), "blank").when(again, "duplicate").when(~text.rlike(r"[.!?][ \t-\r]*\z"), "truncated").otherwise("")
    )
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, lambda row: row[0])


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of bounded size."""
    part: list[tuple] = []
    size = 0
    for row in rows:
        part.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(part) == 4096 or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), schema.types)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), schema.types)], schema=schema)


EDITS = pa.schema({"conv_id": pa.int64(), "step": pa.int64(), "edit": pa.string(), "cost": pa.int64(), "role": pa.string(), "text": pa.string()})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's cheapest edits, in order.

    ``turns`` carries ``conv_id, turn, role, text``; rows are taken by turn (null
    first), then role and text.  The result has ``conv_id, step`` (from 0)``, edit``
    (``D``, ``I``, ``K`` or ``R``)``, cost, role, text``: without the rows of ``D`` it is the
    repaired conversation.  Blank rows and repeats of an earlier role and text
    are always deleted.  Null roles and texts are empty; rows with a null
    ``conv_id`` make one conversation.  A conversation of which nothing is left
    has rows of ``D`` only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (
            (conv_id, step, *edit)
            for conv_id, rows in _conversations(batches)
            for step, edit in enumerate(repair_turns(row[2:] for row in rows))
        )
        return _tables(edits, EDITS)

    return _in_order(turns).mapInArrow(run, "conv_id long, step long, edit string, cost long, role string, text string")


class _Tally:
    """Counts what is wrong with a conversation while its rows pass."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal = self.turns = 0
        self.first = self.last = None

    def watch(self, rows: Iterable[tuple]) -> Iterator[Turn]:
        before = None
        for _, turn, role, text, fault in rows:
            self.faults[fault] += 1
            self.illegal += before is not None and before + role[:1] not in LEGAL
            before = role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            yield role, text, fault

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


REPORT = pa.schema(
    {"conv_id": pa.int64(), **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}
)


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and a summary of its repair.

    One row for each ``conv_id``: missing turn numbers (``gaps``), ``blank``,
    ``duplicate`` and ``truncated`` rows, neighbouring roles that don't fit
    (``illegal``), the ``cost`` and initials (``audit``) of the edits that
    :func:`repair_conversations` gives, and the SHA-256 of the repaired
    conversation written as ``role:text`` lines.  The digest grows with the
    rows, which therefore pass one task in order but are never held together.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, found in _conversations(batches):
            tally, digest, audit, total = _Tally(), hashlib.sha256(), [], 0
            between = ""
            for edit, cost, role, text in repair_turns(tally.watch(found)):
                audit.append(edit)
                total += cost
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            faults = (tally.faults[name] for name in ("blank", "duplicate", "truncated"))
            yield conv_id, tally.gaps(), *faults, tally.illegal, total, "".join(audit), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tables(rows(batches), REPORT)

    return _in_order(turns).mapInArrow(
        run,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
