"""Conversation repair against a plain search over whole conversations; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from raincanopy.llm.conversations import repair_conversations, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns) -> tuple[int, str]:
    """Cost and edits by Dijkstra's search; equal costs go to the smaller string."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, path, at, last = heapq.heappop(heap)
        if at is None:
            return cost, path
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            heapq.heappush(heap, (cost, path, None, last))
        added = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, path + "I", at, added))
        if at < len(turns):
            role, _, fault = turns[at]
            heapq.heappush(heap, (cost + 3, path + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(heap, (more + 2, path + "R", at + 1, added))
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(heap, (more, path + "K", at + 1, role[0]))


def test_edits_match_a_plain_search():
    pick = random.Random(11)
    for _ in range(400):
        size, odd = pick.choice([0, 1, 2, 5, 8, 9, 16, 40]), pick.choice([0, 1, 4])
        turns = [
            (pick.choice(["user", "assistant"] * 3 + ["system", "tool", ""] * odd), f"turn {n}", pick.choice([""] * 4 + ["truncated", "blank", "duplicate"] * odd))
            for n in range(size)
        ]
        edits = list(repair_turns(turns))
        assert (sum(edit[1] for edit in edits), "".join(edit[0] for edit in edits)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(edit[2][0] for edit in edits if edit[0] != "D"))


def test_report_of_small_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 4, "assistant", "Yes?"),
        (2, 0, "user", "\n"), (3, 7, None, "cut off"), (None, None, "user", "Who?"), (None, None, "user", None),
    ]
    report = {row[0]: tuple(row)[1:8] for row in repair_report(spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)).collect()}
    assert report == {
        1: (2, 0, 1, 0, 1, 3, "KKD"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 1, 0, 3, "D"), None: (0, 1, 0, 0, 1, 5, "DKI"),
    }


def test_repaired_turns_make_the_digest(spark):
    pick = random.Random(5)
    # One long conversation among short ones, with repeated turns and texts.
    rows = [(pick.choice([1, 1, 1, 2, 3]), pick.randrange(90), pick.choice(["user", "assistant"]), f"No {pick.randrange(400)}.") for _ in range(700)]
    turns = spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)
    lines: dict[int, list[str]] = {}
    for row in sorted(repair_conversations(turns).where("edit != 'D'").collect()):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    digests = {row.conv_id: row.repaired_sha256 for row in repair_report(turns).collect()}
    assert digests == {number: hashlib.sha256("\n".join(found).encode()).hexdigest() for number, found in lines.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0 and repair_conversations(empty).count() == 0
