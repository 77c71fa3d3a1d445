"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from tablesync.llm import conversations
from tablesync.llm.conversations import Search, Turn, repair, repair_conversations


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """The least cost and, of the edits with that cost, the alphabetically first."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(waiting)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        steps = [(3, "I", i, r) for r in "ua"]
        if i < len(turns):
            turn = turns[i]
            steps.append((4, "D", i + 1, ""))
            if not turn.doomed:
                steps += [(3 + 3 * turn.truncated, "R", i + 1, r) for r in "ua"]
                steps += [(3 * turn.truncated, "K", i + 1, turn.initial)] if turn.initial else []
        for more, letter, after, role in steps:
            heapq.heappush(waiting, (cost + more, audit + letter, after, roles + role))


def some_turns(draw: random.Random, most: int) -> list[Turn]:
    faults = [(False, False)] * 3 + [(True, False), (False, True)]
    return [Turn(draw.choice(["s", "u", "u", "a", "a", " ", ""]), *draw.choice(faults)) for _ in range(draw.randint(0, most))]


@pytest.mark.parametrize("stride", [2, 12])
def test_edits_are_the_cheapest_and_first(monkeypatch, stride):
    monkeypatch.setattr(conversations, "STRIDE", stride)
    draw = random.Random(stride)
    for _ in range(400):
        turns = some_turns(draw, 6)
        cost, edits = Search(turns).run()
        assert (cost, "".join(letter for letter, _ in edits)) == cheapest(turns), turns


def test_long_conversations_are_searched_in_linear_time():
    turns = [t for k in range(6000) for t in some_turns(random.Random(k), 5)]
    cost, edits = Search(turns).run()
    assert cost > 0 and sum(letter != "I" for letter, _ in edits) == len(turns)


def test_faults_and_repair_of_one_conversation():
    rows = [(0, "system", "Be kind."), (1, "user", "Hi!"), (1, "user", "Hi!"), (4, "user", " \n"), (5, "assistant", "Hello"), (6, "user", "Bye. ")]
    gaps, blank, duplicate, truncated, illegal, cost, audit, repaired = repair(rows)
    assert (gaps, blank, duplicate, truncated, illegal) == (2, 1, 1, 1, 2)
    assert (cost, audit) == (14, "KKDDKKI")
    assert [(t["role"], t["text"]) for t in repaired] == [
        ("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello"), ("user", "Bye. "), ("assistant", "")
    ]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "A?"), (2, 3, "tool", "x."), (None, 0, "user", "B."), (None, 1, "assistant", "C."), (3, 0, "user", "\u00a0")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, audit int")
    found = {r.conv_id: (r.audit, r.cost, r.blank, r.truncated) for r in repair_conversations(turns).collect()}
    assert found == {1: ("DKI", 7, 1, 0), 2: ("D", 4, 0, 0), None: ("KK", 0, 0, 0), 3: ("D", 4, 0, 1)}
    assert repair_conversations(turns.limit(0)).collect() == []
