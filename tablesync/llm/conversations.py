"""Conversations brought back to a form that a chat model can learn from, by the cheapest edits.

A good conversation may start with a system message and then alternates between user and assistant,
ending with the assistant. Each conversation is searched by iterative-deepening A*: depth first, with
edits in the order of their letters, under a bound on the cost that rises until a path is accepted.
That path is the answer, so of equally cheap repairs the alphabetically first one is taken. A table
keeps what a failed state has at least left to pay, for all later searches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits: giving a turn the other role, deleting it, inserting an empty one, and keeping one
#: that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one search looks ahead at most. Longer conversations are searched from their end.
STRIDE = 12

# States of a conversation by its last turn, and where the next turn may lead. Two inserted turns in a
# row always cost more than doing without them, so nothing is inserted after an inserted turn.
START, SYSTEM, USER, ASSISTANT, INSERTED_USER, INSERTED_ASSISTANT = range(6)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT, INSERTED_ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant", INSERTED_USER: "user", INSERTED_ASSISTANT: "assistant"}

_WORDS = re.compile(r"[^\x20\x09-\x0D]")
_ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Turn:
    """What the search knows of a turn: the initial of its role, whether it has to go because it is
    blank or a duplicate, and whether its text breaks off."""

    initial: str
    doomed: bool = False
    truncated: bool = False


class Search:
    """The cheapest edits of one conversation."""

    def __init__(self, turns: Sequence[Turn]):
        self.turns = turns
        #: What each state (the turns passed, and the last role) has at least left to pay.
        self.least: list[list[float]] = [[0] * len(NEXT) for _ in range(len(turns) + 1)]
        #: The edit that solves a state at the least cost, and the state it leads to.
        self.solved: dict[tuple[int, int], tuple[str, int, int] | None] = {}

    def run(self) -> tuple[int, list[tuple[str, int]]]:
        """The cost, and each edit with the role state after it."""
        end = len(self.turns)
        while end > STRIDE:
            self._estimate(end - STRIDE, end)
            end -= STRIDE
            for state in range(len(NEXT)):
                self._deepen(end, state)
        self._estimate(0, end)
        cost, edits, at = self._deepen(0, START), [], (0, START)
        while (step := self.solved[at]) is not None:
            edits.append((step[0], step[2]))
            at = step[1:]
        return cost, edits

    def _estimate(self, start: int, end: int) -> None:
        """Turns that have to go or break off cost something whatever else happens."""
        for i in range(end - 1, start - 1, -1):
            sure = DELETE if self.turns[i].doomed else TRUNCATED * self.turns[i].truncated
            self.least[i] = [sure + min(self.least[i + 1])] * len(NEXT)

    def _deepen(self, i: int, state: int) -> float:
        while (bound := self.least[i][state]) < math.inf and not self._reach(i, state, bound):
            pass
        return bound

    def _reach(self, i: int, state: int, left: float) -> bool:
        """Whether a complete conversation can be reached for at most ``left``."""
        if self.least[i][state] > left:
            return False
        if (i, state) in self.solved:
            return True
        if i == len(self.turns) and state in COMPLETE:
            self.solved[i, state] = None
            return True
        cheapest = math.inf
        for letter, cost, *after in self._edits(i, state):
            if cost <= left and self._reach(*after, left - cost):
                self.solved[i, state], self.least[i][state] = (letter, *after), left
                return True
            cheapest = min(cheapest, cost + self.least[after[0]][after[1]])
        self.least[i][state] = max(cheapest, left + 1)
        return False

    def _edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in the order of their letters: Delete, Insert, Keep, Rerole."""
        following = ASSISTANT if "a" in NEXT[state] else USER
        turn = self.turns[i] if i < len(self.turns) else None
        if turn:
            yield "D", DELETE, i + 1, state
        if state < INSERTED_USER:
            yield "I", INSERT, i, following + 2
        if turn and not turn.doomed:
            extra = TRUNCATED * turn.truncated
            if turn.initial in NEXT[state]:
                yield "K", extra, i + 1, NEXT[state][turn.initial]
            yield "R", REROLE + extra, i + 1, following


def repair(rows: Sequence[tuple[int | None, str, str]]) -> tuple:
    """The faults of one conversation, given as turn number, role and text of each row in order, and
    its repair: the columns of ``REPORT``."""
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        fault = None
        if not _WORDS.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif not _ENDED.search(text):
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits = Search(turns).run()
    repaired, at = [], 0
    for letter, state in edits:
        if letter == "I":
            repaired.append({"role": NAMES[state], "text": ""})
            continue
        _, role, text = rows[at]
        at += 1
        if letter != "D":
            repaired.append({"role": NAMES[state] if letter == "R" else role, "text": text})
    return gaps, *counts.values(), illegal, cost, "".join(letter for letter, _ in edits), repaired


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its identifier, its faults, and the cheapest repair.

    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault: no text, the same role
    and text as an earlier row, or a text that doesn't end with a full stop, exclamation or question
    mark. ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other.
    ``audit`` has a letter for each edit (Keep, Rerole, Delete, Insert), ``cost`` is their sum and
    ``repaired`` the resulting turns.

    Rows are taken by turn, null first; those with the same turn by role and text. Null roles and texts
    count as empty; a role that starts with no known initial can't be kept. A null identifier is a
    conversation of its own. A conversation has to fit one row. An empty table gives an empty result.
    """
    rows = turns.select(
        F.col(f"`{id_column}`").alias("id"),
        F.struct(
            F.col(f"`{turn}`").cast("long").alias("turn"),
            F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
        ).alias("row"),
    )
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = dict(whole.dtypes)["id"]
    names = [part.split()[0] for part in REPORT.split(", ")]

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        types = [*[pa.int64()] * 6, pa.string(), turn_type]
        for batch in batches:
            found = [repair([(r["turn"], r["role"], r["text"]) for r in rows]) for rows in batch["rows"].to_pylist()]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], [id_column, *names])

    return whole.mapInArrow(repaired, f"`{id_column}` {kind}, {REPORT}")
