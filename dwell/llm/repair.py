"""Repairs the turns of conversations at the least cost, whatever their length.

A repaired conversation is empty, or an optional system turn and then pairs of
a user's and an assistant's turn. Rows can be kept (free), deleted, given the
other role, or have empty turns inserted between them. Blank and repeated rows
must go, and truncated ones cost more to hold on to.

Spark brings each conversation's rows together and sorts them from the last
turn to the first. One pass over the Arrow batches carries the least cost from
here to the end for the four states that a repaired conversation can be in, and
notes the best edit of each row in one byte. The notes are then read from the
first turn to the last. Those of long conversations, with their texts, wait in
an unnamed temporary file that goes with the task, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {KEEP: 0, REROLE: 3, INSERT: 3, DELETE: 4}
TRUNCATED_COST = 3
#: Characters of a conversation that stay in memory; more wait in a file.
HELD_CHARS = 16_000_000

FAULTS = ("", "blank", "duplicate", "truncated")
_SPACE = " \t\n\x0b\x0c\r"
# States: nothing yet, after the system's, a user's, an assistant's turn; where each role's initial leads.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ROLES = {"u": "user", "a": "assistant"}
#: The role that an inserted or changed turn gets in each state.
_WANTED = "uuau"
_END = (0, 6, 3, 0)


@cache
def best_edits(initial: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The least cost from a row to the end by state, and the edits that lead there, two bits for each.

    ``after`` holds the costs behind the row. Of equally cheap edits the first letter wins.
    """
    found = []
    for state, onward in enumerate(_NEXT):
        options = [(COST[DELETE] + after[state], DELETE)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST * (fault == "truncated")
            options.append((COST[REROLE] + extra + after[onward[_WANTED[state]]], REROLE))
            if initial in onward:
                options.append((extra + after[onward[initial]], KEEP))
        found.append(min(options))
    for _ in found:  # an inserted turn leads to another state at the same row
        found = [min(own, (COST[INSERT] + found[_NEXT[s][_WANTED[s]]][0], INSERT)) for s, own in enumerate(found)]
    return tuple(c for c, _ in found), sum("DIKR".index(e) << 2 * s for s, (_, e) in enumerate(found))


class Conversation:
    """One conversation, fed from its last row to its first."""

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.turns = self._paid = 0
        self.first_turn = self.last_turn = None
        self._costs = _END
        self._later = None
        self._edits, self._rows, self._chars = bytearray(), [], 0
        self._file, self._places = None, []

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        initial = role[:1]
        self.faults[fault] += 1
        self.illegal += self._later is not None and initial + self._later not in ("su", "ua", "au")
        self._later = initial
        if turn is not None and turn != self.first_turn:
            self.turns += 1
            self.first_turn = turn
            self.last_turn = turn if self.last_turn is None else self.last_turn
        costs, edits = best_edits(initial, fault, self._costs)
        self._paid += min(costs)
        self._costs = tuple(c - min(costs) for c in costs)
        self._edits.append(edits)
        self._rows.append((role, text))
        self._chars += len(role) + len(text) + 100
        if self._chars > HELD_CHARS:
            self._file = self._file or tempfile.TemporaryFile()
            self._places.append(self._file.tell())
            pickle.dump((self._edits, self._rows), self._file)
            self._edits, self._rows, self._chars = bytearray(), [], 0

    @property
    def cost(self) -> int:
        return self._paid + self._costs[0]

    @property
    def gaps(self) -> int:
        """Turn numbers that are missing between the first and the last."""
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    def _forward(self) -> Iterator[tuple[int, tuple[str, str]]]:
        yield from zip(reversed(self._edits), reversed(self._rows))
        for place in reversed(self._places):
            self._file.seek(place)
            edits, rows = pickle.load(self._file)
            yield from zip(reversed(edits), reversed(rows))

    def edits(self) -> Iterator[tuple[str, str, str]]:
        """Every edit in order, with the role and text that it leaves."""
        state = 0
        for edits, (role, text) in self._forward():
            while (edit := "DIKR"[edits >> 2 * state & 3]) == INSERT:
                yield INSERT, _ROLES[_WANTED[state]], ""
                state = _NEXT[state][_WANTED[state]]
            if edit == REROLE:
                role = _ROLES[_WANTED[state]]
            yield edit, role, text
            if edit != DELETE:
                state = _NEXT[state][role[:1]]
        while _END[state]:
            yield INSERT, _ROLES[_WANTED[state]], ""
            state = _NEXT[state][_WANTED[state]]


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Whole conversations from frames that may end within one."""
    now = None
    for frame in frames:
        for conversation, known, turn, role, text, fault in zip(*(frame[c].tolist() for c in frame.columns)):
            if now is None or conversation != now.conversation:
                if now is not None:
                    yield now
                now = Conversation(conversation)
            now.add(turn if known else None, role, text, fault)
    if now is not None:
        yield now


def _latest_first(turns: DataFrame) -> DataFrame:
    """The rows of each conversation together, from the last to the first, with their faults."""
    filled = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", filled("role"), filled("text")).repartition("conv_id")
    said = F.rtrim("text", F.lit(_SPACE))
    before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    rows = rows.withColumn("copy", F.row_number().over(before)).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")).select(
        "conv_id", F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "fault"
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair.

    ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``. Rows count in order
    of turn (nulls first), role and text; null roles and texts are empty.
    Returns ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and ``edit``
    (K kept, R role changed, I inserted). A conversation can end up without turns.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows, chars = ["conv_id", "turn", "role", "text", "edit"], [], 0
        for conversation in _conversations(frames):
            left = (e for e in conversation.edits() if e[0] != DELETE)
            for turn, (edit, role, text) in enumerate(left):
                rows.append((conversation.conversation, turn, role, text, edit))
                chars += len(text) + 100
                if chars > HELD_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, chars = [], 0
        yield pd.DataFrame(rows, columns=columns)

    kind = turns.schema["conv_id"].dataType
    made = _latest_first(turns).mapInPandas(write, "conv_id string, turn long, role string, text string, edit string")
    return made.withColumn("conv_id", F.col("conv_id").cast(kind))


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with every conversation, and how it was repaired.

    ``turns`` as for ``repaired_turns``. Returns ``conv_id``; ``gaps`` (missing
    turn numbers); how many rows are ``blank``, ``duplicate`` (role and text
    seen earlier) or ``truncated`` (no full stop, exclamation or question mark
    at the end), each under its first fault; ``illegal`` neighbours by role;
    the ``cost`` of the repair; ``audit``, the letters of its edits in order,
    of equally cheap repairs the first in ASCII order; and
    ``repaired_sha256`` of the lines ``role:text`` that it leaves.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows, size = ["conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit", "repaired_sha256"], [], 0
        for c in _conversations(frames):
            audit, digest, begun = bytearray(), hashlib.sha256(), False
            for edit, role, text in c.edits():
                audit += edit.encode()
                if edit != DELETE:
                    digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                    begun = True
            rows.append((c.conversation, c.gaps, *(c.faults[f] for f in FAULTS[1:]), c.illegal, c.cost, audit.decode(), digest.hexdigest()))
            size += len(audit) + 1000
            if size > HELD_CHARS:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    kind = turns.schema["conv_id"].dataType
    made = _latest_first(turns).mapInPandas(
        write, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )
    return made.withColumn("conv_id", F.col("conv_id").cast(kind))
