"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by one or more
pairs of a user's and an assistant's turn. Four edits lead there: Keep a turn (free),
Rerole it to user or assistant (2), Delete it (3; blank and repeated turns must go)
and Insert an empty user's or assistant's turn (2). A turn that breaks off, so that
its last visible character is none of ``.!?``, costs 1 more unless it is deleted. The
cheapest edits are chosen, and among equally cheap ones those whose initials read
first in ASCII order.

Spark brings each conversation together, sorted by turn. A task goes through the
sorted turns once, whatever batches they come in, and holds for each of the four
places in the pattern only the cheapest way to it. What it needs to trace that way
back is four bytes a turn. These and the texts lie in spill files of the task beyond
``SPILL_BYTES``, so a conversation may be far larger than memory.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import islice
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandlivre.llm.tables import ready

SPILL_BYTES = 8 << 20
#: Turns whose way is traced back at once.
BLOCK = 1 << 16
#: Rows handed to Spark at once.
OUT_ROWS = 1_000
SPACE = " \t\n\x0b\x0c\r"

COST = {"K": 0, "R": 2, "D": 3, "I": 2}
# Places in the pattern: before anything, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
PLACES = range(4)
EDITS = ["K", "R", "D", "IK", "IR"]  # an insertion before a deletion reads later than one after it
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

EDIT_SCHEMA = "conv_id {key}, step bigint, edit string, turn string, old_role string, role string, text string, fault string"
REPORT_SCHEMA = (
    "conv_id {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


def _next(place: int) -> int:
    """The only place that a user's or assistant's turn can lead to."""
    return ASSISTANT if place == USER else USER


def _after(place: int, edit: str, initial: str) -> int | None:
    """The place after ``edit`` of a turn, None where the pattern doesn't allow it."""
    if edit[0] == "I":
        return _after(_next(place), edit[1:], initial)
    if edit == "D":
        return place
    if edit == "R":
        return _next(place)
    if initial == "s":
        return SYSTEM if place == START else None
    return _next(place) if initial == ("a" if place == USER else "u") else None


def _ways(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """All edits of one kind of turn: place before, number of the edit, place after, cost."""
    edits = ["D"] if fault in ("blank", "duplicate") else EDITS
    ways = []
    for place in PLACES:
        for edit in edits:
            after = _after(place, edit, initial)
            if after is not None:
                cost = sum(COST[e] for e in edit) + (fault == "truncated" and edit != "D")
                ways.append((place, EDITS.index(edit), after, cost))
    return ways


class _Conversation:
    """Turns of one conversation, and the cheapest edits that lead to each place of the pattern."""

    def __init__(self) -> None:
        self.pointers = SpooledTemporaryFile(SPILL_BYTES)
        self.turns = SpooledTemporaryFile(SPILL_BYTES)
        self.kinds: dict[tuple[str, str | None], list[tuple[int, int, int, int]]] = {}
        self.clear()

    def clear(self) -> None:
        for spill in (self.pointers, self.turns):
            spill.seek(0)
            spill.truncate()
        self.rows = 0
        self.best = {START: (0, 0)}  # place: cost, rank of its edits in ASCII order

    def add(self, turns: list[tuple]) -> None:
        """Take the next turns: (turn, role, text, fault)."""
        pickle.dump(turns, self.turns, pickle.HIGHEST_PROTOCOL)
        pointers = bytearray()
        for _, role, _, fault in turns:
            kind = (role[:1] if role else "", fault)
            if kind not in self.kinds:
                self.kinds[kind] = _ways(*kind)
            found: dict[int, tuple] = {}
            for place, edit, after, cost in self.kinds[kind]:
                if place in self.best:
                    spent, rank = self.best[place]
                    way = (spent + cost, rank, EDITS[edit], place, edit)
                    if after not in found or way < found[after]:
                        found[after] = way
            order = sorted(found, key=lambda p: found[p][1:3])
            self.best = {p: (found[p][0], order.index(p)) for p in found}
            pointers += bytes(found[p][4] << 2 | found[p][3] if p in found else 0 for p in PLACES)
        self.pointers.write(pointers)
        self.rows += len(turns)

    def _trace(self, place: int) -> None:
        """Replace the first byte of each turn's four by the edit on the way to ``place``."""
        for start in reversed(range(0, self.rows, BLOCK)):
            self.pointers.seek(4 * start)
            block = bytearray(self.pointers.read(4 * min(BLOCK, self.rows - start)))
            for at in range(len(block) - 4, -1, -4):
                pointer = block[at + place]
                block[at] = pointer >> 2
                place = pointer & 3
            self.pointers.seek(4 * start)
            self.pointers.write(block)

    def edits(self) -> Iterator[tuple]:
        """The cheapest edits in order: edit, turn, role before, role after, text, fault."""
        end = min(self.best, key=lambda p: (self.best[p][0] + 2 * len(ENDING[p]), self.best[p][1]))
        self._trace(end)
        self.pointers.seek(0)
        self.turns.seek(0)
        place, left = START, self.rows
        names = {USER: "user", ASSISTANT: "assistant"}
        while left:
            turns = pickle.load(self.turns)
            left -= len(turns)
            codes = self.pointers.read(4 * len(turns))[::4]
            for (turn, role, text, fault), code in zip(turns, codes):
                edit = EDITS[code]
                if edit[0] == "I":
                    place = _next(place)
                    yield "I", None, None, names[place], "", None
                    edit = edit[1]
                place = _after(place, edit, role[:1] if role else "")
                yield edit, turn, role, {"K": role, "R": names.get(place), "D": None}[edit], text, fault
        for _ in ENDING[end]:
            place = _next(place)
            yield "I", None, None, names[place], "", None


def _runs(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    """Consecutive rows of one conversation within a batch: its id and the rows."""
    for batch in batches:
        keys = batch["conv_id"].tolist()
        rows = list(zip(*[batch[c].tolist() for c in columns]))
        start = 0
        for at in range(1, len(keys) + 1):
            if at == len(keys) or keys[at] != keys[start]:
                yield keys[start], rows[start:at]
                start = at


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in schema.split(", ")]
    while some := list(islice(rows, OUT_ROWS)):
        yield pd.DataFrame(some, columns=names)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def edits() -> Iterator[tuple]:
        conversation, current = _Conversation(), None
        for key, turns in _runs(batches, ["turn", "role", "text", "fault"]):
            if conversation.rows and key != current:
                yield from ((current, step, *edit) for step, edit in enumerate(conversation.edits()))
                conversation.clear()
            current = key
            conversation.add(turns)
        if conversation.rows:
            yield from ((current, step, *edit) for step, edit in enumerate(conversation.edits()))

    return _frames(edits(), EDIT_SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: ``step`` counts from 0 within the conversation; ``edit`` is K, R, D
    or I; ``old_role`` is null for inserted turns and ``role`` for deleted ones; ``fault``
    is the turn's first fault out of blank, duplicate (role and text seen earlier) and
    truncated. The rows with a ``role`` are the repaired conversation.

    Turns count in order of ``turn``, nulls first; equal ones by role and text. A null text
    is blank, and a null role is none of the known ones. Rows without a conv_id are left
    out. Other columns of ``turns`` are ignored. No turns give no edits.
    """
    ready(turns.sparkSession)
    key = turns.schema["conv_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    visible = F.rtrim(text, F.lit(SPACE))
    again = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(visible == "", "blank").when(F.col("__again") > 1, "duplicate").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    # One shuffle: rows of a conversation lie together both for finding repeated turns and for the repair.
    together = turns.select("conv_id", "turn", "role", text.alias("text")).where(F.col("conv_id").isNotNull()).repartition("conv_id")
    marked = together.withColumn("__again", F.row_number().over(again)).withColumn("fault", fault)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    rows = ordered.select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault")
    return rows.mapInPandas(_repair, EDIT_SCHEMA.format(key=key))


class _Report:
    """Figures of one conversation, added up edit by edit."""

    def __init__(self, key) -> None:
        self.key = key
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.initial = self.first = self.last = None
        self.audit: list[str] = []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, edit: str, turn: str | None, old_role: str | None, role: str | None, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (fault == "truncated" and edit != "D")
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            initial = old_role[:1] if old_role else ""
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first = turn if self.first is None else self.first
                self.last = turn
        if role is not None:
            self.digest.update(("\n" if self.started else "").encode() + f"{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def reports() -> Iterator[tuple]:
        report = None
        for key, edits in _runs(batches, ["edit", "turn", "old_role", "role", "text", "fault"]):
            if report is None or report.key != key:
                if report:
                    yield report.row()
                report = _Report(key)
            for edit in edits:
                report.add(*edit)
        if report:
            yield report.row()

    return _frames(reports(), REPORT_SCHEMA)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which must come straight from :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers (whole numbers); ``illegal`` the neighbours whose
    roles may not follow each other before the repair; ``cost`` is that of all edits and
    ``audit`` their initials. ``repaired_sha256`` is the digest of the repaired turns as
    lines ``role:text``. The edits are read in the order and tasks in which they arise,
    so nothing is shuffled or collected.
    """
    key = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInPandas(_report, REPORT_SCHEMA.format(key=key))
