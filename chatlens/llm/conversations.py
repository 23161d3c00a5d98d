"""Repair of chat conversations: the cheapest edits that give them a regular structure.

A regular conversation has an optional system row, then user and assistant in turns; it may be
empty. A dynamic program reads the rows in order and keeps, for each role that may have come last,
the cheapest edits so far. Edits are nodes linked to those before them, so that all candidates
share their common beginnings. Of two equally cheap candidates the one whose letters come first in
ASCII order stays. They part where their longest common prefix ends, which a search over ancestors
at distances 1, 2, 4, ... finds by comparing rolling hashes; equal hashes are checked by letters.

Only roles and faults pass through the program, a few bytes a row, and edits that all candidates
share are given out as it goes on. So neither texts nor whole conversations are held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.common import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# What came last (nothing, system, user, assistant), and what may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_LEGAL = {"su", "ua", "au"}
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
# Rows of a batch after which the edits that all candidates share are given out.
_SETTLE = 1024

_WHITE = " \t\n\x0b\f\r"


class Edits:
    """A sequence of edits: its last letter, the role that came last, and the edits before it."""

    __slots__ = ("letter", "last", "depth", "hash", "up")

    def __init__(self, letter: str, last: int, before: Edits | None, settled: int = 0):
        self.letter, self.last = letter, last
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            further = self.up[-1].up[len(self.up) - 1]
            if further.depth < settled:
                break
            self.up.append(further)

    def at(self, depth: int) -> Edits:
        """The first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.up[min(len(node.up), (node.depth - depth).bit_length()) - 1]
        return node


def precedes(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    for j in reversed(range(min(len(x.up), len(y.up)))):
        if j < len(x.up) and j < len(y.up) and x.up[j].hash != y.up[j].hash:
            x, y = x.up[j], y.up[j]
    # Letters before x and y are equal by their hashes; look for a collision.
    first = (x.letter, y.letter)
    while x is not y:
        if x.letter != y.letter:
            first = (x.letter, y.letter)
        x, y = x.up[0], y.up[0]
    return a.depth < b.depth if first[0] == first[1] else first[0] < first[1]


class Repair:
    """Cheapest edits of one conversation, given row by row."""

    def __init__(self):
        self.settled = Edits("", _START, None)
        self.best = self._with_inserts({_START: (0, self.settled)})

    def _offer(self, best: dict, last: int, cost: int, letter: str, before: Edits) -> None:
        known = best.get(last)
        if known and known[0] < cost:
            return
        edits = Edits(letter, last, before, self.settled.depth)
        if not known or cost < known[0] or precedes(edits, known[1]):
            best[last] = cost, edits

    def _with_inserts(self, best: dict) -> dict:
        # An assistant row can be inserted after an inserted user row; more never pays.
        for last in (_START, _SYSTEM, _ASSISTANT, _USER):
            if last in best:
                cost, before = best[last]
                self._offer(best, _NEXT[last], cost + COSTS[INSERT], INSERT, before)
        return best

    def add(self, role: str | None, drop: bool, truncated: bool) -> None:
        """The next row: its role, whether it must be deleted, and whether its text is cut off."""
        best: dict[int, tuple[int, Edits]] = {}
        own = _INITIALS.get((role or "")[:1])
        for last, (cost, before) in self.best.items():
            self._offer(best, last, cost + COSTS[DELETE], DELETE, before)
            if drop:
                continue
            cost += TRUNCATED_COST * truncated
            if own == _NEXT[last] or (own, last) == (_SYSTEM, _START):
                self._offer(best, own, cost + COSTS[KEEP], KEEP, before)
            self._offer(best, _NEXT[last], cost + COSTS[REROLE], REROLE, before)
        self.best = self._with_inserts(best)

    def settle(self, end: bool = False) -> list[tuple[str, int]]:
        """The further edits (letter, role that came last) that all candidates share; at the end, all."""
        live = [edits for _, edits in self.best.values()]
        if end:
            live = [self._cheapest()]
        while len(set(map(id, live))) > 1:
            deepest = max(live, key=lambda e: e.depth)
            live = [e.up[0] if e is deepest else e for e in live]
        node, found = live[0], []
        while node is not self.settled:
            found.append((node.letter, node.last))
            node = node.up[0]
        self.settled = live[0]
        self.settled.up = []
        return found[::-1]

    def _cheapest(self) -> Edits:
        whole = [self.best[last] for last in (_START, _ASSISTANT) if last in self.best]
        (cost, edits), *others = whole
        for other_cost, other in others:
            if other_cost < cost or other_cost == cost and precedes(other, edits):
                cost, edits = other_cost, other
        return edits


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every conversation; rows come ordered by ``conv_id`` and ``position``."""
    ids = None
    found: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [ids, pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          ["conv_id", "step", "position", "edit", "new_role"])

    def put(conv, settled: list[tuple[str, int]]) -> None:
        nonlocal step, row
        for letter, last in settled:
            step += 1
            row += letter != INSERT
            found.append((conv, step, None if letter == INSERT else row, letter,
                          _NAMES[last] if letter in (REROLE, INSERT) else None))

    repair, current, step, row = None, None, 0, 0
    for batch in batches:
        ids = batch.schema.field("conv_id").type
        for i, (conv, *values) in enumerate(zip(*(batch.column(c).to_pylist()
                                                  for c in ("conv_id", "role", "drop", "truncated")))):
            if repair is None or conv != current:
                if repair is not None:
                    put(current, repair.settle(end=True))
                repair, current, step, row = Repair(), conv, 0, 0
            repair.add(*values)
            if i % _SETTLE == _SETTLE - 1:
                put(conv, repair.settle())
                yield batch_of(found)
                found.clear()
    if repair is not None:
        put(current, repair.settle(end=True))
        yield batch_of(found)


def _ordered(rows: DataFrame, by: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", by)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation regular, in order.

    ``rows`` has conv_id, turn, role and text. A conversation's rows are read by turn, those without
    a turn first and those with equal turns by role and text. A row's ``fault`` is the first of:
    ``blank`` (nothing but white space, or null), ``duplicate`` (role and text were there before),
    ``truncated`` (the last character but white space is none of ``.!?``). Blank and duplicate rows
    must be deleted. A role counts by its first letter; rows without s, u or a there can't be kept.

    Returns per edit: conv_id, step (from 1), edit (K keep, R give another role, D delete, I insert
    an empty row), role and text as they are afterwards, and of the row edited turn, old_role and
    fault. Rows without conv_id make up one conversation. Other columns are ignored.
    """
    rows = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text")
    end = F.rtrim("text", F.lit(_WHITE))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("repeated"), "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = materialize(rows.withColumn("repeated", repeated).withColumn("fault", fault).drop("repeated")
                       .withColumn("position", F.row_number().over(order).cast("bigint")), "conversation_rows")

    def has(*faults: str) -> Column:
        return F.coalesce(F.col("fault").isin(*faults), F.lit(False))

    edits = (_ordered(rows.select("conv_id", "position", "role", has("blank", "duplicate").alias("drop"),
                                  has("truncated").alias("truncated")), "position")
             .mapInArrow(_edits, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, step bigint, "
                                 "position bigint, edit string, new_role string"))
    edits, old = edits.alias("e"), rows.alias("r")
    inserted = F.when(F.col("edit") == INSERT, "")
    return (edits.join(old, F.col("e.conv_id").eqNullSafe(F.col("r.conv_id"))
                       & (F.col("e.position") == F.col("r.position")), "left")
            .select("e.conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce(inserted, "text").alias("text"), "turn", F.col("role").alias("old_role"), "fault"))


class _Summary:
    def __init__(self):
        self.turns, self.least, self.turn = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.initial = 0, 0, None
        self.audit, self.hash, self.started = [], hashlib.sha256(), False

    def add(self, edit, role, text, turn, old_role, fault) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != DELETE:
            self.hash.update(f"{chr(10) * self.started}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.started = True
        if edit == INSERT:
            return
        if turn is not None and turn != self.turn:
            self.turns, self.turn = self.turns + 1, turn
            self.least = turn if self.least is None else self.least
        if fault:
            self.faults[fault] += 1
        initial = (old_role or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in _LEGAL
        self.initial = initial

    def row(self, conv) -> tuple:
        gaps = self.turn - self.least + 1 - self.turns if self.turns else 0
        return (conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [None, *[pa.int64()] * 6, pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    summary, current = None, None
    for batch in batches:
        kinds[0], done = batch.schema.field("conv_id").type, []
        for conv, *values in zip(*(batch.column(c).to_pylist()
                                   for c in ("conv_id", "edit", "role", "text", "turn", "old_role", "fault"))):
            if summary is None or conv != current:
                if summary is not None:
                    done.append(summary.row(current))
                summary, current = _Summary(), conv
            summary.add(*values)
        if done:
            yield batch_of(done)
    if summary is not None:
        yield batch_of([summary.row(current)])


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation, from what ``repair_conversations`` returns: its faults, edits and result.

    Columns: conv_id; gaps (turns missing between the first and the last); blank, duplicate,
    truncated (rows with that fault); illegal (neighbouring rows whose roles can't follow each
    other); cost; audit (letters of the edits); repaired_sha256 (of the repaired rows as
    ``role:text``, joined by newlines).
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    return _ordered(edits, "step").mapInArrow(
        _summaries, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                    "cost bigint, audit string, repaired_sha256 string")
