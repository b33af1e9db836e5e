"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system message followed by pairs of
a user's message and the assistant's answer.  Between two rows there are four
states: nothing yet, after the system message, after a user, after an assistant.

Per row an edit is chosen: K keeps it, R gives it the role that is due, D deletes
it; I inserts an empty message before it or at the end.  The choice follows
Hirschberg: costs from the start forward and from the end backward, one number for
each state, meet in the middle; the cheapest crossing splits the conversation in
two, and each half is solved alike.  Where crossings cost the same, the one whose
edits come first in ASCII order wins, so forward vectors also rank their states
by the edits that lead there.  No table of all rows and states is kept.

Texts are shuffled once and pass through tasks as a stream.  A task holds one byte
for each row of the conversation at hand, as the returned edits do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
NEVER = 1 << 40
#: Stands after the last row, where only insertions are possible.
END = 12


def _due(state: int) -> int:
    """What a user's or assistant's message leads to: whichever is due."""
    return ASSISTANT if state == USER else USER


def _edits(symbol: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of a row from one state to another, ties by ASCII order.

    A symbol is 3 * role (0 another, else the state that it leads to) + 0, or 1 for
    a truncated text, or 2 for a row that has to go.
    """
    role, fault = divmod(symbol, 3)
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        at = start
        for inserted in range(3):
            if symbol == END:
                ends = [(at, 0, "")] if at in (START, ASSISTANT) else []
            else:
                ends = [(at, DELETE, "D")]
                if fault < 2:
                    ends.append((_due(at), REROLE + fault * TRUNCATED, "R"))
                    if role == _due(at) or (role == SYSTEM and at == START):
                        ends.append((role, fault * TRUNCATED, "K"))
            for end, cost, edit in ends:
                way = (inserted * INSERT + cost, "I" * inserted + edit)
                ways[start, end] = min(ways.get((start, end), way), way)
            at = _due(at)
    return ways


def _only(state: int) -> tuple:
    return tuple(0 if s == state else NEVER for s in STATES)


class Solver:
    """Finds the cheapest edits.  Costs are kept relative to the least of them, so few
    different vectors occur, and each step from one to the next is worked out once."""

    def __init__(self):
        self.ways = [_edits(symbol) for symbol in range(END + 1)]
        self.ahead: dict[tuple, tuple] = {}
        self.back: dict[tuple, tuple] = {}
        self.short: dict[bytes, str] = {}

    def forward(self, vector: tuple, symbol: int) -> tuple:
        """Costs and ranks of the states after a row, from those before it."""
        if (vector, symbol) not in self.ahead:
            costs, ranks = vector
            found = [(NEVER, 0, "")] * 4
            for (start, end), (cost, edits) in self.ways[symbol].items():
                if costs[start] < NEVER:
                    found[end] = min(found[end], (costs[start] + cost, ranks[start], edits))
            least = min(found)[0]
            order = sorted(STATES, key=lambda s: found[s][1:])
            self.ahead[vector, symbol] = tuple(min(f[0] - least, NEVER) if f[0] < NEVER else NEVER for f in found), tuple(map(order.index, STATES))
        return self.ahead[vector, symbol]

    def backward(self, costs: tuple, symbol: int) -> tuple:
        """Costs from the states before a row to the end, from those after it."""
        if (costs, symbol) not in self.back:
            found = [NEVER] * 4
            for (start, end), (cost, _) in self.ways[symbol].items():
                found[start] = min(found[start], cost + costs[end])
            least = min(found)
            self.back[costs, symbol] = tuple(f - least if f < NEVER else NEVER for f in found)
        return self.back[costs, symbol]

    def solve(self, symbols: bytes) -> str:
        edits: list[str] = []
        open_ = [(0, len(symbols), START, (0,) * 4)]
        while open_:
            first, end, start, after = open_.pop()
            if end - first == 1:
                edits.append(min((cost + after[s], edit) for (a, s), (cost, edit) in self.ways[symbols[first]].items() if a == start)[1])
                continue
            middle = (first + end) // 2
            vector, rest = (_only(start), (0,) * 4), after
            for symbol in symbols[first:middle]:
                vector = self.forward(vector, symbol)
            for symbol in reversed(symbols[middle:end]):
                rest = self.backward(rest, symbol)
            crossing = min(STATES, key=lambda s: (vector[0][s] + rest[s], vector[1][s]))
            open_ += [(middle, end, crossing, after), (first, middle, start, _only(crossing))]
        return "".join(edits)

    def least_edits(self, symbols: bytes) -> tuple[str, int]:
        """The cheapest edits of a conversation and their cost; ties go to the first in ASCII order."""
        edits = self.short.get(symbols)
        if edits is None:
            edits = self.solve(symbols + bytes([END]))
            if len(symbols) < 64 and len(self.short) < 100_000:
                self.short[symbols] = edits
        cost = DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I")
        return edits, cost + TRUNCATED * sum(s % 3 == 1 and e != "D" for s, e in zip(symbols, edits.replace("I", "")))


def _filled(conversations: DataFrame) -> DataFrame:
    """Roles and texts without nulls, and the ``place`` of each row in its conversation."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return rows.withColumn("place", F.struct("turn", "role", F.left("text", F.lit(64)).alias("head"), F.md5("text").alias("digest")))


def _streamed(rows: DataFrame, *order: str) -> DataFrame:
    """Conversations whole and in order, one after the other in each partition."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def audit(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``conversations``: conv_id, turn, role, text.  Rows go by turn, nulls first;
    rows of one turn by role and text.  A null role or text counts as one space.
    A row is blank, or else a duplicate (of an earlier role and text), or else
    truncated (its last visible character ends no sentence).  Returns conv_id, gaps
    (turn numbers missing between the first and last), blank, duplicate, truncated,
    illegal (neighbours whose roles do not follow each other), cost, audit (the edits).
    A null conv_id is a conversation of its own; an empty table gives an empty result.
    """
    filled = _filled(conversations)
    body = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    role: Column = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    small = filled.select("conv_id", "turn", "place", role.alias("role"), (body == "").alias("blank"),
                          (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    copies = Window.partitionBy("conv_id", "place.role", "place.digest").orderBy("place")
    fault = F.when(F.col("blank"), 3).when(F.row_number().over(copies) > 1, 2).when(F.col("cut"), 1).otherwise(0)
    rows = _streamed(small.withColumn("fault", fault), "place").select("conv_id", "turn", "role", "fault")
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver, done = Solver(), []
        current, symbols = None, bytearray()
        faults, illegal, first, last, turns = [0] * 4, 0, None, None, 0

        def finish() -> tuple:
            edits, cost = solver.least_edits(bytes(symbols))
            return (current, 0 if first is None else last - first + 1 - turns, faults[3], faults[2], faults[1], illegal, cost, edits)

        def result() -> pa.RecordBatch:
            columns = zip(*done)
            kinds = [ids, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for conversation, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation != current or not symbols:
                    if symbols:
                        done.append(finish())
                    current, symbols, before = conversation, bytearray(), None
                    faults, illegal, first, last, turns = [0] * 4, 0, None, None, 0
                faults[fault] += 1
                illegal += before is not None and (before, role) not in legal
                before = role
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                symbols.append(3 * role + min(fault, 2))
            if len(done) > 1_000:
                yield result()
                done = []
        if symbols:
            done.append(finish())
            yield result()

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits in ``audits`` (conv_id, audit): conv_id, position
    (from 0), edit, role, text.  Rows of one conversation follow each other in order.
    """
    plan = audits.select("conv_id", "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    rows = _filled(conversations).select("conv_id", F.lit(None).cast("string").alias("audit"), "role", "text", "place")
    # The edits of a conversation come before its rows: their place is null.
    both = _streamed(plan.unionByName(rows, allowMissingColumns=True), "place").select("conv_id", "audit", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, position, due = "", 0, 0, "user"
        for batch in batches:
            out: list[tuple] = []

            def put(edit: str, role: str, text: str) -> None:
                nonlocal position, due
                out.append((conversation, position, edit, role, text))
                position, due = position + 1, "assistant" if role[0] == "u" else "user"

            def insert() -> None:
                nonlocal at
                while edits[at : at + 1] == "I":
                    put("I", due, "")
                    at += 1

            for conversation, audit_, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if audit_ is not None:
                    edits, at, position, due = audit_, 0, 0, "user"
                    insert()
                    continue
                edit, at = edits[at], at + 1
                if edit != "D":
                    put(edit, due if edit == "R" else role, text)
                insert()
            kinds = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 3]
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "position", "edit", "role", "text"])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return both.mapInArrow(run, f"conv_id {id_type}, position long, edit string, role string, text string")


def digests(rows: DataFrame) -> DataFrame:
    """(conv_id, sha256) of ``role:text`` lines, for the rows that ``repaired`` returns.

    A conversation without rows has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            ids = batch.schema.field("conv_id").type
            columns = zip(*done) if done else [()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (ids, pa.string()))], ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], ids), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "position", "role", "text").mapInArrow(run, f"conv_id {id_type}, sha256 string")
