"""Repair of damaged conversations by their cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn; or nothing at all.  Turns are kept, given another role or deleted,
and empty ones are inserted, so that the costs are least; of equally cheap
repairs, that with the least string of edit initials.

The search is a Viterbi pass over the turns with four states: nothing yet, or the role
of the last turn.  The best way into each state, its survivor, rests on a tree of
backpointers that count what rests on them.  As soon as all survivors share an
ancestor, the edits up to it are settled and leave; so memory holds the open part of
one conversation, however long it is.  Equal costs are settled by the whole
strings of edits: after each turn the survivors are ranked by them, and as none of
these strings begins another, that order stays true whatever follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NAMES = {USER: "user", ASSISTANT: "assistant"}
# No continuation of one state costs more than this beyond the same from another.
WORST_LEAD = 7

# Characters of text that one batch of results holds, about.
BATCH_CHARS = 4_000_000


def next_role(state: str) -> str:
    """The role, but for a first system turn, that may follow."""
    return ASSISTANT if state == USER else USER


@cache
def moves(state: str, initial: str, fault: str) -> list[tuple[str, int, str]]:
    """Ways past a turn: its edit with insertions before it, their cost, and the state reached."""
    found = []
    before, edits = state, ""
    for _ in range(3):
        found.append((edits + DELETE, before))
        if fault not in ("blank", "duplicate"):
            found.append((edits + REROLE, next_role(before)))
            if initial == next_role(before) or (initial, before) == (SYSTEM, NOTHING):
                found.append((edits + KEEP, initial))
        before, edits = next_role(before), edits + INSERT
    extra = TRUNCATED_COST if fault == "truncated" else 0
    return [(e, sum(map(COST.get, e)) + extra * (e[-1] != DELETE), after) for e, after in found]


# What completes a conversation that ends in a state.
ENDINGS = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}


class Branch:
    """Edits of one turn, resting on those of the turns before."""

    __slots__ = ("parent", "resting", "edits")

    def __init__(self, parent: Branch | None, edits: str):
        self.parent, self.resting, self.edits = parent, 0, edits
        if parent:
            parent.resting += 1


class Repair:
    """Takes the turns of one conversation in order and gives back settled edits."""

    def __init__(self):
        self.root = Branch(None, "")
        self.survivors = {NOTHING: (0, 0, self.root)}  # cost, rank, branch
        self.open: list[tuple] = []  # turns whose edits are not settled
        self.look = 8
        self.last = NOTHING

    def take(self, turn: tuple) -> Iterator[tuple]:
        """Add a turn (number, role, text, fault); yields what it settles."""
        self.open.append(turn)
        best: dict[str, tuple] = {}
        for state, (cost, rank, branch) in self.survivors.items():
            for edits, more, after in moves(state, turn[1][:1], turn[3]):
                way = (cost + more, rank, edits, branch)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        bound = min(way[0] for way in best.values()) + WORST_LEAD
        ranked = sorted((way[1:3], state) for state, way in best.items() if way[0] <= bound)
        fresh = {s: (best[s][0], i, Branch(best[s][3], best[s][2])) for i, (_, s) in enumerate(ranked)}
        for _, _, branch in self.survivors.values():
            while not branch.resting and branch.parent:
                branch = branch.parent
                branch.resting -= 1
        self.survivors = fresh
        if len(self.open) >= self.look:
            yield from self.settle(next(iter(fresh.values()))[2])
            self.look = 2 * len(self.open) + 8

    def settle(self, branch: Branch) -> Iterator[tuple]:
        """Let go of the edits that every survivor shares."""
        path = []
        while branch is not self.root:
            path.append(branch)
            branch = branch.parent
        settled = 0
        while path and self.root.resting == 1:
            self.root = path.pop()
            self.root.parent = None
            yield from self.applied(self.root.edits, self.open[settled])
            settled += 1
        del self.open[:settled]

    def applied(self, edits: str, turn: tuple | None) -> Iterator[tuple]:
        for edit in edits:
            if edit == INSERT:
                self.last = next_role(self.last)
                yield None, edit, None, None, NAMES[self.last], ""
                continue
            number, role, text, fault = turn
            if edit == DELETE:
                yield number, edit, fault, role, None, None
                continue
            self.last = role[:1] if edit == KEEP else next_role(self.last)
            yield number, edit, fault, role, role if edit == KEEP else NAMES[self.last], text

    def finish(self) -> Iterator[tuple]:
        """The edits still open, once there are no more turns."""
        ends = [(cost + sum(map(COST.get, ENDINGS[s])), rank, s) for s, (cost, rank, _) in self.survivors.items()]
        state = min(ends)[2]
        branch = self.survivors[state][2]
        path = []
        while branch is not self.root:
            path.append(branch.edits)
            branch = branch.parent
        for edits, turn in zip(reversed(path), self.open):
            yield from self.applied(edits, turn)
        yield from self.applied(ENDINGS[state], None)


def fault_of(text: str, seen: bool) -> str:
    """The first fault of a turn; ``seen``: its role and text came before."""
    written = text.rstrip(SPACE)
    return "blank" if not written else "duplicate" if seen else "" if written[-1] in ".!?" else "truncated"


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + len(row[-1] or "")
        if chars > BATCH_CHARS:
            yield as_batch(held, schema)
            held, chars = [], 0
    if held:
        yield as_batch(held, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Rows, each with whether it begins a conversation."""
    last = object()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[0] != last, row
            last = row[0]


def fields(names: str, kind: pa.DataType) -> list[tuple[str, pa.DataType]]:
    return [(name, kind) for name in names.split()]


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, with the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, NULL first, equal numbers by role and
    text; a NULL role or text counts as one space, and rows with a NULL ``conv_id``
    are one conversation.  Returns a row per edit: ``conv_id``, ``turn``, ``edit`` (K, R, D
    or I), ``fault`` (empty, blank, duplicate or truncated), ``old_role``, and ``role`` and
    ``text`` of what stands there now (NULL where deleted).  The rows of a
    conversation follow each other in order within one partition.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    turns = turns.withColumn("seen", earlier > 1)
    turns = turns.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")

    schema = pa.schema(fields("conv_id turn", pa.int64()) + fields("edit fault old_role role text", pa.string()))

    def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            conv_id, work = None, None
            for begins, (key, turn, role, text, seen) in by_conversation(batches):
                if begins:
                    if work:
                        yield from ((conv_id, *edit) for edit in work.finish())
                    conv_id, work = key, Repair()
                yield from ((conv_id, *edit) for edit in work.take((turn, role, text, fault_of(text, seen))))
            if work:
                yield from ((conv_id, *edit) for edit in work.finish())

        return in_batches(rows(), schema)

    columns = "conv_id bigint, turn bigint, edit string, fault string, old_role string, role string, text string"
    return turns.mapInArrow(edits, columns)


class Summary:
    """Counts of one conversation's faults and edits, and a digest of what it became."""

    def __init__(self):
        self.faults = dict.fromkeys(("", "blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def take(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbers += 1
        if edit != DELETE:
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        faults = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return (gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise(edits: DataFrame) -> DataFrame:
    """A row per conversation from the result of ``repair``: missing turn numbers
    (``gaps``), turns by fault, ``illegal`` neighbours among the old roles, the ``cost``, the
    edits' initials (``audit``) and the SHA-256 of the repaired turns."""
    counts = "conv_id gaps blank duplicate truncated illegal cost"
    schema = pa.schema(fields(counts, pa.int64()) + fields("audit repaired_sha256", pa.string()))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            conv_id, held = None, None
            for begins, (key, *edit) in by_conversation(batches):
                if begins:
                    if held:
                        yield (conv_id, *held.row())
                    conv_id, held = key, Summary()
                held.take(*edit)
            if held:
                yield (conv_id, *held.row())

        return in_batches(rows(), schema)

    columns = ", ".join(f"{name} bigint" for name in counts.split()) + ", audit string, repaired_sha256 string"
    return edits.mapInArrow(sums, columns)
