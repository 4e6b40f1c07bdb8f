"""Repair of damaged chat transcripts: the cheapest edits that give a conversation a lawful order of roles.

A lawful conversation is empty, or pairs of user and assistant turns, with a
system turn before them if there is one.  Turns may be kept, given another
role, deleted or inserted, each at a price.

A generalised LR parser finds the edits.  It reads a conversation from its end
by the grammar ``chat: pairs | pairs system | nothing``, ``pairs: assistant
user | pairs assistant user``.  Every edit of a turn is one more way to go on,
so that the parser follows many stacks at once.  ``pairs`` stands on the left
of its own rule, so a stack never holds more than three symbols and its top
names the whole stack: those with equal tops are merged into the one with the
cheapest edits.  What is left is a graph with one node for each top and turn.
Its links are written beside the turns; a second pass follows them from the
first turn on.  Neither pass holds more than one turn, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelpulse.session import written

#: Price of each edit, and of keeping a turn that breaks off.
RENAME, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: The stacks: nothing read, a first assistant turn, pairs, an assistant turn after pairs, pairs and a system turn.
NOTHING, FIRST_REPLY, PAIRS, REPLY, SYSTEM = range(5)
#: Top after a role is read; a user turn completes a pair, which is reduced at once.
SHIFT = {
    (NOTHING, "a"): FIRST_REPLY,
    (FIRST_REPLY, "u"): PAIRS,
    (PAIRS, "a"): REPLY,
    (REPLY, "u"): PAIRS,
    (PAIRS, "s"): SYSTEM,
}
LAWFUL = (NOTHING, PAIRS, SYSTEM)
#: The role that was read last, by top.
READ = {top: role for (_, role), top in SHIFT.items()}
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
NOT_BLANK = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"


@dataclass
class Stacks:
    """The live stacks before one turn: per top the cost and rank of its edits, and the link to the next node.

    Edits are written K, R, D and I.  Of equally cheap edits those count whose
    letters come first in the alphabet; ``rank`` is the place of a stack's letters among
    those of all live stacks, which is all that later comparisons need.  A
    link is an edit and the top that it leads to: I stays before the same
    turn, the others go on to the next.
    """

    nodes: dict[int, tuple[int, int]] = field(default_factory=dict)
    links: dict[int, str] = field(default_factory=dict)

    @classmethod
    def after(cls, found: dict[int, tuple[int, tuple, str]]) -> Stacks:
        """Merged stacks from (cost, letters, link) per top, with turns inserted wherever that is cheaper."""
        grown = True
        while grown:
            grown = False
            for (top, role), longer in SHIFT.items():
                if role in ROLES and top in found:
                    cost, letters, _ = found[top]
                    more = (cost + INSERT, ("I", *letters), f"I{top}")
                    if longer not in found or more < found[longer]:
                        found[longer], grown = more, True
        ranks = {letters: i for i, letters in enumerate(sorted({letters for _, letters, _ in found.values()}))}
        return cls({t: (cost, ranks[letters]) for t, (cost, letters, _) in found.items()}, {t: link for t, (*_, link) in found.items()})

    def before(self, role: str, faulty: bool, broken_off: bool, copies: int) -> Stacks:
        """The stacks after one more turn; further copies of it are deleted."""
        found: dict[int, tuple[int, tuple, str]] = {}

        def offer(top: int | None, cost: int, edit: str, came_from: int, rank: int) -> None:
            if top is not None:
                new = (cost, (edit, rank), f"{edit}{came_from}")
                found[top] = min(found.get(top, new), new)

        for top, (cost, rank) in self.nodes.items():
            cost += DELETE * (copies - 1)
            offer(top, cost + DELETE, "D", top, rank)
            if not faulty:
                cost += BROKEN_OFF * broken_off
                offer(SHIFT.get((top, role)), cost, "K", top, rank)
                for other in ROLES:
                    offer(SHIFT.get((top, other)), cost + RENAME, "R", top, rank)
        return Stacks.after(found)

    def plan(self) -> tuple[int, int, str]:
        """Cost of the cheapest lawful stack, its top, and all links, two characters for each top."""
        cost, _, top = min((*self.nodes[t], t) for t in LAWFUL if t in self.nodes)
        return cost, top, "".join(self.links.get(t) or "--" for t in range(5))


END = Stacks.after({NOTHING: (0, (), "")})


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Every row, and whether a conversation begins with it; rows of one conversation stand together."""
    at = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"] != at, row
            at = row["conv_id"]


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _with_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns, last first, with the links of the stacks before each."""

    def planned(first: pa.RecordBatch):
        stacks = END
        for new, row in _conversations(_chain(first, batches)):
            if new:
                stacks = END
            stacks = stacks.before(row["role"][:1], row["blank"] or row["seen"], row["broken_off"], row["copies"])
            row["cost"], row["top"], row["links"] = stacks.plan()
            yield row

    first = next(batches, None)
    if first is not None:
        extra = [pa.field("cost", pa.int64()), pa.field("top", pa.int32()), pa.field("links", pa.string())]
        yield from _in_batches(planned(first), pa.schema([*first.schema, *extra]))


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


@dataclass
class Repaired:
    """One conversation as its turns come by, first to last."""

    conv_id: object
    cost: int
    top: int
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0))
    turns: list[int] = field(default_factory=list)  # first, last and number of different ones
    before: str | None = None
    audit: bytearray = field(default_factory=bytearray)
    digest: object = field(default_factory=hashlib.sha256)
    empty: bool = True

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _insert(self, links: str) -> None:
        """Write the turns that belong here, before the next one."""
        while links[2 * self.top] == "I":
            self.audit += b"I"
            self._write(ROLES[READ[self.top]], "")
            self.top = int(links[2 * self.top + 1])

    def add(self, row: dict) -> None:
        self._insert(row["links"])
        edit, after = row["links"][2 * self.top : 2 * self.top + 2]
        self.audit += edit.encode() + b"D" * (row["copies"] - 1)
        if edit != "D":
            self._write(row["role"] if edit == "K" else ROLES[READ[self.top]], row["text"])
        self.top = int(after)
        again = row["copies"] - 1
        if row["blank"]:
            self.counts["blank"] += again + 1
        else:
            self.counts["duplicate"] += again + row["seen"]
            self.counts["truncated"] += row["broken_off"] and not row["seen"]
        initial = row["role"][:1]
        self.counts["illegal"] += again + (self.before is not None and self.before + initial not in ("su", "ua", "au"))
        self.before = initial
        if row["turn"] is not None:
            first, last, n = self.turns or (row["turn"], None, 0)
            self.turns = [first, row["turn"], n + (row["turn"] != last)]

    def result(self) -> dict:
        self._insert(END.plan()[2])
        first, last, n = self.turns or (0, -1, 0)
        out = {"conv_id": self.conv_id, "gaps": last - first + 1 - n, "cost": self.cost, "audit": self.audit.decode()}
        return out | self.counts | {"repaired_sha256": self.digest.hexdigest()}


def _followed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose turns come first to last."""

    def repaired():
        current = None
        for new, row in _conversations(batches):
            if new:
                if current:
                    yield current.result()
                current = Repaired(row["conv_id"], row["cost"], row["top"])
            current.add(row)
        if current:
            yield current.result()

    yield from _in_batches(repaired(), schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has (conv_id, turn, role, text, ...); other columns are ignored.
    Turns are taken by number, those without one first, then by role and text.
    The first fault of a turn counts: blank, a role and text seen earlier in
    the conversation, or an end without ``.``, ``!`` or ``?``.  Blank and
    repeated turns must go; a turn that breaks off may stay at a price.

    Returns conv_id; ``gaps``, the missing turn numbers between the first and
    the last; the number of ``blank``, ``duplicate`` and ``truncated`` turns and of
    ``illegal`` role changes; the ``cost`` of the edits; ``audit``, a letter for
    each edit in order (K keep, R change the role, D delete, I insert); and
    the SHA-256 of the repaired ``role:text`` lines.  A null role or text counts
    as a space.  An empty table gives an empty result.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    key = ["conv_id", "turn", "role", "text"]
    different = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).groupBy(key).agg(F.count("*").alias("copies"))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    alike = Window.partitionBy("conv_id", "role", F.sha2("text", 256))
    faults = {
        "blank": ~F.col("text").rlike(NOT_BLANK),
        "seen": when > F.min(when).over(alike),
        "broken_off": ~F.col("text").rlike(ENDS_WELL),
    }
    rows = different.withColumns(faults).repartition("conv_id")
    last_first = rows.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
    planned = T.StructType([*last_first.schema, *T.StructType.fromDDL("cost long, top int, links string")])
    kept = written(last_first.mapInArrow(_with_plans, planned), "planned_repairs")
    first_first = kept.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    repaired = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(RESULT)])
    arrow = to_arrow_schema(repaired)
    return first_first.mapInArrow(lambda batches: _followed(batches, arrow), repaired)
