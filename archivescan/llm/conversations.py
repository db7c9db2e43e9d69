"""Find faults in conversations and repair their structure with the cheapest edits.

A well-formed conversation is an optional system turn, then user and assistant turns in
alternation that end with the assistant. :func:`audit_conversations` reads each conversation
once, in order, and finds the cheapest edits that make it well-formed:

* ``K`` keep a turn, ``R`` give it the role user or assistant, ``D`` delete it,
  ``I`` insert an empty turn of the user or the assistant.

Blank turns and repeated ones must go. A truncated turn may stay at a cost. Of edits that
cost the same, the alphabetically least list is taken.

The search keeps the best list of edits for each state of the grammar. Lists share their
beginnings as linked nodes. Each node knows its ancestors 1, 2, 4, ... edits back and a hash
of all edits up to it, so two lists of equal cost are compared by a binary search for the end of
their common beginning, however long they are.

Turns are sorted by turn number (null first), role and text. Null roles and texts count as one
space. Null conversation ids form a conversation of their own. Only a conversation's edits and
the digests of its turns are held in memory, never its texts, which Spark's sort streams
through the tasks; a conversation's turns depend on each other, so one task reads them all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
ORDERLY = ("su", "ua", "au")
# States of the grammar by the last role, and the role initials that each allows next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")

NOT_BLANK = re.compile(r"[^\x20\x09-\x0D]")
PRIME, BASE = (1 << 61) - 1, 1_000_003

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


class Edits:
    """A list of edits as its last one and links to earlier ones."""

    __slots__ = ("edit", "size", "code", "back")

    def __init__(self, edit: str = "", before: Edits | None = None, prime: int = PRIME):
        self.edit = edit
        self.size = before.size + 1 if before else 0
        self.code = (before.code * BASE + ord(edit)) % prime if before else 0
        self.back = [before] if before else []
        while self.back and len(self.back[-1].back) >= len(self.back):
            self.back.append(self.back[-1].back[len(self.back) - 1])

    def first(self, size: int) -> Edits:
        """The list of the first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node

    def __str__(self) -> str:
        edits, node = [], self
        while node.size:
            edits.append(node.edit)
            node = node.back[0]
        return "".join(reversed(edits))

    def __lt__(self, other: Edits) -> bool:
        size = min(self.size, other.size)
        one, two = self.first(size), other.first(size)
        if one is two:
            return self.size < other.size
        if one.code != two.code:
            # Go back as long as the lists differ; their beginnings before that are the same.
            for k in reversed(range(len(one.back))):
                if k < len(one.back) and one.back[k].code != two.back[k].code:
                    one, two = one.back[k], two.back[k]
            if one.back[0] is two.back[0]:
                return one.edit < two.edit
        # Equal hashes of different nodes prove nothing.
        return str(self) < str(other)


def _better(best: dict, state: str, cost: int, edits: Edits) -> None:
    if state not in best or cost < best[state][0] or (cost == best[state][0] and edits < best[state][1]):
        best[state] = cost, edits


def _with_inserts(best: dict, prime: int) -> dict:
    """Allow empty turns to follow. Two suffice, as a third would only bring back an earlier state."""
    for _ in range(2):
        for state, (cost, edits) in list(best.items()):
            for role in NEXT[state].replace("s", ""):
                if role not in best or cost + INSERT_COST <= best[role][0]:
                    _better(best, role, cost + INSERT_COST, Edits(INSERT, edits, prime))
    return best


class Audit:
    """Faults and cheapest edits of one conversation, fed turn by turn."""

    def __init__(self, prime: int = PRIME):
        self.prime = prime
        self.best = _with_inserts({"": (0, Edits())}, prime)
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = 0
        self.last_role = None
        self.seen: set[bytes] = set()
        self.turns: list = [None, None, 0]

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            first, last, distinct = self.turns
            self.turns = [turn if first is None else first, turn, distinct + (turn != last)]
        if self.last_role is not None and self.last_role + role[:1] not in ORDERLY:
            self.illegal += 1
        self.last_role = role[:1]
        fault = self._fault(role, text)
        if fault:
            self.faults[fault] += 1
        best: dict = {}
        for state, (cost, edits) in self.best.items():
            _better(best, state, cost + DELETE_COST, Edits(DELETE, edits, self.prime))
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST if fault else 0
            if role[:1] and role[:1] in NEXT[state]:
                _better(best, role[:1], cost, Edits(KEEP, edits, self.prime))
            for renamed in NEXT[state].replace("s", ""):
                _better(best, renamed, cost + RENAME_COST, Edits(RENAME, edits, self.prime))
        self.best = _with_inserts(best, self.prime)

    def _fault(self, role: str, text: str) -> str | None:
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        repeated = digest in self.seen
        self.seen.add(digest)
        if not NOT_BLANK.search(text):
            return BLANK
        if repeated:
            return DUPLICATE
        return None if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else TRUNCATED

    def result(self) -> dict:
        cost, edits = min(self.best[state] for state in COMPLETE if state in self.best)
        first, last, distinct = self.turns
        return {"gaps": 0 if first is None else last - first + 1 - distinct, **self.faults, "illegal": self.illegal,
                "cost": cost, "audit": str(edits)}


AUDITS = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``, one row per conversation.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other, the next three the first fault of each
    turn. ``audit`` lists the edits and ``cost`` is what they cost.
    """
    ensure_workers(conversations.sparkSession)
    turns = _ordered_turns(conversations)
    fields = AUDITS.format(id=turns.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in fields.split(", ")]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, state = [], None, None
        for batch in batches:
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv_id != current:
                    if state:
                        held.append({"conv_id": current, **state.result()})
                    current, state = conv_id, Audit()
                state.add(turn, role, text)
            if held:
                yield _batch(held, names, batch.schema.field("conv_id").type)
                held = []
        if state:
            yield _batch([{"conv_id": current, **state.result()}], names, batch.schema.field("conv_id").type)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(audit, fields)


def _batch(rows: list[dict], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = {"conv_id": id_type, "audit": pa.string(), "edit": pa.string(), "role": pa.string(), "text": pa.string(),
             "repaired_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kinds.get(name, pa.int64())) for name in names], names)


class Repair:
    """Applies the edits of an audit to the turns of its conversation, in order."""

    def __init__(self, audit: str):
        self.edits, self.at, self.last = audit, 0, ""

    def _put(self, edit: str, role: str, text: str) -> tuple[str, str, str]:
        if edit != KEEP:
            role = ROLES["a" if self.last == "u" else "u"]
        self.last = role[:1]
        return edit, role, text

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self._put(INSERT, "", "")

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._put(edit, role, text)


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: the turns after the edits of ``audits``.

    Each partition holds whole conversations, in order. An audit travels as a row before the
    turns of its conversation, so it is never copied to each of them.
    """
    turns = _ordered_turns(conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("string").alias("text"), "audit")
    both = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(plans)
    names = ["conv_id", "position", "edit", "role", "text"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, plan, position, id_type = [], None, None, 0, None

        def put(turns: Iterator[tuple[str, str, str]]) -> None:
            nonlocal position
            for edit, role, text in turns:
                position += 1
                held.append({"conv_id": current, "position": position, "edit": edit, "role": role, "text": text})

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, _, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is None:
                    put(plan.turn(role, text))
                else:
                    if plan:
                        put(plan.inserted())
                    current, plan, position = conv_id, Repair(audit), 0
            if held:
                yield _batch(held, names, id_type)
                held.clear()
        if plan:
            put(plan.inserted())
        if held:
            yield _batch(held, names, id_type)

    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "turn", "role", "text", "audit")
            .mapInArrow(repair, f"conv_id {kind}, position long, edit string, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of :func:`repaired_turns`, whose order it relies on."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "repaired_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, id_type = None, None, None
        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for conv_id, position, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "position", "role", "text"))):
                if position == 1:
                    if running:
                        done.append({"conv_id": current, "repaired_sha256": running.hexdigest()})
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode("utf-8", "replace"))
            yield _batch(done, names, id_type)
        if running:
            yield _batch([{"conv_id": current, "repaired_sha256": running.hexdigest()}], names, id_type)

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_summary(conversations: DataFrame) -> DataFrame:
    """The columns of :func:`audit_conversations` and a digest of each repaired conversation, that of nothing if no turn is left."""
    audits = stage(audit_conversations(conversations), "conversation-audits")
    digests = conversation_digests(repaired_turns(conversations, audits)).withColumnRenamed("conv_id", "_id")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))
