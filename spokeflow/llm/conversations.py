"""Repair of conversations: faulty turns go, and the others alternate again at the least cost.

Turns are sorted over the whole table.  Conversations inside one partition are repaired
there.  One that reaches a partition's border or is very long is stored in parts; the
parts' cost tables are combined and then its parts are repaired in order, so no task
holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.common import stored
from spokeflow.llm.turn_edits import COMPLETE, FOLLOWING, NOTHING, edit_tables, symbol

# A part of a conversation ends after this many turns or characters.
PART_TURNS = 10_000
PART_CHARS = 8_000_000
SPACE = " \t\n\r\x0b\x0c"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLE_NAMES = {2: "user", 3: "assistant"}
LEGAL = {"su", "ua", "au"}

PART = pa.schema(
    [
        ("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int32()), ("turns", pa.list_(pa.int64())),
        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("faults", pa.binary()),
        ("before", pa.list_(pa.int32())), ("added", pa.list_(pa.int64())),
    ]
)
TURN = pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = pa.schema(
    [("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string()), ("repaired", pa.list_(TURN))]
)
BOTH = pa.schema([*REPAIRED, *list(PART)[1:]])


def _fault(text: str, repeated: bool) -> int:
    words = text.rstrip(SPACE)
    return BLANK if not words else DUPLICATE if repeated else SOUND if words[-1] in ".!?" else TRUNCATED


def _symbols(roles: list[str], faults: bytes) -> bytes:
    return bytes([symbol(role, fault in (BLANK, DUPLICATE), fault == TRUNCATED) for role, fault in zip(roles, faults)])


class _Repair:
    """One conversation's repair, fed with its parts in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.state, self.last_role, self.last_turn = conv_id, NOTHING, None, None
        self.first_turn, self.distinct, self.faults, self.illegal, self.cost = None, 0, [0] * 4, 0, 0
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def _keep(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def feed(self, turns: list, roles: list[str], texts: list[str], faults: bytes, vector: int) -> list[tuple[str, str, str]]:
        """Edits of the next turns, given the cost vector after them."""
        for turn in turns:
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.distinct, self.last_turn = self.distinct + 1, turn
        for fault in faults:
            self.faults[fault] += 1
        initials = [role[:1] for role in roles]
        seen = initials if self.last_role is None else [self.last_role, *initials]
        self.illegal += sum(a + b not in LEGAL for a, b in pairwise(seen))
        self.last_role = initials[-1]

        edits, states, self.state = edit_tables().trace(_symbols(roles, faults), vector, self.state)
        self.audit.append(edits)
        rows, at = [], -1
        for edit, state in zip(edits, states):
            at += edit != "I"
            role = roles[at] if edit in "DK" else ROLE_NAMES[state]
            rows.append((edit, role, "" if edit == "I" else texts[at]))
            if edit != "D":
                self._keep(*rows[-1][1:])
            self.cost += {"D": 4, "K": 0, "R": 3, "I": 3}[edit] + 3 * (edit in "KR" and faults[at] == TRUNCATED)
        return rows

    def end(self) -> list[tuple[str, str, str]]:
        """Turns to insert after the last one."""
        rows = []
        while self.state not in COMPLETE:
            self.state = FOLLOWING[self.state]
            rows.append(("I", ROLE_NAMES[self.state], ""))
            self._keep(*rows[-1][1:])
            self.audit.append("I")
            self.cost += 3
        return rows

    def result(self, rows: list[tuple[str, str, str]]) -> dict:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct
        counts = (gaps, *self.faults[BLANK:], self.illegal, self.cost)
        return {
            "conv_id": self.conv_id, **dict(zip(COUNTS, counts)), "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(), "repaired": [dict(zip(("edit", "role", "text"), row)) for row in rows],
        }


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(turn["text"]) for turn in row.get("repaired") or ()) + sum(map(len, row.get("texts") or ()))
        if len(held) >= 1000 or size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Sorted turns as parts of conversations, and whether a part is a whole one (but for the partition's first and last)."""
    part, last, chars, cut, place = None, None, 0, False, 0
    for batch in batches:
        for conv_id, turn, role, text, repeated, partition in zip(*(column.to_pylist() for column in batch.columns)):
            new = part is None or part["conv_id"] != conv_id
            if new or len(part["turns"]) >= PART_TURNS or chars >= PART_CHARS:
                if part is not None:
                    yield new and not cut, part
                    place += 1
                part = {"conv_id": conv_id, "part": partition, "place": place, "turns": [], "roles": [], "texts": [], "faults": bytearray()}
                chars, cut, last = 0, not new, None if new else last
            part["turns"].append(turn)
            part["roles"].append(role)
            part["texts"].append(text)
            part["faults"].append(_fault(text, repeated or (turn, role, text) == last))
            last, chars = (turn, role, text), chars + len(text)
    if part is not None:
        yield False, part


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair whole conversations and measure the parts of others."""

    def rows() -> Iterator[dict]:
        tables = edit_tables()
        for whole, part in _parts(batches):
            if whole and part["place"]:
                repair = _Repair(part["conv_id"])
                edits = repair.feed(part["turns"], part["roles"], part["texts"], bytes(part["faults"]), 0)
                yield repair.result(edits + repair.end())
            else:
                before, added = tables.over(_symbols(part["roles"], part["faults"]))
                yield {**part, "faults": bytes(part["faults"]), "before": before.tolist(), "added": added.tolist()}

    return _batches(rows(), BOTH)


def _end_vectors(parts: pd.DataFrame) -> pd.DataFrame:
    """The cost vector after each part of a conversation, from the last part to the first."""
    parts = parts.sort_values(["part", "place"], ascending=False)
    vector, vectors = 0, []
    for before in parts["before"]:
        vectors.append(vector)
        vector = int(before[vector])
    return parts[["part", "place"]].assign(vector=vectors)


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair sorted parts; a conversation's turns come with its parts and its figures with the last one."""

    def rows() -> Iterator[dict]:
        repair, edits = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if repair is not None and row["conv_id"] != repair.conv_id:
                    yield repair.result(edits + repair.end())
                    repair = None
                elif repair is not None:
                    yield {"conv_id": repair.conv_id, "repaired": [dict(zip(("edit", "role", "text"), edit)) for edit in edits]}
                repair = repair or _Repair(row["conv_id"])
                edits = repair.feed(row["turns"], row["roles"], row["texts"], row["faults"], row["vector"])
        if repair is not None:
            yield repair.result(edits + repair.end())

    return _batches(rows(), REPAIRED)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary", TURN: "struct<edit:string,role:string,text:string>"}
    kind = lambda t: f"array<{names[t.value_type]}>" if pa.types.is_list(t) else names[t]
    return ", ".join(f"{field.name} {kind(field.type)}" for field in schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of a table (conv_id, turn, role, text).

    Blank turns and repeated ones (same role and text) are deleted, truncated ones
    cost extra, and turns are kept, given another role, deleted or inserted so that
    an optional system turn is followed by pairs of user and assistant.  Of equally
    cheap repairs the one whose ``audit`` (edits' initials) is least in ASCII wins.

    Returned per conversation: turn numbers missing, faults, neighbours out of order,
    cost, audit, the SHA-256 of the repaired ``role:text`` lines, and ``repaired``, the
    edited turns.  A very long conversation has rows before that one which carry only
    turns.  Turns go by number, NULL first, then by role and text; a NULL role or text
    counts as one space.  An empty table gives an empty result.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    key = F.struct("conv_id", "role", F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    moment = F.struct(F.col("turn").isNotNull(), "turn")
    repeats = (
        rows.where(F.col("text").rlike(rf"[^{SPACE}]"))
        .groupBy(key.alias("key"))
        .agg(F.min(moment).alias("first"), F.max(moment).alias("last"))
        .where("first < last")
        .select("key", "first")
    )
    ordered = (
        rows.join(repeats, key == F.col("key"), "left")
        .select("conv_id", "turn", "role", "text", F.coalesce(moment > F.col("first"), F.lit(False)).alias("repeated"))
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    passed = stored(ordered.mapInArrow(_first_pass, _ddl(BOTH)), "conversations")
    parts = passed.where("part is not null").select(PART.names)
    ends = parts.select("conv_id", "part", "place", "before").groupBy("conv_id").applyInPandas(_end_vectors, "part int, place int, vector int")
    rest = (
        parts.drop("before", "added")
        .join(ends, ["part", "place"])
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "place")
        .mapInArrow(_second_pass, _ddl(REPAIRED))
    )
    return passed.where("part is null").select(REPAIRED.names).unionByName(rest)
