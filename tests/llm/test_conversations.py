"""Conversation repair against a search over all edits.  The turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from spokeflow.llm import conversations
from spokeflow.llm.conversations import COUNTS, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, key string, partition string"
SPACE = " \t\n\r\x0b\x0c"


def cheapest(rows):
    """Least (cost, audit) of edits that give an optional system turn and user-assistant pairs, and the kept lines."""

    @lru_cache(maxsize=None)
    def best(at, kept, inserts):
        options = []
        if at == len(rows) and (kept == "" or kept[-1] == "a"):
            options.append((0, "", ()))

        def then(cost, edit, step, after, count, line=()):
            if after in ("s", "u") or after[-2:] in ("su", "au", "ua"):
                rest = best(step, after[-1:], count)
                if rest is not None:
                    options.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserts < 3:
            for name in ("user", "assistant"):
                then(3, "I", at, kept + name[0], inserts + 1, (f"{name}:",))
        if at < len(rows):
            fault, role, text = rows[at]
            rest = best(at + 1, kept, 0)
            if rest is not None:
                options.append((4 + rest[0], "D" + rest[1], rest[2]))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                then(extra, "K", at + 1, kept + (role[:1] or "?"), 0, (f"{role}:{text}",))
                for name in ("user", "assistant"):
                    then(3 + extra, "R", at + 1, kept + name[0], 0, (f"{name}:{text}",))
        return min(options, default=None)

    for at in range(len(rows), 0, -1):  # from the end, so that calls stay shallow
        for kept in ("", "s", "u", "a"):
            best(at, kept, 0)
    return best(0, "", 0)


def expected(turns):
    text = lambda value: " " if value is None else value
    turns = sorted(((t, text(r), text(x)) for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    rows, seen = [], set()
    for _, role, text in turns:
        words = text.strip(SPACE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((fault, role, text))
    cost, audit, lines = cheapest(tuple(rows))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(fault == name for fault, _, _ in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def compare(spark, table):
    rows = [(conv, *turn, "x", "y") for conv, turns in table.items() for turn in turns]
    random.Random(5).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    last = {row.conv_id: tuple(row[name] for name in (*COUNTS, "audit", "repaired_sha256")) for row in found if row.audit is not None}
    assert last == {conv: expected(turns) for conv, turns in table.items()}
    return found


def made_up(rng, length):
    texts = ["Hi.", "Go on!", "cut off", "", " \n", None, "Why?", "é."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([None, *range(length + 2)]), rng.choice(roles), rng.choice(texts)) for _ in range(length)]


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(1)
    compare(spark, {conv: made_up(rng, rng.randint(1, 9)) for conv in range(300)} | {None: made_up(rng, 4)})


def test_long_conversations_are_repaired_in_parts(spark, monkeypatch):
    rng = random.Random(2)
    line = [(n, ("user", "assistant", "tool")[n % 7 % 3], f"{n} {'.' * (n % 5 > 0)}") for n in range(300)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # or the small table would be one partition
    try:
        found = compare(spark, {1: line, 2: made_up(rng, 5), 3: line[:150] * 2})
    finally:
        spark.conf.set(key, "true")
    assert [row.conv_id for row in found if row.audit is None]

    # With a small limit a conversation is cut inside a partition as well.
    monkeypatch.setattr(conversations, "PART_TURNS", 7)
    batches = [conversations.pa.RecordBatch.from_pylist([{"c": 1, "n": n, "r": r, "t": t, "d": False, "p": 0} for n, r, t in line])]
    parts = [part for _, part in conversations._parts(iter(batches))]
    assert max(len(part["turns"]) for part in parts) == 7
    assert sum((part["texts"] for part in parts), []) == [text for _, _, text in line]


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_tables_equal_single_steps(seed):
    tables = conversations.edit_tables()
    turns = bytes(random.Random(seed).choices(range(9), k=21))
    vectors, added = tables.over(turns)
    from spokeflow.llm.turn_edits import _before

    for start, costs in enumerate(tables.vectors):
        for turn in reversed(turns):
            costs = _before(turn, costs)
        assert costs == tuple(cost + added[start] for cost in tables.vectors[vectors[start]])
