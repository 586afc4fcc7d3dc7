"""Source mixing against plain versions of its rules, on documents made up for the tests."""

from collections import Counter
from itertools import pairwise

import numpy as np

from spokeflow.llm.mixing import BLOCK_WORDS, apportion, mix, target_words

SCHEMA = "doc_id long, text string, source string, size long, parts string"


def test_targets_share_the_excess():
    assert target_words(np.array([100, 100, 100]), np.array([5.0, 2.0, 1.0])).tolist() == [187.5, 75.0, 37.5]
    assert target_words(np.array([10, 500, 100, 0]), np.array([5.0, 2.0, 1.0, 5.0])).tolist() == [30.0, 580 * 2 / 3, 580 / 3, 0.0]


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(1)
    for seats in (0, 1, 7, 60, 61):
        votes, limits = rng.integers(0, 50, 6).astype(float), rng.integers(0, 30, 6)
        limits[votes == 0] = 0
        given = np.zeros(6, dtype=int)
        for _ in range(min(seats, limits.sum())):
            given[np.where(given < limits, votes / (2 * given + 1), -1).argmax()] += 1
        assert apportion(votes, limits, seats).tolist() == given.tolist()


def test_mix_meets_targets_and_shards_share_the_blend(spark):
    rows = [(n, "w " * (n * 7 % 90), ("a", "b", "c", None)[n % 4 if n % 3 else 0], n, "x") for n in range(800)]
    rows += [(900, None, "a", 0, ""), (901, "", "d", 0, ""), (None, "w " * 9, "b", 0, ""), (3, "w " * 21, None, 0, "")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix(docs, shards=4).collect()
    assert Counter((row.doc_id, row.source, row["size"]) for row in found) == Counter((i, s, len((t or "").split())) for i, t, s, _, _ in rows)

    taken, shards = Counter(), Counter()
    for row in found:
        words = Counter(word for part in row.parts for word in range(part.start, part.start + part.words))
        assert max(words, default=0) < max(row["size"], 1) and max(words.values(), default=0) <= 3
        taken[row.source] += words.total()
        for part in row.parts:
            shards[row.source, part.shard] += part.words
    targets = {row.source: row.target for row in found}
    assert all(abs(taken[source] - target) <= 2 * BLOCK_WORDS for source, target in targets.items())
    assert abs(sum(targets.values()) - sum(row["size"] for row in found)) < 0.01
    for source, target in targets.items():
        assert all(abs(shards[source, shard] - target / 4) <= 2 * BLOCK_WORDS for shard in range(4))
    assert all(words % BLOCK_WORDS == 0 for words in shards.values())

    key = lambda row: (str(row.doc_id), str(row.source), row["size"], row.parts)
    assert sorted(map(key, mix(docs.repartition(5), shards=4).collect())) == sorted(map(key, found))
    assert mix(docs.limit(0)).collect() == []


def test_a_source_keeps_its_order_over_shards(spark):
    docs = spark.createDataFrame([(n, "w " * 40, "a", 0, "") for n in range(50)], SCHEMA)
    parts = [(part.shard, row.doc_id) for row in mix(docs, shards=5).collect() for part in row.parts]
    # Only documents at the borders between shards are cut.
    assert sum(n > 1 for n in Counter(doc for _, doc in parts).values()) <= len(list(pairwise(range(5)))) + 1
