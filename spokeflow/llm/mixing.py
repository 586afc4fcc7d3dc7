"""Mixing of sources to target weights.

Every source gets a target number of words.  The mix is cut into small blocks of
equal size, which go to the sources by highest quotients (Sainte-Laguë), so each
output shard holds a whole number of blocks of every source and all shards have
the same blend.  A source's documents stand in seeded random order, and its shards
take its blocks one after another, starting over after the last document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.common import read_table, split_words, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARDS = 16
# Words in a block.  A source misses its target by about half a block, so small
# blocks serve small sources.  Blocks are counted, never listed: their number is free.
BLOCK_WORDS = 16
# Parts of each source's order that are summed side by side.
BUCKETS = 1024
SPACE = r"[\x20\x09-\x0D]"


def target_words(sizes: np.ndarray, weights: np.ndarray, max_repeats: int = MAX_REPEATS) -> np.ndarray:
    """Share all words by weight; what exceeds ``max_repeats`` times a source's size goes to the others."""
    limits = sizes * float(max_repeats)
    targets, free = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while free.any():
        shares = left * weights / weights[free].sum()
        over = free & (shares > limits)
        if not over.any():
            targets[free] = shares[free]
            break
        targets[over] = limits[over]
        left -= limits[over].sum()
        free &= ~over
    return targets


def apportion(votes: np.ndarray, limits: np.ndarray, seats: int) -> np.ndarray:
    """Seats by highest quotients votes / 1, 3, 5, ..., at most ``limits`` each; ties go to the first.

    All quotients above a divisor are counted at once and the last few seats are
    dealt one by one, so the work does not depend on the number of seats.
    """
    seats = min(seats, int(limits.sum()))
    above = lambda divisor: np.minimum(np.floor((votes / divisor + 1) / 2), limits).astype(np.int64)
    low, high = 0.0, float(votes.max(initial=0)) * 2 + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if above(middle).sum() > seats else (low, middle)
    given = above(high)
    while given.sum() < seats:
        quotients = np.where(given < limits, votes / (2 * given + 1), -1.0)
        given[int(quotients.argmax())] += 1
    return given


def mix_plan(
    sizes: list[int], weights: tuple[float, ...], shards: int, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS
) -> list[tuple[float, list[int]]]:
    """Per source its target and the places in its repeated text where each shard's blocks begin and the last ends.

    Quotas come from the apportionment of the first shard, the first two, and so
    on: seats are never taken back as the house grows, so each shard's share is
    the difference.
    """
    size = np.array(sizes, dtype=np.int64)
    targets = target_words(size, np.resize(np.array(weights, dtype=float), len(size)), max_repeats)
    limits = size * max_repeats // block_words
    blocks = int(size.sum()) // block_words
    ends = [apportion(targets, limits, blocks * shard // shards) for shard in range(shards + 1)]
    borders = (np.array(ends).reshape(shards + 1, -1) * block_words).T
    return list(zip(targets.tolist(), borders.tolist()))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = 0, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Which words of each document go to which shard: (doc_id, source, size, source_size, target, parts).

    ``parts`` lists (shard, start, words) with ``start`` counted in words from 0; a
    document that is repeated has several.  Sources take the weights in order of
    their names, NULL last, starting over after the last weight.  NULL and empty
    texts have no words and no parts, equal rows are documents of their own, and an
    empty table gives an empty result.  The driver holds one row per source.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(
        docs.select(
            "doc_id", "source", F.size(split_words(F.col("text"), SPACE)).cast("long").alias("size"), order.alias("order")
        ).withColumn("bucket", F.pmod("order", F.lit(BUCKETS))),
        "document-sizes",
    )
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    totals = sums.groupBy("source").agg(F.sum("words").alias("words")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    plan = mix_plan([row["words"] for row in totals], weights, shards, max_repeats=max_repeats)
    rows = [(row["source"], row["words"], *line) for row, line in zip(totals, plan)]
    spark = docs.sparkSession
    sources = spark.createDataFrame(rows, "name string, source_size long, target double, borders array<long>")

    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        sums.withColumn("shift", F.coalesce(F.sum("words").over(before("source").orderBy("bucket")), F.lit(0)))
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("name"), F.col("bucket").alias("part"), "shift", "source_size", "target", "borders")
    )
    within = before("source", "bucket").orderBy("order", "doc_id", "size")
    placed = sized.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        buckets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part"))
    )
    # Copy c of the source's text lays the document at begin + shift + c * source_size.
    copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda c: F.col("begin") + F.col("shift") + c * F.col("source_size"))
    start = lambda at, shard: F.greatest(at, F.get("borders", shard))
    end = lambda at, shard: F.least(at + F.col("size"), F.get("borders", shard + 1))
    part = lambda at: lambda shard: F.struct(
        shard.alias("shard"), (start(at, shard) - at).alias("start"), (end(at, shard) - start(at, shard)).alias("words")
    )
    parts = F.flatten(F.transform(copies, lambda at: F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), part(at))))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", F.filter(parts, lambda piece: piece["words"] > 0).alias("parts")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed with weights 5, 2 and 1, and how many words of each are taken."""
    taken = F.aggregate("parts.words", F.lit(0).cast("long"), lambda total, words: total + words)
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "parts"
    )
