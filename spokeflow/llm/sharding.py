"""Shards of nearly equal size that keep equal texts together.

Longest-processing-time scheduling: groups are sorted by size and each goes to
the shard with the least load, found through a heap.  Groups too small to tip
the balance travel in a fixed number of bundles, chosen by text hash, so the
heap handles a bounded number of items whatever the size of the corpus and no
document is joined to find its shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.common import numbered, read_table, stored

BUNDLES = 1 << 14


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """Give each item, largest first, to the least-loaded shard; ties go to the lower shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + sizes[item], shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus one.  A NULL text counts as an empty
    one and shares its group.  Repeated rows each get a slot; an empty table
    gives an empty result; other columns are ignored.  ``slot`` numbers a
    shard's documents from 0.

    A group larger than one bundle's fair share is scheduled on its own.  There
    are at most ``BUNDLES`` such groups, which bounds both broadcast tables.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
            F.xxhash64(F.lit(1), text).alias("hash2"),
        ),
        "sharding",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("hash", "hash2").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") * BUNDLES > total)
    bundle = F.pmod("hash", F.lit(BUNDLES)).alias("bundle")
    small = groups.where(F.col("bytes") * BUNDLES <= total).groupBy(bundle).agg(F.sum("bytes").alias("bytes"))
    items = [(r.hash, r.hash2, None, r.bytes) for r in large.orderBy("hash", "hash2").collect()]
    items += [(None, None, r.bundle, r.bytes) for r in small.orderBy("bundle").collect()]
    placed = [(*item[:3], shard) for item, shard in zip(items, least_loaded([i[3] for i in items], shards))]

    plan = docs.sparkSession.createDataFrame(placed, "hash long, hash2 long, bundle long, shard int")
    own = plan.where("bundle is null").select("hash", "hash2", F.col("shard").alias("own_shard"))
    shared = plan.where("bundle is not null").select("bundle", F.col("shard").alias("bundle_shard"))
    sharded = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(own), ["hash", "hash2"], "left")
        .join(F.broadcast(shared), "bundle", "left")
        .select("doc_id", "size", "text_crc32", "hash", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    slots = numbered(sharded, "shard", ["doc_id", "hash"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
