"""Near-duplicate documents by bottom-k sketches.

A document is the set of its five-word shingles, and its sketch the k smallest
shingle hashes under one hash function.  Inverted lists of sketch values bring
similar documents together, sketches of the union drop clearly different pairs,
and the exact Jaccard similarity of the full sets decides.

Three things keep the work linear where many documents share text:

* Equal sets are one node, so copies are never compared.
* Similar sketches share at least half of their values, hence also one of the
  rarer half.  Only the rarer half is indexed, which skips common passages.
* A list is not compared pair by pair.  All members are compared with one pivot.
  Jaccard distance is a metric, so a link between two members implies that both
  are close to the pivot, or that both are not linked to it.  The first case is
  settled in blocks around the pivot, the second by another round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.common import ascii_lower, join_on_row_key, read_table, split_words, stored, with_windows
from spokeflow.llm.components import connected_components

SPACE = r"[\x20\x09-\x0D]"
SHINGLE = 5
SKETCH = 64
PERCENT = 75
# Twice the allowed Jaccard distance, as a similarity: the reach of a pivot.
NEAR_PERCENT = 2 * PERCENT - 100
# Estimates this far below the threshold (over five standard errors) are dropped.
ESTIMATE_PERCENT = 45
PIVOT_ROUNDS = 3
BLOCK = 512


def with_shingles(docs: DataFrame) -> DataFrame:
    """Add ``shingles``: the sorted distinct hashes of a text's five-word runs.

    A text of one to four words is one shingle; one without words has none.
    """
    words = docs.withColumn("words", split_words(ascii_lower(F.col("text")), SPACE))
    runs = with_windows(words, "words", SHINGLE, "shingles")
    short = (F.size("words") > 0) & (F.size("words") < SHINGLE)
    sets = F.when(short, F.array(F.xxhash64("words"))).otherwise(F.col("shingles"))
    return runs.withColumn("shingles", F.sort_array(F.array_distinct(sets))).drop("words")


def _identity() -> list[Column]:
    """A 128-bit hash of the shingle set."""
    return [F.xxhash64("shingles").alias("h1"), F.xxhash64(F.lit(1), "shingles").alias("h2")]


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """Sketch values worth looking up: (value, node, weight).

    Values held by one node only cannot link it, yet they count as its rarest.
    ``weight`` is high for nodes whose values are common, the centres of groups.
    """
    postings = nodes.select("node", F.size("sketch").alias("size"), F.explode_outer("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (
        postings.join(shared, "value")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), F.sum("n").alias("weight"))
    )
    rarer = F.col("size") - F.ceil(F.col("size") / 2) + 1
    single = F.col("size") - F.size("values")
    kept = F.slice("values", F.lit(1), F.greatest(rarer - single, F.lit(0)).cast("int"))
    return ranked.select("node", "weight", F.explode_outer(kept).alias("v")).where("v is not null").select(
        F.col("v.value").alias("value"), "node", "weight"
    )


def _compared(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of pairs (a, b) whose union sketch allows a link: (a, b, percent)."""
    side = lambda table, column, name: table.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(F.col("union"), F.array_intersect("sketch_a", "sketch_b")))
    likely = (
        pairs.join(side(sketches, "sketch", "a"), "a")
        .join(side(sketches, "sketch", "b"), "b")
        .withColumn("union", union)
        .where(both * 100 >= F.size("union") * ESTIMATE_PERCENT)
        .select("a", "b")
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(side(sets, "shingles", "a"), "a")
        .join(side(sets, "shingles", "b"), "b")
        .select("a", "b", common.alias("common"), (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
        .select("a", "b", (F.col("common") * 100 / (F.col("total") - F.col("common"))).alias("percent"))
    )


def _block_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Links between the probes and the members of one block, reduced to a spanning forest."""
    cell = cell.drop_duplicates(["node", "probe"])
    sizes = cell["shingles"].map(len).to_numpy()
    _, value = np.unique(np.concatenate(cell["shingles"].to_list()), return_inverse=True)
    owner = np.repeat(np.arange(len(cell)), sizes)
    probe = cell["probe"].to_numpy(dtype=bool)
    in_both = np.isin(np.arange(value.max() + 1), value[probe[owner]])
    in_both &= np.isin(np.arange(value.max() + 1), value[~probe[owner]])
    column = np.cumsum(in_both) - 1
    used = in_both[value]
    matrix = np.zeros((len(cell), int(in_both.sum())), dtype=np.float32)
    matrix[owner[used], column[value[used]]] = 1
    common = matrix[probe] @ matrix[~probe].T
    union = sizes[probe][:, None] + sizes[~probe][None, :] - common
    nodes = cell["node"].to_numpy()
    left, right = nodes[probe], nodes[~probe]

    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    links = []
    for i, j in np.argwhere(common * 100 >= union * PERCENT):
        a, b = root(left[i]), root(right[j])
        if a != b:
            parent[a] = b
            links.append((left[i], right[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _linked_in_blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links inside groups (group, node, probe) between probes and all members.

    A group is cut into blocks of bounded size, and every block of probes meets
    every block of members, so no task holds a whole group.
    """
    counts = groups.groupBy("group").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count(F.when(F.col("probe"), 1)) / BLOCK).cast("int").alias("probe_blocks"),
    )
    placed = groups.join(counts.where("probe_blocks > 0"), "group")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    members = placed.select("group", "node", F.lit(False).alias("probe"), every("probe_blocks").alias("i"), own("blocks").alias("j"))
    probes = placed.where("probe").select("group", "node", "probe", own("probe_blocks").alias("i"), every("blocks").alias("j"))
    cells = members.union(probes).join(sets, "node")
    return cells.groupBy("group", "i", "j").applyInPandas(_block_links, "a long, b long")


def _around_pivots(compared: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (group, node, probe) of nodes within a pivot's reach that still need comparing.

    Only nodes that no link has joined to the pivot yet are probes; a group
    without probes adds nothing and is left out.
    """
    joined = connected_components(links)
    label = lambda side: joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_label"))
    near = compared.where(F.col("percent") >= NEAR_PERCENT).join(label("a"), "a", "left").join(label("b"), "b", "left")
    apart = F.coalesce("a_label", "a") != F.coalesce("b_label", "b")
    members = stored(near.select(F.col("a").alias("group"), F.col("b").alias("node"), apart.alias("probe")), "near-pivots")
    return members.join(members.where("probe").select("group").distinct(), "group")


def similar_pairs(lists: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all nodes with similar sets, through pivots and blocks."""
    links = None
    for _ in range(PIVOT_ROUNDS):
        heads = lists.groupBy("value").agg(
            F.max(F.struct("weight", "node")).alias("head"), F.count("*").alias("members")
        ).where("members > 1")
        led = stored(
            lists.join(heads.select("value", F.col("head.node").alias("pivot")), "value").where("node <> pivot"), "lists"
        )
        pairs = led.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
        compared = stored(_compared(pairs, sketches, sets), "compared")
        close = compared.where(F.col("percent") >= PERCENT).select("a", "b")
        links = close if links is None else links.union(close)
        links = links.union(stored(_linked_in_blocks(_around_pivots(compared, links), sets), "links"))

        rest = led.join(
            compared.select(F.col("a").alias("pivot"), F.col("b").alias("node"), "percent"), ["pivot", "node"], "left"
        ).where(F.coalesce("percent", F.lit(0)) < PERCENT)
        far = F.coalesce("percent", F.lit(0)) < NEAR_PERCENT
        open_lists = rest.groupBy("value").agg(F.count("*").alias("n"), F.max(far).alias("far")).where("n > 1 and far")
        lists = stored(rest.join(open_lists.select("value"), "value").select("value", "node", "weight"), "lists")
        if lists.isEmpty():
            return links
    groups = lists.select(F.col("value").alias("group"), "node", F.lit(True).alias("probe"))
    return links.union(stored(_linked_in_blocks(groups, sets), "links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document: (doc_id, text_hash, n_shingles, component_id, kept).

    Documents whose shingle sets have a Jaccard similarity of 0.75 or more are
    linked, and ``component_id`` is the smallest id reachable.  Texts without
    words have no links.  Rows repeated under one id are one document and share
    its verdict.  A NULL id never represents a component that has another id.
    """
    return _members(docs).drop("component")


def _members(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``component``, which also tells groups without any id apart; NULL for single rows."""
    rows = stored(
        with_shingles(docs.select("doc_id", "text")).select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.size("shingles").cast("long").alias("n_shingles"),
            *_identity(),
            F.slice("shingles", 1, SKETCH).alias("sketch"),
        ),
        "sketches",
    )
    nodes = stored(
        rows.where("n_shingles > 0")
        .groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    lists = stored(inverted_lists(nodes), "lists")
    listed = nodes.join(lists.select("node").distinct(), "node").select("node", "first_id", "h1", "h2", "sketch")
    listed = stored(listed, "nodes")
    wanted = listed.select(F.col("first_id").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    sets = stored(
        with_shingles(texts.join(wanted.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id")).distinct(), "doc_id"))
        .select("shingles", *_identity())
        .join(listed.select("node", "h1", "h2"), ["h1", "h2"])
        .dropDuplicates(["node"])
        .select("node", "shingles"),
        "shingle-sets",
    )
    components = connected_components(similar_pairs(lists, listed.select("node", "sketch"), sets))
    ids = components.join(nodes.select("node", "first_id"), "node")
    lowest = ids.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = ids.join(lowest, "component").select("node", "linked_id", "component")
    groups = (
        nodes.join(linked, "node", "left")
        .where("copies > 1 or component is not null")
        .select("h1", "h2", F.coalesce("linked_id", "first_id").alias("group_id"), F.coalesce("component", "node").alias("component"))
    )
    member = rows.drop("sketch").join(stored(groups, "groups"), ["h1", "h2"], "left")
    return member.withColumn("component_id", F.coalesce("group_id", "doc_id")).select(
        "doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "component"
    )


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns.

    Texts without words have no links, but of rows with equal id and text one is kept.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("key")
    texts = stored(_members(docs).groupBy(key, "component", "kept").agg(F.count("*").alias("copies")), "duplicates")
    chosen = texts.where("kept and component is not null").groupBy("component").agg(F.min("key.hash").alias("chosen"))
    judged = texts.join(chosen, "component", "left").select(
        "key", (F.col("kept") & F.coalesce(F.col("key.hash") == F.col("chosen"), F.lit(True))).alias("kept"), "copies"
    )
    special = stored(judged.where("not kept or copies > 1"), "duplicates")
    repeated = join_on_row_key(docs, special.where("kept").select("key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return join_on_row_key(docs, special.select("key"), "left_anti").unionByName(repeated)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).drop("text_hash")
