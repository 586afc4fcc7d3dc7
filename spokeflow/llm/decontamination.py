"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, names and units are replaced by typed placeholders, so a question with
other values still has the same template.  Template windows of documents are
joined by hash to those of the benchmark.  Words inserted or left out move the
windows after them to a neighbouring diagonal, so near diagonals are counted
together.  Numbers and units may take any values, but names must keep their roles.
Windows of the plain words are joined too, which finds copies in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.common import join_on_row_key, read_table, row_key, split_words, stored

# Words in a window.  Items with fewer words are searched for by all their words at once.
WINDOW = 4
MIN_WORDS = 8
MIN_LITERALS = 0.5
MIN_COVERAGE = 0.5
MAX_NAME_CONFLICTS = 0.25
# Diagonals this far apart are counted together; long items allow a quarter of their words.
MIN_BAND = 8

# Private-use characters that mark a slot's type; they sort after all letters in use.
NAME, NUMBER, UNIT, POINT, START = "\ue001", "\ue002", "\ue003", "\ue004", "\ue005"
FIRST_MARK = "\ue000"
UNITS = "mm|cm|km|m|mg|kg|g|ml|l|ms|s|min|h|hours|minutes|seconds|days|years|miles|feet|inches|meters|percent|dollars|euros"


def _templates(df: DataFrame) -> DataFrame:
    """Add ``tokens``, ``template``, ``plain`` and ``slotted`` to texts.

    Tokens are lower-cased words, and numbers, names and units carry a mark in
    front.  A capital in mid-sentence makes a name, and a word that starts a
    sentence is one when the text has it as a name elsewhere.  ``template`` has
    each slot reduced to its mark; ``plain`` has the words without marks.
    Both are the tokens themselves where a text is not ``slotted``.
    """
    rest = lambda token: F.substring(token, 2, 2**31 - 1)
    marked_by = lambda mark: F.transform(F.filter("tokens", lambda t: F.startswith(t, F.lit(mark))), rest)
    has = lambda mark: F.contains(F.col("marked"), F.lit(mark))
    starts = F.regexp_replace("marked", rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])", START)
    points = F.regexp_replace("marked", r"(?<=\d)[.,](?=\d)", POINT)
    numbers = F.regexp_replace(points, r"\b(?=\d)", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<=\d)(\s?)(?=(?:{UNITS})\b)", f"$1{UNIT}")
    known = F.array_intersect(marked_by(START), marked_by(NAME))
    resolve = lambda names: F.transform(
        "tokens",
        lambda t: F.when(~F.startswith(t, F.lit(START)), t)
        .when(F.array_contains(names, rest(t)), F.concat(F.lit(NAME), rest(t)))
        .otherwise(rest(t)),
    )
    # As a lambda's argument the names are found once, not again for each token.
    resolved = F.get(F.transform(F.array(known), resolve), F.lit(0))
    template = F.transform("tokens", lambda t: F.when(t < FIRST_MARK, t).otherwise(F.substring(t, 1, 1)))
    plain = F.transform("tokens", lambda t: F.when(t < FIRST_MARK, t).otherwise(F.translate(t, NAME + NUMBER + UNIT, "")))
    return (
        df.withColumn("marked", F.regexp_replace("text", r"(?<=[\p{Ll},;]\s)(?=\p{Lu}\p{Ll})", NAME))
        .withColumn("named", has(NAME))
        .withColumn("marked", F.lower(F.when(F.col("named"), starts).otherwise(F.col("marked"))))
        .withColumn("marked", F.when(F.col("text").rlike(r"\d"), units).otherwise(F.col("marked")))
        .withColumn("slotted", has(NAME) | has(NUMBER))
        .withColumn("tokens", split_words(F.col("marked"), r"[\s\p{Punct}]"))
        .withColumn("tokens", F.when(F.col("named"), resolved).otherwise(F.col("tokens")))
        .withColumn("template", F.when(F.col("slotted"), template).otherwise(F.col("tokens")))
        .withColumn("plain", F.when(F.col("slotted"), plain).otherwise(F.col("tokens")))
        .drop("marked", "named")
    )


def _with_hashes(df: DataFrame, words: str, column: str, sizes: list[int], where: Column) -> DataFrame:
    """Add ``column_N``, the hash of each run of N words in order, for each size N.

    Longer runs are built from shorter ones, which all sizes share.  An array that is
    too short gives no run.  Rows outside ``where`` get NULL.
    """
    df = df.withColumn(f"{column}_1", F.when(where, F.transform(words, lambda word: F.xxhash64(word))))
    for size in range(2, max(sizes) + 1):
        if size not in sizes and size != 2:
            continue
        left, right = (2, size - 2) if size > 3 else (size - 1, 1)
        after = F.slice(f"{column}_{right}", left + 1, F.greatest(F.size(f"{column}_{right}"), F.lit(1)))
        runs = F.zip_with(F.slice(f"{column}_{left}", 1, F.greatest(F.size(after), F.lit(0))), after, lambda a, b: F.xxhash64(a, b))
        df = df.withColumn(f"{column}_{size}", runs)
    return df


def _covered(places: Column, size: Column) -> Column:
    """Number of words in the windows that start at the given places."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + size - 1)))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of benchmark items: (item, item_id, item_words, exact, size, words, at, hash, own, names).

    ``exact`` tells windows of plain words from template windows.  ``item``
    identifies an item by id and text, and ``words`` counts its words that lie in
    such windows.  ``own`` holds the hashes of a window's words and ``names`` the
    places of names among them.  Template windows that are mostly slots are too common
    to be searched for, so very short items and plain sums are found by their exact
    words only.  An item of one word is found wherever that word stands.
    """
    items = _templates(benchmark.where("text is not null").select("item_id", "text").distinct())
    sizes = list(range(1, WINDOW + 1))
    always = F.lit(True)
    items = _with_hashes(_with_hashes(items, "template", "template", sizes, always), "plain", "plain", sizes, always)
    length = F.size("tokens")
    items = items.withColumn("size", F.least(length, F.lit(WINDOW))).where(length > 0)
    hashes = lambda words: F.coalesce(*[F.when(F.col("size") == size, F.col(f"{words}_{size}")) for size in sizes])
    kinds = F.array(
        F.struct(F.lit(False).alias("exact"), hashes("template").alias("hashes")),
        F.struct(F.lit(True).alias("exact"), hashes("plain").alias("hashes")),
    )
    part = lambda column, at: F.slice(column, at + 1, F.col("size"))
    literals = lambda at: F.size(F.filter(part("template", at), lambda t: t < FIRST_MARK))
    names = lambda at: F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda n: F.get("template", at + n) == NAME)
    windows = F.filter(
        F.transform(
            "kind.hashes",
            lambda hash, at: F.struct(at.alias("at"), hash.alias("hash"), part("plain_1", at).alias("own"), names(at).alias("names")),
        ),
        lambda window: F.col("kind.exact") | ((F.col("size") == WINDOW) & (literals(window["at"]) >= WINDOW * MIN_LITERALS)),
    )
    return (
        items.withColumn("kind", F.explode(kinds))
        .withColumn("windows", windows)
        .withColumn("words", _covered(F.col("windows.at"), F.col("size")))
        .where(F.col("kind.exact") | (F.col("words") >= F.least(length, F.lit(MIN_WORDS))))
        .select(
            F.xxhash64("item_id", "text").alias("item"), "item_id", length.alias("item_words"), "kind.exact", "size", "words", F.inline("windows")
        )
    )


def _document_windows(docs: DataFrame, short: list[int]) -> DataFrame:
    """Windows of documents with templates: (key, place, hash, own).

    ``own`` has the hashes of a template window's words, so that slots can be compared
    without reading the text again.  Plain windows that equal the template's are not
    repeated.  ``short`` names further window lengths, for very short items.
    """
    docs = _with_hashes(docs, "plain", "plain", [*short, WINDOW], F.lit(True))
    docs = _with_hashes(docs, "template", "template", [WINDOW], F.col("slotted"))
    nothing = F.lit(None).cast("array<bigint>")
    window = lambda place, hash, own: F.struct(place.alias("place"), hash.alias("hash"), own.alias("own"))
    plain = lambda size: F.transform(f"plain_{size}", lambda hash, place: window(place, hash, nothing))
    slots = F.transform(f"template_{WINDOW}", lambda hash, place: window(place, hash, F.slice("plain_1", place + 1, WINDOW)))
    changed = F.filter(plain(WINDOW), lambda found: found["hash"] != F.get(f"template_{WINDOW}", found["place"]))
    windows = F.when(F.col("slotted"), F.concat(slots, changed)).otherwise(plain(WINDOW))
    windows = F.concat(windows, *map(plain, short)) if short else windows
    return docs.select("key", F.explode_outer(windows).alias("window")).select("key", "window.*")


def _aligned(hits: DataFrame) -> DataFrame:
    """Places where enough of an item's words are found in order, with the hits there.

    Diagonals are dealt to two sets of bands that overlap by half, so near
    diagonals always share a band, and a band never spans more than one copy.
    """
    start = F.col("place") - F.col("at")
    width = F.greatest(F.lit(MIN_BAND), F.floor(F.col("words") / 4))
    bands = F.array(2 * F.floor(start / width), 2 * F.floor(start / width + 0.5) + 1)
    needed = F.greatest(F.least("words", F.lit(MIN_WORDS)), (F.col("words") + F.col("size") - 1) * MIN_COVERAGE)
    pairs = F.transform("names", lambda n: F.struct(F.get("item_own", n).alias("item"), F.get("own", n).alias("own")))
    same = F.coalesce(F.col("own") == F.col("item_own"), F.lit(True))
    hit = F.struct(start.alias("start"), "at", pairs.alias("names"), same.alias("same"))
    return (
        hits.select("key", "item", "exact", "size", "words", hit.alias("hit"), F.explode(bands).alias("band"))
        .groupBy("key", "item", "exact", "size", "words", "band")
        .agg(F.collect_set("hit").alias("found"))
        .where(F.size("found") * F.col("size") >= needed)
        .withColumn("covered", _covered(F.col("found.at"), F.col("size")))
        .where(F.col("covered") >= needed)
        .select("key", "item", "exact", "band", (F.col("covered") / F.col("words")).alias("coverage"), "found")
    )


def _checked(aligned: DataFrame) -> DataFrame:
    """Aligned places whose names map one to one, up to a few conflicts: (key, item, coverage, verbatim).

    Where several diagonals hold an item's window, the one with the most windows counts.
    """
    place = ["key", "item", "exact", "band", "coverage"]
    hits = aligned.select(*place, F.inline("found"))
    rank = F.struct(F.count("*").over(Window.partitionBy(*place, "start")), -F.col("start"))
    best = hits.withColumn("rank", rank).groupBy(*place, "at").agg(F.max_by(F.struct("names", "same"), "rank").alias("hit"))
    judged = best.groupBy(*place).agg(
        F.array_distinct(F.flatten(F.collect_list("hit.names"))).alias("names"), F.bool_and("hit.same").alias("same")
    )
    values = lambda side: F.size(F.array_distinct(F.col(f"names.{side}")))
    conflicts = F.size("names") - F.least(values("own"), values("item"))
    verbatim = F.when(F.col("exact"), F.col("coverage") == 1).otherwise(F.col("same"))
    return judged.where(F.col("exact") | (conflicts <= F.size("names") * MAX_NAME_CONFLICTS)).select(
        "key", "item", "coverage", verbatim.alias("verbatim")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: (key, doc_id, item_id, item_words, coverage, verbatim).

    ``coverage`` is the share of the item's words found in order and ``verbatim``
    tells whether all numbers, names and units there are the item's own.  Repeated
    rows share one result; NULL and empty texts hold nothing; an empty benchmark finds
    nothing.  Texts of any length are searched whole, and of several places that hold
    an item the best counts.
    """
    probes = stored(benchmark_windows(benchmark), "benchmark-windows")
    sizes = {row[0] for row in probes.select("size").distinct().collect()}
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    windows = _document_windows(_templates(keyed), sorted(sizes - {WINDOW}))
    items = probes.select("item", "exact", "size", "words", "at", "hash", F.col("own").alias("item_own"), "names")
    aligned = stored(_aligned(windows.join(items, "hash")), "benchmark-hits")
    return (
        _checked(aligned)
        .join(probes.select("item", "item_id", "item_words").distinct(), "item")
        .groupBy("key", F.col("key.id").alias("doc_id"), "item_id", "item_words")
        .agg(F.max("coverage").alias("coverage"), F.max("verbatim").alias("verbatim"))
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns.

    Items shorter than a window are common phrases, so they remove no document.
    NULL and empty texts stay, and an empty table gives an empty result.
    """
    long = F.col("item_words") >= WINDOW
    leaks = stored(find_leaks(docs, benchmark).where(long).select("key").distinct(), "leaked-documents")
    return join_on_row_key(docs, leaks, "left_anti")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    leaks = find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "verbatim")
