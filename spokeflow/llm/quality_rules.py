"""Text rules per document and per host.

Every document is measured against a few rules.  Failures are summed by host
and the hosts' failure rates shrunk toward the overall one; a host whose rate is
surely too high loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.common import read_table, split_words, stored, with_windows
from spokeflow.llm.shrinkage import lower_bound, prior_strength, shrunk

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUP_LINE_SHARE = 0.5
MAX_HOST_FAILURE_RATE = 0.6


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur more than once in the text.

    Windows are sorted by hash, so repeats are neighbours; the starts of repeated
    windows are then sorted and each adds the words up to the next one.  Each step
    is a column of its own, which keeps Spark from computing it again per use.
    """

    def tail(name: str) -> Column:
        return F.slice(name, 2, F.greatest(F.size(name), F.lit(1)))

    def repeated(x: Column) -> Column:
        return (x["own"]["h"] == x["before"]["h"]) | (x["own"]["h"] == x["after"]["h"])

    def covered(x: Column) -> Column:
        return F.coalesce(F.least(F.lit(REPEAT_WINDOW), x["next"] - x["own"]), F.lit(REPEAT_WINDOW))

    unique = F.size(F.array_distinct("hashes")) == F.size("hashes")
    nothing = F.lit(None).cast("struct<h:bigint,i:int>")
    return (
        with_windows(counted, "words", REPEAT_WINDOW, "hashes")
        .withColumn("hashes", F.when(unique, F.array().cast("array<bigint>")).otherwise(F.col("hashes")))
        .withColumn("pairs", F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .withColumn(
            "pairs",
            F.arrays_zip(
                F.col("pairs").alias("own"),
                F.concat(F.array(nothing), "pairs").alias("before"),
                tail("pairs").alias("after"),
            ),
        )
        .withColumn(
            "starts",
            F.sort_array(
                F.array_compact(
                    F.transform("pairs", lambda x: F.when(repeated(x), x["own"]["i"]))
                )
            ),
        )
        .withColumn("starts", F.arrays_zip(F.col("starts").alias("own"), tail("starts").alias("next")))
        .withColumn("n_repeat_words", F.aggregate("starts", F.lit(0), lambda total, x: total + covered(x)))
    )


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row of counts per document: (doc_id, host, n_words, word_chars, ..., base_failed).

    A NULL text is measured as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        split_words(text, SPACE).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        lines.alias("lines"),
    )
    measured = _with_repeated_words(counted).select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
    )
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Shrunk failure rate of each host: (host, failure_rate, host_kept)."""
    failed = (
        F.col("base_failed")
        | (F.col("n_symbols") > F.col("n_words") * MAX_SYMBOLS_PER_WORD)
        | (F.col("n_dup_lines") > F.col("n_lines") * MAX_DUP_LINE_SHARE)
    )
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(failed.cast("long")).alias("bad")
    )
    hosts = stored(hosts, "host-rules")
    overall, strength = prior_strength(hosts)
    rate = shrunk(F.col("bad"), F.col("n"), F.lit(overall), strength)
    blocked = lower_bound(rate, F.col("n"), strength) > MAX_HOST_FAILURE_RATE
    return hosts.select("host", rate.alias("failure_rate"), (~blocked).alias("host_kept"))


def apply_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    ``kept`` is false for a document that fails the base rule (too short or too
    repetitive) and for every document of a blocked host.  Documents without a
    host are judged by the base rule alone.  An empty table gives an empty result.
    """
    measured = stored(measure(docs, host), "document-rules")
    verdicts = host_verdicts(measured.where("host is not null"))
    return measured.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measures and verdicts of all documents."""
    return apply_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failure_rate",
    )
