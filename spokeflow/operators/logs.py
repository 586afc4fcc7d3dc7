"""Web access log analysis: field split, article counts, samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token positions after splitting a combined-format line on single spaces:
# client address, bracketed time, quoted method, request URL.
LOG_TOKENS = {"ip": 0, "date": 3, "method": 5, "url": 6}


def log_fields(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Split each line at every single space and keep the address, time, method and URL.

    Empty tokens are kept, tokens keep their punctuation, and a token past the
    end of a short line is NULL.
    """
    tokens = F.split(F.col("value"), " ", -1)
    return lines.select(
        *keep, *[F.get(tokens, pos).alias(name) for name, pos in LOG_TOKENS.items()]
    )


def article_hits(fields: DataFrame, pattern: str = "/article") -> DataFrame:
    """Lines whose request URL contains ``pattern`` (case-sensitive)."""
    return fields.where(F.col("url").contains(pattern))


def article_count(fields: DataFrame, pattern: str = "/article") -> DataFrame:
    """Hits per raw article URL, whatever the method or status."""
    return article_hits(fields, pattern).groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def article_count_sql(fields: DataFrame, view: str = "log_fields", pattern: str = "%/article%") -> DataFrame:
    """Article hit counts written in SQL over a temporary view of the parsed lines."""
    spark = fields.sparkSession
    fields.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT url, COUNT(*) AS count FROM {view} WHERE url LIKE :pattern GROUP BY url",
        args={"pattern": pattern},
    )


def article_count_from_lines(lines: DataFrame, pattern: str = "/article") -> DataFrame:
    """Article hit counts straight from raw lines.

    A request URL can only contain ``pattern`` when the whole line does, so
    lines without it are dropped before any splitting; the URL test still
    decides.
    """
    candidates = lines.where(F.col("value").contains(pattern))
    return article_count(log_fields(candidates, keep=()), pattern)


def fixed_size_sample(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """``min(n, rows)`` distinct rows drawn uniformly without replacement.

    Each row gets a seeded 64-bit hash of its unique ``key`` as a random
    priority and the ``n`` smallest win.  Draw before parsing, so only the
    drawn rows are parsed.  Spark plans this as a per-partition
    top-n followed by a merge of n rows per partition, so no shuffle or sort
    of the input happens, and the draw is the same on any recomputation.
    """
    priority = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key])
    return (
        df.withColumn("_priority", priority)
        .orderBy("_priority", *key)
        .limit(int(n))
        .drop("_priority")
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a result."""
    return df.limit(int(n))
