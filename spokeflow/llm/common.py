"""Building blocks shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.session import new_name, new_work_dir, prepare

# Buckets that split one key's rows while they are numbered.
NUMBERING_BUCKETS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows below the shared work folder and read them back.

    This cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and later joins know the real size of their input.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separators: str) -> Column:
    """Words of a text between runs of separator characters (a regex class)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), lambda w: w != "")


def with_windows(df: DataFrame, items: str, size: int, column: str) -> DataFrame:
    """Add the hash of each run of ``size`` neighbouring items of an array column, in order.

    Runs grow by doubling: two neighbouring runs give one of twice the length, so
    a window costs a few steps instead of one per item.  An array shorter than
    ``size`` has no window.  Each step is a column of its own, so that Spark
    computes it once.  Explode the windows with an outer explode: an inner one
    adds a filter on the array's size that repeats all steps.
    """

    def joined(left: str, length: int, right: str) -> Column:
        after = F.slice(right, length + 1, F.greatest(F.size(right), F.lit(1)))
        return F.zip_with(left, after, lambda a, b: F.xxhash64(a, b))

    df = df.withColumn("__power", F.transform(items, lambda item: F.xxhash64(item)))
    power, done = 1, 0
    while True:
        if size & power:
            runs = F.col("__power") if done == 0 else joined("__runs", done, "__power")
            df, done = df.withColumn("__runs", runs), done + power
        if done == size:
            break
        df, power = df.withColumn("__power", joined("__power", power, "__power")), power * 2
    complete = F.slice("__runs", 1, F.greatest(F.size(items) - size + 1, F.lit(0)))
    return df.withColumn(column, complete).drop("__power", "__runs")


def row_key(doc_id: Column, text: Column) -> Column:
    """Identity of a row that holds for NULL ids and for ids used by several texts."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("hash"))


def join_on_row_key(docs: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join documents (doc_id, text, ...) to a table by its ``key`` column, which is not returned.

    The key gets a name of its own, so documents may have columns of any name.
    """
    key = new_name("key")
    matched = row_key(docs["doc_id"], docs["text"]) == F.col(key)
    return docs.join(table.withColumnRenamed("key", key), matched, how).drop(key)


def numbered(df: DataFrame, key: str, order: list[str], column: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps.

    Rows of one key are dealt to hashed buckets that are numbered side by side
    and then shifted by the sizes of the buckets before them, so a key that
    holds most of the table is not numbered by one task.  The key must have few
    distinct values: the table of shifts has one row per key and bucket.
    ``df`` is read twice and should be a stored table.
    """
    spread = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)))
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        spread.groupBy(key, "__bucket")
        .count()
        .select(key, "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__shift"))
    )
    within = Window.partitionBy(key, "__bucket").orderBy(*order)
    return (
        spread.withColumn("__rank", F.row_number().over(within))
        .join(F.broadcast(shifts), [key, "__bucket"])
        .withColumn(column, (F.col("__rank") - 1 + F.col("__shift")).cast("long"))
        .drop("__bucket", "__rank", "__shift")
    )
