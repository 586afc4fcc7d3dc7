"""Table writes with the failure behaviour a daily warehouse needs.

Every replacing write runs its whole query into a new folder first, so a failing
query raises before the target is touched.  The table or its days are then pointed
to the new files by catalog changes, which copy nothing.  One writer per table at a
time is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.dates import as_date
from spokeflow.session import checkpoint_root, new_name, new_work_dir, prepare


# What Spark calls the partition of rows whose value is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class WriteRefused(RuntimeError):
    """A guarded write found the target in a state it must not change."""


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def database_of(table: str) -> str | None:
    parts = table.split(".")
    return parts[-2] if len(parts) > 1 else None


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database when absent; an existing one is left alone."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{clause}")


def work_database(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh database whose table files live in the shared work folder."""
    prepare(spark)
    name = new_name(prefix)
    ensure_database(spark, name, f"{checkpoint_root(spark)}/{name}.db")
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Run ``df`` to Parquet files in a fresh work folder and read them back."""
    spark = _spark(df)
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bring each partition's rows together, so that a range load writes few files.

    Adaptive execution splits partitions that are too large for one task.
    """
    return df.hint("rebalance", *columns)


def write_append(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add rows, matched to the target's columns by name; nothing is removed.

    Rows go by the table's own partitioning; ``partition_by`` is for a new table.
    """
    spark = _spark(df)
    exists = table_exists(spark, table)
    columns = _partition_columns(spark, table) if exists else partition_by
    writer = _by_partition(df, columns).write.partitionBy(*columns) if columns else df.write
    if not exists:
        writer = writer.option("path", _first_version(spark, table))
    writer.mode("append").saveAsTable(table)
    return spark.table(table)


def write_create_if_needed(df: DataFrame, table: str, database_location: str | None = None) -> DataFrame:
    """Create the database and table when absent, then append the rows.

    ``database_location`` places a newly created database; an existing one is
    left where and as it is.
    """
    spark = _spark(df)
    db = database_of(table)
    if db:
        ensure_database(spark, db, database_location)
    return write_append(df, table)


def _table_facts(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r.col_name: r.data_type for r in rows if r.col_name in ("Location", "Provider", "Type")}


def _next_version(location: str) -> str:
    """A fresh sibling folder for the next version of a table's files."""
    base = re.sub(r"__v[0-9a-f]{12}$", "", location.rstrip("/"))
    return f"{base}__v{uuid.uuid4().hex[:12]}"


def _first_version(spark: SparkSession, table: str) -> str:
    """A fresh folder for a new table, below its database's folder."""
    database = database_of(table) or spark.catalog.currentDatabase()
    location = spark.catalog.getDatabase(database).locationUri
    return _next_version(f"{location.rstrip('/')}/{table.split('.')[-1].strip('`').lower()}")


def _before(table: str) -> str:
    """Name under which a table waits while its successor takes its place."""
    return f"{table}__before"


def _restore(spark: SparkSession, table: str) -> None:
    """Bring a table back that an interrupted replacement left under its waiting name."""
    if not table_exists(spark, table) and table_exists(spark, _before(table)):
        spark.sql(f"ALTER TABLE {_before(table)} RENAME TO {table}")


def _take_place(spark: SparkSession, successor: str, table: str) -> None:
    """Let a finished table take the name of another one.

    Both steps only change the catalog.  When the second fails the first is undone,
    and a run that is killed between them is mended by the next write.
    """
    kept = f"{table}__v{uuid.uuid4().hex[:12]}"
    managed = _table_facts(spark, table).get("Type") == "MANAGED"
    spark.sql(f"ALTER TABLE {table} RENAME TO {_before(table)}")
    try:
        spark.sql(f"ALTER TABLE {successor} RENAME TO {table}")
    except Exception:
        _restore(spark, table)
        raise
    # Dropping a managed table would delete its files.
    spark.sql(f"ALTER TABLE {_before(table)} RENAME TO {kept}" if managed else f"DROP TABLE {_before(table)}")


def write_truncate(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the whole table with ``df``, its columns and types included.

    The old rows and columns survive a failing query.  Every version of a table has
    a folder of its own, so ``df`` may read the table it replaces, and earlier folders
    stay for rollback and retention.  Where the columns stay as they are, in any
    order, an unpartitioned table is pointed to its new folder.  Otherwise a new
    table is written and takes the old one's name.  A partitioned table stays
    partitioned as long as it has those columns; ``partition_by`` overrides this.
    """
    spark = _spark(df)
    _restore(spark, table)
    if not table_exists(spark, table):
        return write_append(df, table, partition_by)
    new, old = ({f.name.lower(): f.dataType.simpleString() for f in x.schema.fields} for x in (df, spark.table(table)))
    rows = df.select(*spark.table(table).columns) if new == old else df
    facts, partitions = _table_facts(spark, table), _partition_columns(spark, table)
    if new == old and not partitions and not partition_by and facts.get("Provider", "").lower() == "parquet":
        version = _next_version(facts["Location"])
        rows.write.mode("errorifexists").parquet(version)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
        return spark.table(table)
    successor = f"{table}__next{uuid.uuid4().hex[:12]}"
    kept = partitions if {name.lower() for name in partitions} <= new.keys() else None
    write_append(rows, successor, partition_by or kept)
    _take_place(spark, successor, table)
    return spark.table(table)


def write_if_empty(df: DataFrame, table: str) -> DataFrame:
    """Write only into an absent or empty table; otherwise raise and change nothing.

    The append commits as one Spark job, so a failing query adds no rows.
    """
    spark = _spark(df)
    if table_exists(spark, table) and not spark.table(table).isEmpty():
        raise WriteRefused(f"{table} already holds rows")
    return write_append(df, table)


WRITE_MODES = {"truncate": write_truncate, "append": write_append, "if_empty": write_if_empty}


# Values of a partition's columns as text, None for NULL.
PartitionKey = tuple[str | None, ...]


def _known_partitions(spark: SparkSession, table: str) -> set[PartitionKey]:
    values = lambda name: [unquote(part.partition("=")[2]) for part in name.split("/")]
    names = [row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return {tuple(None if value == NO_VALUE else value for value in values(name)) for name in names}


def _written_partitions(rows: DataFrame, version: str, columns: list[str]) -> dict[PartitionKey, str]:
    """The partitions that have rows below a folder, and the folders that hold them."""
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    written = _spark(rows).read.schema(rows.schema).parquet(version)
    found = written.select(*[F.col(name).cast("string") for name in columns], folder).distinct().collect()
    return {tuple(row[:-1]): unquote(row[-1]) for row in found}


def _partition_clause(columns: list[str], key: PartitionKey) -> str:
    text = lambda value: "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION ({', '.join(f'`{name}` = {text(value)}' for name, value in zip(columns, key))})"


def replace_partitions(
    df: DataFrame, table: str, columns: list[str], covers: Callable[[PartitionKey], bool], single: bool = False
) -> set[PartitionKey]:
    """Replace the partitions that ``covers`` accepts with ``df``; those without rows are cleared.

    All rows are written before the first partition changes, and each partition changes
    in one step of the catalog, so after a failure every one is old or new and a rerun
    completes the work.  Rows outside make the write fail before anything changes.  The
    table is partitioned by ``columns`` and created when absent.  ``single`` says that
    all rows belong to one partition.  Returns the partitions that had or have rows.
    """
    spark = _spark(df)
    exists = table_exists(spark, table)
    if exists:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields])
    version = _next_version(_table_facts(spark, table)["Location"]) if exists else _first_version(spark, table)
    (df.write if single else _by_partition(df, columns).write.partitionBy(*columns)).parquet(version)
    folders = _written_partitions(df, version, columns)
    if outside := [key for key in folders if not covers(key)]:
        raise WriteRefused(f"input for {table} holds rows of other partitions, such as {outside[0]}")
    if not exists:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        names = ", ".join(f"`{name}`" for name in columns)
        spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY ({names}) LOCATION '{_first_version(spark, table)}'")
    known = {key for key in _known_partitions(spark, table) if covers(key)}
    if cleared := known - folders.keys():
        nothing = _next_version(version)
        spark.createDataFrame([], df.schema).write.parquet(nothing)
        folders |= dict.fromkeys(cleared, nothing)
    places = {key: (_partition_clause(columns, key), f"LOCATION '{folder}'") for key, folder in folders.items()}
    if added := [" ".join(place) for key, place in places.items() if key not in known]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    for key in known:
        spark.sql(f"ALTER TABLE {table} {' SET '.join(places[key])}")
    spark.sql(f"REFRESH TABLE {table}")
    return set(folders)


def replace_day(df: DataFrame, table: str, day: str | dt.date, day_column: str = "trip_date") -> DataFrame:
    """Replace exactly one day of a table partitioned by ``day_column``; an input without rows clears it."""
    key = (as_date(day).isoformat(),)
    replace_partitions(df, table, [day_column], lambda found: found == key, single=True)
    return _spark(df).table(table)


def replace_days(
    df: DataFrame, table: str, first: str | dt.date, last: str | dt.date, day_column: str = "trip_date"
) -> DataFrame:
    """Replace every day of an inclusive range; days without rows are cleared."""
    first, last = as_date(first).isoformat(), as_date(last).isoformat()
    replace_partitions(df, table, [day_column], lambda key: key[0] is not None and first <= key[0] <= last)
    return _spark(df).table(table)


def replace_partitioned(df: DataFrame, table: str, day_column: str = "trip_date") -> DataFrame:
    """Replace all of a day-partitioned table with ``df``: only the new days remain."""
    return write_truncate(df, table, [day_column])
