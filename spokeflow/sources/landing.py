"""Loads of landed trip files and exports back to files.

Strict loads parse every line once into a staged Parquet copy that keeps each
line's typed fields, its location and a reason when it is bad.  Counting bad
lines, publishing good rows and listing rejects with their line numbers then
all read that copy, never the text again, and the target is only touched once
the bad-line limit has been checked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.records import delimited_options, parse_delimited, parse_json_object, with_record
from spokeflow.schemas import TRIP_JSON_SCHEMA, TRIP_SCHEMA, schema_from_document
from spokeflow.sources.text import located_lines, number_lines, rejected_lines, relative_name
from spokeflow.warehouse.tables import WRITE_MODES, stage

# CSV dialect of exported files: NULL is an unquoted empty field, '' is "",
# inner quotes are doubled, instants carry six fraction digits and " UTC".
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"
EXPORT_SHARD_ROWS = 500_000


class TooManyBadLines(RuntimeError):
    """A strict load met more bad lines than it allows; nothing was written."""


@dataclass
class LoadResult:
    """Outcome of a load: the target as stored, the rows it reports and the bad lines."""

    table: DataFrame
    rows: int
    bad_lines: int
    good: DataFrame
    rejects: DataFrame


def _parsed_lines(located: DataFrame, typed: list[Column], reason: Column) -> DataFrame:
    parsed = located.select(
        *typed,
        reason.alias("_reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("_bad_value"),
        "_path",
        "_block",
        "_row",
    )
    return stage(parsed, "parsed-lines")


def staged_rejects(staged: DataFrame, folder: str) -> DataFrame:
    """The bad lines of a staged parse, with file name, line number and reason."""
    bad = staged.where(F.col("_reason").isNotNull()).select(
        "_path", "_block", "_row", "_bad_value", "_reason"
    )
    return number_lines(staged.select("_path", "_block", "_row"), bad).select(
        relative_name(F.col("_path"), folder).alias("file_name"),
        "line_no",
        F.col("_bad_value").alias("value"),
        F.col("_reason").alias("reason"),
    )


def _publish(
    spark: SparkSession,
    staged: DataFrame,
    schema: StructType,
    folder: str,
    table: str | None,
    mode: str,
    max_bad_lines: int | None,
    quarantine: str | None,
) -> LoadResult:
    counts = staged.agg(
        F.count_if(F.col("_reason").isNotNull()).alias("bad"),
        F.count_if(F.col("_reason").isNull()).alias("good"),
    ).first()
    bad_lines, good_lines = counts["bad"], counts["good"]
    rejects = staged_rejects(staged, folder)
    if max_bad_lines is not None and bad_lines > max_bad_lines:
        raise TooManyBadLines(
            f"{bad_lines} bad lines in {folder} exceed the limit of {max_bad_lines}"
        )
    good = staged.where(F.col("_reason").isNull()).select(*schema.fieldNames())
    stored = good
    if table is not None:
        stored = WRITE_MODES[mode](good, table)
    if quarantine is not None and bad_lines:
        rejects.write.mode("append").saveAsTable(quarantine)
    rows = stored.count() if table is not None and mode == "append" else good_lines
    return LoadResult(stored, rows, bad_lines, good, rejects)


def parse_csv_files(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType = TRIP_SCHEMA,
    required: tuple[str, ...] = (),
    pattern: str | None = "*.csv",
) -> DataFrame:
    """Staged parse of headerless CSV lines: typed fields, ``_reason`` and location."""
    located = with_record(located_lines(spark, folder, pattern), "value", schema)
    return _parsed_lines(
        located, *parse_delimited(F.col("value"), schema, tuple(required), record=F.col("_record"))
    )


def load_csv(
    spark: SparkSession,
    folder: str,
    table: str | None,
    schema: StructType = TRIP_SCHEMA,
    pattern: str | None = "*.csv",
    max_bad_lines: int | None = None,
    mode: str = "truncate",
    required: tuple[str, ...] = (),
    quarantine: str | None = None,
) -> LoadResult:
    """Load headerless CSV files by position under ``schema``.

    More than ``max_bad_lines`` bad lines (no limit by default) fail the load before
    the target is touched.  Otherwise the good rows are written with ``mode`` ('truncate'
    replaces the table, 'append' adds to it) and bad lines are appended to
    ``quarantine`` with file name, line number and reason.
    """
    staged = parse_csv_files(spark, folder, schema, required, pattern)
    return _publish(spark, staged, schema, folder, table, mode, max_bad_lines, quarantine)


def load_csv_with_schema_file(
    spark: SparkSession,
    folder: str,
    table: str,
    schema_path: str,
    pattern: str | None = "*.csv",
    max_bad_lines: int | None = None,
    quarantine: str | None = None,
) -> LoadResult:
    """Append CSV files under a schema kept as a JSON list of ``{name, type, mode}``.

    ``REQUIRED`` fields must not be NULL; lines breaking the schema are
    quarantined.
    """
    text = "\n".join(r.value for r in spark.read.text(schema_path, wholetext=True).collect())
    schema, required = schema_from_document(text)
    return load_csv(
        spark,
        folder,
        table,
        schema,
        pattern,
        max_bad_lines,
        mode="append",
        required=tuple(required),
        quarantine=quarantine,
    )


def csv_rejects(
    spark: SparkSession,
    folder: str,
    schema: StructType = TRIP_SCHEMA,
    required: tuple[str, ...] = ("trip_id",),
    pattern: str | None = "*.csv",
) -> DataFrame:
    """Every landed line that breaks ``schema``, with file name, line number and reason."""
    located = with_record(located_lines(spark, folder, pattern), "value", schema)
    _, reason = parse_delimited(F.col("value"), schema, required, record=F.col("_record"))
    return rejected_lines(located, reason, folder)


def load_ndjson(
    spark: SparkSession,
    folder: str,
    table: str | None,
    schema: StructType = TRIP_JSON_SCHEMA,
    pattern: str | None = "*.json",
    max_bad_lines: int | None = None,
    quarantine: str | None = None,
) -> LoadResult:
    """Append newline-delimited JSON objects, matched to ``schema`` by field name.

    Bad lines are appended to ``quarantine``.

    ``rows`` reports the table's total rows after the append; ``good`` holds
    the rows this load added.
    """
    staged = _parsed_lines(located_lines(spark, folder, pattern), *parse_json_object(F.col("value"), schema))
    return _publish(spark, staged, schema, folder, table, "append", max_bad_lines, quarantine)


def export_csv(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write rows as headerless CSV shards, replacing the folder's contents.

    With ``mode='ignore'`` an existing folder is left as it is.

    NULL is written as an unquoted empty field and '' as a quoted one, so a
    strict load under the same schema gives the rows back unchanged.  Values with
    line breaks come back through ``read_csv_export`` only, which reads a shard in one
    task; ``EXPORT_SHARD_ROWS`` bounds the shards.  Export at least two columns: Spark
    writes no line for a NULL that is a row's only value.
    """
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", EXPORT_SHARD_ROWS)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("lineSep", "\n")
        .csv(folder)
    )


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export folder back under ``schema``; a bad record fails the query that meets it.

    Quoted values may hold line breaks, so each shard is read by one task.
    """
    names = schema.fieldNames()
    records = (
        spark.read.schema(", ".join(f"`{name}` string" for name in [*names, "_corrupt"]))
        .options(**delimited_options(","), multiLine=True, lineSep="\n", pathGlobFilter="*.csv")
        .csv(folder)
    )
    # The message names the first value, as Spark runs no query that reads nothing but corrupt records.
    first = F.coalesce(names[0], F.lit(""))

    def fail(problem: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"{folder} holds a record that does not match the schema: {problem} after "), first)).cast("string")

    # Each problem raises where it is found: a reason that is tested first and then put into a
    # message would have every value parsed in two places, too much code for the JVM to compile.
    typed, reason = parse_delimited(None, schema, record=F.struct(*names, "_corrupt"), report=fail)
    return records.where(reason.isNull()).select(*typed)


def read_headered_csv(
    spark: SparkSession, folder: str, sep: str = ";", pattern: str | None = "*.csv"
) -> DataFrame:
    """Files whose first line names the columns, with types inferred from all values."""
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", 1.0)
        .option("sep", sep)
        .option("recursiveFileLookup", "true")
    )
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(folder)


def load_headered_csv(
    spark: SparkSession, folder: str, table: str, sep: str = ";", pattern: str | None = "*.csv"
) -> LoadResult:
    """Append headered delimited files with inferred types; ``rows`` is the number loaded."""
    staged = stage(read_headered_csv(spark, folder, sep, pattern), "headered-csv")
    loaded = staged.count()
    stored = WRITE_MODES["append"](staged, table)
    empty = spark.createDataFrame([], "file_name string, line_no bigint, value string, reason string")
    return LoadResult(stored, loaded, 0, staged, empty)


def declare_external_table(
    spark: SparkSession,
    table: str,
    columns: list[str],
    location: str,
    sep: str = ";",
    header_lines: int = 1,
) -> DataFrame:
    """Drop and declare a view with text columns over delimited files left in place.

    Every line is a row, blank ones included, except each file's first line when
    ``header_lines`` is 1.  Values are split on ``sep`` with no quoting; missing fields
    are NULL, empty ones are '', and extra ones are ignored.  The view reads
    ``<table>__lines``, an external table of the raw lines; dropping either keeps the files.

    A header is left out by its text: of the lines that repeat it, any one may go.
    """
    if header_lines not in (0, 1):
        raise ValueError("only zero or one header line per file is supported")
    lines = f"{table}__lines"
    if spark.catalog.tableExists(table):
        kind = spark.catalog.getTable(table).tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {table}")
    spark.sql(f"DROP TABLE IF EXISTS {lines}")
    spark.sql(f"CREATE TABLE {lines} (value STRING) USING text OPTIONS (lineSep '\n', recursiveFileLookup 'true') LOCATION '{location}'")
    located = f"SELECT value, _metadata.file_path AS path, _metadata.file_block_start AS block, monotonically_increasing_id() AS row FROM {lines}"
    headers = f"SELECT path, min_by(value, row) AS header FROM ({located}) WHERE block = 0 GROUP BY path"
    data = f"""
        SELECT value FROM {lines} JOIN ({headers}) ON path = _metadata.file_path WHERE value <> header
        UNION ALL
        SELECT value FROM (
          SELECT value, row_number() OVER (PARTITION BY path ORDER BY value) AS copy
          FROM {lines} JOIN ({headers}) ON path = _metadata.file_path WHERE value = header)
        WHERE copy > 1"""
    separator = re.escape(sep).replace("\\", "\\\\").replace("'", "\\'")
    fields = f"split(regexp_replace(value, '\\r$', ''), '{separator}', -1)"
    names = ", ".join(f"get(fields, {place}) AS `{name}`" for place, name in enumerate(columns))
    source = data if header_lines else f"SELECT value FROM {lines}"
    spark.sql(f"CREATE VIEW {table} AS SELECT {names} FROM (SELECT {fields} AS fields FROM ({source}))")
    return spark.table(table)
