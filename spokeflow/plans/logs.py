"""Log lake queries over the access-log line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import filters, logs
from spokeflow.sources.tables import read_source

SAMPLE_SIZE = 19
SAMPLE_SEED = 42


def log_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.log_fields(read_source(spark, source_dir, "access_log_lines"))


def article_count(spark: SparkSession, source_dir: str, pattern: str = "/article") -> DataFrame:
    return logs.article_count_from_lines(read_source(spark, source_dir, "access_log_lines"), pattern)


def fixed_size_sample(
    spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    lines = read_source(spark, source_dir, "access_log_lines")
    drawn = logs.fixed_size_sample(lines, n, seed, ["file_name", "line_no"])
    return logs.log_fields(drawn)


def temp_view_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article counts through a named temporary view and a SQL query."""
    return logs.article_count_sql(log_fields(spark, source_dir))


def article_lines(spark: SparkSession, source_dir: str, pattern: str = "%/article%") -> DataFrame:
    """Parsed log lines whose request URL matches a LIKE pattern."""
    return filters.like(log_fields(spark, source_dir), "url", pattern)


def preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return logs.preview(article_count(spark, source_dir), n)


LOG_FIELDS_SQL = """
SELECT file_name, line_no,
       string_split(value, ' ')[1] AS ip, string_split(value, ' ')[4] AS date,
       string_split(value, ' ')[6] AS method, string_split(value, ' ')[7] AS url
FROM access_log_lines
"""

ARTICLE_COUNT_SQL = """
SELECT url, COUNT(*) AS count FROM (
  SELECT string_split(value, ' ')[7] AS url FROM access_log_lines)
WHERE strpos(url, '/article') > 0
GROUP BY url
"""

ARTICLE_LINES_SQL = LOG_FIELDS_SQL.replace(
    "FROM access_log_lines", "FROM access_log_lines WHERE string_split(value, ' ')[7] LIKE '%/article%'"
)

TEMP_VIEW_ARTICLE_COUNT_SQL = ARTICLE_COUNT_SQL
