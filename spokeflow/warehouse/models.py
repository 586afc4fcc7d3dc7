"""SQL model files: parameterised queries stored with a write mode, and stored views."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.dates import as_date
from spokeflow.warehouse.tables import WRITE_MODES, ensure_database


def model_text(name: str) -> str:
    """Text of a model file shipped with the library (``plans/sql/<name>.sql``)."""
    return resources.files("spokeflow.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql_model(
    spark: SparkSession,
    sql_text: str,
    target: str,
    params: dict | None = None,
    write_mode: str = "truncate",
) -> DataFrame:
    """Run a model with named parameters bound by Spark and store its result.

    ``write_mode`` is 'truncate', 'append' or 'if_empty'.  Parameters are
    bound as values (never pasted into the text), and dataset names reach the
    query through ``IDENTIFIER``.  A failing query raises before the target
    changes.
    """
    if write_mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {write_mode!r}")
    result = spark.sql(sql_text, args=params or {})
    return WRITE_MODES[write_mode](result, target)


def register_parquet_tables(
    spark: SparkSession, database: str, folder: str, names: list[str]
) -> None:
    """Declare catalog tables over ``<folder>/<name>.parquet`` files left in place."""
    ensure_database(spark, database)
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(
            f"CREATE TABLE {database}.{name} USING parquet "
            f"LOCATION '{folder.rstrip('/')}/{name}.parquet'"
        )


def create_view(spark: SparkSession, view: str, model: str, **names) -> DataFrame:
    """Store a model file as a view; ``names`` fill its table-name and literal slots.

    Slots hold identifiers and validated literals only; values are never
    user text.
    """
    db = view.split(".")[0] if "." in view else None
    if db:
        ensure_database(spark, db)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {model_text(model).format(**names)}")
    return spark.table(view)


def create_top_stations_view(
    spark: SparkSession,
    view: str,
    fact_table: str,
    dim_table: str,
    day: str | dt.date,
    k: int = 5,
) -> DataFrame:
    """Store the top-``k`` station query as a view over stored tables."""
    body = model_text("top_stations_by_duration_view").format(
        fact_table=fact_table, dim_table=dim_table, day=as_date(day).isoformat(), k=int(k)
    )
    db = view.split(".")[0] if "." in view else None
    if db:
        ensure_database(spark, db)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {body}")
    return spark.table(view)
