"""Session settings shared by every job.

All trip, log and stream times are UTC instants, so every entry point pins the
session time zone.  Work folders for staging, checkpoints and stream state are
taken from ``spark.checkpoint.dir``: on a cluster that is a shared folder
(HDFS, object store) named by the deployment, never a machine-local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job relies on; applied to sessions it is handed as well.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "spokeflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_SETTINGS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session created elsewhere."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change session settings for a while.

    Stateful streams take some settings from the session when they first start and keep
    them in their checkpoint.
    """
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder for staging, checkpoints and stream state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a session on one machine uses a ``_work`` folder below
    ``spark.sql.warehouse.dir``; on a cluster that may be a folder of one machine only,
    so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_name(prefix: str) -> str:
    """A unique catalog identifier, e.g. for a run's own database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
