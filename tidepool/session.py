"""Session settings and shared storage locations.

Jobs that write tables (load targets, ledgers, merged states) write under the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at storage every executor can reach; only a local session without
it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall time, ANSI casts, adaptive execution
# (runtime coalescing and skew-join splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables: ``spark.checkpoint.dir``.

    The setting is read from the session.  A local session without it gets a
    new private folder (kept under ``tidepool.storage.dir``, since Spark does
    not let the core setting change at runtime); a cluster session without
    it is refused, as a machine-local folder would not be visible to other
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("tidepool.storage.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="tidepool-")
        spark.conf.set("tidepool.storage.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "_lineage"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never shared."""
    return os.path.join(storage_root(spark), "runs", job, uuid.uuid4().hex)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger input is returned
    unchanged, so the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
