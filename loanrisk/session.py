"""Spark session settings for running the jobs, and shared storage locations.

On a cluster the session comes from the launcher (spark-submit); `build_session`
is for local runs and tests. Jobs never pick a machine-local folder: derived
tables go to the catalog's warehouse, and checkpoints to the folder named by
`spark.checkpoint.dir` (falling back to a folder inside the warehouse).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "loanrisk",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream progress.

    Uses `spark.checkpoint.dir` when the session names one, otherwise a
    `_checkpoints` folder in the warehouse, which is shared like the tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = os.path.join(warehouse_dir(spark), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)
