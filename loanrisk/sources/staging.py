"""Intermediate tables that one job writes and then reads several times.

They live in a folder of their own under the session's shared checkpoint folder,
so every executor can read them and a lost executor costs nothing but its
running tasks. The folder is removed when the program ends, or earlier by a `Workspace`.
Once a table is written nothing reads the shuffle files behind it, so they are removed at once
and a job of many steps needs disk for its largest step, not for all of them.
"""

from __future__ import annotations

import atexit
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanrisk.session import shared_path

#: Setting with which Spark removes an action's shuffle files when the action ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no earlier run has used, removed again when this program ends."""
    path = shared_path(spark, "staged", f"{name}-{uuid.uuid4().hex}")
    atexit.register(_remove, spark, path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet and read it back, which also cuts its lineage."""
    return _written(df, new_folder(df.sparkSession, name))


class Workspace:
    """Staged tables of one job, each removed once it is dropped and all when the job is done.

    What the job returns must not read them, so it is staged on its own before the end.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._kept: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = new_folder(self._spark, name)
        table = _written(df, path)
        self._kept.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table, path in self._kept:
            if any(table is t for t in tables):
                _remove(self._spark, path)
        self._kept = [kept for kept in self._kept if all(kept[0] is not t for t in tables)]

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self.drop(*[table for table, _ in self._kept])


def _written(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is None or context._jsc.sc().isStopped():
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
