"""Writers for derived tables.

Every write goes to a folder of its own, and the catalog entry is pointed at it once it is
complete. A job can so be run again from any session on the same warehouse, a failed job
leaves the earlier table as it was, and a job may read the table that it replaces. Folders
of earlier versions stay until the warehouse is cleaned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanrisk.session import warehouse_dir

DEFAULT_DATABASE = "loanrisk"
#: Setting for how many files a task may have open at once; it sorts its rows only if it has more partitions.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"`{database}`.`{name}`"


def replace_table(
    df: DataFrame,
    name: str,
    database: str = DEFAULT_DATABASE,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Materialise `df` as Parquet table `database.name`, replacing an earlier one."""
    spark = df.sparkSession
    ensure_database(spark, database)
    folder = f"{warehouse_dir(spark)}/{database}.versions/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "64")
    try:
        writer.parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES, before)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name, database)}")
    escaped = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {qualified(name, database)} USING parquet LOCATION '{escaped}'")
    if partition_by:
        spark.catalog.recoverPartitions(qualified(name, database))
    return spark.table(qualified(name, database))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
