"""Readers for the loan tables stored as Parquet, one file or folder per table.

Readers only declare the scan; Catalyst prunes columns and pushes filters into
the Parquet reader, so callers select what they need and nothing more is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, uri: str, binary_as_string: bool = True) -> DataFrame:
    """Read Parquet by URI; text that another engine stored as plain bytes is read as text."""
    df = spark.read.parquet(uri)
    if not binary_as_string:
        return df
    return df.select(*[F.col(c).cast("string").alias(c) if kind == "binary" else c for c, kind in df.dtypes])


def acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_acquisition")


def performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_perf")


def acquisition_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "acquisition_delivery")


def performance_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "performance_delivery")


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_network")


def query_view(df: DataFrame, name: str, sql: str, cache: bool = False) -> DataFrame:
    """Name `df` as a temporary view (optionally cached) and run `sql` over it."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def query_stored(spark: SparkSession, uri: str, name: str = "loandata", sql: str | None = None) -> DataFrame:
    """Read Parquet files by URI, text stored as plain bytes included, and run any `sql` over them as table `name`.

    Without `sql`, all rows come back. Only the columns that the SQL text names are read.
    """
    return query_view(read_parquet(spark, uri), name, sql or f"select * from {name}")
