"""Intermediate tables that a job writes and reads again."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from loanrisk.sources.staging import SHUFFLE_CLEANUP, staged


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_staged_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("id").alias("n"))
    table = staged(counts.join(counts.withColumnRenamed("n", "m"), "k").repartition(3), "counts")
    until = time.monotonic() + 20  # files are removed in the background
    while not shuffle_files(spark) <= before and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert sorted(map(tuple, table.collect())) == [(k, 143 if k < 6 else 142, 143 if k < 6 else 142) for k in range(7)]
