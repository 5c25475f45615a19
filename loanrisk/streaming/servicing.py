"""Streams over monthly servicing rows: running cost totals, delinquency counts,
each loan's latest status, and servicing deliveries applied as they arrive.

The aggregations are Structured Streaming stateful aggregations in update
mode with no watermark: late rows are never dropped, and each micro-batch
emits the new value of every key it touched, which is written to the batch's
change folder; a catalog view shows the current table. State and progress
live in the checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.functions.columns import parse_month_day_year
from loanrisk.operators import history, merge
from loanrisk.schemas import PERFORMANCE_COLUMNS, struct_type
from loanrisk.sources import delivery
from loanrisk.sources.sinks import qualified
from loanrisk.streaming.tables import (
    NO_SNAPSHOT,
    compact,
    latest_with_snapshot_sql,
    publish_view,
    run_to_end,
    stream_root,
    upserted_sql,
    write_batch,
)


def cost_totals(rows: DataFrame) -> DataFrame:
    """Per-loan exact cost total (NULL as 0) and label, over a stream of rows."""
    zero = F.lit(0).cast("decimal(27,12)")
    totals = (
        rows.where(F.col("loan_identifier").isNotNull())
        .groupBy("loan_identifier")
        .agg(F.sum(F.coalesce(F.col("foreclosure_costs"), zero)).alias("fcl_cost_total"))
    )
    return totals.withColumn("label", (F.col("fcl_cost_total") > 0).cast("int"))


def delinquency_counts(rows: DataFrame) -> DataFrame:
    """Loan-month counts per reporting month and status (NULLs are groups)."""
    month = parse_month_day_year("monthly_reporting_period").alias("reporting_month")
    return rows.groupBy(month, "current_loan_delinquency_status").agg(F.count(F.lit(1)).alias("n"))


# The status and loan age that the table shows; later tie columns cannot change these two.
LATEST_STATUS_TIES = history.LATEST_TIE_ORDER[:2]
# Change folders accumulated before they are folded into a snapshot.
COMPACT_AFTER = 100


def latest_status(rows: DataFrame) -> DataFrame:
    """Each loan's latest record by parsed reporting date; a late row for an
    older month never replaces a newer one, since the state keeps the minimum
    of the ordering key."""
    date = parse_month_day_year("monthly_reporting_period")
    best = (
        rows.where(F.col("loan_identifier").isNotNull())
        .groupBy("loan_identifier")
        .agg(F.min(history.latest_record_key(date, LATEST_STATUS_TIES)).alias("latest"))
    )
    return best.select(
        "loan_identifier",
        F.col("latest.reporting_month").alias("reporting_month"),
        F.col("latest.current_loan_delinquency_status").alias("current_loan_delinquency_status"),
        F.col("latest.loan_age").alias("loan_age"),
    )


def publish_aggregate(
    spark: SparkSession,
    aggregated: DataFrame,
    key: list[str],
    name: str,
    source: str,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Run a streaming aggregation to the end of its input. Each batch writes
    the new values of the keys it touched; view `name` shows each key's latest.

    Before the stream resumes, the change folders are folded into a snapshot
    once `compact_after` of them have accumulated, so reads stay bounded.
    """
    root = stream_root(spark, name, source)
    changes = os.path.join(root, "changes")
    snapshots = os.path.join(root, "snapshots")
    values = [c for c in aggregated.columns if c not in key]
    # Empty seeds let the view resolve before the first batch and the first snapshot land.
    write_batch(spark.createDataFrame([], aggregated.schema), changes, -1)
    spark.createDataFrame([], aggregated.schema).write.mode("overwrite").parquet(
        os.path.join(snapshots, f"upto={NO_SNAPSHOT}")
    )
    # The view reads the folders when queried, so it is current after every batch.
    publish_view(spark, name, latest_with_snapshot_sql(changes, snapshots, key, values))
    compact(spark, name, changes, snapshots, compact_after)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    run_to_end(aggregated.writeStream.outputMode("update").foreachBatch(apply), os.path.join(root, "checkpoint"))
    return spark.table(qualified(name))


def apply_deliveries(spark: SparkSession, lines: DataFrame, starting: str, name: str, source: str) -> DataFrame:
    """Apply streamed servicing delivery lines to the performance table at
    `starting` (a Parquet path).

    Per batch, damaged lines go to the quarantine and valid lines (with their
    line id) to the batch's delivered folder. View `name` is the starting
    table with every delivered key replaced by its delivered row with the
    greatest line id, whichever batch it arrived in.
    """
    root = stream_root(spark, name, source)
    names = [c for c, _ in PERFORMANCE_COLUMNS]
    delivered = os.path.join(root, "delivered")
    quarantined = os.path.join(root, "quarantine")
    delivered_schema = T.StructType([T.StructField("line_id", T.LongType()), *struct_type(PERFORMANCE_COLUMNS).fields])
    write_batch(spark.createDataFrame([], delivered_schema), delivered, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = delivery.parse_lines(batch, PERFORMANCE_COLUMNS).persist()
        try:
            write_batch(delivery.quarantine(parsed), quarantined, batch_id)
            write_batch(delivery.valid_rows(parsed, PERFORMANCE_COLUMNS), delivered, batch_id)
        finally:
            parsed.unpersist()

    publish_view(spark, name, upserted_sql(starting, delivered, merge.PERFORMANCE_KEY, names))
    run_to_end(lines.writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))
    return spark.table(qualified(name))


def quarantined_lines(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Damaged delivery lines set aside by the delivery stream `name`."""
    return spark.read.parquet(os.path.join(stream_root(spark, name, source), "quarantine"))
