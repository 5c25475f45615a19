"""Continuous scoring of loan applications with the saved network.

The network is read once, when the stream starts. A stateful aggregation keyed
by request id lets each request through once: the earliest arrival among the
rows of the micro-batch that first brings it. The state keeps the times of the
first and the last micro-batch with the id, which differ once a later copy
comes, and that copy is dropped. Each batch's
decisions go to the batch's own folder of the append-only decision table; as
the state is checkpointed with the batch, a replayed batch lets the same
requests through and rewrites the same folder, so a restart adds no duplicate
and loses no request. Per batch the work is
the size of the batch; the state holds one row per request id seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import applications as apps
from loanrisk.operators import network as nn
from loanrisk.streaming.tables import run_to_end, stream_root, write_batch

DECISION_COLUMNS = ["request_id", "received_at", "p", "at_risk", "reason"]
DECISION_SCHEMA = "request_id string, received_at timestamp, p double, at_risk boolean, reason string"


def first_arrivals(requests: DataFrame, width: int) -> DataFrame:
    """Each request id once, from its earliest arrival in the batch that brings it.

    In a stream the current time is that of the micro-batch, also when it is replayed.
    """
    timed = requests.select("request_id", "received_at", "values", F.current_timestamp().alias("batch"))
    undated = F.col("received_at").isNull().alias("undated")
    seen = timed.groupBy("request_id").agg(
        F.min(F.struct("batch", undated, "received_at", "values")).alias("first"), F.max("batch").alias("last")
    )
    new = seen.where(F.col("first.batch") == F.col("last")).select("request_id", "first.received_at", "first.values")
    return new.withColumn("reason", apps.rejection_reason(F.col("values"), width))


def decision_folder(root: str) -> str:
    return os.path.join(root, "decisions")


def score_stream(spark: SparkSession, requests: DataFrame, net: nn.Network, name: str, source: str) -> DataFrame:
    """Decide every streamed request once; returns the decision table."""
    root = stream_root(spark, name, source)
    folder = decision_folder(root)

    def apply(first: DataFrame, batch_id: int) -> None:
        # A replayed batch lets the same requests through (the state is
        # restored from the checkpoint), so rewriting its folder is exact.
        write_batch(apps.decide(first, net).select(*DECISION_COLUMNS), folder, batch_id)

    write_batch(spark.createDataFrame([], DECISION_SCHEMA), folder, -1)
    first = first_arrivals(requests, len(net.features))
    run_to_end(first.writeStream.outputMode("update").foreachBatch(apply), os.path.join(root, "checkpoint"))
    return spark.read.parquet(folder).select(*DECISION_COLUMNS)
