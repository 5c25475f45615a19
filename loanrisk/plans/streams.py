"""Streaming jobs over the servicing rows, the servicing delivery and the
applications. Each reads its input table as a stream, runs to the end of the
available data (restartable from its checkpoint) and returns the published
result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.plans.deployment import saved_network
from loanrisk.sources import tables
from loanrisk.streaming import applications, servicing
from loanrisk.streaming.tables import stream_table


def cost_totals_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-loan cost totals and labels over streamed servicing rows."""
    source = tables.table_path(data_dir, "loan_perf")
    rows = stream_table(spark, source, max_files_per_trigger)
    return servicing.publish_aggregate(
        spark, servicing.cost_totals(rows), ["loan_identifier"], "loan_cost_totals_live", source
    )


def delinquency_counts_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Loan-month counts per reporting month and status over streamed rows."""
    source = tables.table_path(data_dir, "loan_perf")
    rows = stream_table(spark, source, max_files_per_trigger)
    return servicing.publish_aggregate(
        spark,
        servicing.delinquency_counts(rows),
        ["reporting_month", "current_loan_delinquency_status"],
        "delinquency_counts_live",
        source,
    )


def latest_status_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each loan's latest servicing status, kept current as rows stream in."""
    source = tables.table_path(data_dir, "loan_perf")
    rows = stream_table(spark, source, max_files_per_trigger)
    return servicing.publish_aggregate(
        spark, servicing.latest_status(rows), ["loan_identifier"], "latest_status_live", source
    )


def performance_delivery_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Servicing delivery lines applied to the performance table as they arrive."""
    source = tables.table_path(data_dir, "performance_delivery")
    lines = stream_table(spark, source, max_files_per_trigger)
    starting = tables.table_path(data_dir, "loan_perf")
    return servicing.apply_deliveries(spark, lines, starting, "loan_perf_live", source)


def score_application_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One decision per application request, appended as requests arrive."""
    source = tables.table_path(data_dir, "loan_applications")
    requests = stream_table(spark, source, max_files_per_trigger)
    net = saved_network(spark, data_dir)
    return applications.score_stream(spark, requests, net, "application_decisions", source)
