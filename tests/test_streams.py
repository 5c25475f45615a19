"""Streaming jobs end where the batch jobs end, also across a restart."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows

from loanrisk.operators import applications as apps
from loanrisk.plans import deployment, history, preparation, streams
from loanrisk.streaming import applications as stream_apps
from loanrisk.streaming import servicing
from loanrisk.streaming.tables import stream_table


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_cost_totals_stream_equals_batch(spark, small_dir):
    got = streams.cost_totals_stream(spark, small_dir)
    batch = preparation.loan_cost_scaled(spark, small_dir)
    expected = preparation.loan_cost_totals(spark, small_dir).join(batch.select("loan_identifier", "label"), "loan_identifier")
    assert_same_rows(rows(got), rows(expected, ["loan_identifier", "fcl_cost_total", "label"]))


def test_delinquency_counts_stream_equals_batch(spark, small_dir):
    from pyspark.sql import functions as F

    from loanrisk.functions.columns import parse_month_day_year
    from loanrisk.sources import tables

    got = streams.delinquency_counts_stream(spark, small_dir)
    perf = tables.performance(spark, small_dir)
    expected = perf.groupBy(parse_month_day_year("monthly_reporting_period").alias("m"), "current_loan_delinquency_status").agg(F.count("*"))
    assert_same_rows(rows(got), rows(expected))


def test_latest_status_stream_equals_batch(spark, small_dir):
    got = streams.latest_status_stream(spark, small_dir)
    expected = history.latest_performance(spark, small_dir)
    assert_same_rows(
        rows(got), rows(expected, ["loan_identifier", "reporting_month", "current_loan_delinquency_status", "loan_age"])
    )


def test_application_stream_equals_batch(spark, small_dir):
    got = streams.score_application_stream(spark, small_dir)
    expected = deployment.score_applications(spark, small_dir)
    assert_same_rows(rows(got), rows(expected))


def _split_into_files(spark, src, folder, parts):
    df = spark.read.parquet(src)
    from pyspark.sql import functions as F

    with_part = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        with_part.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


@pytest.mark.parametrize("stop_after", [2])
def test_restart_neither_loses_nor_repeats(spark, small_dir, scratch_dir, stop_after):
    """Feed a stream file by file, stop it, restart it: totals equal the batch job."""
    import shutil

    src = os.path.join(small_dir, "loan_perf.parquet")
    pieces = _split_into_files(spark, src, os.path.join(scratch_dir, "pieces"), 4)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    for i, piece in enumerate(pieces[:stop_after]):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(piece, f), os.path.join(live, f"p{i}-{f}"))
    rows_stream = stream_table(spark, live, max_files_per_trigger=1)
    servicing.publish_aggregate(spark, servicing.cost_totals(rows_stream), ["loan_identifier"], "restart_totals", live)
    for i, piece in enumerate(pieces[stop_after:], start=stop_after):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(piece, f), os.path.join(live, f"p{i}-{f}"))
    rows_stream = stream_table(spark, live, max_files_per_trigger=1)
    got = servicing.publish_aggregate(spark, servicing.cost_totals(rows_stream), ["loan_identifier"], "restart_totals", live)
    expected = preparation.loan_cost_totals(spark, small_dir)
    assert_same_rows(rows(got, ["loan_identifier", "fcl_cost_total"]), rows(expected))


def test_application_stream_restart_adds_no_duplicates(spark, small_dir, scratch_dir):
    import shutil

    src = os.path.join(small_dir, "loan_applications.parquet")
    pieces = _split_into_files(spark, src, os.path.join(scratch_dir, "pieces"), 3)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    net = deployment.saved_network(spark, small_dir)

    def copy(i):
        for f in os.listdir(pieces[i]):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(pieces[i], f), os.path.join(live, f"p{i}-{f}"))

    copy(0)
    stream_apps.score_stream(spark, stream_table(spark, live, 1), net, "restart_apps", live)
    copy(1)
    copy(2)
    got = stream_apps.score_stream(spark, stream_table(spark, live, 1), net, "restart_apps", live)
    ids = [r.request_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.request_id for r in spark.read.parquet(src).select("request_id").distinct().collect()}
    assert apps.DECISION_CUTOFF == 0.65


def test_compaction_keeps_results(spark, small_dir, scratch_dir):
    """Feed a stream in three runs, folding changes into a snapshot before each resume."""
    import shutil

    src = os.path.join(small_dir, "loan_perf.parquet")
    pieces = _split_into_files(spark, src, os.path.join(scratch_dir, "pieces"), 3)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(piece, f), os.path.join(live, f"p{i}-{f}"))
        got = servicing.publish_aggregate(
            spark, servicing.latest_status(stream_table(spark, live, 1)), ["loan_identifier"], "compacted_latest", live,
            compact_after=1,
        )
    expected = history.latest_performance(spark, small_dir)
    assert_same_rows(
        rows(got), rows(expected, ["loan_identifier", "reporting_month", "current_loan_delinquency_status", "loan_age"])
    )
    from loanrisk.streaming.tables import stream_root

    snaps = os.listdir(os.path.join(stream_root(spark, "compacted_latest", live), "snapshots"))
    assert any(s.startswith("upto=") and s != "upto=-2" for s in snaps)


def test_requests_are_let_through_once_without_python(spark):
    # Requests made up for the test.
    rows = [("r1", 5, [1.0]), ("r1", 3, [2.0]), ("r1", None, [0.0]), ("r2", None, None), (None, 4, [1.0, 2.0])]
    requests = spark.createDataFrame(rows, "request_id string, s long, values array<double>")
    first = stream_apps.first_arrivals(requests.selectExpr("request_id", "timestamp_seconds(s) AS received_at", "values"), 1)
    assert "Pandas" not in first._jdf.queryExecution().executedPlan().toString()
    found = {r.request_id: (r["values"], r.reason) for r in first.collect()}
    assert found == {"r1": ([2.0], None), "r2": (None, "missing"), None: ([1.0, 2.0], "wrong_length")}
