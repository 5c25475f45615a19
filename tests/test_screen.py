"""How much of a large table the jobs on it exchange."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import history, merge, screen
from loanrisk.plans import monitoring
from loanrisk.sources import tables


@pytest.fixture
def no_broadcast(spark):
    """Tables count as too large to broadcast, unless a job asks for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_every_marked_key_passes(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 50 > 0, F.col("id")).cast("string").alias("k"))
    marks = screen.marked(rows.where("k IS NULL OR k < '2'").select(F.xxhash64("k")))
    may, other = (screen.passing(rows, F.xxhash64("k"), marks, others=o) for o in (False, True))
    assert may.where("k IS NULL OR k < '2'").count() == rows.where("k IS NULL OR k < '2'").count()
    assert may.count() + other.count() == 3000 and other.count() > 1500


def test_merging_exchanges_no_row_that_was_surely_not_delivered(spark, no_broadcast):
    current = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"))
    delivered = spark.createDataFrame([("5", "new", 1), ("5", "newer", 2), (None, "none", 3)], "k string, v string, line_id long")
    merged = merge.upsert(current, delivered, ["k"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    found = {r.k: r.v for r in merged.collect()}
    assert found == {str(i): "old" for i in range(2000)} | {"5": "newer", None: "none"}


def test_only_loan_months_that_may_repeat_are_told_apart(spark, small_dir):
    plan = monitoring.repeated_loan_months(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan


def test_only_records_of_the_latest_date_are_sorted(spark):
    rows = [("a", f"{m:02}/01/2015", str(m % 3)) for m in range(1, 13)] + [("a", "12/01/2015", "X"), ("b", None, "1"), ("b", "?", "0")]
    perf = spark.createDataFrame(rows, "loan_identifier string, monthly_reporting_period string, current_loan_delinquency_status string")
    others = {"loan_age": "int", "current_interest_rate": "decimal(14,10)", "metropolitan_statistical_area_msa": "string",
              "foreclosure_date": "string", "principal_forgiveness_amount": "decimal(11,2)", "adjusted_months_to_maturity": "int"}
    latest = history.latest_performance(perf.withColumns({c: F.lit(None).cast(t) for c, t in others.items()}))
    found = {r.loan_identifier: (str(r.reporting_month), r.current_loan_delinquency_status) for r in latest.collect()}
    assert found == {"a": ("2015-12-01", "0"), "b": ("None", "0")}
    assert "LeftSemi" in latest._jdf.queryExecution().executedPlan().toString()


def test_the_first_tie_columns_suffice_for_their_own_values(spark, small_dir):
    perf = tables.performance(spark, small_dir)
    names = ["loan_identifier", "reporting_month", "current_loan_delinquency_status"]
    few, whole = (history.latest_performance(perf, ties).select(*names) for ties in (history.LATEST_TIE_ORDER[:1], history.LATEST_TIE_ORDER))
    assert sorted(few.collect(), key=str) == sorted(whole.collect(), key=str)
    assert "foreclosure_date" not in few._jdf.queryExecution().executedPlan().toString()
