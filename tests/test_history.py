"""Summaries and transitions of the servicing history: odd rows, and what tasks exchange and hold."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from loanrisk.operators import history

ROWS = [
    ("a", "01/01/2015", "0", None, None),
    ("a", "01/01/2015", "0", "1.5", None),
    ("a", "02/01/2015", None, "2", " "),
    ("a", "02/15/2015", "X", None, None),
    ("a", "04/01/2015", "3", None, "04/01/2015"),
    ("b", "12/01/2015", "1", None, None),
    ("b", "01/01/2016", "12", None, None),
    ("c", "?", "2", None, None),
    ("c", None, "2", None, None),
    (None, "01/01/2015", "0", "9", None),
    (None, "02/01/2015", "0", None, None),
]


@pytest.fixture
def perf(spark):
    names = ["loan_identifier", "monthly_reporting_period", "current_loan_delinquency_status", "foreclosure_costs", "foreclosure_date"]
    rows = spark.createDataFrame(ROWS, ", ".join(f"{n} string" for n in names))
    return rows.withColumn("foreclosure_costs", rows["foreclosure_costs"].cast("decimal(27,12)"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transitions_of_repeated_missing_and_undated_months(perf):
    found = {(r.from_status, r.to_status): r.n for r in history.delinquency_transitions(perf).collect()}
    assert found == {("0", None): 2, ("0", "X"): 2, ("1", "12"): 1}
    assert history.delinquency_transitions(perf.limit(0)).count() == 0


def test_transitions_exchange_the_history_twice_at_most(perf):
    assert len(re.findall(r"Exchange hashpartitioning\(loan_identifier", plan(history.delinquency_transitions(perf)))) == 2


def test_summary_of_repeated_missing_and_undated_months(perf):
    found = {r.loan_identifier: tuple(str(v) if "month" in c and c != "months" else v for c, v in r.asDict().items())[1:] for r in history.loan_summary(perf).collect()}
    assert found == {
        "a": (5, 4, "2015-01-01", "2015-04-01", 3, Decimal("3.5"), True),
        "b": (2, 2, "2015-12-01", "2016-01-01", 12, Decimal(0), False),
        "c": (2, 0, "None", "None", 2, Decimal(0), False),
    }
    assert history.loan_summary(perf.limit(0)).count() == 0


def test_summary_holds_no_totals_for_each_loan_and_month(perf):
    by_month = re.findall(r"HashAggregate\(keys=\[loan_identifier#\d+, [^\]]+\], functions=\[([^\]]*)\]", plan(history.loan_summary(perf)))
    assert by_month and not any(by_month)
