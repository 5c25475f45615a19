"""Portfolio and servicing-history jobs agree with reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import assert_matches_sql, data_root

from loanrisk.plans import history as hist
from loanrisk.plans import portfolio as port

CASES = [
    (port.null_counts, port.NULL_COUNTS_SQL),
    (port.column_maxima, port.COLUMN_MAXIMA_SQL),
    (port.loans_by_state, port.LOANS_BY_STATE_SQL),
    (port.delinquency_distribution, port.DELINQUENCY_DISTRIBUTION_SQL),
    (port.originations_by_month, port.ORIGINATIONS_BY_MONTH_SQL),
    (port.originations_by_year, port.ORIGINATIONS_BY_YEAR_SQL),
    (port.last_paid_by_year, port.LAST_PAID_BY_YEAR_SQL),
    (port.distinct_loan_counts, port.DISTINCT_LOAN_COUNTS_SQL),
    (port.join_coverage, port.JOIN_COVERAGE_SQL),
    (port.coborrower_score_gap, port.COBORROWER_SCORE_GAP_SQL),
    (port.vintage_foreclosure_rates, port.VINTAGE_FORECLOSURE_RATES_SQL),
    (port.state_risk_summary, port.STATE_RISK_SUMMARY_SQL),
    (port.seller_risk_summary, port.SELLER_RISK_SUMMARY_SQL),
    (port.servicer_delinquency_rates, port.SERVICER_DELINQUENCY_RATES_SQL),
    (port.parse_loan_dates, port.PARSED_LOAN_DATES_SQL),
    (port.origination_month_utc, port.ORIGINATION_MONTH_UTC_SQL),
    (hist.min_months_to_maturity, hist.MIN_MONTHS_TO_MATURITY_SQL),
    (hist.latest_performance, hist.LATEST_PERFORMANCE_SQL),
    (hist.latest_loan_status, hist.LATEST_LOAN_STATUS_SQL),
    (hist.perf_row_keys, hist.PERF_ROW_KEYS_SQL),
    (hist.loan_performance_summary, hist.LOAN_PERFORMANCE_SUMMARY_SQL),
    (hist.delinquency_transitions, hist.DELINQUENCY_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, folder), sql, folder, rel=1e-9)


def test_approx_distinct_within_tolerance(spark, medium_dir):
    from conftest import duck

    exact = dict(
        duck(medium_dir)
        .execute("SELECT servicer_name, COUNT(DISTINCT loan_identifier) FROM loan_perf GROUP BY 1")
        .fetchall()
    )
    got = {r.servicer_name: r.loans for r in port.approx_distinct_loans(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_latest_record_uses_parsed_dates(spark):
    from loanrisk.operators.history import latest_performance

    perf = spark.createDataFrame(
        [
            ("L1", "12/01/2015", "3", 10, 300),
            ("L1", "01/01/2016", "4", 11, None),
            ("L1", "bad", "9", 99, 200),
            ("L2", "bad", "1", 1, None),
            ("L3", "05/01/2016", None, 5, 1),
            ("L3", "05/01/2016", "2", 7, 2),
        ],
        "loan_identifier string, monthly_reporting_period string, current_loan_delinquency_status string, "
        "loan_age int, adjusted_months_to_maturity int",
    )
    for c, t in [
        ("current_interest_rate", "decimal(14,10)"),
        ("metropolitan_statistical_area_msa", "string"),
        ("foreclosure_date", "string"),
        ("principal_forgiveness_amount", "decimal(11,2)"),
    ]:
        perf = perf.withColumn(c, perf["loan_age"].cast(t) if t.startswith("decimal") else perf["loan_age"].cast("string"))
    rows = {r.loan_identifier: r for r in latest_performance(perf).collect()}
    assert rows["L1"].reporting_month == dt.date(2016, 1, 1)
    assert rows["L1"].current_loan_delinquency_status == "4"
    assert rows["L1"].min_adjusted_months_to_maturity == 200
    assert rows["L2"].reporting_month is None and rows["L2"].loan_age == 1
    assert rows["L3"].current_loan_delinquency_status == "2"


def test_loss_severity_matches_reference_sql(spark, medium_dir):
    from loanrisk.plans import losses

    assert_matches_sql(losses.loss_severity_by_vintage(spark, medium_dir), losses.LOSS_SEVERITY_BY_VINTAGE_SQL, medium_dir, rel=1e-9)


@pytest.mark.parametrize("name", ["terminations_by_vintage", "serious_delinquency_by_state", "loss_severity_by_state"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcome_reports_match_reference_sql(spark, name, scale):
    from loanrisk.plans import losses

    folder = os.path.join(data_root(), scale)
    sql = {
        "terminations_by_vintage": losses.TERMINATIONS_BY_VINTAGE_SQL,
        "serious_delinquency_by_state": losses.SERIOUS_DELINQUENCY_BY_STATE_SQL,
        "loss_severity_by_state": losses.LOSS_SEVERITY_BY_STATE_SQL,
    }[name]
    assert_matches_sql(getattr(losses, name)(spark, folder), sql, folder, rel=1e-9)
