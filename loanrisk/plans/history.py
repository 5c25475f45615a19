"""Jobs over the monthly servicing history: latest status, summaries, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import history
from loanrisk.plans.portfolio import DUCK_MONTH_DAY_YEAR
from loanrisk.sources import tables
from loanrisk.sources.sinks import replace_table

# Reference SQL (DuckDB dialect, tables registered as views under their names).
_PERIOD = DUCK_MONTH_DAY_YEAR.format(c="monthly_reporting_period")

MIN_MONTHS_TO_MATURITY_SQL = """
SELECT loan_identifier, MIN(adjusted_months_to_maturity)::INTEGER AS min_adjusted_months_to_maturity
FROM loan_perf WHERE loan_identifier IS NOT NULL GROUP BY loan_identifier
"""

LATEST_PERFORMANCE_SQL = f"""
WITH ranked AS (
  SELECT *, {_PERIOD} AS reporting_month,
    row_number() OVER (PARTITION BY loan_identifier ORDER BY {_PERIOD} DESC NULLS LAST,
      current_loan_delinquency_status COLLATE "binary" ASC NULLS LAST, loan_age ASC NULLS LAST,
      current_interest_rate ASC NULLS LAST, metropolitan_statistical_area_msa COLLATE "binary" ASC NULLS LAST,
      foreclosure_date COLLATE "binary" ASC NULLS LAST, principal_forgiveness_amount ASC NULLS LAST) AS rn,
    MIN(adjusted_months_to_maturity) OVER (PARTITION BY loan_identifier) AS min_adjusted_months_to_maturity
  FROM loan_perf WHERE loan_identifier IS NOT NULL)
SELECT loan_identifier, reporting_month, current_interest_rate, loan_age, metropolitan_statistical_area_msa,
  foreclosure_date, principal_forgiveness_amount, current_loan_delinquency_status,
  min_adjusted_months_to_maturity::INTEGER AS min_adjusted_months_to_maturity
FROM ranked WHERE rn = 1
"""

LATEST_LOAN_STATUS_SQL = f"""
SELECT a.loan_identifier, a.borrower_credit_score_at_origination, a.property_state,
  l.current_loan_delinquency_status
FROM loan_acquisition a JOIN ({LATEST_PERFORMANCE_SQL}) l ON a.loan_identifier = l.loan_identifier
"""

PERF_ROW_KEYS_SQL = f"""
SELECT loan_identifier, loan_identifier || monthly_reporting_period AS row_key, {_PERIOD} AS reporting_date
FROM loan_perf
"""

LOAN_PERFORMANCE_SUMMARY_SQL = f"""
SELECT loan_identifier, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT {_PERIOD})::BIGINT AS months,
  MIN({_PERIOD}) AS first_month, MAX({_PERIOD}) AS last_month,
  MAX(CASE WHEN regexp_full_match(current_loan_delinquency_status, '[0-9]+')
           THEN TRY_CAST(current_loan_delinquency_status AS INTEGER) END) AS worst_status,
  SUM(COALESCE(foreclosure_costs, 0))::DECIMAL(37,12) AS fcl_cost_total,
  BOOL_OR(foreclosure_date IS NOT NULL AND trim(foreclosure_date) <> '') AS has_foreclosure_date
FROM loan_perf WHERE loan_identifier IS NOT NULL GROUP BY loan_identifier
"""

DELINQUENCY_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT loan_identifier, year({_PERIOD}) * 12 + month({_PERIOD}) - 1 AS m,
    current_loan_delinquency_status AS s
  FROM loan_perf WHERE loan_identifier IS NOT NULL AND {_PERIOD} IS NOT NULL)
SELECT a.s AS from_status, b.s AS to_status, COUNT(*)::BIGINT AS n
FROM r a JOIN r b ON a.loan_identifier = b.loan_identifier AND b.m = a.m + 1
GROUP BY 1, 2
"""


def min_months_to_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.min_months_to_maturity(tables.performance(spark, data_dir))


def latest_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each loan's latest servicing record."""
    latest = history.latest_performance(tables.performance(spark, data_dir))
    return replace_table(latest, "latest_performance")


def latest_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = tables.acquisition(spark, data_dir)
    latest = history.latest_performance(tables.performance(spark, data_dir), history.LATEST_TIE_ORDER[:1])
    return history.latest_loan_status(acq, latest)


def perf_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.row_keys(tables.performance(spark, data_dir))


def loan_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.loan_summary(tables.performance(spark, data_dir))


def delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.delinquency_transitions(tables.performance(spark, data_dir))
