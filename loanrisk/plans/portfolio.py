"""Portfolio reports: counts, maxima, reconciliations and risk by segment.

Every report is one declarative aggregation over the input tables; partial
aggregates are combined map-side, so skewed groups (a dominant seller or
state, a heavily reported loan) never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import (
    composite_key,
    is_delinquent,
    month_start_in_zone,
    parse_month_day_year,
    parse_month_year,
)
from loanrisk.operators import prepare
from loanrisk.operators.common import count_rows, one_row
from loanrisk.plans.preparation import COST_TOTALS_SQL, LABELLED_LOANS_SQL, labelled_rows
from loanrisk.schemas import ACQUISITION_NAMES
from loanrisk.sources import tables

# Reference SQL (DuckDB dialect, tables registered as views under their names).
DUCK_MONTH_YEAR = (
    "CASE WHEN regexp_full_match({c}, '(0[1-9]|1[0-2])/[0-9]{{4}}') "
    "THEN make_date(CAST(substr({c}, 4, 4) AS INTEGER), CAST(substr({c}, 1, 2) AS INTEGER), 1) END"
)
DUCK_MONTH_DAY_YEAR = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"COUNT({c})::BIGINT AS non_nulls FROM loan_acquisition"
    for c in ACQUISITION_NAMES
)

COLUMN_MAXIMA_SQL = f"""
SELECT max(original_interest_rate) AS original_interest_rate, max(original_upb) AS original_upb,
  max(original_loan_to_value) AS original_loan_to_value, max(number_of_borrowers) AS number_of_borrowers,
  max(original_debt_to_income_ratio) AS original_debt_to_income_ratio,
  max(borrower_credit_score_at_origination) AS borrower_credit_score_at_origination,
  max(number_of_units COLLATE "binary") AS number_of_units,
  (SELECT max(fcl_cost_total) FROM ({COST_TOTALS_SQL})) AS max_fcl_cost_total
FROM loan_acquisition
"""

LOANS_BY_STATE_SQL = "SELECT property_state, COUNT(*)::BIGINT AS n FROM loan_acquisition GROUP BY property_state"

DELINQUENCY_DISTRIBUTION_SQL = """
SELECT current_loan_delinquency_status, COUNT(*)::BIGINT AS n FROM loan_perf GROUP BY current_loan_delinquency_status
"""

ORIGINATIONS_BY_MONTH_SQL = f"""
SELECT {DUCK_MONTH_YEAR.format(c="origination_date")} AS month, COUNT(*)::BIGINT AS n
FROM loan_acquisition GROUP BY month
"""

ORIGINATIONS_BY_YEAR_SQL = f"""
SELECT year({DUCK_MONTH_YEAR.format(c="origination_date")})::INTEGER AS year, COUNT(*)::BIGINT AS n
FROM loan_acquisition GROUP BY 1
"""

LAST_PAID_BY_YEAR_SQL = f"""
SELECT year({DUCK_MONTH_DAY_YEAR.format(c="last_paid_installment_date")})::INTEGER AS year, COUNT(*)::BIGINT AS n
FROM loan_perf GROUP BY 1
"""

DISTINCT_LOAN_COUNTS_SQL = """
SELECT (SELECT COUNT(DISTINCT loan_identifier) FROM loan_acquisition)::BIGINT AS acquired,
  (SELECT COUNT(DISTINCT loan_identifier) FROM loan_perf WHERE foreclosure_costs > 0)::BIGINT AS with_costs
"""

JOIN_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT loan_identifier FROM loan_perf WHERE loan_identifier IS NOT NULL),
     a AS (SELECT DISTINCT loan_identifier FROM loan_acquisition WHERE loan_identifier IS NOT NULL)
SELECT (SELECT COUNT(*) FROM loan_acquisition)::BIGINT AS acq_rows,
  (SELECT COUNT(*) FROM loan_acquisition x JOIN p ON x.loan_identifier = p.loan_identifier)::BIGINT AS matched_acq_rows,
  (SELECT COUNT(*) FROM p)::BIGINT AS perf_loans,
  (SELECT COUNT(*) FROM p WHERE loan_identifier NOT IN (SELECT loan_identifier FROM a))::BIGINT AS orphan_perf_loans
"""

COBORROWER_SCORE_GAP_SQL = """
SELECT COUNT(*)::BIGINT AS pairs,
  AVG(abs(co_borrower_credit_score_at_origination - borrower_credit_score_at_origination))::DOUBLE AS mean_gap
FROM loan_acquisition
WHERE number_of_borrowers > 1 AND borrower_credit_score_at_origination IS NOT NULL
  AND co_borrower_credit_score_at_origination IS NOT NULL
"""

VINTAGE_FORECLOSURE_RATES_SQL = f"""
SELECT year({DUCK_MONTH_YEAR.format(c="origination_date")})::INTEGER AS year, COUNT(*)::BIGINT AS loans,
  SUM(label)::BIGINT AS positives, SUM(label)::DOUBLE / COUNT(*) AS rate
FROM ({LABELLED_LOANS_SQL}) GROUP BY 1
"""

STATE_RISK_SUMMARY_SQL = f"""
SELECT property_state, COUNT(*)::BIGINT AS loans, SUM(label)::BIGINT AS positives,
  SUM(label)::DOUBLE / COUNT(*) AS rate, AVG(creditscore) AS mean_creditscore, AVG(loan2val) AS mean_loan2val
FROM ({LABELLED_LOANS_SQL}) GROUP BY property_state
"""

SELLER_RISK_SUMMARY_SQL = f"""
SELECT seller_name, COUNT(*)::BIGINT AS loans, SUM(label)::BIGINT AS positives,
  SUM(label)::DOUBLE / COUNT(*) AS rate, AVG(creditscore) AS mean_creditscore
FROM ({LABELLED_LOANS_SQL}) GROUP BY seller_name
"""

SERVICER_DELINQUENCY_RATES_SQL = """
SELECT servicer_name, COUNT(*)::BIGINT AS rows,
  COUNT(*) FILTER (WHERE regexp_full_match(current_loan_delinquency_status, '[0-9]+')
                   AND regexp_matches(current_loan_delinquency_status, '[1-9]'))::BIGINT AS delinquent,
  (COUNT(*) FILTER (WHERE regexp_full_match(current_loan_delinquency_status, '[0-9]+')
                   AND regexp_matches(current_loan_delinquency_status, '[1-9]')))::DOUBLE / COUNT(*) AS rate
FROM loan_perf GROUP BY servicer_name
"""

PARSED_LOAN_DATES_SQL = f"""
SELECT loan_identifier, {DUCK_MONTH_YEAR.format(c="origination_date")} AS origination_month,
  {DUCK_MONTH_YEAR.format(c="first_payment_date")} AS first_payment_month,
  loan_identifier || first_payment_date || 'X' AS first_key
FROM loan_acquisition
"""

ORIGINATION_MONTH_UTC_SQL = f"""
SELECT loan_identifier,
  timezone('UTC', timezone('America/New_York', ({DUCK_MONTH_YEAR.format(c="origination_date")})::TIMESTAMP)) AS origination_utc
FROM loan_acquisition
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present values of every origination column, in one scan."""
    acq = tables.acquisition(spark, data_dir)
    counts = acq.agg(count_rows().alias("_rows"), *[F.count(c).alias(c) for c in acq.columns])
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(c)).alias("nulls"),
            F.col(c).alias("non_nulls"),
        )
        for c in acq.columns
    ]
    return counts.select(F.inline(F.array(*cells)))


def column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maxima behind the scaling divisors, and the largest per-loan cost total."""
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    acq_max = acq.agg(
        *[
            F.max(c).alias(c)
            for c in [
                "original_interest_rate",
                "original_upb",
                "original_loan_to_value",
                "number_of_borrowers",
                "original_debt_to_income_ratio",
                "borrower_credit_score_at_origination",
                "number_of_units",
            ]
        ]
    )
    cost_max = prepare.loan_cost_totals(perf).agg(F.max("fcl_cost_total").alias("max_fcl_cost_total"))
    return one_row(acq_max, cost_max)


def loans_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.acquisition(spark, data_dir).groupBy("property_state").agg(count_rows().alias("n"))


def delinquency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-months per delinquency status."""
    perf = tables.performance(spark, data_dir)
    return perf.groupBy("current_loan_delinquency_status").agg(count_rows().alias("n"))


def originations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = tables.acquisition(spark, data_dir)
    return acq.groupBy(parse_month_year("origination_date").alias("month")).agg(count_rows().alias("n"))


def originations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = tables.acquisition(spark, data_dir)
    year = F.year(parse_month_year("origination_date")).alias("year")
    return acq.groupBy(year).agg(count_rows().alias("n"))


def last_paid_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = tables.performance(spark, data_dir)
    year = F.year(parse_month_day_year("last_paid_installment_date")).alias("year")
    return perf.groupBy(year).agg(count_rows().alias("n"))


def distinct_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct loans originated, and with any positive cost row."""
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    acquired = acq.agg(F.count_distinct("loan_identifier").alias("acquired"))
    with_costs = perf.where(F.col("foreclosure_costs") > 0).agg(F.count_distinct("loan_identifier").alias("with_costs"))
    return one_row(acquired, with_costs)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile origination rows with servicing loans in one full outer join."""
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    acq_ids = acq.groupBy("loan_identifier").agg(count_rows().alias("acq_n"))
    perf_ids = (
        perf.where(F.col("loan_identifier").isNotNull())
        .select("loan_identifier")
        .distinct()
        .withColumn("reported", F.lit(True))
    )
    both = acq_ids.join(perf_ids, "loan_identifier", "full_outer")
    reported = F.col("reported").isNotNull()
    return both.agg(
        F.coalesce(F.sum("acq_n"), F.lit(0)).cast("bigint").alias("acq_rows"),
        F.coalesce(F.sum(F.when(reported, F.col("acq_n"))), F.lit(0)).cast("bigint").alias("matched_acq_rows"),
        F.count_if(reported).alias("perf_loans"),
        F.count_if(reported & F.col("acq_n").isNull()).alias("orphan_perf_loans"),
    )


def coborrower_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = tables.acquisition(spark, data_dir)
    b = F.col("borrower_credit_score_at_origination")
    co = F.col("co_borrower_credit_score_at_origination")
    pairs = acq.where((F.col("number_of_borrowers") > 1) & b.isNotNull() & co.isNotNull())
    return pairs.agg(count_rows().alias("pairs"), F.avg(F.abs(co - b)).cast("double").alias("mean_gap"))


def _risk_by(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(
        count_rows().alias("loans"),
        F.sum("label").cast("bigint").alias("positives"),
        (F.sum("label") / count_rows()).alias("rate"),
    )


def vintage_foreclosure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled loans, loans with costs and their share per origination year."""
    labelled = labelled_rows(spark, data_dir)
    return _risk_by(labelled, F.year(parse_month_year("origination_date")).alias("year"))


def state_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_rows(spark, data_dir)
    return labelled.groupBy("property_state").agg(
        count_rows().alias("loans"),
        F.sum("label").cast("bigint").alias("positives"),
        (F.sum("label") / count_rows()).alias("rate"),
        F.avg("creditscore").alias("mean_creditscore"),
        F.avg("loan2val").alias("mean_loan2val"),
    )


def seller_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_rows(spark, data_dir)
    return labelled.groupBy("seller_name").agg(
        count_rows().alias("loans"),
        F.sum("label").cast("bigint").alias("positives"),
        (F.sum("label") / count_rows()).alias("rate"),
        F.avg("creditscore").alias("mean_creditscore"),
    )


def servicer_delinquency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = tables.performance(spark, data_dir)
    delinquent = is_delinquent("current_loan_delinquency_status")
    return perf.groupBy("servicer_name").agg(
        count_rows().alias("rows"),
        F.count_if(delinquent).alias("delinquent"),
        (F.count_if(delinquent) / count_rows()).alias("rate"),
    )


def approx_distinct_loans(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct loans per servicer (HyperLogLog++ sketches, merged map-side)."""
    perf = tables.performance(spark, data_dir)
    return perf.groupBy("servicer_name").agg(F.approx_count_distinct("loan_identifier", rsd).alias("loans"))


def parse_loan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = tables.acquisition(spark, data_dir)
    return acq.select(
        "loan_identifier",
        parse_month_year("origination_date").alias("origination_month"),
        parse_month_year("first_payment_date").alias("first_payment_month"),
        composite_key("loan_identifier", "first_payment_date", F.lit("X")).alias("first_key"),
    )


def origination_month_utc(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Start of each origination month, as wall-clock time in `zone`, as a UTC instant."""
    acq = tables.acquisition(spark, data_dir)
    return acq.select(
        "loan_identifier",
        month_start_in_zone(parse_month_year("origination_date"), zone).alias("origination_utc"),
    )

