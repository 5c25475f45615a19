"""Credit outcome reports: losses, loan terminations and serious delinquency.

Net loss of defaulted loans by origination vintage:

A loan has defaulted when it was disposed of at a loss event. Its net loss is its last unpaid
balance plus its foreclosure, preservation, recovery, holding and tax costs minus its sale,
credit-enhancement, repurchase and other proceeds, over its whole servicing history (missing
amounts count as zero). Severity is the net loss over the original balance of the defaulted
loans whose original balance is known. Each loan counts in one state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import digits_status, parse_month_year
from loanrisk.operators import history
from loanrisk.operators.common import count_rows
from loanrisk.plans.history import LATEST_PERFORMANCE_SQL
from loanrisk.plans.portfolio import DUCK_MONTH_YEAR
from loanrisk.sources import tables

COST_COLUMNS = [
    "foreclosure_costs",
    "property_preservation_and_repair_costs",
    "asset_recovery_costs",
    "miscellaneous_holding_expenses_and_credits",
    "associated_taxes_for_holding_property",
]
PROCEEDS_COLUMNS = [
    "net_sale_proceeds",
    "credit_enhancement_proceeds",
    "repurchase_make_whole_proceeds",
    "other_foreclosure_proceeds",
]

# Reference SQL (DuckDB dialect, tables registered as views under their names).
LOSS_SEVERITY_BY_VINTAGE_SQL = f"""
WITH per_loan AS (
  SELECT loan_identifier,
    SUM({" + ".join(f"COALESCE({c}, 0)" for c in COST_COLUMNS)})
      - SUM({" + ".join(f"COALESCE({c}, 0)" for c in PROCEEDS_COLUMNS)})
      + COALESCE(MAX(struct_pack(m := substr(monthly_reporting_period, 7, 4) || substr(monthly_reporting_period, 1, 2),
          b := current_actual_upb)) FILTER (current_actual_upb > 0).b, 0) AS net_loss,
    COALESCE(BOOL_OR(zero_balance_code IN ('02', '03', '09', '15')), FALSE) AS defaulted
  FROM loan_perf WHERE loan_identifier IS NOT NULL GROUP BY loan_identifier),
loans AS (
  SELECT loan_identifier, MIN({DUCK_MONTH_YEAR.format(c="origination_date")}) AS month,
    MAX(original_upb) AS original_upb
  FROM loan_acquisition GROUP BY loan_identifier)
SELECT year(l.month)::INTEGER AS year, COUNT(*)::BIGINT AS loans,
  COUNT(*) FILTER (WHERE p.defaulted)::BIGINT AS defaulted,
  (COUNT(*) FILTER (WHERE p.defaulted))::DOUBLE / COUNT(*) AS default_rate,
  SUM(CASE WHEN p.defaulted THEN p.net_loss END)::DOUBLE AS net_loss,
  SUM(CASE WHEN p.defaulted AND l.original_upb IS NOT NULL THEN p.net_loss END)::DOUBLE
    / SUM(CASE WHEN p.defaulted THEN l.original_upb END)::DOUBLE AS severity
FROM loans l JOIN per_loan p ON l.loan_identifier = p.loan_identifier
GROUP BY 1
"""


LOSS_SEVERITY_BY_STATE_SQL = LOSS_SEVERITY_BY_VINTAGE_SQL.replace(
    f"MIN({DUCK_MONTH_YEAR.format(c='origination_date')}) AS month", "MIN(property_state) AS property_state"
).replace("year(l.month)::INTEGER AS year", "l.property_state")


def per_loan_losses(perf: DataFrame) -> DataFrame:
    """Net loss and default flag per serviced loan (one aggregation over the history).

    A loan defaulted when it was disposed of at a loss event (third-party or short sale, deed
    in lieu, note sale). Its loss is the last unpaid balance and all costs less all proceeds.
    """
    zero = F.lit(0).cast("decimal(27,12)")

    def total(columns):
        expr = None
        for c in columns:
            term = F.coalesce(F.col(c), zero)
            expr = term if expr is None else expr + term
        return expr

    balance = F.col("current_actual_upb")
    month = F.concat(F.substring("monthly_reporting_period", 7, 4), F.substring("monthly_reporting_period", 1, 2))
    summed = (
        perf.where(F.col("loan_identifier").isNotNull())
        .groupBy("loan_identifier")
        .agg(
            F.sum(total(COST_COLUMNS)).alias("costs"),
            F.sum(total(PROCEEDS_COLUMNS)).alias("proceeds"),
            F.max(F.when(balance > 0, F.struct(month.alias("month"), balance.alias("balance")))).alias("last"),
            F.bool_or(F.col("zero_balance_code").isin("02", "03", "09", "15")).alias("disposed"),
        )
    )
    return summed.select(
        "loan_identifier",
        (F.col("costs") - F.col("proceeds") + F.coalesce("last.balance", zero)).alias("net_loss"),
        F.coalesce("disposed", F.lit(False)).alias("defaulted"),
    )


def _loss_report(loans: DataFrame, perf: DataFrame, group) -> DataFrame:
    joined = loans.join(per_loan_losses(perf), "loan_identifier", "inner")
    defaulted = F.col("defaulted")
    loss = F.sum(F.when(defaulted, F.col("net_loss"))).cast("double")
    known = F.sum(F.when(defaulted & F.col("original_upb").isNotNull(), F.col("net_loss"))).cast("double")
    return joined.groupBy(group).agg(
        count_rows().alias("loans"),
        F.count_if(defaulted).alias("defaulted"),
        (F.count_if(defaulted) / count_rows()).alias("default_rate"),
        loss.alias("net_loss"),
        F.try_divide(known, F.sum(F.when(defaulted, F.col("original_upb"))).cast("double")).alias("severity"),
    )


def loss_severity_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origination year: loans, defaulted loans, default rate, their net
    loss and loss severity (net loss over original balance of defaulted loans)."""
    acq = tables.acquisition(spark, data_dir)
    loans = acq.groupBy("loan_identifier").agg(
        F.min(parse_month_year("origination_date")).alias("month"),
        F.max("original_upb").alias("original_upb"),
    )
    return _loss_report(loans, tables.performance(spark, data_dir), F.year("month").alias("year"))


def loss_severity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property state: the same loss figures, to set regional loss given
    default beside the regional default rate."""
    acq = tables.acquisition(spark, data_dir)
    loans = acq.groupBy("loan_identifier").agg(
        F.min("property_state").alias("property_state"),
        F.max("original_upb").alias("original_upb"),
    )
    return _loss_report(loans, tables.performance(spark, data_dir), "property_state")


# Zero-balance codes of a loan's terminal record: prepaid, and the default
# dispositions (third-party sale, short sale, deed-in-lieu or REO, note sale).
PREPAID_CODES = ("01",)
DEFAULT_DISPOSITION_CODES = ("02", "03", "09", "15")
# Months delinquent from which a loan counts as seriously delinquent.
SERIOUS_DELINQUENCY_MONTHS = 3

TERMINATIONS_BY_VINTAGE_SQL = f"""
WITH per_loan AS (
  SELECT loan_identifier,
    BOOL_OR(zero_balance_code IN ('01')) AS prepaid,
    BOOL_OR(zero_balance_code IN ('02', '03', '09', '15')) AS disposed
  FROM loan_perf WHERE loan_identifier IS NOT NULL GROUP BY loan_identifier),
loans AS (
  SELECT loan_identifier, MIN({DUCK_MONTH_YEAR.format(c="origination_date")}) AS month
  FROM loan_acquisition GROUP BY loan_identifier)
SELECT year(l.month)::INTEGER AS year, COUNT(*)::BIGINT AS loans,
  COUNT(*) FILTER (WHERE p.prepaid)::BIGINT AS prepaid,
  COUNT(*) FILTER (WHERE p.disposed)::BIGINT AS default_dispositions,
  (COUNT(*) FILTER (WHERE p.prepaid))::DOUBLE / COUNT(*) AS prepaid_rate,
  (COUNT(*) FILTER (WHERE p.disposed))::DOUBLE / COUNT(*) AS default_disposition_rate
FROM loans l JOIN per_loan p ON l.loan_identifier = p.loan_identifier
GROUP BY 1
"""

SERIOUS_DELINQUENCY_BY_STATE_SQL = f"""
WITH latest AS ({LATEST_PERFORMANCE_SQL}),
loans AS (SELECT loan_identifier, MIN(property_state) AS property_state FROM loan_acquisition GROUP BY loan_identifier)
SELECT l.property_state, COUNT(*)::BIGINT AS loans,
  COUNT(*) FILTER (WHERE regexp_full_match(t.current_loan_delinquency_status, '[0-9]+')
                   AND TRY_CAST(t.current_loan_delinquency_status AS INTEGER) >= 3)::BIGINT AS seriously_delinquent,
  (COUNT(*) FILTER (WHERE regexp_full_match(t.current_loan_delinquency_status, '[0-9]+')
                   AND TRY_CAST(t.current_loan_delinquency_status AS INTEGER) >= 3))::DOUBLE / COUNT(*) AS rate
FROM loans l JOIN latest t ON l.loan_identifier = t.loan_identifier
GROUP BY l.property_state
"""


def terminations_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origination year: serviced loans, loans that prepaid and loans that
    ended in a default disposition, with their shares."""
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    loans = acq.groupBy("loan_identifier").agg(F.min(parse_month_year("origination_date")).alias("month"))
    code = F.col("zero_balance_code")
    per_loan = (
        perf.where(F.col("loan_identifier").isNotNull())
        .groupBy("loan_identifier")
        .agg(
            F.bool_or(code.isin(*PREPAID_CODES)).alias("prepaid"),
            F.bool_or(code.isin(*DEFAULT_DISPOSITION_CODES)).alias("disposed"),
        )
    )
    joined = loans.join(per_loan, "loan_identifier", "inner")
    return joined.groupBy(F.year("month").alias("year")).agg(
        count_rows().alias("loans"),
        F.count_if("prepaid").alias("prepaid"),
        F.count_if("disposed").alias("default_dispositions"),
        (F.count_if("prepaid") / count_rows()).alias("prepaid_rate"),
        (F.count_if("disposed") / count_rows()).alias("default_disposition_rate"),
    )


def serious_delinquency_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property state: serviced loans and those whose latest servicing
    status is three or more months delinquent, with their share."""
    acq = tables.acquisition(spark, data_dir)
    latest = history.latest_performance(tables.performance(spark, data_dir))
    loans = acq.groupBy("loan_identifier").agg(F.min("property_state").alias("property_state"))
    joined = loans.join(latest.select("loan_identifier", "current_loan_delinquency_status"), "loan_identifier")
    serious = digits_status("current_loan_delinquency_status") >= SERIOUS_DELINQUENCY_MONTHS
    return joined.groupBy("property_state").agg(
        count_rows().alias("loans"),
        F.count_if(serious).alias("seriously_delinquent"),
        (F.count_if(serious) / count_rows()).alias("rate"),
    )
