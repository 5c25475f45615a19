"""Operators over the monthly servicing history (loan x month).

The history is the largest table and one loan may be reported far more often
than the others. Every per-loan result here is therefore an aggregation with
partial (map-side) combining: the latest record is a `min` over an ordering
struct rather than a window, so no loan's rows ever need to meet in one task.
Only transitions use a window, over counts per month and status instead of rows.
Structs are combined by sorting, so only records of a loan's latest date get that far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.columns import composite_key, digits_status, parse_month_day_year
from loanrisk.operators import screen

# Columns reported from a loan's latest record, in the order used to break ties
# between records of the same month (ascending, NULLs last).
LATEST_TIE_ORDER = [
    "current_loan_delinquency_status",
    "loan_age",
    "current_interest_rate",
    "metropolitan_statistical_area_msa",
    "foreclosure_date",
    "principal_forgiveness_amount",
]
# The same columns in the order in which they are returned.
REPORTED = [
    "current_interest_rate",
    "loan_age",
    "metropolitan_statistical_area_msa",
    "foreclosure_date",
    "principal_forgiveness_amount",
    "current_loan_delinquency_status",
]


def reporting_date(perf: DataFrame) -> Column:
    return parse_month_day_year("monthly_reporting_period")


def month_index(date: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def latest_record_key(date: Column, tie_columns: list[str]) -> Column:
    """A struct whose minimum is the latest record: latest date first (undated
    records last), then the tie columns ascending with NULLs last. It has each
    tie column once, under its own name, because records are sorted with it."""
    fields = [date.isNull().alias("undated"), (-F.unix_date(date)).alias("age")]
    for c in tie_columns:
        fields += [F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c)]
    return F.struct(*fields, date.alias("reporting_month"))


def min_months_to_maturity(perf: DataFrame) -> DataFrame:
    return (
        perf.where(F.col("loan_identifier").isNotNull())
        .groupBy("loan_identifier")
        .agg(F.min("adjusted_months_to_maturity").alias("min_adjusted_months_to_maturity"))
    )


def latest_performance(perf: DataFrame, tie_columns: list[str] = LATEST_TIE_ORDER) -> DataFrame:
    """Each loan's latest record (by parsed reporting date) and its smallest
    adjusted months to maturity over all records.

    The record has the tie columns. Later ones of LATEST_TIE_ORDER cannot change earlier
    ones, so a job that needs only the first few gets the same values from fewer columns.
    """
    perf = perf.where(F.col("loan_identifier").isNotNull())
    date = reporting_date(perf)
    loans = perf.groupBy("loan_identifier").agg(
        F.max(date).alias("latest_date"), F.min("adjusted_months_to_maturity").alias("min_adjusted_months_to_maturity")
    )
    marks = screen.marked(loans.select(F.xxhash64("loan_identifier", "latest_date")))
    newest = screen.passing(perf, F.xxhash64("loan_identifier", date), marks)
    best = newest.groupBy("loan_identifier").agg(F.min(latest_record_key(date, tie_columns)).alias("latest"))
    reported = [c for c in REPORTED if c in tie_columns]
    return best.join(loans, "loan_identifier").select(
        "loan_identifier", "latest.reporting_month", *[f"latest.{c}" for c in reported], "min_adjusted_months_to_maturity"
    )


def latest_loan_status(acq: DataFrame, latest: DataFrame) -> DataFrame:
    """Origination credit score and state joined to each loan's latest status."""
    return acq.select("loan_identifier", "borrower_credit_score_at_origination", "property_state").join(
        latest.select("loan_identifier", "current_loan_delinquency_status"), "loan_identifier", "inner"
    )


def row_keys(perf: DataFrame) -> DataFrame:
    """Loan-plus-period text key and parsed reporting date of every row."""
    return perf.select(
        "loan_identifier",
        composite_key("loan_identifier", "monthly_reporting_period").alias("row_key"),
        reporting_date(perf).alias("reporting_date"),
    )


def loan_summary(perf: DataFrame) -> DataFrame:
    """One row per serviced loan: activity span, worst status, costs, foreclosure.

    Months are told apart in rows of their own that hold only loan and date. Everything else is
    combined per loan from the start, so no task holds totals for each loan and month.
    """
    perf = perf.where(F.col("loan_identifier").isNotNull())
    fcl_date = F.col("foreclosure_date")
    spans = (
        perf.select("loan_identifier", reporting_date(perf).alias("d"))
        .distinct()
        .groupBy("loan_identifier")
        .agg(F.count("d").alias("months"), F.min("d").alias("first_month"), F.max("d").alias("last_month"))
    )
    totals = perf.groupBy("loan_identifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(digits_status("current_loan_delinquency_status")).alias("worst_status"),
        F.sum(F.coalesce(F.col("foreclosure_costs"), F.lit(0).cast("decimal(27,12)"))).alias("fcl_cost_total"),
        F.bool_or(fcl_date.isNotNull() & (F.trim(fcl_date) != F.lit(""))).alias("has_foreclosure_date"),
    )
    return totals.join(spans, "loan_identifier").select(
        "loan_identifier", "rows", "months", "first_month", "last_month", "worst_status", "fcl_cost_total", "has_foreclosure_date"
    )


def delinquency_transitions(perf: DataFrame) -> DataFrame:
    """Status transition counts between consecutive calendar months of a loan.

    Rows are first counted per (loan, month, status), so a month reported j
    times meets the next month's k rows as one product j*k instead of j*k row
    pairs, and even a heavily reported loan comes down to a row for each month
    and status. Each of these then finds the next month's within its loan.
    """
    dated = perf.where(F.col("loan_identifier").isNotNull()).select(
        "loan_identifier", reporting_date(perf).alias("d"), F.col("current_loan_delinquency_status").alias("s")
    )
    months = dated.where(F.col("d").isNotNull()).select("loan_identifier", month_index(F.col("d")).alias("m"), "s")
    cells = months.groupBy("loan_identifier", "m", "s").agg(F.count(F.lit(1)).alias("c"))
    next_month = Window.partitionBy("loan_identifier").orderBy("m").rangeBetween(1, 1)
    following = F.collect_list(F.struct(F.col("s").alias("to_status"), F.col("c").alias("c_to"))).over(next_month)
    return (
        cells.select(F.col("s").alias("from_status"), F.col("c").alias("c_from"), following.alias("following"))
        .select("from_status", "c_from", F.inline("following"))
        .groupBy("from_status", "to_status")
        .agg(F.sum(F.col("c_from") * F.col("c_to")).alias("n"))
    )
