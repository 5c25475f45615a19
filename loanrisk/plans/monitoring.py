"""Jobs that watch the portfolio and the data it is delivered in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.columns import (
    parse_day_month_year,
    parse_month_day_year,
    parse_month_name,
    parse_month_year,
    string_position,
)
from loanrisk.operators import applications as apps
from loanrisk.operators import features as feat
from loanrisk.operators import history, metrics, prepare, screen
from loanrisk.operators.common import count_rows
from loanrisk.plans.deployment import flag_loans
from loanrisk.plans.exploration import complete_train_rows
from loanrisk.plans.preparation import LABELLED_LOANS_SQL, labelled_rows
from loanrisk.sources import tables
from loanrisk.sources.staging import staged

# A status of digits only that is three months or more.
SERIOUSLY_DELINQUENT = r"^0*([3-9]|[1-9][0-9]+)\z"
DATE_FORMATS = {
    "MM/dd/yyyy": parse_month_day_year,
    "dd/MM/yyyy": parse_day_month_year,
    "MMM dd, yyyy": parse_month_name,
    "MM/yyyy": parse_month_year,
}
ACQUISITION_DATES = ["origination_date", "first_payment_date"]
PERFORMANCE_DATES = [
    "monthly_reporting_period",
    "maturity_date",
    "zero_balance_effective_date",
    "last_paid_installment_date",
    "foreclosure_date",
    "disposition_date",
]
# The digit lists of the train and test sets; their first characters belong to neither set.
TRAIN_DIGITS, TEST_DIGITS = "314592", "670"

# Reference SQL (DuckDB dialect, tables registered as views under their names).
SPLIT_BALANCE_SQL = f"""
SELECT c AS last_character, instr('{TRAIN_DIGITS}', c)::INTEGER AS train_position,
  instr('{TEST_DIGITS}', c)::INTEGER AS test_position,
  CASE WHEN instr('{TRAIN_DIGITS}', c) > 1 THEN 'train' WHEN instr('{TEST_DIGITS}', c) > 1 THEN 'test' END AS split,
  COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE label = 1)::BIGINT AS positives
FROM (SELECT label, right(loan_identifier, 1) AS c FROM ({LABELLED_LOANS_SQL})) GROUP BY c
"""

REPEATED_LOAN_MONTHS_SQL = """
WITH v AS (SELECT loan_identifier, monthly_reporting_period, COUNT(*) AS n, any_value(foreclosure_costs) AS cost
  FROM (SELECT *, p::VARCHAR AS version FROM loan_perf p)
  GROUP BY loan_identifier, monthly_reporting_period, version)
SELECT loan_identifier, monthly_reporting_period, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS versions,
  SUM(COALESCE(cost, 0) * (n - 1))::DECIMAL(37,12) AS repeated_costs
FROM v GROUP BY loan_identifier, monthly_reporting_period HAVING SUM(n) > 1
"""

DELINQUENCY_CURVES_SQL = """
WITH o AS (SELECT loan_identifier,
    MIN(CASE WHEN regexp_full_match(origination_date, '[0-9]{2}/[0-9]{4}')
      THEN year(try_strptime(origination_date, '%m/%Y')) END)::INTEGER AS year
  FROM loan_acquisition WHERE loan_identifier IS NOT NULL GROUP BY loan_identifier),
t AS (SELECT loan_identifier, MIN(loan_age) FILTER (
    WHERE regexp_full_match(current_loan_delinquency_status, '[0-9]+')
      AND TRY_CAST(current_loan_delinquency_status AS HUGEINT) >= 3) AS loan_age
  FROM loan_perf GROUP BY loan_identifier),
l AS (SELECT year, loan_age FROM o JOIN t USING (loan_identifier)),
n AS (SELECT year, COUNT(*)::BIGINT AS loans FROM l GROUP BY year),
a AS (SELECT year, loan_age, COUNT(*)::BIGINT AS newly FROM l WHERE loan_age IS NOT NULL GROUP BY year, loan_age)
SELECT a.year, loan_age, loans, newly, (SUM(newly) OVER w)::BIGINT AS cumulative, (SUM(newly) OVER w) / loans::DOUBLE AS share
FROM a JOIN n ON a.year IS NOT DISTINCT FROM n.year WINDOW w AS (PARTITION BY a.year ORDER BY loan_age)
"""


def active_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans still active that the saved network flags, with their latest reported status."""
    perf = tables.performance(spark, data_dir)
    ended = perf.where(F.trim("zero_balance_code") != "").select("loan_identifier")
    flagged = flag_loans(spark, data_dir).where("at_risk").join(ended, "loan_identifier", "left_anti")
    latest = history.latest_performance(perf, history.LATEST_TIE_ORDER[:1])
    return flagged.join(latest, "loan_identifier").select(
        "loan_identifier", "p", "reporting_month", "current_loan_delinquency_status"
    )


def _format_counts(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per column and date format, from a single pass over the table."""

    def found(column: str, format: str, n: Column, date: Column) -> Column:
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(format).alias("format"),
            n.alias("n"), F.min(date).alias("earliest"), F.max(date).alias("latest"),
        )

    rows = []
    for column in columns:
        dates = {format: parse(column) for format, parse in DATE_FORMATS.items()}
        rows += [found(column, format, F.count(date), date) for format, date in dates.items()]
        unread = F.col(column).isNotNull() & F.coalesce(*dates.values()).isNull()
        rows.append(found(column, "none", F.count_if(unread), F.lit(None).cast("date")))
    return table.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def date_format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each text date column each known format can read, and how many none can."""
    origination = _format_counts(tables.acquisition(spark, data_dir), "loan_acquisition", ACQUISITION_DATES)
    return origination.unionByName(_format_counts(tables.performance(spark, data_dir), "loan_perf", PERFORMANCE_DATES))


def delinquency_curves_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origination year, the cumulative share of loans seriously delinquent by each loan age."""
    year = F.year(parse_month_year("origination_date"))
    originated = tables.acquisition(spark, data_dir).groupBy("loan_identifier").agg(F.min(year).alias("year"))
    serious = F.col("current_loan_delinquency_status").rlike(SERIOUSLY_DELINQUENT)
    turned = tables.performance(spark, data_dir).groupBy("loan_identifier")
    turned = turned.agg(F.min(F.when(serious, F.col("loan_age"))).alias("loan_age"))
    ages = originated.join(turned, "loan_identifier").groupBy("year", "loan_age").agg(count_rows().alias("newly"))
    # One row per year and age is left, so the windows are small. Loans that never turn have no age.
    by_year = Window.partitionBy("year")
    so_far = F.sum(F.when(F.col("loan_age").isNotNull(), F.col("newly"))).over(by_year.orderBy("loan_age"))
    curves = ages.select("year", "loan_age", F.sum("newly").over(by_year).alias("loans"), "newly", so_far.alias("cumulative"))
    return curves.where("loan_age IS NOT NULL").withColumn("share", F.col("cumulative") / F.col("loans"))


def repeated_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-months delivered more than once: verbatim copies, restatements and costs counted twice.

    Most loan-months have one row, so hashes of the keys are counted first and only rows whose
    hash may repeat go on. They are told apart by a digest of all their columns.
    """
    perf = tables.performance(spark, data_dir)
    cost = F.coalesce("foreclosure_costs", F.lit(0))
    key = ["loan_identifier", "monthly_reporting_period"]
    hashes = perf.groupBy(F.xxhash64(*key).alias("hashed")).agg(count_rows().alias("n")).where("n > 1")
    perf = screen.passing(perf, F.xxhash64(*key), screen.marked(hashes.select("hashed")))
    versions = perf.groupBy(*key, F.sha2(F.to_json(F.struct(*perf.columns)), 256).alias("version")).agg(
        count_rows().alias("n"), F.sum(cost).alias("all_costs"), F.max(cost).alias("cost")
    )
    repeated = (F.sum("all_costs") - F.sum("cost")).cast("decimal(37,12)")
    months = versions.groupBy(*key).agg(
        F.sum("n").alias("rows"), count_rows().alias("versions"), repeated.alias("repeated_costs")
    )
    return months.where("rows > 1")


def split_balance_by_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled loans and positives per last identifier character, with its place in both digit lists."""
    last = F.col("last_character")
    counts = labelled_rows(spark, data_dir).groupBy(
        F.right("loan_identifier", F.lit(1)).alias("last_character"), prepare.split_name().alias("split")
    )
    counts = counts.agg(count_rows().alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    return counts.select(
        last,
        string_position(last, F.lit(TRAIN_DIGITS)).alias("train_position"),
        string_position(last, F.lit(TEST_DIGITS)).alias("test_position"),
        "split",
        "rows",
        "positives",
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input's distribution among applications lies from the training rows.

    Applications count once each, by their earliest arrival, and only where they can be scored.
    """
    features = feat.NETWORK_FEATURES
    training = complete_train_rows(spark, data_dir).select(feat.feature_array(features, "values"), F.lit(True).alias("training"))
    requests = apps.earliest_requests(tables.applications(spark, data_dir), ["values"])
    requests = requests.where(apps.rejection_reason(F.col("values"), len(features)).isNull())
    both = staged(training.unionByName(requests.select("values", F.lit(False).alias("training"))), "model-inputs")

    sides = {"train": F.col("training"), "application": ~F.col("training")}
    value = [F.round(F.col("values")[i], 9).alias("value") for i in range(len(features))]
    long = both.select("training", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), v) for f, v in zip(features, value)])))
    distances = metrics.distribution_distance(long, "feature", "training")
    means = [F.avg(F.when(side, F.col("values")[i])).alias(f"{name}{i}") for i in range(len(features)) for name, side in sides.items()]
    totals = both.agg(*[F.count_if(side).alias(f"{name}_rows") for name, side in sides.items()], *means)
    rows = [
        F.struct(F.lit(f).alias("feature"), *[f"{name}_rows" for name in sides], *[F.col(f"{name}{i}").alias(f"{name}_mean") for name in sides])
        for i, f in enumerate(features)
    ]
    return totals.select(F.inline(F.array(*rows))).join(distances, "feature", "left")
