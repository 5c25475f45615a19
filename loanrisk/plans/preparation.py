"""Jobs that prepare the training tables from the origination and servicing tables.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs whose purpose is a derived table write it to the catalog (replacing any
earlier one) and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import encode_channel as channel_code
from loanrisk.operators import prepare
from loanrisk.operators.common import below as below_value
from loanrisk.session import checkpoint_root
from loanrisk.sources import tables
from loanrisk.sources.sinks import replace_table

# Reference SQL (DuckDB dialect, tables registered as views under their names).
COST_TOTALS_SQL = """
SELECT loan_identifier, SUM(COALESCE(foreclosure_costs, 0))::DECIMAL(37,12) AS fcl_cost_total
FROM loan_perf WHERE loan_identifier IS NOT NULL GROUP BY loan_identifier
"""

NORMALIZED_ACQUISITION_SQL = """
SELECT loan_identifier,
  (CASE origination_channel WHEN 'R' THEN 0.1 WHEN 'C' THEN 0.2 WHEN 'B' THEN 0.3 END)::DOUBLE AS channel,
  seller_name,
  original_interest_rate::DOUBLE / 7.75 AS intrate,
  original_upb::DOUBLE / 1402000 AS loanamt,
  original_loan_to_value::DOUBLE / 97 AS loan2val,
  number_of_borrowers::DOUBLE / 6 AS numborrowers,
  borrower_credit_score_at_origination::DOUBLE / 842 AS creditscore,
  property_state, origination_date
FROM loan_acquisition
"""

LABELLED_LOANS_SQL = f"""
WITH costs AS ({COST_TOTALS_SQL}), norm AS ({NORMALIZED_ACQUISITION_SQL}
  WHERE original_loan_to_value IS NOT NULL AND number_of_borrowers IS NOT NULL
    AND borrower_credit_score_at_origination IS NOT NULL)
SELECT (CASE WHEN c.fcl_cost_total > 0 THEN 1 ELSE 0 END)::INTEGER AS label,
  n.loan_identifier, n.channel, n.seller_name, n.intrate, n.loanamt, n.loan2val, n.numborrowers,
  n.creditscore, n.property_state, n.origination_date, c.fcl_cost_total::DOUBLE / 272610 AS fcl_costs
FROM norm n JOIN costs c ON n.loan_identifier = c.loan_identifier
"""

ENCODED_CHANNEL_COUNTS_SQL = """
SELECT origination_channel,
  (CASE origination_channel WHEN 'R' THEN 0.1 WHEN 'C' THEN 0.2 WHEN 'B' THEN 0.3 END)::DOUBLE AS channel,
  COUNT(*)::BIGINT AS n
FROM loan_acquisition GROUP BY origination_channel
"""

SCALED_FEATURES_SQL = """
SELECT loan_identifier,
  original_interest_rate::DOUBLE / 7.75 AS intrate,
  original_upb::DOUBLE / 1402000 AS loanamt,
  original_loan_to_value::DOUBLE / 97 AS loan2val,
  number_of_borrowers::DOUBLE / 6 AS numborrowers,
  borrower_credit_score_at_origination::DOUBLE / 842 AS creditscore,
  original_debt_to_income_ratio::DOUBLE / 64 AS debt2income
FROM loan_acquisition
"""

INCOMPLETE_LOANS_SQL = """
SELECT loan_identifier,
  original_loan_to_value IS NULL AS ltv_missing,
  number_of_borrowers IS NULL AS borrowers_missing,
  borrower_credit_score_at_origination IS NULL AS score_missing
FROM loan_acquisition
WHERE original_loan_to_value IS NULL OR number_of_borrowers IS NULL
   OR borrower_credit_score_at_origination IS NULL
"""

SCALED_COST_TOTALS_SQL = f"""
SELECT loan_identifier, fcl_cost_total::DOUBLE / 272610 AS fcl_costs,
  (CASE WHEN fcl_cost_total > 0 THEN 1 ELSE 0 END)::INTEGER AS label
FROM ({COST_TOTALS_SQL})
"""

TRIMMED_COST_EXTRACT_SQL = f"SELECT * FROM ({LABELLED_LOANS_SQL}) WHERE fcl_costs < 0.9"

FLOAT_FEATURE_EXTRACT_SQL = f"""
SELECT seller_name, channel::FLOAT AS channel, intrate::FLOAT AS intrate, loanamt::FLOAT AS loanamt,
  loan2val::FLOAT AS loan2val, numborrowers::FLOAT AS numborrowers, creditscore::FLOAT AS creditscore,
  fcl_costs::FLOAT AS fcl_costs
FROM ({LABELLED_LOANS_SQL}) WHERE fcl_costs < 0.8
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT loan_identifier, label,
  CASE WHEN right(loan_identifier, 1) IN ('1','2','4','5','9') THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_LOANS_SQL})
WHERE right(loan_identifier, 1) IN ('1','2','4','5','9','0','7')
"""

LOANS_WITH_COSTS_SQL = """
SELECT DISTINCT loan_identifier FROM loan_perf
WHERE loan_identifier IS NOT NULL AND foreclosure_costs > 0
"""

REPORTED_LOANS_SQL = "SELECT DISTINCT loan_identifier FROM loan_perf WHERE loan_identifier IS NOT NULL"

LABEL_BALANCE_SQL = f"""
SELECT COUNT(*)::BIGINT AS total, COUNT(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
  COUNT(*) FILTER (WHERE label = 1)::BIGINT AS positives
FROM ({LABELLED_LOANS_SQL})
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH l AS ({LABELLED_LOANS_SQL})
SELECT 'loan_acquisition' AS stage, COUNT(*)::BIGINT AS rows FROM loan_acquisition
UNION ALL SELECT 'loan_perf', COUNT(*)::BIGINT FROM loan_perf
UNION ALL SELECT 'labelled_loans', COUNT(*)::BIGINT FROM l
UNION ALL SELECT 'train', COUNT(*)::BIGINT FROM l WHERE right(loan_identifier, 1) IN ('1','2','4','5','9')
UNION ALL SELECT 'test', COUNT(*)::BIGINT FROM l WHERE right(loan_identifier, 1) IN ('0','7')
"""

DERIVED_TABLE_COUNTS_SQL = f"""
WITH l AS ({LABELLED_LOANS_SQL})
SELECT 'normalised_acquisition' AS table_name, COUNT(*)::BIGINT AS row_count FROM loan_acquisition
UNION ALL SELECT 'loan_cost_totals', COUNT(DISTINCT loan_identifier)::BIGINT FROM loan_perf
UNION ALL SELECT 'labelled_loans', COUNT(*)::BIGINT FROM l
UNION ALL SELECT 'train_loans', COUNT(*)::BIGINT FROM l WHERE right(loan_identifier, 1) IN ('1','2','4','5','9')
UNION ALL SELECT 'test_loans', COUNT(*)::BIGINT FROM l WHERE right(loan_identifier, 1) IN ('0','7')
UNION ALL SELECT 'loans_with_costs', COUNT(*)::BIGINT FROM ({LOANS_WITH_COSTS_SQL})
UNION ALL SELECT 'reported_loans', COUNT(*)::BIGINT FROM ({REPORTED_LOANS_SQL})
"""


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled per-loan table as a lazy plan over the raw tables."""
    return prepare.labelled_loans(tables.acquisition(spark, data_dir), tables.performance(spark, data_dir))


def materialized_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows computed once and checkpointed to the session's shared
    checkpoint folder, for jobs that read them several times; without it each
    pass would repeat the per-loan aggregation of the servicing history."""
    checkpoint_root(spark)
    return labelled_rows(spark, data_dir).checkpoint(eager=True)


def labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalised acquisition, per-loan cost and labelled tables.

    The labelled table is built from the two written tables, so the cost
    totals are aggregated once and each stage can be inspected.
    """
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    norm = replace_table(prepare.normalize_acquisition(acq), "normalised_acquisition")
    costs = replace_table(prepare.loan_cost_totals(perf), "loan_cost_totals")
    return replace_table(prepare.label_normalised(norm, costs), "labelled_loans")


def normalize_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origination row with its channel encoded and features scaled."""
    return replace_table(
        prepare.normalize_acquisition(tables.acquisition(spark, data_dir)), "normalised_acquisition"
    )


def encode_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the channel encoding: raw value, its code and its row count."""
    acq = tables.acquisition(spark, data_dir)
    counts = acq.groupBy("origination_channel").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "origination_channel",
        channel_code("origination_channel").alias("channel"),
        "n",
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled origination features, including the debt-to-income ratio."""
    return prepare.scale_features(tables.acquisition(spark, data_dir))


def drop_incomplete_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origination rows excluded from training, flagging the missing fields."""
    return prepare.incomplete_loans(tables.acquisition(spark, data_dir))


def loan_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-loan foreclosure cost totals over the whole servicing history."""
    return prepare.loan_cost_totals(tables.performance(spark, data_dir))


def loan_cost_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-loan cost totals scaled by the cost divisor, with the label."""
    return prepare.loan_cost_scaled(tables.performance(spark, data_dir))


def trim_cost_outliers(spark: SparkSession, data_dir: str, below: float = 0.9) -> DataFrame:
    """Exploration extract of labelled loans with scaled cost below `below`."""
    return below_value(labelled_rows(spark, data_dir), "fcl_costs", below)


def float_feature_extract(spark: SparkSession, data_dir: str, below: float = 0.8) -> DataFrame:
    """Single-precision pair-plot input: seller and seven numeric columns."""
    numeric = ["channel", "intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "fcl_costs"]
    rows = below_value(labelled_rows(spark, data_dir), "fcl_costs", below)
    return rows.select("seller_name", *[F.col(c).cast("float").alias(c) for c in numeric])


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables and list each assigned loan with its split."""
    labelled = labelled_rows(spark, data_dir)
    train, test = prepare.split_by_last_digit(labelled)
    train = replace_table(train, "train_loans")
    test = replace_table(test, "test_loans")
    return train.select("loan_identifier", "label", F.lit("train").alias("split")).unionByName(
        test.select("loan_identifier", "label", F.lit("test").alias("split"))
    )


def loans_with_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the loans having any positive foreclosure cost row."""
    perf = tables.performance(spark, data_dir)
    ids = perf.where(F.col("loan_identifier").isNotNull() & (F.col("foreclosure_costs") > 0))
    return replace_table(ids.select("loan_identifier").distinct(), "loans_with_costs")


def reported_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct loans present in the servicing history."""
    perf = tables.performance(spark, data_dir)
    ids = perf.where(F.col("loan_identifier").isNotNull()).select("loan_identifier").distinct()
    return replace_table(ids, "reported_loans")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, negative and positive labelled loans in one pass."""
    return labelled_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each preparation stage."""
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    labelled = prepare.labelled_loans(acq, perf)
    split = prepare.split_name()
    # One pass over the labelled rows yields the labelled, train and test counts.
    stages = labelled.agg(
        F.count(F.lit(1)).alias("labelled_loans"),
        F.count_if(split == "train").alias("train"),
        F.count_if(split == "test").alias("test"),
    )
    staged = stages.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in ("labelled_loans", "train", "test")]
            )
        )
    )
    raw = acq.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("loan_acquisition").alias("stage"), "rows")
    raw_perf = perf.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("loan_perf").alias("stage"), "rows")
    return raw.unionByName(raw_perf).unionByName(staged)


def rebuild_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-run the whole preparation in dependency order and count each table.

    Each table replaces the earlier one of the same name, and later stages are
    read from the tables already written, so a second run gives the same tables.
    """
    acq = tables.acquisition(spark, data_dir)
    perf = tables.performance(spark, data_dir)
    written: dict[str, DataFrame] = {}
    written["normalised_acquisition"] = replace_table(prepare.normalize_acquisition(acq), "normalised_acquisition")
    written["loan_cost_totals"] = replace_table(prepare.loan_cost_totals(perf), "loan_cost_totals")
    labelled = prepare.label_normalised(written["normalised_acquisition"], written["loan_cost_totals"])
    written["labelled_loans"] = replace_table(labelled, "labelled_loans")
    train, test = prepare.split_by_last_digit(written["labelled_loans"])
    written["train_loans"] = replace_table(train, "train_loans")
    written["test_loans"] = replace_table(test, "test_loans")
    written["loans_with_costs"] = loans_with_costs(spark, data_dir)
    written["reported_loans"] = reported_loans(spark, data_dir)
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in written.items()
    ]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any `n` rows of the labelled table: a preview, so the limit is the feature."""
    return labelled_rows(spark, data_dir).limit(n)
