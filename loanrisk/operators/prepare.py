"""Preparation of the per-loan training table from origination and servicing data.

The plan is: total the foreclosure costs per loan (an aggregation whose partial
sums are combined map-side, so one heavily reported loan never lands whole in
one task), encode and scale the origination fields, join the two on the loan
id, drop incomplete loans and derive the label from the unscaled cost total.
The cost totals are one row per loan, so the join stays a sort-merge or
shuffled-hash join chosen by the planner and adaptive execution; nothing that
grows with the loan count is forced into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import (
    COST_DIVISOR,
    FEATURE_DIVISORS,
    encode_channel,
    last_char,
    scaled,
    scaled_feature,
)
from loanrisk.schemas import LABELLED_COLUMNS

MODEL_FEATURES = ["intrate", "loanamt", "loan2val", "numborrowers", "creditscore"]
REQUIRED_FOR_TRAINING = {
    "ltv_missing": "original_loan_to_value",
    "borrowers_missing": "number_of_borrowers",
    "score_missing": "borrower_credit_score_at_origination",
}

# Last digit of the loan id that puts a loan in the train or the test split;
# ids ending in any other character are in neither.
TRAIN_DIGITS = ("1", "2", "4", "5", "9")
TEST_DIGITS = ("0", "7")


def normalize_acquisition(acq: DataFrame) -> DataFrame:
    """Encode the channel and scale the numeric origination fields of every row."""
    return acq.select(
        "loan_identifier",
        encode_channel("origination_channel").alias("channel"),
        "seller_name",
        *[scaled_feature(f) for f in MODEL_FEATURES],
        "property_state",
        "origination_date",
    )


def scale_features(acq: DataFrame) -> DataFrame:
    """All scaled origination features, including debt-to-income."""
    return acq.select("loan_identifier", *[scaled_feature(f) for f in FEATURE_DIVISORS])


def loan_cost_totals(perf: DataFrame) -> DataFrame:
    """Exact decimal sum of foreclosure costs per loan, NULL counted as zero."""
    return (
        perf.where(F.col("loan_identifier").isNotNull())
        .groupBy("loan_identifier")
        .agg(F.sum(F.coalesce(F.col("foreclosure_costs"), F.lit(0).cast("decimal(27,12)"))).alias("fcl_cost_total"))
    )


def loan_cost_scaled(perf: DataFrame, divisor: float = COST_DIVISOR) -> DataFrame:
    """Cost total scaled to a double, and the label from the unscaled total."""
    return loan_cost_totals(perf).select(
        "loan_identifier",
        scaled("fcl_cost_total", divisor).alias("fcl_costs"),
        (F.col("fcl_cost_total") > 0).cast("int").alias("label"),
    )


def incomplete_loans(acq: DataFrame) -> DataFrame:
    """Origination rows that cannot be used for training, with which field is missing."""
    flags = [F.col(src).isNull().alias(name) for name, src in REQUIRED_FOR_TRAINING.items()]
    any_missing = F.lit(False)
    for src in REQUIRED_FOR_TRAINING.values():
        any_missing = any_missing | F.col(src).isNull()
    return acq.where(any_missing).select("loan_identifier", *flags)


def labelled_loans(acq: DataFrame, perf: DataFrame, divisor: float = COST_DIVISOR) -> DataFrame:
    """Normalised origination rows joined to their scaled cost totals and labelled.

    Loans without servicing history are dropped, repeated origination rows are
    kept. The null test runs on the raw columns so it reaches the Parquet scan.
    """
    complete = acq.where(
        F.col("loan_identifier").isNotNull()
        & F.col("original_loan_to_value").isNotNull()
        & F.col("number_of_borrowers").isNotNull()
        & F.col("borrower_credit_score_at_origination").isNotNull()
    )
    return label_normalised(normalize_acquisition(complete), loan_cost_totals(perf), divisor)


def label_normalised(norm: DataFrame, costs: DataFrame, divisor: float = COST_DIVISOR) -> DataFrame:
    """The labelled table from already normalised rows and per-loan cost totals."""
    complete = norm.where(
        F.col("loan2val").isNotNull() & F.col("numborrowers").isNotNull() & F.col("creditscore").isNotNull()
    )
    return complete.join(costs, "loan_identifier", "inner").select(
        (F.col("fcl_cost_total") > 0).cast("int").alias("label"),
        *[c for c in LABELLED_COLUMNS if c not in ("label", "fcl_costs")],
        scaled("fcl_cost_total", divisor).alias("fcl_costs"),
    )


def split_name(key: str = "loan_identifier", train=TRAIN_DIGITS, test=TEST_DIGITS):
    """'train', 'test' or NULL from the last character of the key."""
    digit = last_char(key)
    return F.when(digit.isin(*train), F.lit("train")).when(digit.isin(*test), F.lit("test"))


def split_by_last_digit(df: DataFrame, key: str = "loan_identifier", train=TRAIN_DIGITS, test=TEST_DIGITS):
    """(train, test) parts of `df`; rows whose key ends otherwise are in neither."""
    if set(train) & set(test):
        raise ValueError("train and test digits must be disjoint")
    digit = last_char(key)
    return df.where(digit.isin(*train)), df.where(digit.isin(*test))
