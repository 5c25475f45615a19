"""Model inputs: state index, feature arrays, input selection and holdout split."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.common import count_rows
from loanrisk.schemas import OUTCOME_COLUMNS

# Regression inputs, in model order.
REGRESSION_FEATURES = ["intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "loc_state"]
# Network inputs, in model order.
NETWORK_FEATURES = ["channel", "intrate", "loanamt", "loan2val", "numborrowers", "creditscore"]


def state_indexer(input_col: str = "property_state", output_col: str = "loc_state") -> StringIndexer:
    """Most frequent state 0, ties alphabetical; NULL or unseen states get the
    index after the last known state, so new states can still be scored."""
    return StringIndexer(
        inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc", handleInvalid="keep"
    )


def fit_state_index(df: DataFrame, input_col: str = "property_state") -> StringIndexerModel:
    return state_indexer(input_col).fit(df)


def state_index_table(df: DataFrame, model: StringIndexerModel, input_col: str = "property_state") -> DataFrame:
    """(state, loc_state, n): each known state's index and row count."""
    labels = model.labelsArray[0]
    mapping = df.sparkSession.createDataFrame(
        [(s, float(i)) for i, s in enumerate(labels)], f"{input_col} string, loc_state double"
    )
    counts = df.where(F.col(input_col).isNotNull()).groupBy(input_col).agg(count_rows().alias("n"))
    return mapping.join(counts, input_col, "inner")


def with_state_index(df: DataFrame, model: StringIndexerModel, keep_null: bool = False) -> DataFrame:
    """Add loc_state; with keep_null, a NULL state stays NULL instead of the
    unknown-state index."""
    out = model.transform(df)
    if keep_null:
        out = out.withColumn("loc_state", F.when(F.col(model.getInputCol()).isNotNull(), F.col("loc_state")))
    return out


def feature_array(columns: list[str], name: str = "features"):
    return F.array(*[F.col(c).cast("double") for c in columns]).alias(name)


def refuse_outcomes(features: list[str]) -> None:
    bad = [c for c in features if c in OUTCOME_COLUMNS]
    if bad:
        raise ValueError(f"outcome columns cannot be model inputs: {bad}")


def model_inputs(
    df: DataFrame, features: list[str], key: str = "loan_identifier", label: str = "label", allow_outcomes=False
) -> DataFrame:
    """Select identity, label and the named inputs, refusing outcome columns."""
    if not allow_outcomes:
        refuse_outcomes(features)
    return df.select(key, label, *features)


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def holdout_flag(key: str = "loan_identifier", fraction: float = 0.8, seed: int = 200):
    """True for the fit part: a hash of seed and key, so the choice depends only
    on them and not on partitioning, row order or any outcome."""
    return key_share(key, seed) < F.lit(fraction)


def key_share(key: str = "loan_identifier", seed: int = 200):
    """A number from 0 to below 1 that depends only on seed and key."""
    hashed = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10)
    return hashed.cast("bigint") / F.lit(float(2**32))


def fold_of(key: str = "loan_identifier", folds: int = 5, seed: int = 200):
    """Number of the cross-validation fold; rows that share a key share a fold."""
    return F.floor(key_share(key, seed) * folds).cast("int")


def holdout_split(df: DataFrame, key: str = "loan_identifier", fraction: float = 0.8, seed: int = 200):
    """(fit, holdout) parts of `df`; rows sharing a key share a part."""
    flag = holdout_flag(key, fraction, seed)
    return df.where(flag), df.where(~flag)
