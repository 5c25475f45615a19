"""Exploration and feature jobs over the labelled table: profiles, correlations,
pair-plot numbers, quantiles, the state index and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import features as feat
from loanrisk.operators import prepare, profile
from loanrisk.plans.preparation import LABELLED_LOANS_SQL, labelled_rows, materialized_labelled_rows
from loanrisk.sources import tables

PROFILE_NUMERIC = ["label", "channel", "intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "fcl_costs"]
PROFILE_TEXT = ["loan_identifier", "seller_name", "property_state", "origination_date"]
CORRELATION_COLUMNS = ["label", "channel", "intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "loc_state"]
PAIR_PLOT_COLUMNS = ["channel", "intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "fcl_costs"]
PAIR_PLOT_BELOW = 0.8
QUANTILE_COLUMNS = ["channel", "intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "fcl_costs"]
FEATURE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
COST_QUANTILES = (0.5, 0.9, 0.99)

# Reference SQL (DuckDB dialect, tables registered as views under their names).
_STATE_INDEX_CTE = f"""
l AS ({LABELLED_LOANS_SQL}),
idx AS (
  SELECT property_state, n,
    (row_number() OVER (ORDER BY n DESC, property_state COLLATE "binary") - 1)::DOUBLE AS loc_state
  FROM (SELECT property_state, COUNT(*)::BIGINT AS n FROM l WHERE property_state IS NOT NULL GROUP BY 1))
"""

STATE_INDEX_SQL = f"WITH {_STATE_INDEX_CTE} SELECT property_state, loc_state, n FROM idx"

ASSEMBLED_FEATURES_SQL = f"""
WITH {_STATE_INDEX_CTE}
SELECT l.loan_identifier, l.label,
  [l.intrate, l.loanamt, l.loan2val, l.numborrowers, l.creditscore,
   COALESCE(idx.loc_state, (SELECT COUNT(*) FROM idx)::DOUBLE)] AS features
FROM l LEFT JOIN idx ON l.property_state = idx.property_state
WHERE l.intrate IS NOT NULL AND l.loanamt IS NOT NULL
"""

MODEL_INPUT_COLUMNS_SQL = f"""
SELECT loan_identifier, label, channel, intrate, loanamt, loan2val, numborrowers, creditscore
FROM ({LABELLED_LOANS_SQL})
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT loan_identifier, label,
  CASE WHEN ('0x' || substr(md5('200:' || loan_identifier), 1, 8))::UBIGINT / 4294967296.0 < 0.8 THEN 'fit' ELSE 'holdout' END AS part
FROM ({LABELLED_LOANS_SQL})
WHERE right(loan_identifier, 1) IN ('1','2','4','5','9')
  AND channel IS NOT NULL AND intrate IS NOT NULL AND loanamt IS NOT NULL
  AND loan2val IS NOT NULL AND numborrowers IS NOT NULL AND creditscore IS NOT NULL
"""

_CORR_CASE = "CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 " \
    "THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"

CORRELATION_MATRIX_SQL = f"""
WITH {_STATE_INDEX_CTE},
f AS (SELECT l.*, idx.loc_state FROM l LEFT JOIN idx ON l.property_state = idx.property_state)
""" + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, {_CORR_CASE.format(x=x + '::DOUBLE', y=y + '::DOUBLE')} AS r FROM f"
    for x in CORRELATION_COLUMNS
    for y in CORRELATION_COLUMNS
)

_PAIR_BOUNDS = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in PAIR_PLOT_COLUMNS)
_PAIR_INPUT = f"""
e AS (SELECT * FROM ({LABELLED_LOANS_SQL}) WHERE fcl_costs < 0.8),
b AS (SELECT {_PAIR_BOUNDS} FROM e),
binned AS (SELECT e.seller_name, {", ".join(
    f"CASE WHEN e.{c} IS NULL THEN NULL WHEN b.hi_{c} = b.lo_{c} THEN 1 "
    f"ELSE least(floor(20 * (e.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c})) + 1, 20)::INTEGER END AS {c}"
    for c in PAIR_PLOT_COLUMNS)} FROM e, b)
"""

GROUPED_HISTOGRAMS_SQL = f"WITH {_PAIR_INPUT} " + " UNION ALL ".join(
    f"SELECT seller_name, '{c}' AS column_name, {c} AS bin, COUNT(*)::BIGINT AS n FROM binned "
    f"WHERE {c} IS NOT NULL GROUP BY seller_name, {c}"
    for c in PAIR_PLOT_COLUMNS
)

PAIR_DENSITY_SQL = f"WITH {_PAIR_INPUT} " + " UNION ALL ".join(
    f"SELECT seller_name, '{x}' AS x, '{y}' AS y, {x} AS x_bin, {y} AS y_bin, COUNT(*)::BIGINT AS n FROM binned "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY seller_name, {x}, {y}"
    for i, x in enumerate(PAIR_PLOT_COLUMNS)
    for y in PAIR_PLOT_COLUMNS[i + 1 :]
)

DESCRIBE_COLUMNS_SQL = f"WITH l AS ({LABELLED_LOANS_SQL}) " + " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS count, AVG({c}::DOUBLE) AS mean, "
        f"STDDEV_SAMP({c}::DOUBLE) AS std, MIN({c}::DOUBLE) AS min, "
        f"QUANTILE_CONT({c}::DOUBLE, 0.25) AS q25, QUANTILE_CONT({c}::DOUBLE, 0.5) AS q50, "
        f"QUANTILE_CONT({c}::DOUBLE, 0.75) AS q75, MAX({c}::DOUBLE) AS max, NULL::BIGINT AS distinct_count, "
        f"NULL::VARCHAR AS top, NULL::BIGINT AS top_freq FROM l"
        for c in PROFILE_NUMERIC
    ]
    + [
        f"SELECT '{c}', (SELECT COUNT({c}) FROM l)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
        f"(SELECT COUNT(DISTINCT {c}) FROM l)::BIGINT, "
        f"(SELECT v FROM (SELECT {c} AS v, COUNT(*) AS k FROM l WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY k DESC, v COLLATE \"binary\" LIMIT 1), "
        f"(SELECT COUNT(*) FROM l WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1)::BIGINT"
        for c in PROFILE_TEXT
    ]
)


def _labelled_with_index(spark: SparkSession, data_dir: str):
    labelled = materialized_labelled_rows(spark, data_dir)
    model = feat.fit_state_index(labelled)
    return labelled, model


def index_property_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property state's numeric index (by descending frequency) and count."""
    labelled, model = _labelled_with_index(spark, data_dir)
    return feat.state_index_table(labelled, model)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six regression inputs of each labelled loan as one ordered array."""
    labelled, model = _labelled_with_index(spark, data_dir)
    indexed = feat.with_state_index(labelled, model)
    rows = indexed.where(F.col("intrate").isNotNull() & F.col("loanamt").isNotNull())
    return rows.select("loan_identifier", "label", feat.feature_array(feat.REGRESSION_FEATURES))


def model_input_columns(spark: SparkSession, data_dir: str, inputs=feat.NETWORK_FEATURES) -> DataFrame:
    """Identity, label and the named network inputs; outcome columns are refused."""
    return feat.model_inputs(labelled_rows(spark, data_dir), list(inputs))


def complete_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = prepare.split_by_last_digit(labelled_rows(spark, data_dir))
    return feat.complete_rows(train, feat.NETWORK_FEATURES)


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 200) -> DataFrame:
    """Seeded fit/holdout assignment of the complete train rows."""
    rows = complete_train_rows(spark, data_dir)
    part = F.when(feat.holdout_flag("loan_identifier", fraction, seed), F.lit("fit")).otherwise(F.lit("holdout"))
    return rows.select("loan_identifier", "label", part.alias("part"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every labelled column."""
    return profile.describe_columns(materialized_labelled_rows(spark, data_dir), PROFILE_NUMERIC, PROFILE_TEXT)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of network-frame columns."""
    labelled, model = _labelled_with_index(spark, data_dir)
    indexed = feat.with_state_index(labelled, model, keep_null=True)
    return profile.correlation_matrix(indexed, CORRELATION_COLUMNS)


def _pair_plot_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialized_labelled_rows(spark, data_dir).where(F.col("fcl_costs") < F.lit(PAIR_PLOT_BELOW))


def pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """2-D bin counts per seller for every pair of the pair-plot columns."""
    return profile.pair_density(_pair_plot_input(spark, data_dir), PAIR_PLOT_COLUMNS, "seller_name", bins)


def grouped_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Per-seller histogram of each pair-plot column."""
    return profile.grouped_histograms(_pair_plot_input(spark, data_dir), PAIR_PLOT_COLUMNS, "seller_name", bins)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles of the numeric labelled columns."""
    return profile.approx_quantiles(labelled_rows(spark, data_dir), QUANTILE_COLUMNS, FEATURE_QUANTILES)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles of the positive per-loan cost totals."""
    totals = prepare.loan_cost_totals(tables.performance(spark, data_dir)).where(F.col("fcl_cost_total") > 0)
    out = profile.approx_quantiles(totals, ["fcl_cost_total"], COST_QUANTILES)
    return out.select("q", "value")

