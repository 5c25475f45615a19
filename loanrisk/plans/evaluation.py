"""Evaluation jobs over a fixed-coefficient score of the labelled loans.

The fixed score stands in for a fitted model, so every metric can be checked
exactly; the same operators evaluate the fitted regression and the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import probability
from loanrisk.operators import metrics, prepare
from loanrisk.plans.preparation import LABELLED_LOANS_SQL, labelled_rows, materialized_labelled_rows

# Fixed linear score: intercept and coefficients of loan-to-value and credit score.
FIXED_INTERCEPT = 3.0
FIXED_COEFFICIENTS = {"loan2val": 4.0, "creditscore": -8.0}

# Reference SQL (DuckDB dialect, tables registered as views under their names).
FIXED_SCORE_SQL = f"""
SELECT loan_identifier, label, p, (CASE WHEN p > 0.5 THEN 1 ELSE 0 END)::INTEGER AS prediction
FROM (SELECT *, 1.0 / (1.0 + exp(-(3.0 + 4.0 * loan2val - 8.0 * creditscore))) AS p FROM ({LABELLED_LOANS_SQL}))
"""

_SCORE_COUNTS = f"""
s AS ({FIXED_SCORE_SQL}),
c AS (SELECT p AS t, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY p)
"""

ROC_CURVE_SQL = f"""
WITH {_SCORE_COUNTS},
tot AS (SELECT SUM(pos) AS np, SUM(neg) AS nn FROM c)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT t, CASE WHEN nn > 0 THEN (SUM(neg) OVER w)::DOUBLE / nn END,
  CASE WHEN np > 0 THEN (SUM(pos) OVER w)::DOUBLE / np END
FROM c, tot WINDOW w AS (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

AREA_UNDER_ROC_SQL = f"""
WITH {_SCORE_COUNTS},
r AS (SELECT *, COALESCE(SUM(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS pos_above FROM c)
SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(neg * (pos_above + pos / 2.0)) / (SUM(pos)::DOUBLE * SUM(neg)) END AS auc,
  SUM(pos)::BIGINT AS positives, SUM(neg)::BIGINT AS negatives
FROM r
"""

CONFUSION_COUNTS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
  COUNT(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
  COUNT(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
  COUNT(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp
FROM ({FIXED_SCORE_SQL})
"""

ERROR_COUNT_SQL = f"""
SELECT COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE label <> prediction)::BIGINT AS errors
FROM ({FIXED_SCORE_SQL})
"""

LOSS_AND_ACCURACY_SQL = f"""
SELECT split, COUNT(*)::BIGINT AS rows,
  AVG(-(label * ln(q) + (1 - label) * ln(1 - q))) AS loss,
  AVG(CASE WHEN (p > 0.5)::INTEGER = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (SELECT *, least(greatest(p, 1e-7), 1 - 1e-7) AS q,
        CASE WHEN right(loan_identifier, 1) IN ('1','2','4','5','9') THEN 'train'
             WHEN right(loan_identifier, 1) IN ('0','7') THEN 'test' END AS split
      FROM ({FIXED_SCORE_SQL}))
WHERE split IS NOT NULL GROUP BY split
"""

CONFUSION_AT_THRESHOLDS_SQL = f"""
SELECT t AS threshold,
  COUNT(*) FILTER (WHERE label = 0 AND NOT p > t)::BIGINT AS tn,
  COUNT(*) FILTER (WHERE label = 0 AND p > t)::BIGINT AS fp,
  COUNT(*) FILTER (WHERE label = 1 AND NOT p > t)::BIGINT AS fn,
  COUNT(*) FILTER (WHERE label = 1 AND p > t)::BIGINT AS tp
FROM ({FIXED_SCORE_SQL}), (VALUES (0.07::DOUBLE), (0.1::DOUBLE), (0.65::DOUBLE)) v(t)
GROUP BY t
"""


def fixed_score(labelled: DataFrame) -> DataFrame:
    """Probability from the fixed linear score and the class at 0.5."""
    z = F.lit(FIXED_INTERCEPT)
    for column, coefficient in FIXED_COEFFICIENTS.items():
        z = z + F.lit(coefficient) * F.col(column)
    return labelled.select(
        "loan_identifier",
        "label",
        probability(z).alias("p"),
    ).withColumn("prediction", metrics.predicted("p", 0.5))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled loans scored by the fixed-coefficient logistic model."""
    return fixed_score(labelled_rows(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    # Ranking reads the scores twice (sketch, then totals), so the labelled rows are materialised.
    return metrics.roc_curve(fixed_score(materialized_labelled_rows(spark, data_dir)))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.area_under_roc(fixed_score(materialized_labelled_rows(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(score_logistic(spark, data_dir))


def error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_count(score_logistic(spark, data_dir))


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and accuracy of the fixed score on the train and test splits."""
    scored = score_logistic(spark, data_dir).withColumn("split", prepare.split_name())
    return metrics.loss_and_accuracy(scored.where(F.col("split").isNotNull()), by="split")


def confusion_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_at_thresholds(score_logistic(spark, data_dir))
