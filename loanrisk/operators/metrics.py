"""Evaluation of any scored table with a label column and a score column.

All metrics are aggregations over the scored rows. The exact ROC curve and its
area need running totals over the scores, which `ranking.running_totals`
computes without sending all scores to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import cross_entropy
from loanrisk.operators.common import count_rows
from loanrisk.operators.ranking import DEFAULT_BUCKETS, running_totals

# Cut-offs at which the models are evaluated and decisions are made.
EVALUATION_CUTOFFS = (0.07, 0.1, 0.65)


def predicted(p: str = "p", cutoff: float = 0.5):
    """Class 1 when the score is strictly above the cut-off."""
    return (F.col(p) > F.lit(cutoff)).cast("int")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, yhat = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
    )


def error_count(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.agg(
        count_rows().alias("rows"),
        F.count_if(~F.col(label).eqNullSafe(F.col(prediction))).alias("errors"),
    )


def confusion_at_thresholds(
    scored: DataFrame, thresholds=EVALUATION_CUTOFFS, label: str = "label", p: str = "p"
) -> DataFrame:
    """Confusion counts of `p > t` for every cut-off, in one pass over the rows."""
    y = F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col(p) > F.lit(float(t))
        aggs += [
            F.count_if((y == 0) & ~hit).alias(f"tn{i}"),
            F.count_if((y == 0) & hit).alias(f"fp{i}"),
            F.count_if((y == 1) & ~hit).alias(f"fn{i}"),
            F.count_if((y == 1) & hit).alias(f"tp{i}"),
        ]
    counts = scored.agg(*aggs)
    cells = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tn{i}").alias("tn"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
            F.col(f"tp{i}").alias("tp"),
        )
        for i, t in enumerate(thresholds)
    ]
    return counts.select(F.inline(F.array(*cells)))


def loss_and_accuracy(scored: DataFrame, by: str | None = None, label: str = "label", p: str = "p") -> DataFrame:
    """Mean clipped cross-entropy and accuracy at 0.5, overall or per group."""
    aggs = [
        count_rows().alias("rows"),
        F.avg(cross_entropy(label, p)).alias("loss"),
        F.avg((predicted(p, 0.5) == F.col(label)).cast("double")).alias("accuracy"),
    ]
    return scored.groupBy(by).agg(*aggs) if by else scored.agg(*aggs)


def distribution_distance(values: DataFrame, by: str, side: str, value: str = "value", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Greatest distance between the cumulative distributions of two sides, for each group.

    `side` is true for the one side's rows and false for the other's; NULL values count for
    neither. The shares of both sides at or below a number are compared at every number that
    occurs (the two-sample Kolmogorov-Smirnov statistic). `distance` is NULL where a side has no value.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(by, value)
    counts = counts.agg(F.count_if(F.col(side)).alias("one"), F.count_if(~F.col(side)).alias("other"))
    ranked = running_totals(counts, value, ["one", "other"], [by], buckets)
    share, rest = (F.try_divide((F.col(f"{c}_before") + F.col(c)).cast("double"), F.col(f"{c}_total")) for c in ("one", "other"))
    return ranked.groupBy(by).agg(F.max(F.abs(share - rest)).alias("distance"))


def _score_counts(scored: DataFrame, label: str, p: str, by: list[str]) -> DataFrame:
    """Positives and negatives per distinct score, with a descending order key."""
    return (
        scored.where(F.col(p).isNotNull())
        .groupBy(*by, F.col(p).alias("t"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
        )
        .withColumn("_desc", -F.col("t"))
    )


def roc_curve(scored: DataFrame, label: str = "label", p: str = "p", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC: one point per distinct score t, with rates of `p >= t`, plus (0, 0)."""
    ranked = running_totals(_score_counts(scored, label, p, []), "_desc", ["pos", "neg"], buckets=buckets)
    points = ranked.select(
        F.col("t").alias("threshold"),
        F.try_divide((F.col("neg_before") + F.col("neg")).cast("double"), F.col("neg_total")).alias("fpr"),
        F.try_divide((F.col("pos_before") + F.col("pos")).cast("double"), F.col("pos_total")).alias("tpr"),
    )
    spark = scored.sparkSession
    origin = spark.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def area_under_roc(
    scored: DataFrame, label: str = "label", p: str = "p", buckets: int = DEFAULT_BUCKETS, by: list[str] | None = None
) -> DataFrame:
    """Exact trapezoidal area under the ROC curve (ties count one half), overall or for each group `by` few columns."""
    by = by or []
    ranked = running_totals(_score_counts(scored, label, p, by), "_desc", ["pos", "neg"], by, buckets)
    # Each score's negatives rank below the positives of higher scores and
    # half of the positives of the same score.
    area = ranked.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("pos_before") + F.col("pos") / 2.0)).alias("a"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return area.select(
        *by,
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("a") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )
