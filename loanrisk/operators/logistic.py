"""Binary logistic regression on Spark ML: state index, feature vector and a
regularised fit in one PipelineModel, which saves and loads as a unit with its
feature names, order and state labels."""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import FEATURE_DIVISORS
from loanrisk.operators.features import REGRESSION_FEATURES, refuse_outcomes, state_indexer


def logistic_pipeline(features=REGRESSION_FEATURES, max_iter: int = 10, reg_param: float = 0.3) -> Pipeline:
    refuse_outcomes(features)
    stages = []
    if "loc_state" in features:
        stages.append(state_indexer())
    stages.append(VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"))
    stages.append(LogisticRegression(maxIter=max_iter, regParam=reg_param, featuresCol="features", labelCol="label"))
    return Pipeline(stages=stages)


def fit_rows(df: DataFrame, features=REGRESSION_FEATURES) -> DataFrame:
    """Rows usable by the fit: every input other than the state present."""
    cond = F.lit(True)
    for c in features:
        if c != "loc_state":
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_logistic(df: DataFrame, features=REGRESSION_FEATURES, max_iter: int = 10, reg_param: float = 0.3):
    """Fit the pipeline; the rows are cached for the optimiser's passes and released after."""
    stages = logistic_pipeline(features, max_iter, reg_param).getStages()
    if "loc_state" in features:  # states are counted over all rows, those the fit leaves out included
        stages[0] = stages[0].fit(df)
    rows = fit_rows(df, features).withColumn("label", F.col("label").cast("double")).persist()
    try:
        model = Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()
    return model


def fit_penalties(df: DataFrame, penalties: list[float], features=REGRESSION_FEATURES, max_iter: int = 10) -> list[PipelineModel]:
    """One model for each penalty. They share the state index and the assembled rows, which are read once for all."""
    indexer, assembler, regression = logistic_pipeline(features, max_iter).getStages()
    ready = [indexer.fit(df), assembler]
    rows = PipelineModel(ready).transform(fit_rows(df, features))
    rows = rows.select(F.col("label").cast("double").alias("label"), "features").persist()
    try:
        return [PipelineModel([*ready, regression.copy({regression.regParam: p}).fit(rows)]) for p in penalties]
    finally:
        rows.unpersist()


def score_together(models: list[PipelineModel], df: DataFrame, features=REGRESSION_FEATURES) -> DataFrame:
    """Add `scores`, the probability of label 1 by each of the models of `fit_penalties`, in one pass."""
    out = PipelineModel(models[0].stages[:-1]).transform(fit_rows(df, features))
    for i, model in enumerate(models):
        regression = regression_stage(model).copy().setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"_p{i}")
        out = regression.transform(out)
    return out.withColumn("scores", F.array(*[vector_to_array(f"_p{i}")[1] for i in range(len(models))]))


def regression_stage(model: PipelineModel):
    return model.stages[-1]


def coefficients(model: PipelineModel, features=REGRESSION_FEATURES) -> list[tuple[str, float]]:
    lr = regression_stage(model)
    return list(zip(features, [float(c) for c in lr.coefficients])) + [("intercept", float(lr.intercept))]


def objective_history(model: PipelineModel) -> list[float]:
    """Objective per optimiser iteration, captured from the fit's summary."""
    lr = regression_stage(model)
    return [float(v) for v in lr.summary.objectiveHistory] if lr.hasSummary else []


def score(model: PipelineModel, df: DataFrame, features=REGRESSION_FEATURES, cutoff: float = 0.5) -> DataFrame:
    """Probability of label 1 and the class at the cut-off."""
    out = model.transform(fit_rows(df, features))
    p = vector_to_array("probability")[1]
    return out.withColumn("p", p).withColumn("prediction", (F.col("p") > F.lit(cutoff)).cast("int"))


def save(model: PipelineModel, path: str, features=REGRESSION_FEATURES) -> None:
    """Save the pipeline and, beside it, the feature list with its divisors."""
    model.write().overwrite().save(path)
    spec = {
        "features": list(features),
        "divisors": {f: FEATURE_DIVISORS[f][1] for f in features if f in FEATURE_DIVISORS},
        "state_labels": list(model.stages[0].labelsArray[0]) if "loc_state" in features else [],
    }
    _write_spec(path, spec)


def _write_spec(path: str, spec: dict) -> None:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "feature_spec")
    )


def load(path: str) -> tuple[PipelineModel, dict]:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    spec = json.loads(spark.read.text(os.path.join(path, "feature_spec")).first()[0])
    return PipelineModel.load(path), spec
