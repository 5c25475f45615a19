"""Model jobs: fit, report, save and reload the logistic regression and the network.

Models are fitted on the train split only. Reports that go with a fit (the
objective per iteration, ROC, area, confusion counts, per-epoch loss) are
written as tables next to the job's main result. Models are saved under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import cross_entropy
from loanrisk.operators import features as feat
from loanrisk.operators import logistic, metrics, prepare
from loanrisk.operators import network as nn
from loanrisk.operators.common import count_rows
from loanrisk.plans.preparation import labelled_rows, materialized_labelled_rows
from loanrisk.session import shared_path
from loanrisk.sources.sinks import replace_table, write_parquet
from loanrisk.sources.staging import staged

STRONG_PENALTY = 0.3
WEAK_PENALTY = 0.01
# Penalties that cross-validation chooses from, and its number of folds.
PENALTIES = [0.001, 0.01, 0.1, 0.3, 1.0]
PENALTY_FOLDS = 5
MAX_ITERATIONS = 10
NETWORK_HIDDEN = (16, 20, 20)
NETWORK_EPOCHS = 10
NETWORK_BATCH = 32
HOLDOUT_FRACTION = 0.8
HOLDOUT_SEED = 200
# Cut-offs applied to the fit part and to the holdout when reporting the network.
FIT_CUTOFF = 0.1
HOLDOUT_CUTOFF = 0.07
# Alternate network: the scaled cost total as a seventh input (it leaks the label).
COST_NETWORK_FEATURES = [*feat.NETWORK_FEATURES, "fcl_costs"]
COST_NETWORK_HIDDEN = (16, 20)
COST_NETWORK_EPOCHS = 50
COST_NETWORK_CUTOFF = 0.65


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Fits, index and reports read the train rows many times: materialise them once.
    train, _ = prepare.split_by_last_digit(materialized_labelled_rows(spark, data_dir))
    return train


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = prepare.split_by_last_digit(labelled_rows(spark, data_dir))
    return test


def model_path(spark: SparkSession, name: str) -> str:
    return shared_path(spark, "models", name)


# --- logistic regression ------------------------------------------------------


def fit_logistic(spark: SparkSession, data_dir: str, reg_param: float = STRONG_PENALTY) -> DataFrame:
    """Coefficients of the regression fitted on the train split, by feature."""
    model = logistic.fit_logistic(train_rows(spark, data_dir), max_iter=MAX_ITERATIONS, reg_param=reg_param)
    return spark.createDataFrame(logistic.coefficients(model), "term string, coefficient double")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value after each optimiser iteration of the regression fit."""
    model = logistic.fit_logistic(train_rows(spark, data_dir), max_iter=MAX_ITERATIONS, reg_param=STRONG_PENALTY)
    history = logistic.objective_history(model)
    return spark.createDataFrame(list(enumerate(history)), "step int, objective double")


def train_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split, score it in-sample and write the fit's reports."""
    train = train_rows(spark, data_dir)
    model = logistic.fit_logistic(train, max_iter=MAX_ITERATIONS, reg_param=STRONG_PENALTY)
    scored = replace_table(
        logistic.score(model, train).select("loan_identifier", F.col("label").cast("int"), "p", "prediction"),
        "logistic_train_scores",
    )
    replace_table(
        spark.createDataFrame(list(enumerate(logistic.objective_history(model))), "step int, objective double"),
        "logistic_objective_history",
    )
    replace_table(metrics.roc_curve(scored), "logistic_roc_curve")
    replace_table(metrics.area_under_roc(scored), "logistic_area_under_roc")
    replace_table(metrics.confusion_counts(scored), "logistic_confusion_counts")
    logistic.save(model, model_path(spark, "logistic"))
    return scored


def train_logistic_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weaker-penalty fit: fitted rows, misclassified rows and positives."""
    train = train_rows(spark, data_dir)
    model = logistic.fit_logistic(train, max_iter=MAX_ITERATIONS, reg_param=WEAK_PENALTY)
    scored = replace_table(
        logistic.score(model, train).select("loan_identifier", F.col("label").cast("int"), "p", "prediction"),
        "logistic_weak_penalty_scores",
    )
    replace_table(metrics.area_under_roc(scored), "logistic_weak_penalty_area_under_roc")
    return scored.agg(
        count_rows().alias("rows"),
        F.count_if(F.col("prediction") != F.col("label")).alias("errors"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted regression, load it back as a new model and score the test split."""
    model = logistic.fit_logistic(train_rows(spark, data_dir), max_iter=MAX_ITERATIONS, reg_param=STRONG_PENALTY)
    path = model_path(spark, "logistic_saved")
    logistic.save(model, path)
    loaded, spec = logistic.load(path)
    scored = logistic.score(loaded, test_rows(spark, data_dir), features=spec["features"])
    return scored.select("loan_identifier", F.col("label").cast("int"), "p")


def cross_validated_areas(rows: DataFrame, penalties: list[float], folds: int, seed: int) -> DataFrame:
    """Area under the ROC of each `penalty` on each `fold`, scored by models that never saw the fold.

    The state index belongs to the model, so it is fitted without the fold as well. Folds run side
    by side, and all scores are ranked together in one pass.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("fold", feat.fold_of("loan_identifier", folds, seed))
    found = [r["fold"] for r in rows.select("fold").distinct().collect()]
    if len(found) < 2:
        return spark.createDataFrame([], "penalty double, fold int, auc double")

    def scores(fold: int) -> DataFrame:
        models = logistic.fit_penalties(rows.where(F.col("fold") != fold), penalties, max_iter=MAX_ITERATIONS)
        scored = logistic.score_together(models, rows.where(F.col("fold") == fold))
        pairs = F.arrays_zip(F.array(*map(F.lit, penalties)).alias("penalty"), F.col("scores").alias("p"))
        return scored.select("fold", "label", F.inline(pairs).alias("penalty", "p"))

    with ThreadPool(len(found)) as pool:
        scored = pool.map(inheritable_thread_target(spark)(scores), found)
    together = staged(reduce(DataFrame.unionByName, scored), "cross-validation-scores")
    return metrics.area_under_roc(together, by=["penalty", "fold"]).select("penalty", "fold", "auc")


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the regression's penalty by cross-validation, then fit it on all rows and save the model.

    The greatest mean area over the folds wins, the greater penalty among equals. Where no fold
    holds both classes there is nothing to compare, and the usual penalty stays.
    """
    rows = logistic.fit_rows(train_rows(spark, data_dir))
    areas = cross_validated_areas(rows, PENALTIES, PENALTY_FOLDS, HOLDOUT_SEED)
    means = {r["penalty"]: r["auc"] for r in areas.groupBy("penalty").agg(F.avg("auc").alias("auc")).collect()}
    known = [(auc, penalty) for penalty, auc in means.items() if auc is not None]
    chosen = max(known)[1] if known else STRONG_PENALTY
    total, positives = rows.agg(count_rows(), F.count_if(F.col("label") == 1)).first()
    if total:
        model = logistic.fit_logistic(rows, max_iter=MAX_ITERATIONS, reg_param=chosen)
        logistic.save(model, model_path(spark, "logistic_tuned"))
    found = [(penalty, total, positives, means.get(penalty), penalty == chosen) for penalty in PENALTIES]
    return spark.createDataFrame(found, "penalty double, rows bigint, positives bigint, mean_auc double, chosen boolean")


# --- network ------------------------------------------------------------------


def network_parts(spark: SparkSession, data_dir: str, features=feat.NETWORK_FEATURES):
    """(fit, holdout) parts of the train rows with every input present."""
    rows = feat.complete_rows(train_rows(spark, data_dir), list(features))
    return feat.holdout_split(rows, "loan_identifier", HOLDOUT_FRACTION, HOLDOUT_SEED)


def save_network(spark: SparkSession, net: nn.Network, name: str) -> DataFrame:
    """Write the weights and the feature order (with divisors) as Parquet."""
    from loanrisk.functions.columns import FEATURE_DIVISORS

    path = model_path(spark, name)
    spec = spark.createDataFrame(
        [(i, f, FEATURE_DIVISORS.get(f, (None, None))[1]) for i, f in enumerate(net.features)],
        "position int, feature string, divisor double",
    )
    write_parquet(spec, f"{path}/features")
    return write_parquet(nn.network_table(spark, net), f"{path}/weights")


def load_network(spark: SparkSession, name: str) -> nn.Network:
    path = model_path(spark, name)
    features = [r.feature for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    return nn.network_from_table(spark.read.parquet(f"{path}/weights"), features)


def _history_frame(spark: SparkSession, history) -> DataFrame:
    return spark.createDataFrame(history, "epoch int, loss double, accuracy double")


def fit_network(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train the 6-16-20-20-1 network on the fit part; loss and accuracy per epoch."""
    fit, _ = network_parts(spark, data_dir)
    result = nn.fit_network(fit, feat.NETWORK_FEATURES, NETWORK_HIDDEN, NETWORK_EPOCHS, NETWORK_BATCH, seed=seed)
    save_network(spark, result.network, "network")
    return _history_frame(spark, result.history)


def _network_report(fit: DataFrame, holdout: DataFrame, net: nn.Network, cutoffs: dict[str, float]) -> DataFrame:
    """Confusion, loss and accuracy of each part at its cut-off; a part without rows has counts of 0."""
    reports = []
    for part, rows in (("fit", fit), ("holdout", holdout)):
        scored = nn.score(rows.select("label", *net.features), net)
        hit, y = F.col("p") > F.lit(cutoffs[part]), F.col("label")
        reports.append(
            scored.agg(
                F.lit(part).alias("part"),
                F.lit(cutoffs[part]).alias("cutoff"),
                count_rows().alias("rows"),
                F.count_if((y == 0) & ~hit).alias("tn"),
                F.count_if((y == 0) & hit).alias("fp"),
                F.count_if((y == 1) & ~hit).alias("fn"),
                F.count_if((y == 1) & hit).alias("tp"),
                F.avg(cross_entropy("label", "p")).alias("loss"),
                F.avg(((F.col("p") > 0.5).cast("int") == y).cast("double")).alias("accuracy"),
            )
        )
    return reports[0].unionByName(reports[1])


def train_network_report(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train on the fit part, report both parts at their cut-offs and save the network."""
    fit, holdout = network_parts(spark, data_dir)
    result = nn.fit_network(fit, feat.NETWORK_FEATURES, NETWORK_HIDDEN, NETWORK_EPOCHS, NETWORK_BATCH, seed=seed)
    replace_table(_history_frame(spark, result.history), "network_training_history")
    save_network(spark, result.network, "network")
    return _network_report(fit, holdout, result.network, {"fit": FIT_CUTOFF, "holdout": HOLDOUT_CUTOFF})


def score_with_trained_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the network, load it again and score the complete test rows with it."""
    train_network_report(spark, data_dir)
    net = load_network(spark, "network")
    rows = feat.complete_rows(test_rows(spark, data_dir), net.features)
    return nn.score(rows.select("loan_identifier", "label", *net.features), net).select("loan_identifier", "label", "p")


def train_network_with_costs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Alternate run with the cost total as an input: 7-16-20-1, 50 epochs,
    cut-off 0.65, not saved. The cost total determines the label, so this
    configuration shows what a leaked outcome does to the scores."""
    fit, holdout = network_parts(spark, data_dir, COST_NETWORK_FEATURES)
    result = nn.fit_network(
        fit, COST_NETWORK_FEATURES, COST_NETWORK_HIDDEN, COST_NETWORK_EPOCHS, NETWORK_BATCH, seed=seed,
        allow_outcomes=True,
    )
    cut = {"fit": COST_NETWORK_CUTOFF, "holdout": COST_NETWORK_CUTOFF}
    return _network_report(fit, holdout, result.network, cut)


def compare_models_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, loss and errors of both regressions and the network on the test rows, which none of them has seen.

    All are judged on the same rows, repeats counted. States that no train row has are scored as unknown.
    """
    train, test = prepare.split_by_last_digit(materialized_labelled_rows(spark, data_dir))
    test = feat.complete_rows(test, [*feat.NETWORK_FEATURES])
    scored = []
    for penalty in (STRONG_PENALTY, WEAK_PENALTY):
        model = logistic.fit_logistic(train, max_iter=MAX_ITERATIONS, reg_param=penalty)
        scored.append(logistic.score(model, test).select(F.lit(f"logistic_{penalty}").alias("model"), "label", "p"))
    fit, _ = feat.holdout_split(feat.complete_rows(train, feat.NETWORK_FEATURES), "loan_identifier", HOLDOUT_FRACTION, HOLDOUT_SEED)
    net = nn.fit_network(fit, feat.NETWORK_FEATURES, NETWORK_HIDDEN, NETWORK_EPOCHS, NETWORK_BATCH).network
    scored.append(nn.score(test.select("label", *net.features), net).select(F.lit("network").alias("model"), "label", "p"))
    together = staged(reduce(DataFrame.unionByName, scored), "test-scores")
    counts = together.groupBy("model").agg(
        count_rows().alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(cross_entropy("label", "p")).alias("loss"),
        F.count_if((F.col("p") > 0.5).cast("int") != F.col("label")).alias("errors"),
    )
    areas = metrics.area_under_roc(together, by=["model"]).select("model", "auc")
    return counts.join(areas, "model").select("model", "rows", "positives", "auc", "loss", "errors")
