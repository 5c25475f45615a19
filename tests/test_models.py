"""Model fits obey their laws; the network learns and survives save and load."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanrisk.operators import network as nn
from loanrisk.plans import models


def test_fit_logistic_signs(spark, medium_dir):
    coef = {r.term: r.coefficient for r in models.fit_logistic(spark, medium_dir).collect()}
    assert set(coef) == {"intrate", "loanamt", "loan2val", "numborrowers", "creditscore", "loc_state", "intercept"}
    assert all(math.isfinite(v) for v in coef.values())
    assert coef["creditscore"] < 0 < coef["loan2val"]


def test_training_history(spark, medium_dir):
    rows = models.training_history(spark, medium_dir).collect()
    steps = [r.step for r in rows]
    assert steps == list(range(len(rows))) and 1 <= len(rows) <= 11
    assert all(math.isfinite(r.objective) and r.objective > 0 for r in rows)
    assert rows[-1].objective <= rows[0].objective


def test_train_logistic_report(spark, medium_dir):
    from loanrisk.operators import metrics

    scored = models.train_logistic_report(spark, medium_dir)
    rows = scored.collect()
    assert rows and all(0 < r.p < 1 and r.prediction == int(r.p > 0.5) for r in rows)
    assert metrics.area_under_roc(scored).first().auc >= 0.65


def test_train_logistic_error_report(spark, medium_dir):
    r = models.train_logistic_error_report(spark, medium_dir).first()
    assert 0 <= r.errors <= r.rows
    assert r.errors <= r.positives + 0.01 * r.rows


def test_save_and_reload_scores_match(spark, medium_dir):
    from loanrisk.operators import logistic

    reloaded = {r.loan_identifier: r.p for r in models.save_and_reload_model(spark, medium_dir).collect()}
    model = logistic.fit_logistic(models.train_rows(spark, medium_dir))
    before = {r.loan_identifier: r.p for r in logistic.score(model, models.test_rows(spark, medium_dir)).collect()}
    assert reloaded.keys() == before.keys() and reloaded
    assert all(0 < p < 1 for p in reloaded.values())
    assert max(abs(reloaded[k] - before[k]) for k in before) < 1e-12


def test_fit_network_history(spark, medium_dir):
    rows = models.fit_network(spark, medium_dir).collect()
    assert [r.epoch for r in rows] == list(range(1, 11))
    assert all(r.loss >= 0 and math.isfinite(r.loss) and 0 <= r.accuracy <= 1 for r in rows)
    assert rows[-1].loss <= rows[0].loss + 0.01
    net = models.load_network(spark, "network")
    assert net.sizes == [6, 16, 20, 20, 1] and net.features[0] == "channel"


def test_train_network_report_laws(spark, medium_dir):
    rows = {r.part: r for r in models.train_network_report(spark, medium_dir).collect()}
    assert set(rows) == {"fit", "holdout"}
    for r in rows.values():
        assert r.tn + r.fp + r.fn + r.tp == r.rows
    fit = rows["fit"]
    rate = (fit.fn + fit.tp) / fit.rows
    baseline = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert fit.loss <= baseline + 0.01
    assert rows["fit"].cutoff == 0.1 and rows["holdout"].cutoff == 0.07


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    net = nn.initial_network([3, 4, 1], seed=3, positive_rate=0.3, features=["a", "b", "c"])
    x = rng.normal(size=(8, 3))
    y = (rng.random(8) > 0.5).astype(float)

    def loss(vec):
        p = np.clip(net.with_flat(vec).forward(x), 1e-12, 1 - 1e-12)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    flat = net.flat()
    grad = np.concatenate(nn._gradients(net, x, y))
    eps = 1e-6
    for k in range(len(flat)):
        d = np.zeros_like(flat)
        d[k] = eps
        assert abs((loss(flat + d) - loss(flat - d)) / (2 * eps) - grad[k]) < 1e-6


def test_network_learns_xor_that_a_linear_score_cannot(spark):
    # Made-up XOR points: no linear score separates them.
    rng = np.random.default_rng(5)
    pts = rng.integers(0, 2, size=(800, 2)).astype(float)
    y = np.logical_xor(pts[:, 0] > 0.5, pts[:, 1] > 0.5).astype(int)
    df = spark.createDataFrame(
        [(str(i), int(t), float(a), float(b)) for i, (t, (a, b)) in enumerate(zip(y, pts))],
        "loan_identifier string, label int, a double, b double",
    )
    result = nn.fit_network(
        df, ["a", "b"], hidden=(16,), epochs=30, batch_size=16, seed=3,
        adam=nn.AdamSettings(learning_rate=0.01), rows_per_partition=400,
    )
    assert result.history[-1][2] == 1.0


@pytest.mark.parametrize("name", ["channel"])
def test_outcome_columns_refused(spark, small_dir, name):
    with pytest.raises(ValueError):
        nn.fit_network(models.train_rows(spark, small_dir), ["fcl_costs", name])


def test_network_with_costs_report(spark, small_dir):
    rows = {r.part: r for r in models.train_network_with_costs(spark, small_dir).collect()}
    assert set(rows) == {"fit", "holdout"}
    for r in rows.values():
        assert r.cutoff == 0.65 and r.tn + r.fp + r.fn + r.tp == r.rows
        assert 0 <= r.accuracy <= 1 and r.loss >= 0
