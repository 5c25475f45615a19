"""Metrics and network scoring agree with reference SQL and brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import assert_matches_sql, data_root

from loanrisk.operators import metrics
from loanrisk.plans import deployment as dep
from loanrisk.plans import evaluation as ev

CASES = [
    (ev.score_logistic, ev.FIXED_SCORE_SQL),
    (ev.roc_curve, ev.ROC_CURVE_SQL),
    (ev.area_under_roc, ev.AREA_UNDER_ROC_SQL),
    (ev.confusion_counts, ev.CONFUSION_COUNTS_SQL),
    (ev.error_count, ev.ERROR_COUNT_SQL),
    (ev.loss_and_accuracy, ev.LOSS_AND_ACCURACY_SQL),
    (ev.confusion_at_thresholds, ev.CONFUSION_AT_THRESHOLDS_SQL),
    (dep.score_network, dep.NETWORK_SCORES_SQL),
    (dep.flag_loans, dep.FLAGGED_LOANS_SQL),
    (dep.score_applications, dep.APPLICATION_DECISIONS_SQL),
    (dep.decisions_by_state, dep.DECISIONS_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, folder), sql, folder, rel=1e-9, abs_tol=1e-12)


def test_auc_example_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, p double")
    assert metrics.area_under_roc(df, buckets=2).first().auc == 0.875
    one = spark.createDataFrame([(1, 0.1), (1, 0.4)], "label int, p double")
    assert metrics.area_under_roc(one).first().auc is None


def test_roc_is_monotone_and_ends_at_one(spark, medium_dir):
    pts = [r for r in ev.roc_curve(spark, medium_dir).collect() if r.threshold is not None]
    pts.sort(key=lambda r: -r.threshold)
    for a, b in zip(pts, pts[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert pts[-1].fpr == 1.0 and pts[-1].tpr == 1.0


def test_exact_ranking_with_many_buckets(spark):
    # Made-up scores with heavy ties, checked against a brute-force pair count.
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 500)
    scores = np.round(rng.random(500), 2)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label int, p double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    for buckets in (1, 3, 64):
        assert abs(metrics.area_under_roc(df, buckets=buckets).first().auc - brute) < 1e-12


def test_exact_score_at_cutoff_is_not_flagged(spark):
    from loanrisk.operators.applications import flag

    df = spark.createDataFrame([(0.65,), (0.6500001,)], "p double")
    assert [r.at_risk for r in flag(df).orderBy("p").collect()] == [False, True]


def test_malformed_requests_get_reasons(spark, small_dir):
    from loanrisk.operators import applications as apps

    net = dep.saved_network(spark, small_dir)
    reqs = spark.createDataFrame(
        [
            ("a", None),
            ("b", [0.1, 0.2, 0.3]),
            ("c", [0.1, None, 0.3, 0.4, 0.5, 0.6]),
            ("d", [0.1, float("nan"), 0.3, 0.4, 0.5, 0.6]),
            ("e", [0.1, 0.5, 0.1, 0.9, 0.2, 0.7]),
        ],
        "request_id string, values array<double>",
    )
    got = {r.request_id: r for r in apps.decide(reqs, net).collect()}
    assert [got[k].reason for k in "abcde"] == ["missing", "wrong_length", "null_value", "not_finite", None]
    assert all(got[k].p is None and got[k].at_risk is None for k in "abcd")
    expected = net.forward(np.array([[0.1, 0.5, 0.1, 0.9, 0.2, 0.7]]))[0]
    assert abs(got["e"].p - expected) < 1e-12


def test_named_field_requests_score_like_arrays(spark, small_dir):
    from loanrisk.operators import applications as apps

    net = dep.saved_network(spark, small_dir)
    # Made-up applications given as named fields.
    named = spark.createDataFrame(
        [("a", 0.1, 0.5, 0.1, 0.9, 0.2, 0.7), ("b", 0.2, None, 0.1, 0.9, 0.2, 0.7)],
        "request_id string, channel double, intrate double, loanamt double, loan2val double, "
        "numborrowers double, creditscore double",
    )
    got = {r.request_id: r for r in apps.decide(apps.values_from_fields(named, net.features), net).collect()}
    assert got["b"].reason == "null_value" and got["b"].p is None
    assert abs(got["a"].p - net.forward(np.array([[0.1, 0.5, 0.1, 0.9, 0.2, 0.7]]))[0]) < 1e-12
    with pytest.raises(ValueError):
        apps.values_from_fields(named.drop("channel"), net.features)
