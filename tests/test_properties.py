"""Properties over generated inputs: splits, confusion counts, ROC, ranking and
partitioning invariance. All rows here are made up for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanrisk.operators import features, metrics, prepare
from loanrisk.operators.profile import exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.lists(st.text(alphabet="0123456789", min_size=1, max_size=6), min_size=1, max_size=40)
scored_rows = st.lists(
    st.tuples(st.integers(0, 1), st.one_of(st.none(), st.sampled_from([0.0, 0.07, 0.1, 0.3, 0.5, 0.65, 0.9, 1.0]))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(ids)
def test_splits_are_disjoint_and_cover(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "loan_identifier string")
    train, test = prepare.split_by_last_digit(df)
    tr = [r.loan_identifier for r in train.collect()]
    te = [r.loan_identifier for r in test.collect()]
    assert not set(tr) & set(te)
    assert sorted(tr + te) == sorted(k for k in keys if k[-1] in "0124579")


@SETTINGS
@given(ids, st.integers(0, 1000))
def test_holdout_parts_cover_input_and_ignore_partitioning(spark, keys, seed):
    df = spark.createDataFrame([(k, i % 2) for i, k in enumerate(keys)], "loan_identifier string, label int")
    fit, hold = features.holdout_split(df, seed=seed)
    fit2, _ = features.holdout_split(df.repartition(7), seed=seed)
    a = sorted(r.loan_identifier for r in fit.collect())
    b = sorted(r.loan_identifier for r in hold.collect())
    assert sorted(a + b) == sorted(keys)
    assert not set(a) & set(b)
    assert a == sorted(r.loan_identifier for r in fit2.collect())


@SETTINGS
@given(scored_rows)
def test_confusion_cells_sum_to_rows(spark, rows):
    df = spark.createDataFrame(rows, "label int, p double").withColumn("prediction", metrics.predicted("p", 0.5))
    c = metrics.confusion_counts(df.where("p IS NOT NULL")).first()
    assert c.tn + c.fp + c.fn + c.tp == sum(1 for _, p in rows if p is not None)
    for r in metrics.confusion_at_thresholds(df.where("p IS NOT NULL")).collect():
        assert r.tn + r.fp + r.fn + r.tp == c.tn + c.fp + c.fn + c.tp


@SETTINGS
@given(scored_rows, st.integers(1, 5))
def test_roc_monotone_and_auc_matches_pairs(spark, rows, buckets):
    df = spark.createDataFrame(rows, "label int, p double")
    pts = sorted((r for r in metrics.roc_curve(df, buckets=buckets).collect() if r.threshold is not None), key=lambda r: -r.threshold)
    for a, b in zip(pts, pts[1:]):
        assert (b.fpr is None or b.fpr >= a.fpr) and (b.tpr is None or b.tpr >= a.tpr)
    pos = np.array([p for y, p in rows if y == 1 and p is not None])
    neg = np.array([p for y, p in rows if y == 0 and p is not None])
    auc = metrics.area_under_roc(df, buckets=buckets).first().auc
    if len(pos) and len(neg):
        pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert abs(auc - pairs / (len(pos) * len(neg))) < 1e-12
    else:
        assert auc is None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=50), st.integers(1, 6))
def test_exact_quantiles_match_numpy(spark, values, buckets):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.q: r.value for r in exact_quantiles(df, ["v"], (0.25, 0.5, 0.75), buckets=buckets).collect()}
    present = [v for v in values if v is not None]
    if not present:
        assert got == {}
        return
    for q in (0.25, 0.5, 0.75):
        assert abs(got[q] - float(np.quantile(present, q))) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3)), min_size=1, max_size=40))
def test_cost_totals_ignore_partitioning(spark, rows):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(k, Decimal(v) if v else None) for k, v in rows], "loan_identifier string, foreclosure_costs decimal(27,12)"
    )
    one = sorted(map(tuple, prepare.loan_cost_totals(df.coalesce(1)).collect()))
    many = sorted(map(tuple, prepare.loan_cost_totals(df.repartition(5)).collect()))
    assert one == many
