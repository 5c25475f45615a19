"""Monitoring jobs agree with reference SQL and with small rows whose result is known."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_matches_sql

from loanrisk.functions import columns
from loanrisk.operators import metrics
from loanrisk.plans import models, monitoring

CASES = [
    (monitoring.delinquency_curves_by_vintage, monitoring.DELINQUENCY_CURVES_SQL),
    (monitoring.repeated_loan_months, monitoring.REPEATED_LOAN_MONTHS_SQL),
    (monitoring.split_balance_by_digit, monitoring.SPLIT_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


def test_dates_are_read_in_their_whole_format_only(spark):
    texts = ["25/09/1984", "SEP 25, 1984", "Feb 30, 1984", " 25/09/1984", "Sep 25, 1984\n", "01/01/0000", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    found = df.select(columns.parse_day_month_year("t"), columns.parse_month_name("t")).collect()
    day = dt.date(1984, 9, 25)
    assert [tuple(r) for r in found] == [(day, None), (None, day), *[(None, None)] * 5]


def test_every_date_column_is_reported_in_every_format(spark, small_dir):
    rows = monitoring.date_format_coverage(spark, small_dir).collect()
    assert len({r[:3] for r in rows}) == len(rows) == 40
    assert all((r.earliest is None) == (r.n == 0 or r.format == "none") for r in rows)


def test_watch_list_holds_flagged_loans_without_an_end(spark, small_dir):
    rows = monitoring.active_watchlist(spark, small_dir)
    assert rows.where("p <= 0.65").isEmpty()
    ended = spark.read.parquet(f"{small_dir}/loan_perf.parquet").where("trim(zero_balance_code) != ''")
    assert rows.join(ended, "loan_identifier", "left_semi").isEmpty()


def test_reloaded_network_ranks_unseen_loans(spark, medium_dir):
    scored = models.score_with_trained_network(spark, medium_dir).cache()
    assert scored.where("p IS NULL OR p < 0 OR p > 1").isEmpty()
    assert scored.select("p").distinct().count() > 1
    area = metrics.area_under_roc(scored).first()
    assert area.positives < 50 or area.auc >= 0.65


def test_distances_equal_a_comparison_at_every_number(spark):
    import random

    rng = random.Random(2)
    rows = [("mixed", rng.random() < 0.3, round(rng.gauss(0, 1), 1)) for _ in range(500)]
    rows += [("same", side, float(v)) for side in (True, False) for v in (1, 2, 2, 3)]
    rows += [("apart", side, v + 10.0 * side) for side in (True, False) for v in range(5)] + [("one side", True, 1.0), ("none", True, None)]
    frame = spark.createDataFrame(rows, "feature string, training boolean, value double")
    found = {r.feature: r.distance for r in metrics.distribution_distance(frame, "feature", "training", buckets=7).collect()}
    sides = [[v for f, s, v in rows if f == "mixed" and s == side] for side in (True, False)]
    shares = [[sum(x <= v for x in side) / len(side) for side in sides] for v in {v for side in sides for v in side}]
    assert found.pop("mixed") == pytest.approx(max(abs(a - b) for a, b in shares))
    assert found == {"same": 0.0, "apart": 1.0, "one side": None}


def test_drift_has_every_feature_on_the_same_rows(spark, small_dir):
    rows = monitoring.application_drift(spark, small_dir).collect()
    assert len(rows) == 6 and len({(r.train_rows, r.application_rows) for r in rows}) == 1
    assert all(0 <= r.distance <= 1 for r in rows)
