"""Choosing, comparing and refreshing models; the holdout split that all of them share."""

from __future__ import annotations

import math

import pytest

from loanrisk.operators import features as feat
from loanrisk.operators import logistic, metrics
from loanrisk.plans import exploration, models, refresh


def test_network_parts_are_those_of_the_holdout_split(spark, medium_dir):
    fit, holdout = models.network_parts(spark, medium_dir)
    found = sorted((r[0], part) for part, rows in (("fit", fit), ("holdout", holdout)) for r in rows.select("loan_identifier").collect())
    assert found == sorted((r.loan_identifier, r.part) for r in exploration.holdout_split(spark, medium_dir).collect())


def test_reports_hold_both_parts_even_without_rows(spark, small_dir):
    fit, _ = models.network_parts(spark, small_dir)
    net = models.nn.fit_network(fit, epochs=1).network
    empty = models._network_report(fit, fit.limit(0), net, {"fit": 0.1, "holdout": 0.07}).collect()[1]
    assert (empty.part, empty.rows, empty.tp, empty.loss, empty.accuracy) == ("holdout", 0, 0, None, None)


def made_up_loans(spark, n: int = 300):
    """Invented loans whose costs depend on the credit score; every fold has states that no other fold has."""
    rows = [(f"{i:05}", int(i % 7 == 0), float(i % 5), 1.0, 0.8, 1.0, 0.9 - 0.2 * (i % 7 == 0) + 0.01 * (i % 11), f"S{i % 40}") for i in range(n)]
    columns = "loan_identifier string, label int, intrate double, loanamt double, loan2val double, numborrowers double"
    return spark.createDataFrame(rows + rows[:9], f"{columns}, creditscore double, property_state string")


def test_models_and_state_index_never_see_the_scored_fold(spark, monkeypatch):
    rows = made_up_loans(spark)
    seen = []
    fit = logistic.fit_penalties

    def recorded(df, *args, **kwargs):
        found = fit(df, *args, **kwargs)
        seen.append(({r[0] for r in df.select("loan_identifier").collect()}, set(found[0].stages[0].labels), df))
        return found

    monkeypatch.setattr(logistic, "fit_penalties", recorded)
    areas = models.cross_validated_areas(rows, [0.01, 1.0], 5, 200).collect()
    folds = {r.loan_identifier: r.fold for r in rows.select("loan_identifier", feat.fold_of().alias("fold")).collect()}
    assert len(seen) == 5 and len(areas) == 10 and all(r.auc > 0.9 for r in areas)
    for loans, states, df in seen:
        assert len({folds[loan] for loan in set(folds) - loans}) == 1
        assert states == {r[0] for r in df.select("property_state").distinct().collect()}


def test_the_best_penalty_is_chosen_and_saved(spark, medium_dir):
    rows = models.tune_logistic_penalty(spark, medium_dir).collect()
    assert [r.penalty for r in rows] == models.PENALTIES and len({(r.rows, r.positives) for r in rows}) == 1
    best = max(rows, key=lambda r: (r.mean_auc, r.penalty))
    assert [r.penalty for r in rows if r.chosen] == [best.penalty] and all(0 <= r.mean_auc <= 1 for r in rows)
    loaded, spec = logistic.load(models.model_path(spark, "logistic_tuned"))
    assert loaded.stages[-1].getRegParam() == best.penalty and spec["state_labels"]


def test_without_two_classes_the_usual_penalty_stays(spark, monkeypatch):
    rows = made_up_loans(spark).where("label = 0")
    monkeypatch.setattr(models, "train_rows", lambda *_: rows)
    found = models.tune_logistic_penalty(spark, "").collect()
    assert [r.penalty for r in found if r.chosen] == [0.3] and {r.mean_auc for r in found} == {None}


def test_areas_by_group_equal_areas_of_each_group(spark):
    rows = spark.createDataFrame([(i % 3, i % 2, (i * 7 % 10) / 10) for i in range(60)] + [(3, 0, 0.5)], "g int, label int, p double")
    found = {r.g: r.auc for r in metrics.area_under_roc(rows, by=["g"]).collect()}
    assert found == {g: metrics.area_under_roc(rows.where(f"g = {g}")).first().auc for g in range(4)} and found[3] is None


def test_models_are_compared_on_the_same_unseen_rows(spark, medium_dir):
    rows = {r.model: r for r in models.compare_models_on_test(spark, medium_dir).collect()}
    assert set(rows) == {"logistic_0.3", "logistic_0.01", "network"} and len({(r.rows, r.positives) for r in rows.values()}) == 1
    assert rows["network"].rows == models.test_rows(spark, medium_dir).where("channel IS NOT NULL AND intrate IS NOT NULL AND loanamt IS NOT NULL").count()
    assert all(0 <= r.errors <= r.rows and math.isfinite(r.loss) for r in rows.values())


def test_refreshed_network_decides_as_before_it_was_saved(spark, medium_dir):
    trained = refresh.retrain(spark, medium_dir)
    decided = refresh.redeploy(spark, medium_dir).where("reason IS NULL")
    values = refresh.apps.earliest_requests(refresh.tables.applications(spark, medium_dir), ["values"])
    before = {r.request_id: r.p for r in refresh.apps.decide(values, trained).collect()}
    rows = decided.collect()
    assert rows and all(r.p == pytest.approx(before[r.request_id], abs=1e-9) and r.at_risk == (r.p > 0.65) for r in rows)
