"""Toxicity learned from confirmed examples and unlabelled text. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from loanrisk.llm import toxicity as classifier
from loanrisk.llm.toxicity import estimate_prior, fit, fit_weights, toxicity, train

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n: int, *more: str) -> str:
    words = [*RNG.choices(WORDS, k=n), *more]
    RNG.shuffle(words)
    return " ".join(words)


def feature_rows(n: int, toxic_share: float, rng: np.random.Generator) -> tuple[list[np.ndarray], np.ndarray]:
    """Documents with some of 30 features; toxic ones tend to have the first ten."""
    toxic = rng.random(n) < toxic_share
    chance = np.where(toxic[:, None], np.r_[np.full(10, 0.5), np.full(20, 0.3)], np.r_[np.full(10, 0.05), np.full(20, 0.3)])
    return [np.flatnonzero(r) for r in rng.random((n, 30)) < chance], toxic


def test_the_class_prior_is_found_without_negative_labels():
    rng = np.random.default_rng(1)
    for share in (0.05, 0.2, 0.5):
        positive, _ = feature_rows(1500, 1.0, rng)
        mixture, _ = feature_rows(4000, share, rng)
        order = rng.permutation(5500)
        rows = [(positive + mixture)[i] for i in order]
        _, prior = fit(rows, order < 1500, 30)
        assert abs(prior - share) < 0.03 + share / 5
    assert 0 < estimate_prior(np.zeros(3), np.zeros(5)) <= 0.9


def test_hidden_toxic_documents_are_recognised_in_the_mixture():
    """Plain regression of confirmed against all others calls the hidden ones harmless; the corrected risk does not."""
    rng = np.random.default_rng(2)
    positive, _ = feature_rows(300, 1.0, rng)
    mixture, hidden = feature_rows(3000, 0.3, rng)
    rows, confirmed = positive + mixture, np.arange(3300) < 300
    recalls = []
    for weights in (fit(rows, confirmed, 30)[0], fit_weights(rows, confirmed, 30, None) + np.r_[np.zeros(30), np.log(300 / 3000)]):
        called = np.array([weights[r].sum() + weights[-1] > 0 for r in mixture])
        recalls.append(called[hidden].mean())
        assert called[~hidden].mean() < 0.05
    assert recalls[0] > 0.9 > 0.7 > recalls[1]


def test_new_texts_are_scored_by_what_confirmed_ones_have_in_common(spark):
    bad = [prose(40, "vile", "Awful!") for _ in range(60)] + [prose(40, "grumbo", "grumlich", "grumel") for _ in range(60)]
    mixture = [prose(40) for _ in range(500)] + bad[::4]
    frames = [spark.createDataFrame([(t,) for t in texts], "text string") for texts in ([*bad, None, ""], [*mixture, *mixture, None, ""])]
    model = train(*frames)
    new = [None, "", " \n", "x" * 50_000, prose(60), prose(60, "VILE", "awful"), prose(60, "grumhaft", "grumton")]
    rows = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string").select("doc_id", toxicity("text", model).alias("score"))
    score = [r.score for r in sorted(rows.collect())]
    assert all(0 <= s < 0.5 for s in score[:5]) and min(score[5:]) > 0.7
    assert train(frames[0].limit(0), frames[1]) == {-1: -10.0} == train(frames[0], frames[1].limit(0))


def test_only_texts_that_may_be_confirmed_are_exchanged(spark, monkeypatch):
    monkeypatch.setattr(classifier, "train", lambda confirmed, unlabelled: confirmed)
    documents = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 100 = 0 AS int) AS toxic")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = classifier.train_on(documents, labels)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        seen = documents.where(~classifier.held_out()).where("doc_id % 100 = 0")
        assert sorted(r.doc_id for r in found.collect()) == sorted(r.doc_id for r in seen.collect())
    finally:
        spark.conf.set(limit, before)
