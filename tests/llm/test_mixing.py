"""The training mix: budgets against a plain filling of sources, and the words taken against them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from loanrisk.llm import mixing


def plain_targets(sizes: list[int], weights: list[int], share: float, most: float) -> list[float]:
    """Share by weight, cap, and share the excess again until none is above its cap."""
    targets, full, left = [0.0] * len(sizes), set(), share * sum(sizes)
    while left > 1e-9:
        open_ = [i for i in range(len(sizes)) if i not in full]
        part = left / sum(weights[i] for i in open_)
        left = 0.0
        for i in open_:
            targets[i] += part * weights[i]
        for i in open_:
            if targets[i] >= most * sizes[i]:
                left += targets[i] - most * sizes[i]
                targets[i] = most * sizes[i]
                full.add(i)
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 3, 50, 1000, rng.randint(1, 10**6)]) for _ in range(rng.randint(1, 12))]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(range(len(sizes)), sizes, weights)), "source int, size long, weight int")
    found = {r.source: r.target for r in mixing.budgets(rows).collect()}
    assert [found[i] for i in range(len(sizes))] == pytest.approx(plain_targets(sizes, weights, 1.5, 2.0))


def taken(spark, documents, targets, seed=0):
    rows = spark.createDataFrame(documents, "id long, source string, size long, quality double").repartition(3)
    sizes = defaultdict(int)
    for _, source, size, _ in documents:
        sizes[source] += size
    budget = spark.createDataFrame([(s, n, targets * n) for s, n in sizes.items()], "source string, size long, target double")
    return mixing.take_words(rows, budget, seed).collect()


@pytest.mark.parametrize("epochs", [0.0, 0.3, 1.0, 1.7, 2.0])
def test_words_meet_their_budget(spark, epochs):
    rng = random.Random(1)
    documents = [(i, rng.choice(["a", "b", None]), rng.randint(0, 90), rng.choice([None, 0.0, 0.5, 2.0])) for i in range(400)]
    documents += [(1000, "long", 5000, 1.0), (1001, "empty", 0, 1.0), (1002, "a", 7, 1.0), (1002, "a", 7, 1.0)]
    rows = taken(spark, documents, epochs)
    assert sorted((r.id, r.size) for r in rows) == sorted((d[0], d[2]) for d in documents)
    words = defaultdict(int)
    for r in rows:
        assert int(epochs) * r.size <= r.taken <= -int(-epochs // 1) * r.size  # whole epochs before parts
        words[r.source_size, r.target] += r.taken
    assert all(abs(total - target) <= 0.5 for (_, target), total in words.items())
    assert sum(0 < r.taken - int(epochs) * r.size < r.size for r in rows) <= 5  # one cut document for each source
    assert sorted(rows) == sorted(taken(spark, documents, epochs))


def test_better_documents_are_taken_more_often(spark):
    documents = [(i, "a", 10, 4.0 if i % 2 else 1.0) for i in range(4000)]
    rows = taken(spark, documents, 0.25)
    assert sorted(rows) != sorted(taken(spark, documents, 0.25, seed=1))
    good = sum(r.taken for r in rows if r.id % 2) / sum(r.taken for r in rows)
    # Each kind is left over with the chance u and u^4 where their mean is three quarters.
    assert good == pytest.approx(0.77, abs=0.04)


def test_empty_tables_and_words(spark):
    assert taken(spark, [(1, "a", 0, 1.0)], 1.0)[0].taken == 0
    none = spark.createDataFrame([], "id long, source string, size long, quality double")
    assert mixing.take_words(none, mixing.budgets(spark.createDataFrame([], "source string, size long, weight int"))).count() == 0
    texts = spark.createDataFrame([(None,), ("",), (" a\tb\x0bc d\n",)], "text string")
    assert [r[0] for r in texts.select(mixing.word_count("text")).collect()] == [0, 0, 3]
