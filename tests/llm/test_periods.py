"""Periodic runs compared with a search over all periods and starts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loanrisk.llm import periods


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        at = q
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = at - q, end - at + q
            if length >= max(24, 3 * q) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found[start, length, q] = True
            at = max(end, at) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sample(rng: random.Random) -> list[str]:
    """Words made up of copies of copies, with changes."""
    words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(0, 5)):
        part = words[rng.randint(0, len(words)) :] or ["a"]
        words += part * rng.choice([1, 2, 3, 9, 30])
        words = words[-rng.randint(1, 500) :]
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(len(words))] = rng.choice("abcdefgh")
    return words


def hashed(words: list[str]) -> np.ndarray:
    return np.array([hash(w) for w in words], np.int64).view(np.uint64)


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    texts = [sample(rng) for _ in range(1500)]
    found = periods.runs_of([hashed(t) for t in texts])
    assert sum(map(len, found)) > 1000
    for words, runs in zip(texts, found):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words)


def test_long_periods_and_texts():
    part = [str(i) for i in range(70_000)]
    runs = periods.runs_of([hashed(["x", *part * 3, "y"]), hashed(["z"] * 300_000), hashed(part)])
    assert [r.tolist() for r in runs] == [[[1, 210_000, 70_000]], [[0, 300_000, 1]], []]


@pytest.mark.parametrize("column", ["runs", "collapsed", "period"])
def test_texts_lose_their_repeated_periods(spark, column):
    song = "la la land " * 9
    texts = [None, "", " \t ", "one  two", f"So {song}he sang", "é " * 24, "é " * 23]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], f"doc_id long, text string, {column} int")
    found = {r.doc_id: r for r in periods.collapse_runs(rows).collect()}
    assert [found[i].collapsed for i in range(7)] == ["", "", "", "one two", "So la la land he sang", "é", ("é " * 23).strip()]
    assert [[tuple(r) for r in found[i].runs] for i in range(7)] == [[], [], [], [], [(1, 27, 3)], [(0, 24, 1)], []]
    assert column != "period" or found[3].period == 3
    assert periods.collapse_runs(rows.limit(0)).count() == 0
