"""Removal of repeated lines, compared with a plain version that looks at all earlier lines."""

from __future__ import annotations

import os
import random
import re

from loanrisk.llm.lines import drop_repeated_lines
from loanrisk.session import shared_path

WORDS = ["the", "dog", "cat", "and", "fox", "ran", "7", "home", "é"]


def near(a: str, b: str) -> bool:
    """Whether one word, or in two lines of fewer than eight words one character but no digit, makes the difference."""
    x, y = a.split(" "), b.split(" ")
    short = len(x) < 8
    if short != (len(y) < 8):
        return False
    if short:
        x, y = list(a), list(b)
    least, most = sorted((len(x), len(y)))
    start = next((i for i in range(least) if x[i] != y[i]), least)
    end = next((i for i in range(least - start) if x[-1 - i] != y[-1 - i]), least - start)
    return most - start - end <= 1 and (not short or re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b))


def without_repeats(texts: list[str | None]) -> list[str | None]:
    seen, out = set(), []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip(" ") or not (line in seen or any(near(line, s) for s in seen)):
                kept.append(line)
            if line.strip(" "):
                seen.add(line)
        out.append(None if text is None else "\n".join(kept))
    return out


def edited(rng: random.Random, line: str) -> str:
    items, joint = (line.split(" "), " ") if rng.random() < 0.5 else (list(line), "")
    at = rng.randrange(len(items) + 1)
    items[at : at + rng.randint(0, 1)] = rng.choices([*WORDS, "x", "🎉", "9"], k=rng.randint(0, 1))
    return joint.join(items) or "x"


def test_removed_lines_equal_a_comparison_with_all_earlier_ones(spark):
    rng = random.Random(3)
    known = [" ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 20]))) for _ in range(60)]
    texts = []
    for _ in range(150):
        lines = rng.choices(known, k=rng.randint(0, 6))
        for _ in range(2):
            lines = [edited(rng, line) if rng.random() < 0.5 else line for line in lines]
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", "x" * 70_000, "x" * 70_000 + "y", "a b " * 5_000, "a b " * 5_000 + "c"]
    rows = [(i, text, "own", 5) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lines string, marks int").repartition(5)
    found = {r.doc_id: r for r in drop_repeated_lines(frame).collect()}
    assert [found[i].text for i in range(len(texts))] == without_repeats(texts)
    assert all((r.lines, r.marks) == ("own", 5) for r in found.values())


def test_rows_that_share_an_id(spark):
    rows = [(5, "one line\nsecond"), (5, "one line\nsecond"), (5, "another thing\nsecond"), (None, "one line"), (7, "second"), (7, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text or "", r.n_removed) for r in drop_repeated_lines(frame).collect())
    assert found == [(0, "one line", 0), (5, "another thing\nsecond", 0), (5, "second", 1), (5, "second", 1), (7, "", 0), (7, "", 1)]
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_only_the_removed_lines_stay_on_disk(spark):
    """What found them is gone before the rows are read."""
    folder = shared_path(spark, "staged", "").removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    left = drop_repeated_lines(spark.createDataFrame([(1, "one line\nsecond"), (2, "one line")], "doc_id long, text string"))
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["removed-lines"]
    assert sorted(r.text for r in left.collect()) == ["", "one line\nsecond"]
