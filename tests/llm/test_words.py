"""Tables of words that tasks keep. All words are made up for the tests."""

from __future__ import annotations

import tracemalloc

from loanrisk.llm import bpe
from loanrisk.llm.toxicity import WordFeatures
from loanrisk.llm.words import RecentWords


def kept_mb(work) -> float:
    """Most memory that `work` takes, in MB."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_words_in_use_stay_and_others_leave():
    table = RecentWords(10)
    for i in range(1000):
        table.put(f"rare{i}", i)
        if "often" not in table and table.again("often") is None:
            assert i == 0
            table.put("often", -1)
        assert len(table) + len(table.older) <= 20
    assert table.again("rare3") is None


def test_a_task_keeps_the_features_of_a_bounded_number_of_words():
    words = WordFeatures()

    def work():
        for i in range(200_000):
            words[f"word{i}"]

    assert kept_mb(work) < 60
    assert words["word3"] == WordFeatures()["word3"]


def test_a_worker_keeps_the_tokens_of_a_bounded_number_of_words():
    encoder = bpe.WordEncoder(bpe.default_vocabulary())
    letters = str.maketrans("0123456789", "abcdefghij")
    for i in range(120_000):
        encoder.encode(str(i).translate(letters))
    assert all(len(table) + len(table.older) <= 100_000 for table in (encoder.known, encoder.words))
    assert encoder.encode("abc") == bpe.WordEncoder(bpe.default_vocabulary()).encode("abc")
