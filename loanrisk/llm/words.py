"""Words and their hashes, for operators that compare texts inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import xxhash
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct words whose hashes a task keeps, in about 20 MB; a full table is emptied.
KEPT_WORDS = 100_000


class RecentWords(dict):
    """What a task has worked out for the words it met lately, at most for twice `most`.

    A full table becomes the older one, of which only words that are asked for `again` stay.
    """

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most = most
        self.older: dict = {}

    def again(self, word: str):
        """What is known of a word that is missing here, or None."""
        found = self.older.get(word)
        if found is not None:
            self.put(word, found)
        return found

    def put(self, word: str, found) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = found


class WordHashes(dict):
    """64-bit hash of each word, worked out once while it is kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of `text`, A-Z in lower case.

        Words are separated by space, tab, line feed, vertical tab, form feed and
        carriage return alone, which is how `bytes.split` divides.
        """
        words = (text or "").encode().lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(runs))
