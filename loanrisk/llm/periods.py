"""Periodic runs in texts: stretches of words that repeat themselves at least three times.

A text with period q agrees with itself at a distance (lag) of q words. The text is read
once with few lags in hand: a word's earlier occurrences count only where a whole phrase
recurs with them, and of those only the nearest, because a phrase as long as the period
recurs first after one period. While a lag stays, its match grows by a word at a time; when
it breaks off, a match that is long enough is a run. Phrases double in length for longer
periods, so a word has one lag for each doubling, however often it occurs, and texts
without a repeated phrase of 16 words are done after the first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm import words
from loanrisk.llm.words import mixed

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(words)

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the first phrases. Every run of a shorter or equal period has such a phrase twice.
PHRASE = 16
#: Words of several texts that are read together.
TOGETHER = 200_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def longer_phrases(phrases: np.ndarray, size: int) -> np.ndarray:
    """Names of phrases of twice `size` words from those of `size` words, by the place where they start."""
    return mixed(phrases[: len(phrases) - size] * ODD + phrases[size:]) if len(phrases) > size else phrases[:0]


def nearest_lags(phrases: np.ndarray) -> np.ndarray:
    """How far back each phrase occurred last, 0 if it is new."""
    order = np.argsort(phrases, kind="stable")
    again = phrases[order[1:]] == phrases[order[:-1]]
    lags = np.zeros(len(phrases), np.int64)
    lags[order[1:][again]] = (order[1:] - order[:-1])[again]
    return lags


def ended_matches(lags: np.ndarray, low: int, high: int, size: int) -> np.ndarray:
    """Rows (start, length, period) of the runs whose period is above `low` and at most `high`."""
    at = np.flatnonzero((lags > low) & (lags <= high))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    lag = lags[at]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(at) - 1)
    period, start = lag[first], at[first] - lag[first]
    length = at[last] + size - start
    return np.stack([start, length, period], 1)[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Rows (start, length, period) of all runs of each text, given as an array of its words' hashes."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    # Words of different texts get different names, so nothing recurs across texts.
    phrases = mixed(np.concatenate(texts) ^ mixed(owner.astype(np.uint64) + np.uint64(1)))
    place = np.arange(len(phrases))
    size, low, found = 1, 0, [np.zeros((0, 3), np.int64)]
    while len(phrases):
        if size >= PHRASE:
            lags = nearest_lags(phrases)
            runs = ended_matches(lags, low, size, size)
            runs[:, 0] = place[runs[:, 0]]
            found.append(runs)
            # A run of a longer period has a phrase of this length twice, too.
            going = np.zeros(len(texts), bool)
            going[owner[: len(lags)][lags > 0]] = True
            going &= lengths > LEAST_PERIODS * size
            keep = going[owner[: len(phrases)]]
            phrases, owner, place = phrases[keep], owner[: len(keep)][keep], place[: len(keep)][keep]
            low = size
        phrases = longer_phrases(phrases, size)
        size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    split = np.split(runs, np.searchsorted(runs[:, 0], ends[:-1]))
    return [r - [[start, 0, 0]] for r, start in zip(split, ends - lengths)]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each of `n` words repeats what an earlier period of a run says."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps)[:n] > 0


def collapse_runs(df: DataFrame) -> DataFrame:
    """Add `runs` and `collapsed` to rows with a `text`; columns of these names are replaced.

    `runs` lists every run by start and period: the number of its first word, its length and
    its smallest period, in words. A run has at least 24 words and three periods, and reaches
    as far as the period goes. `collapsed` is the text's words, joined by a space, without those
    that a run says again after its first period. Words are separated by ASCII white space and
    compared as they are. NULL, empty and blank texts have no run and collapse to an empty text.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, group, size = [], [], 0
            for i, text in enumerate(texts):
                group.append((text or "").encode("utf-8", "surrogatepass").split())
                size += len(group[-1])
                if size >= TOGETHER or i == len(texts) - 1:
                    hashes = [np.fromiter(map(hash, ws), np.int64, len(ws)).view(np.uint64) for ws in group]
                    for ws, runs in zip(group, runs_of(hashes)):
                        if len(runs):
                            ws = [w for w, again in zip(ws, repeated_words(runs, len(ws)).tolist()) if not again]
                        rows.append((*runs.T, b" ".join(ws).decode("utf-8", "surrogatepass")))
                    group, size = [], 0
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    kept = [c for c in df.columns if c not in ("runs", "collapsed")]
    found = df.select(*kept, read("text").alias("_found"))
    return found.select(*kept, F.arrays_zip("_found.start", "_found.length", "_found.period").alias("runs"), "_found.collapsed")
