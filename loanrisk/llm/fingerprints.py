"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where only its own characters decide: each symbol is compared
with its left neighbour, the lowest bit in which they differ becomes its label, and a few
repetitions leave labels below six (deterministic coin tossing). Phrases start at local
maxima of the labels and get a name; the names are the symbols of the next level. Equal
substrings so get equal phrases, except near their ends, wherever they stand.

A fingerprint keeps the smallest names of the top level, which makes the share of common
names, and with it the likeness of two texts, readable from two fingerprints alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.llm import words
from loanrisk.llm.words import mixed

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(words)

#: Each level's phrases are about three times as long as those below; the last has some 30 characters.
LEVELS = 3
#: Names kept in a fingerprint.
KEPT = 64
#: Characters parsed together.
TOGETHER = 60_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below six, different for neighbours; `first` marks where texts start.

    Labels have at most 7, 4, 3 and 3 bits after the four rounds.
    """
    for _ in range(4):
        one = symbols.dtype.type(1)
        differ = np.empty_like(symbols)
        np.bitwise_xor(symbols[1:], symbols[:-1], out=differ[1:])
        differ[first] = one
        lowest = differ & -differ
        symbols = (np.bitwise_count(lowest - one) << 1) | ((symbols & lowest) != 0).view(np.uint8)
    return symbols


def phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level, and where texts start among them."""
    starts_text = np.zeros(len(symbols), bool)
    starts_text[first] = True
    run = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]) | starts_text)
    length = np.diff(run, append=len(symbols))
    symbols, starts_text = symbols[run], starts_text[run]
    repeated = length > 1
    symbols[repeated] = mixed(symbols[repeated] * ODD + length[repeated].astype(np.uint64))

    label = labels(symbols, np.flatnonzero(starts_text))
    peak = starts_text.copy()
    peak[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~starts_text[2:]
    start = np.flatnonzero(peak)
    place = np.arange(len(symbols)) - np.repeat(start, np.diff(start, append=len(symbols)))
    powers = np.cumprod(np.full(int(place.max()) + 1, ODD, np.uint64))
    names = mixed(np.add.reduceat((symbols + np.uint64(1)) * powers[place], start))
    return names, np.flatnonzero(starts_text[start])


def parse(texts: list[str]) -> list[np.ndarray]:
    """Top-level phrase names of each non-empty text."""
    lengths = np.array([len(t) for t in texts])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    for _ in range(LEVELS):
        symbols, first = phrases(symbols, first)
    return np.split(symbols, first[1:])


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """Hexadecimal fingerprint of each text; NULL and empty texts have an empty one."""
    out, group, size = [""] * len(texts), [], 0
    for i, text in enumerate(texts):
        if text:
            group.append(i)
            size += len(text)
        if group and (size >= TOGETHER or i == len(texts) - 1):
            for j, names in zip(group, parse([texts[g] for g in group])):
                out[j] = np.unique((names >> np.uint64(32)).astype(np.uint32))[:KEPT].astype(">u4").tobytes().hex()
            group, size = [], 0
    return out


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column. Equal texts have equal fingerprints; the whole text counts."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprint_texts(texts.tolist()), dtype=object)

    return of(text)


def likeness_of(a: str, b: str) -> float:
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (a, b))
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    either = np.union1d(x, y)[:KEPT]
    return float(np.isin(either, x, assume_unique=True).astype(int) @ np.isin(either, y, assume_unique=True) / len(either))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of common phrases of two fingerprinted texts, from 0 to 1. Two empty
    fingerprints are alike, an empty and another one are not. NULL counts as empty."""

    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(i or "", j or "") for i, j in zip(x, y)], dtype=float)

    return of(a, b)
