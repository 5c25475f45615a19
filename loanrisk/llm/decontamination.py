"""Documents that contain passages of a benchmark, literally or reworded.

An item turns on its answer, the rarest of its words. Wherever enough of them stand together
in a text, the words around are compared with the item: it counts as contained when they share
a long common subsequence. Every place that can meet both conditions is compared, so what is
found depends neither on the size of the table or the benchmark nor on the rest of the text.
"""

from __future__ import annotations

import math
import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words that a rewording may add to an item on either side of a word of its answer.
ADDED_WORDS = 16
#: Shorter items count only where they stand word for word: a reworded one says too little.
LEAST_WORDS = 8
#: Items searched for in one pass; a larger benchmark takes several.
ITEMS_TOGETHER = 10_000
#: Texts compared with the items at once.
TEXTS_TOGETHER = 256
#: Least common share of an item's words in order, and least share of its answer.
LEAST_COMMON, LEAST_ANSWER = 0.7, 0.6
ANSWER_WORDS = 5

PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(PLAIN).split()


def common_subsequence(item: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of `item`."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in other:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


@dataclass
class Items:
    """Benchmark items as word numbers, and the weights of the words."""

    ids: list[int]
    words: list[list[int]]
    vocabulary: dict[bytes, int]
    weights: np.ndarray

    def __post_init__(self) -> None:
        """Note which items turn on a word: rows of word, item and the word's rank in the item's answer."""
        self.answers = [sorted(set(ws), key=lambda w: (-self.weights[w], w))[:ANSWER_WORDS] for ws in self.words]
        self.needed = np.array([math.ceil((LEAST_ANSWER if len(ws) >= LEAST_WORDS else 1) * len(a)) for a, ws in zip(self.answers, self.words)])
        #: How far from a word of its answer an item may begin or end.
        self.reach = np.array([len(ws) + ADDED_WORDS * (len(ws) >= LEAST_WORDS) for ws in self.words])
        turning = sorted((w, i, rank) for i, a in enumerate(self.answers) for rank, w in enumerate(a))
        self.turning = np.array(turning, np.int64)
        self.first = np.searchsorted(self.turning[:, 0], np.arange(len(self.vocabulary) + 2))

    def numbered(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the texts, one after the other, and where each text starts."""
        found, starts, get, unknown = [], [0], self.vocabulary.get, len(self.vocabulary)
        for text in texts:
            found += [get(w, unknown) for w in words_of(text)]
            starts.append(len(found))
        return np.array(found, np.int32), np.array(starts)

    def answered(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where enough of an item's answer stands together: rows of text, item, and start and end of the words around.

        An item needs several words of its answer, so one of the rarest is always among them:
        there is a row for each place of those only.
        """
        count = np.diff(self.first)[numbers]
        place = np.repeat(np.arange(len(numbers)), count)
        entry = np.arange(len(place)) + np.repeat(self.first[numbers] - np.cumsum(count) + count, count)
        item, rank = self.turning[entry, 1], self.turning[entry, 2]
        key = item * (len(numbers) + 1) + place
        order = np.argsort(key)
        place, item, rank, key = place[order], item[order], rank[order], key[order]
        text = np.searchsorted(starts, place, side="right") - 1
        begin = np.maximum(starts[text], place - self.reach[item])
        end = np.minimum(starts[text + 1], place + self.reach[item] + 1)
        low, high = key - place + begin, key - place + end
        held = np.zeros(len(key), np.int64)
        for r in range(ANSWER_WORDS):
            own = key[rank == r]
            held += np.searchsorted(own, high) > np.searchsorted(own, low)
        sizes = np.array([len(a) for a in self.answers])
        kept = (held >= self.needed[item]) & (rank <= (sizes - self.needed)[item])
        return np.stack([text, item, begin, end], axis=1)[kept]


def document_counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """In how many texts each word of the vocabulary occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, known = np.zeros(len(vocabulary), np.int64), vocabulary.keys()
        for batch in batches:
            for text in batch["text"]:
                for word in known & set(words_of(text)):
                    total[vocabulary[word]] += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"i": used, "n": total[used]})

    sums = texts.mapInPandas(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary))
    out[sums["i"].to_numpy(np.int64)] = sums["n"]
    return out


def read_items(benchmark: pd.DataFrame, texts: DataFrame) -> Items | None:
    """Number the benchmark's words and weigh them by the texts they occur in."""
    told = [(i, w) for i, w in zip(benchmark["item_id"], map(words_of, benchmark["text"])) if w]
    if not told:
        return None
    vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in told for w in ws}))}
    rows = texts.count()
    weights = np.log((rows + 2) / (document_counts(texts, vocabulary) + 1)).astype(np.float32)
    return Items([int(i) for i, _ in told], [[vocabulary[w] for w in ws] for _, ws in told], vocabulary, weights)


def leaks_in(texts: list[str | None], items: Items) -> list[list[dict]]:
    """Items that each text contains, with the best common share."""
    numbers, starts = items.numbered(texts)
    found: list[dict[int, float]] = [{} for _ in texts]
    for text, item, begin, end in items.answered(numbers, starts).tolist():
        best = found[text].get(item, 0)
        if best < 1:
            words = items.words[item]
            around, size = numbers[begin:end].tolist(), len(words)
            if size < LEAST_WORDS:
                share = float(any(around[i : i + size] == words for i in range(len(around) - size + 1)))
            else:
                share = common_subsequence(words, around) / size
            if share >= LEAST_COMMON and share > best:
                found[text][item] = share
    return [[{"item_id": items.ids[i], "common": s} for i, s in sorted(f.items())] for f in found]


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `leaks` to every row: `item_id` and `common` of each benchmark item that `text` contains.

    `common` is the share of the item's words found in order. The whole text is searched;
    case and punctuation don't matter. NULL and empty texts have no leaks, nor has an empty
    benchmark; items of fewer than eight words are found only word for word. Repeated items
    are reported each. A column named `leaks` is replaced. Rows need no other row, so the
    search itself shuffles nothing.
    """
    texts = df.select("text")
    kind = "array<struct<item_id:long,common:double>>"
    usable = benchmark.where("text IS NOT NULL").select("item_id", "text")
    blocks = -(-usable.count() // ITEMS_TOGETHER)
    found = [F.array().cast(kind)]
    for block in range(blocks):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        items = read_items(own, texts)
        if items is None:
            continue
        held = df.sparkSession.sparkContext.broadcast(items)
        found.append(_search(held, kind)("text"))
    return df.withColumn("leaks", F.concat(*found))


def _search(held, kind: str):
    @F.pandas_udf(kind)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i : i + TEXTS_TOGETHER].tolist() for i in range(0, len(texts), TEXTS_TOGETHER)]
            yield pd.Series([leaks for part in parts for leaks in leaks_in(part, held.value)], dtype=object)

    return search


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and their common share of words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
