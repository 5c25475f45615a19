"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Annotators confirm toxic documents. Everything else is a mixture in which nobody has marked the
toxic ones (positive-unlabelled learning), so calling all of it harmless would be wrong. The risk
of the harmless class is estimated on the mixture and corrected for the share of toxic documents
in it, the class prior, and is never allowed below zero, which keeps a flexible model from
overfitting.

The class prior is estimated too. A first classifier tells confirmed documents from the mixture.
Among documents that it scores above any limit, the mixture has at least the toxic share times as
many as the confirmed ones; where it separates best, this bound is the prior.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.words import RecentWords
from loanrisk.operators import screen
from loanrisk.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Confirmed and unlabelled documents that the classifier is fitted on, about. More are sampled.
CONFIRMED, UNLABELLED = 6_000, 12_000
#: Features the classifier may weigh: those whose share among confirmed documents differs most from the mixture.
VOCABULARY = 5_000
#: Fewest confirmed documents with a feature, and by how many standard deviations it must be
#: more or less frequent in them than in the mixture. Chance differences would be learned by heart.
LEAST_CONFIRMED, LEAST_DIFFERENCE = 3, 4.0
#: Letters of the beginnings that are features where two words of a text share them, so inflected and compound words count.
BEGINNINGS = range(3, 7)
REJECTED_FROM = 0.7
WORD = re.compile(r"[^\W\d_]+")
#: Distinct words whose features a task keeps, and as many older ones, in about 60 MB.
KEPT_WORDS = 50_000


class WordFeatures(RecentWords):
    """Features of each word, worked out once while it is kept: hashes, or their numbers in `known` where they have one.

    A text has the features that its words name twice; a word names itself twice, its beginnings once.
    """

    def __init__(self, known: dict[int, int] | None = None) -> None:
        super().__init__(KEPT_WORDS)
        self.known = known

    def __missing__(self, word: str) -> list[int]:
        if (found := self.again(word)) is not None:
            return found
        parts = [word + ".", word + ".", *[word[:n] for n in BEGINNINGS if len(word) >= n]]
        found = [xxhash.xxh3_64_intdigest(part.encode("utf-8", "replace")) >> 1 for part in parts]
        if self.known is not None:
            found = [self.known[f] for f in found if f in self.known]
        self.put(word, found)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a text."""
        words = set(WORD.findall((text or "").lower()))
        found, times = np.unique(np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int64), return_counts=True)
        return found[times > 1]


def scores(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The model's log-odds for documents given by their feature numbers; the bias is the last weight."""
    return np.array([weights[r].sum() for r in rows]) + weights[-1]


def fit_weights(rows: list[np.ndarray], confirmed: np.ndarray, size: int, prior: float | None, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model (the bias last) by the non-negative risk estimate.

    `rows` holds each document's feature numbers; those not `confirmed` are the mixture. Without a
    `prior` the model tells the confirmed documents from the mixture, both of equal weight.
    """
    flat = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights = np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior)) if prior else 0.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    toxic, mixture = confirmed / confirmed.sum(), ~confirmed / (~confirmed).sum()
    gain, correction = (prior, prior) if prior else (1.0, 0.0)
    for step in range(1, steps + 1):
        z = np.bincount(owner, weights[flat], len(rows)) + weights[-1]
        p = 1 / (1 + np.exp(-z))
        loss = np.logaddexp(0, z)  # of calling a document toxic when it is not
        harmless_risk = mixture @ loss - correction * (toxic @ loss)
        slope = (mixture - correction * toxic) * p
        by_document = gain * toxic * (p - 1) + slope if harmless_risk >= 0 else -slope
        gradient = np.append(np.bincount(flat, by_document[owner], size), by_document.sum())
        gradient[:-1] += 1e-5 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(confirmed: np.ndarray, mixture: np.ndarray) -> float:
    """Share of toxic documents in the mixture, from the scores of documents that the scoring model never saw.

    For each limit the share of the mixture above it, divided by that of the confirmed documents,
    bounds the prior. The limit where the bound with its sampling error is lowest is taken.
    """
    limits = np.unique(confirmed)
    above = 1 - np.searchsorted(np.sort(confirmed), limits) / len(confirmed)
    others = 1 - np.searchsorted(np.sort(mixture), limits) / len(mixture)
    error = np.sqrt(1 / len(confirmed)) + np.sqrt(1 / len(mixture))
    best = np.argmin((others + error) / above)
    return float(np.clip(others[best] / above[best], 1 / len(mixture), 0.9))


def fit(rows: list[np.ndarray], confirmed: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and class prior. Each half of the documents is scored by a model of the other half."""
    half = np.arange(len(rows)) % 2 == 0
    unseen = np.zeros(len(rows))
    for own in (half, ~half):
        seen = [r for r, o in zip(rows, own) if o]
        if not confirmed[own].any() or confirmed[own].all():
            continue
        unseen[~own] = scores([r for r, o in zip(rows, own) if not o], fit_weights(seen, confirmed[own], size, None))
    prior = estimate_prior(unseen[confirmed], unseen[~confirmed])
    return fit_weights(rows, confirmed, size, prior), prior


def sampled(texts: DataFrame, most: int, confirmed: bool) -> DataFrame:
    """About `most` different texts, the same ones in every run. Copies of a text count once."""
    share = min(1.0, most / max(1, texts.count()))
    rows = texts.select(F.xxhash64("text", F.lit(5)).alias("row"), "text").where(F.pmod("row", F.lit(1_000_000)) < int(share * 1_000_000))
    return rows.groupBy("row").agg(F.first("text").alias("text")).withColumn("confirmed", F.lit(confirmed))


def train(confirmed: DataFrame, unlabelled: DataFrame) -> dict[int, float]:
    """Weight of each feature, and the bias under -1.

    Both tables have a `text`. The counts that the sampling rates follow cover all rows; the
    classifier is fitted on about CONFIRMED and UNLABELLED of them. Without a confirmed or an
    unlabelled document there is only a low bias.
    """
    sample = sampled(confirmed, CONFIRMED, True).unionByName(sampled(unlabelled, UNLABELLED, False)).persist()
    toxic, others = sample.agg(F.count_if("confirmed"), F.count_if(~F.col("confirmed"))).first()
    if not toxic or not others:
        sample.unpersist()
        return {-1: -10.0}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordFeatures()
        for batch in batches:
            for mark, texts in batch.groupby("confirmed")["text"]:
                found, n = np.unique(np.concatenate([words.of(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"feature": found, "t": n * bool(mark), "n": n * (not mark)})

    counts = sample.mapInPandas(counted, "feature long, t long, n long").groupBy("feature").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    expected = F.col("n") * (toxic / others)
    difference = F.abs(F.col("t") - expected) / F.sqrt(expected + 1)
    telling = counts.where((F.col("t") >= min(LEAST_CONFIRMED, toxic)) & (difference >= LEAST_DIFFERENCE))
    telling = telling.orderBy(difference.desc(), "feature").limit(VOCABULARY).toPandas()["feature"].tolist()
    known = {feature: i for i, feature in enumerate(telling)}

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordFeatures(known)
        for batch in batches:
            yield batch[["row", "confirmed"]].assign(features=[words.of(t) for t in batch["text"]])

    fitted = sample.mapInPandas(numbered, "row long, confirmed boolean, features array<long>").orderBy("row", "confirmed").toPandas()
    sample.unpersist()
    rows = [np.asarray(f, np.int64) for f in fitted["features"]]
    weights, _ = fit(rows, fitted["confirmed"].to_numpy(bool), len(known))
    return {f: float(w) for f, w in zip(telling, weights)} | {-1: float(weights[-1])}


def toxicity(text: str | Column, model: dict[int, float]) -> Column:
    """The estimated chance from 0 to 1 that a text is toxic.

    The whole text counts. NULL, empty and wordless texts get the score of a text without
    telling words.
    """
    weights = np.array([w for f, w in model.items() if f != -1] + [model[-1]])
    known = {f: i for i, f in enumerate(f for f in model if f != -1)}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordFeatures(known)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-scores([words.of(t) for t in texts], weights))), dtype=float)

    return score(text)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in three, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_on(documents: DataFrame, labels: DataFrame) -> dict[int, float]:
    """A classifier from the documents that `labels` confirm as toxic, and from all documents as the mixture. None is held out."""
    seen = documents.select("doc_id", "text").where(~held_out())
    confirmed = labels.where("toxic = 1").select("doc_id").distinct()
    key = F.xxhash64(F.col("doc_id").cast("string"))
    may = screen.passing(seen, key, screen.marked(confirmed.select(key)))  # so that the join exchanges few texts
    return train(may.join(confirmed, "doc_id", "left_semi"), seen)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a classifier that never saw the held-out ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_on(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int"))
