"""Uniform shuffle of a table into shards of exact sizes with a single exchange.

Every input partition learns how many of its rows go to each shard from one row of a
random matrix whose margins are the partition and shard sizes (a multivariate
hypergeometric draw, the law that a uniform shuffle gives these counts). The rows are
then permuted within the partition, sent, and permuted again on arrival, which together
is a uniform permutation of the whole table.

No process holds the matrix. Halving the range of partitions again and again, each split
drawn from its own seed, leads to any single row in log2(partitions) draws, so each task
works out the row of its own partition, and every task that is repeated finds the same.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.sources.staging import staged
from loanrisk.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that meet in one task after the exchange; larger shards are spread over several tasks.
ROWS_PER_BIN = 20_000
#: Above this population NumPy has no hypergeometric draw.
NUMPY_POPULATION = 1_000_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Number of good items among `drawn` taken without replacement."""
    if good + bad < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    mean = drawn * good / (good + bad)
    spread = 12 * (mean * (1 - good / (good + bad)) ** 0.5 + 1) ** 0.5 + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1]) / ((k[1:]) * (bad - drawn + k[1:])))
    weights = np.exp(np.concatenate([[0.0], np.cumsum(steps)]) - max(0.0, np.cumsum(steps).max(initial=0.0)))
    return int(k[np.searchsorted(np.cumsum(weights), rng.random() * weights.sum())])


def split_counts(seed: list[int], counts: np.ndarray, drawn: int) -> np.ndarray:
    """How many of `drawn` rows come from each group of `counts` rows."""
    rng = np.random.default_rng(seed)
    if counts.sum() < NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(counts, drawn, method="marginals")
    out, rest = np.zeros_like(counts), int(counts.sum())
    for i, n in enumerate(counts.tolist()):
        rest -= n
        out[i] = hypergeometric(rng, n, rest, drawn)
        drawn -= int(out[i])
    return out


def matrix_row(seed: int, sizes: np.ndarray, bins: np.ndarray, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that partition `row` sends to each bin, and how many arrive there from earlier partitions."""
    low, high, counts, earlier = 0, len(sizes), bins, np.zeros_like(bins)
    while high - low > 1:
        middle = (low + high) // 2
        left = split_counts([seed, low, high], counts, int(sizes[low:middle].sum()))
        if row < middle:
            high, counts = middle, left
        else:
            low, counts, earlier = middle, counts - left, earlier + left
    return counts, earlier


def bin_sizes(rows: int, shards: int, rows_per_bin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size, shard and first slot of each bin; shard sizes differ by one at most."""
    sizes, shard, first = [], [], []
    for s in range(shards):
        total = rows // shards + (s < rows % shards)
        bins = max(1, -(-total // rows_per_bin))
        edges = np.arange(bins + 1) * total // bins
        sizes += np.diff(edges).tolist()
        first += edges[:-1].tolist()
        shard += [s] * bins
    return np.array(sizes, np.int64), np.array(shard, np.int64), np.array(first, np.int64)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """Deal all rows of `df` uniformly into `shards` shards whose sizes differ by one at most.

    Adds `shard` (from 0) and `slot`, the row's place in its shard (from 0, without gaps);
    columns of these names are replaced. Rows need no key: repeated rows and NULLs in any
    column are dealt like all others. An empty table stays empty. The rows are written to
    the shared folder once, which fixes each row's partition and place there; the same
    table, partitioning and seed give the same shards. One row count for each input
    partition reaches the driver.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    numbered = df.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("id"))
    rows = staged(numbered, "unsharded").withColumn("part", F.shiftright("id", 33))
    counted = rows.groupBy("part").count().orderBy("part").toPandas()
    parts, sizes = counted["part"].to_numpy(np.int64), counted["count"].to_numpy(np.int64)
    bins, shard_of, first = bin_sizes(int(sizes.sum()), shards, rows_per_bin)

    def dealing(part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        row = int(np.searchsorted(parts, part))
        counts, earlier = matrix_row(seed, sizes, bins, row)
        ends = np.cumsum(counts)
        return np.random.default_rng([seed, 1, row]).permutation(int(sizes[row])), ends, ends - counts, earlier

    @F.pandas_udf("bin int, arrival long")
    def address(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = lru_cache(maxsize=8)(dealing)
        for ids in batches:
            part, place = ids.to_numpy() >> 33, ids.to_numpy() & ((1 << 33) - 1)
            to, arrival = np.zeros(len(ids), np.int32), np.zeros(len(ids), np.int64)
            for p in np.unique(part):
                here = part == p
                order, ends, starts, earlier = held(int(p))
                drawn = order[place[here]]
                to[here] = np.searchsorted(ends, drawn, side="right")
                arrival[here] = earlier[to[here]] + drawn - starts[to[here]]
            yield pd.DataFrame({"bin": to, "arrival": arrival})

    def reordering(b: int) -> np.ndarray:
        return first[b] + np.random.default_rng([seed, 2, b]).permutation(int(bins[b]))

    @F.pandas_udf("shard int, slot long")
    def settle(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        held = lru_cache(maxsize=8)(reordering)
        for to, arrival in batches:
            slot = np.zeros(len(to), np.int64)
            for b in np.unique(to):
                slot[to == b] = held(int(b))[arrival[to == b]]
            yield pd.DataFrame({"shard": shard_of[to].astype(np.int32), "slot": slot})

    sent = rows.select("row", address("id").alias("at")).select("row", "at.*").repartition(len(bins), "bin")
    return sent.select("row", settle("bin", "arrival").alias("to")).select("row.*", "to.*")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its size (UTF-8 bytes and one separator) and checksum."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, shards).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
