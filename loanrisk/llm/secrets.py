"""Secrets in texts: credentials that fixed patterns name, and strings that look random.

Random strings are told from ordinary identifiers by two Markov models of characters. For
each pair of neighbouring characters the models give a log-likelihood ratio; their sum over
a string says how much likelier a random generator wrote it than a person. The models are
trained from labelled strings, and everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.sources.tables import read_table

#: Kinds of secrets with a fixed form, in the order in which equal starts are listed:
#: pattern, group that holds the secret, least length of that group.
ASSIGN = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
PATTERNS = {"assign": (ASSIGN, 2, 6), "access": ("AKIA[A-Z0-9]{16,}", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}
RANDOM = "random"
#: Strings that the models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = "[A-Za-z0-9+/_=-]{6,}"
#: Documents whose identifiers train the models, about.
SAMPLE_DOCUMENTS = 2_000
#: A string must be e**12 times likelier as a random one, since few strings are secrets.
LEAST_RATIO = 12.0


def spans(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Where `pattern` matches without overlap, as (`start`, `end`) in characters, end exclusive;
    matches whose `group` is shorter than `least` are left out afterwards."""
    regex = F.lit(pattern)
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    matches = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), lambda x: F.length(x)).alias("whole"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(group)), lambda x: F.length(x)).alias("part"),
    )
    ends = F.transform(
        F.arrays_zip(between.alias("gap"), matches.alias("m")),
        lambda x, i: F.struct(x["gap"].alias("gap"), x["m"]["whole"].alias("whole"), x["m"]["part"].alias("part")),
    )
    placed = F.aggregate(
        ends,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.coalesce(x["whole"], F.lit(0))).alias("at"),
            F.when(
                x["part"] >= least,
                F.concat(
                    s["found"],
                    F.array(
                        F.struct(
                            (s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + x["whole"]).alias("end")
                        )
                    ),
                ),
            )
            .otherwise(s["found"])
            .alias("found"),
        ),
        lambda s: s["found"],
    )
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def character_pairs(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters (`pair`) in the strings labelled random and in the others."""
    pairs = samples.where(F.length("text") > 1).select(
        "random",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, F.lit(2)))).alias(
            "pair"
        ),
    )
    return pairs.groupBy("pair").agg(
        F.count_if("random").alias("in_random"), F.count_if(~F.col("random")).alias("in_ordinary")
    )


def log_ratios(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each transition between two ASCII characters, random over ordinary.

    `samples` has `text` and a boolean `random`. Counts are smoothed by one half, so a
    transition seen in neither class counts little. The result has 128 * 128 numbers.
    """
    counts = np.full((2, 128, 128), 0.5)
    for pair, in_random, in_ordinary in character_pairs(samples.where("text RLIKE '^[ -~]+$'")).collect():
        counts[:, ord(pair[0]), ord(pair[1])] += in_random, in_ordinary
    chances = counts / counts.sum(axis=2, keepdims=True)
    return np.log(chances[0] / chances[1]).ravel()


def randomness(string: Column, ratios: np.ndarray) -> Column:
    """Summed log-likelihood ratio of an ASCII string."""
    table = F.lit(ratios)
    return F.aggregate(
        F.sequence(F.lit(1), F.length(string) - 1),
        F.lit(0.0),
        lambda total, i: total
        + table[F.ascii(F.substring(string, i, F.lit(1))) * 128 + F.ascii(F.substring(string, i + 1, F.lit(1)))],
    )


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Training strings for the models from a bounded sample of documents.

    Identifiers are the words of the texts outside patterned secrets. Random strings are
    digests of the same documents' ids, written in hexadecimal and in base 64.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    plain = reduce(lambda text, p: F.regexp_replace(text, p[0], " "), PATTERNS.values(), F.col("text"))
    ordinary = sample.select(F.explode(F.regexp_extract_all(plain, F.lit(IDENTIFIER), F.lit(0))).alias("text"))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    random = sample.select(F.explode(F.array(digest, F.base64(F.unhex(digest)), F.base64(F.unhex(F.md5(digest))))).alias("text"))
    return ordinary.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))


def find_secrets(df: DataFrame, samples: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add `secrets` to every row: (`start`, `kind`, `end`) of each secret in `text`, in order.

    `kind` is the place of the kind in PATTERNS, or the next number for strings that the
    models, trained from `samples` (`text`, `random`), take for random and that overlap no
    patterned secret. Positions count characters from 0, ends are exclusive. NULL and empty
    texts have none; a column named `secrets` is replaced.
    """
    ratios = log_ratios(samples)
    text = F.coalesce(F.col("text"), F.lit(""))
    kind = "array<struct<start:int,kind:int,end:int>>"

    def of_kind(found: Column, number: int) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    base = F.concat(*[of_kind(spans(text, *p), i) for i, p in enumerate(PATTERNS.values())]).cast(kind)
    judged = F.filter(
        spans(text, CANDIDATE),
        lambda s: ~F.exists("secrets", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        & (randomness(F.substring(text, s["start"] + 1, s["end"] - s["start"]), ratios) >= least_ratio),
    )
    found = df.withColumn("secrets", base)
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", of_kind(judged, len(PATTERNS)).cast(kind))))


def _is_kind(number: int):
    return lambda s: s["kind"] == number


def described(secrets: Column) -> Column:
    """`kind:start:end` of each secret, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*PATTERNS, RANDOM)])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where all of them are."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, labelled_strings(documents))
    counts = [
        F.size(F.filter("secrets", _is_kind(i))).cast("long").alias(f"n_{k}")
        for i, k in enumerate(PATTERNS)
    ]
    base = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *counts, F.sha2(described(base), 256).alias("base_sha256"), described(F.col("secrets")).alias("spans")
    )
