"""Turns a table of documents into token sequences for training a language model.

Five steps, each on what the one before kept: reject toxic documents, remove repeated
lines, keep one document of each group of near duplicates, reject documents that contain
benchmark passages, and encode the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.bpe import default_vocabulary, encode_texts
from loanrisk.llm.decontamination import find_benchmark_passages
from loanrisk.llm.lines import drop_repeated_lines
from loanrisk.llm.near_duplicates import near_duplicates
from loanrisk.llm.toxicity import REJECTED_FROM, toxicity, train_on
from loanrisk.sources.staging import staged
from loanrisk.sources.tables import read_table


def together(docs: DataFrame) -> DataFrame:
    """Documents with their other columns in one, so that no column which a step adds replaces one of them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_on(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity("text", model) < REJECTED_FROM)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that occur earlier in the corpus."""
    left = drop_repeated_lines(together(docs)).select("doc_id", "text", "others.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi").select(*docs.columns)


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_benchmark_passages(together(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("doc_id", "text", "others.*").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    encoded = encode_texts(docs, default_vocabulary())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", reject_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, each stage's result written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
