"""A training mix of several sources, each taken as far as its budget of words reaches.

Whole epochs of a source come first. The rest of its budget goes to a weighted sample
without replacement (Efraimidis and Spirakis): each document draws an exponential key,
divided by its quality weight, and those with the smallest keys are taken until the budget
is used up. The last document is cut where the budget ends.

Keys fall into slices of nearly equal numbers of documents. A document's place in the
running total is what the slices before hold and what its own slice holds before it, so
a source that owns most of the corpus is still sorted in small parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanrisk.sources.staging import staged
from loanrisk.sources.tables import read_table

#: Parts into which the keys of each source are cut.
SLICES = 1 << 12
#: Weights of the sources, in the order of their names and over again.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of the corpus, and how often a source may be repeated.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
#: Weights of documents that annotators marked good or bad; others weigh 1.
GOOD, BAD = 2.0, 0.5


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by ASCII white space; none if it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, share: float = MIX_SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Add `target`, each source's part of `share` times all sizes.

    `sizes` has one row for each source, with its `size` and a positive `weight`. Parts follow
    the weights, but none is above `most` times its source's size; what a full source leaves
    goes to the others by weight. Sources are filled in the order in which a rising
    level would fill them, so one pass over them settles all parts.
    """
    full = F.col("size") * F.lit(float(most))
    order = W.orderBy(full / F.col("weight"), "size", "weight")
    everything, before = W.partitionBy(), order.rowsBetween(W.unboundedPreceding, -1)
    rows = sizes.withColumns(
        {
            "_total": F.sum("size").over(everything) * F.lit(float(share)),
            "_filled": F.coalesce(F.sum(full).over(before), F.lit(0.0)),
            "_weights": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
        }
    )
    rows = rows.withColumn("_full", full * F.col("_weights") <= (F.col("_total") - F.col("_filled")) * F.col("weight"))
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), full)).over(everything), F.lit(0.0))
    level = left / F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything)
    target = F.when(F.col("_full"), full).otherwise(level * F.col("weight"))
    return rows.withColumn("target", target).select(*sizes.columns, "target")


def take_words(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The words that a mix takes of each document.

    `documents` has `id`, `source`, `size` in words and `quality`, a weight; NULL weighs 1 and
    documents without a positive weight come last. `targets` has one row for each `source`,
    NULL included, with its `size` and `target`. The result has `id`, `size`, `source_size`,
    `target` and `taken`, repeats counted. The same seed takes the same words again; rows
    that share an id have one key and follow each other.
    """
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")  # joins skip NULL
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    quality = F.coalesce("quality", F.lit(1.0))
    key = F.when(quality > 0, -F.log(drawn) / quality).otherwise(F.lit(float("inf")))
    keyed = documents.select("id", "size", named, key.alias("_key"))
    keyed = keyed.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES).cast("int"))

    slices = keyed.groupBy("_source", "_slice").agg(F.sum("size").alias("_size"))
    earlier = W.partitionBy("_source").orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    slices = slices.withColumn("_earlier", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    slices = slices.join(targets.select(named, F.col("size").alias("source_size"), "target"), "_source")

    own = W.partitionBy("_source", "_slice").orderBy("_key", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = keyed.withColumn("_before", F.coalesce(F.sum("size").over(own), F.lit(0))).join(slices, ["_source", "_slice"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round("target").cast("long") - epochs * F.col("source_size") - F.col("_earlier") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    marked = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("marked"))
    quality = F.when(F.col("marked") == 1, GOOD).when(F.col("marked") == 0, BAD).otherwise(1.0)
    documents = staged(documents.join(marked, "id", "left").withColumn("quality", quality).drop("marked"), "document-sizes")

    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS))
    sizes = documents.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", weight)
    return take_words(documents, budgets(sizes)).withColumnRenamed("id", "doc_id")
