"""Upserts of delivered rows into the origination and servicing tables.

For each key among the delivered rows the line with the greatest line_id
wins (a `max_by` aggregation, combined map-side, so a loan delivered many
times never gathers in one task). Existing rows whose key was delivered are
replaced with a left anti join, which only rows that pass a bit map of the delivered
keys take part in; every other existing row, repeats included, is kept unchanged. A missing key part equals only another missing one. Merging the same
delivery again, also into the merged table, gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators import screen

ACQUISITION_KEY = ["loan_identifier"]
PERFORMANCE_KEY = ["loan_identifier", "monthly_reporting_period"]


def latest_delivered(delivered: DataFrame, key: list[str], order: str = "line_id") -> DataFrame:
    """One row per key: the delivered row with the greatest `order` value."""
    payload = [c for c in delivered.columns if c not in key]
    best = delivered.groupBy(*key).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return best.select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload])


def _matches(left: DataFrame, right: DataFrame, key: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def upsert(current: DataFrame, delivered: DataFrame, key: list[str], order: str = "line_id") -> DataFrame:
    """`current` with every delivered key replaced by its winning delivered row."""
    columns = current.columns
    winners = latest_delivered(delivered, key, order)
    keys = winners.select(*key)
    marks = screen.marked(keys.select(F.xxhash64(*key)))
    untouched = screen.passing(current, F.xxhash64(*key), marks, others=True)
    concerned = screen.passing(current, F.xxhash64(*key), marks)
    kept = concerned.join(keys, _matches(concerned, keys, key), "left_anti")
    return untouched.select(*columns).unionByName(kept.select(*columns)).unionByName(winners.select(*columns))


def classify(current: DataFrame, delivered: DataFrame, key: list[str], order: str = "line_id") -> DataFrame:
    """What merging would do with each delivered row, the other columns of `delivered` kept.

    `outcome` is `superseded` if the same key comes with a greater `order`; else `added` if
    `current` lacks the key, `unchanged` if all its rows with that key equal the delivered one,
    and `changed` if some differ. Existing rows are reduced to the least and greatest
    of each key before they are compared, so a key with very many rows stays small.
    """
    payload = [c for c in current.columns if c not in key]
    latest = delivered.groupBy(*key).agg(F.max_by(F.struct(*payload), order).alias("_new"), F.max(order).alias(order))
    concerned = current.join(latest, _matches(current, latest, key), "left_semi")
    known = concerned.groupBy(*key).agg(F.min(F.struct(*payload)).alias("_least"), F.max(F.struct(*payload)).alias("_greatest"))
    same = F.col("_new").eqNullSafe(F.col("_least")) & F.col("_new").eqNullSafe(F.col("_greatest"))
    outcome = F.when(F.col("_least").isNull(), "added").when(same, "unchanged").otherwise("changed")
    judged = latest.join(known, _matches(latest, known, key), "left").select(order, outcome.alias("outcome"))
    others = [c for c in delivered.columns if c not in current.columns]
    found = delivered.select(*others).join(judged, order, "left")
    return found.withColumn("outcome", F.coalesce("outcome", F.lit("superseded")))


def reporting_year(period: str = "monthly_reporting_period"):
    """Partition value of a servicing row: the year of its 'MM/DD/YYYY' period
    (NULL for other text)."""
    col = F.col(period)
    return F.when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.substring(col, 7, 4))
