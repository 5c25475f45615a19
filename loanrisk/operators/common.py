"""Small building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows() -> Column:
    return F.count(F.lit(1))


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with disjoint columns into one row.

    The parts are stacked (each contributes its own columns, NULL elsewhere)
    and folded with `max`, which avoids a cartesian product of the parts.
    """
    columns = [c for p in parts for c in p.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def below(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows whose value is strictly below `limit`; NULL fails the test."""
    return df.where(F.col(column) < F.lit(limit))
