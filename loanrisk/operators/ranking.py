"""Exact running totals over an ordered column, without a single-task window.

A window ordered over a whole table runs in one task. Instead, rows are cut
into value ranges (buckets) whose boundaries come from an approximate quantile
sketch; running totals are taken inside each bucket, and the totals of all
earlier buckets (a table of at most groups x buckets rows) are added back.
The result is exact whatever the boundaries; the sketch only balances the
buckets. The boundaries reach the driver and return as literals in the plan,
so every re-execution of a task sees the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
GROUP = "_group"


def _bounds_column(df: DataFrame, order_col: str, group_cols: list[str], buckets: int) -> Column:
    qs = [i / buckets for i in range(1, buckets)]
    if not qs:
        return F.array().cast("array<double>")
    sketch = df.groupBy(*group_cols).agg(F.percentile_approx(order_col, qs, 10 * buckets).alias("b"))
    rows = sketch.collect()
    if not group_cols:
        bounds = rows[0]["b"] if rows and rows[0]["b"] is not None else []
        return F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>")
    # One literal array per group; groups are few (e.g. one per profiled column).
    expr = None
    for row in rows:
        cond = None
        for g in group_cols:
            test = F.col(g).eqNullSafe(F.lit(row[g]))
            cond = test if cond is None else cond & test
        arr = F.array(*[F.lit(float(b)) for b in (row["b"] or [])]).cast("array<double>")
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr.otherwise(F.array().cast("array<double>")) if expr is not None else F.array().cast("array<double>")


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    group_cols: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add `<v>_before` (sum over rows of the same group with a strictly smaller
    order value) and `<v>_total` (sum over the group) for each value column.

    `df` must hold one row per (group, order value), e.g. counts per distinct
    score; `order_col` must be numeric and non-NULL.
    """
    group_cols = list(group_cols or [])
    bounds = _bounds_column(df, order_col, group_cols, buckets)
    order = F.col(order_col).cast("double")
    bucketed = df.withColumn("_bucket", F.size(F.filter(bounds, lambda b: b < order)))

    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    for v in value_cols:
        bucketed = bucketed.withColumn(f"_{v}_in", F.coalesce(F.sum(v).over(within), F.lit(0)))

    per_bucket = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_{v}_b") for v in value_cols])
    earlier = (
        Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        if group_cols
        else Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = (
        Window.partitionBy(*group_cols)
        if group_cols
        else Window.partitionBy()
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_{v}_b").over(earlier), F.lit(0)).alias(f"_{v}_off") for v in value_cols],
        *[F.sum(f"_{v}_b").over(whole).alias(f"{v}_total") for v in value_cols],
    )
    joined = bucketed.join(offsets, [*group_cols, "_bucket"], "inner") if group_cols else bucketed.join(
        offsets, ["_bucket"], "inner"
    )
    out = joined
    for v in value_cols:
        out = out.withColumn(f"{v}_before", F.col(f"_{v}_in") + F.col(f"_{v}_off"))
    return out.drop("_bucket", *[f"_{v}_in" for v in value_cols], *[f"_{v}_off" for v in value_cols])
