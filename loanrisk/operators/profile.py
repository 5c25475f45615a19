"""Profiling of a feature table: summaries, correlations and the numbers
behind pair plots, computed over all rows on the executors.

Only fixed-size results reach the driver: per-column bounds for binning and
quantile-sketch boundaries for exact ranking.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.common import count_rows
from loanrisk.operators.ranking import DEFAULT_BUCKETS, running_totals

QUARTILES = (0.25, 0.5, 0.75)


def _long_values(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def exact_quantiles(
    df: DataFrame, columns: list[str], qs=QUARTILES, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Linearly interpolated quantiles at position (n-1)*q of each column's
    sorted non-NULL values: (column_name, q, value)."""
    counts = _long_values(df, columns, "double").groupBy("column_name", "value").agg(count_rows().alias("cnt"))
    ranked = running_totals(counts, "value", ["cnt"], ["column_name"], buckets=buckets)
    probes = []
    for q in qs:
        pos = (F.col("cnt_total") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        start, end = F.col("cnt_before"), F.col("cnt_before") + F.col("cnt")
        probes.append(
            F.struct(
                F.lit(float(q)).alias("q"),
                ((start <= lo) & (lo < end)).alias("is_lo"),
                ((start <= hi) & (hi < end)).alias("is_hi"),
                (pos - lo).alias("frac"),
            )
        )
    hits = ranked.select("column_name", "value", F.inline(F.array(*probes))).where(F.col("is_lo") | F.col("is_hi"))
    per_q = hits.groupBy("column_name", "q").agg(
        F.max(F.when(F.col("is_lo"), F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("is_hi"), F.col("value"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    )
    return per_q.select(
        "column_name", "q", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value")
    )


def describe_columns(df: DataFrame, numeric: list[str], text: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns;
    count, distinct count and most frequent value of text columns."""
    moments = df.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(F.col(c).cast("double")).alias("mean"),
                F.stddev_samp(F.col(c).cast("double")).alias("std"),
                F.min(F.col(c).cast("double")).alias("min"),
                F.max(F.col(c).cast("double")).alias("max"),
            ).alias(c)
            for c in numeric
        ]
    )
    moments = moments.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[F.col(f"`{c}`.{m}").alias(m) for m in ("count", "mean", "std", "min", "max")],
                    )
                    for c in numeric
                ]
            )
        )
    )
    quart = exact_quantiles(df, numeric, QUARTILES, buckets)
    quart_wide = quart.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("value"))).alias(f"q{int(q * 100)}") for q in QUARTILES]
    )
    numeric_rows = moments.join(quart_wide, "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        F.lit(None).cast("bigint").alias("distinct_count"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("top_freq"),
    )
    if not text:
        return numeric_rows
    values = _long_values(df, text, "string").groupBy("column_name", "value").agg(count_rows().alias("cnt"))
    # The most frequent value, ties to the smallest: minimum of (-count, value).
    text_rows = values.groupBy("column_name").agg(
        F.sum("cnt").alias("count"),
        count_rows().alias("distinct_count"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))).alias("best"),
    )
    text_rows = text_rows.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
        "distinct_count",
        F.col("best.value").alias("top"),
        (-F.col("best.neg")).cast("bigint").alias("top_freq"),
    )
    # Columns of text profiles that have no values at all still get a row.
    empty = df.agg(*[F.count(c).alias(c) for c in text]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in text]))
    ).where(F.col("n") == 0)
    empty_rows = empty.select(
        "column_name",
        F.lit(0).cast("bigint").alias("count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
        F.lit(0).cast("bigint").alias("distinct_count"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("top_freq"),
    )
    return numeric_rows.unionByName(text_rows).unionByName(empty_rows)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered column pair over pairwise-complete rows.

    NULL when fewer than two complete rows or either column is constant.
    """
    aggs = []
    for x, y in combinations(columns, 2):
        fx, fy = F.col(x).cast("double"), F.col(y).cast("double")
        aggs.append(
            F.try_divide(F.regr_sxy(fy, fx), F.sqrt(F.regr_sxx(fy, fx) * F.regr_syy(fy, fx))).alias(f"{x}|{y}")
        )
    for x in columns:
        fx = F.col(x).cast("double")
        aggs.append(F.try_divide(F.regr_sxx(fx, fx), F.regr_sxx(fx, fx)).alias(f"{x}|{x}"))
    wide = df.agg(*aggs)
    cells = []
    for x in columns:
        for y in columns:
            name = f"{x}|{y}" if f"{x}|{y}" in wide.columns else f"{y}|{x}"
            r = F.col(f"`{name}`")
            cells.append(
                F.struct(
                    F.lit(x).alias("x"),
                    F.lit(y).alias("y"),
                    F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"),
                )
            )
    return wide.select(F.inline(F.array(*cells)))


def column_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column (one small row to the driver)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in columns]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def equal_width_bin(value, lo: float | None, hi: float | None, bins: int):
    """Bin 1..bins of equal width between lo and hi; the maximum goes to the last
    bin and a constant column to bin 1."""
    v = F.col(value).cast("double") if isinstance(value, str) else value
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    raw = F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)) + 1
    # least() skips NULLs, so a missing value must be kept out explicitly.
    return F.when(v.isNotNull(), F.least(raw, F.lit(bins))).cast("int")


def grouped_histograms(df: DataFrame, columns: list[str], by: str, bins: int = 20) -> DataFrame:
    """Per-group histogram of each column: (by, column_name, bin, n), non-empty bins only."""
    bounds = column_bounds(df, columns)
    cells = [
        F.struct(F.lit(c).alias("column_name"), equal_width_bin(c, *bounds[c], bins).alias("bin")) for c in columns
    ]
    return (
        df.select(by, F.inline(F.array(*cells)))
        .where(F.col("bin").isNotNull())
        .groupBy(by, "column_name", "bin")
        .agg(count_rows().alias("n"))
    )


def pair_density(df: DataFrame, columns: list[str], by: str, bins: int = 20) -> DataFrame:
    """Per-group 2-D bin counts of every column pair (x before y): the scatter
    panels of a pair plot as numbers, non-empty cells only."""
    bounds = column_bounds(df, columns)
    binned = df.select(by, *[equal_width_bin(c, *bounds[c], bins).alias(c) for c in columns])
    cells = [
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))
        for x, y in combinations(columns, 2)
    ]
    return (
        binned.select(by, F.inline(F.array(*cells)))
        .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy(by, "x", "y", "x_bin", "y_bin")
        .agg(count_rows().alias("n"))
    )


def approx_quantiles(df: DataFrame, columns: list[str], qs, accuracy: int = 10000) -> DataFrame:
    """Quantile-sketch estimates (actual data values) per column: (column_name, q, value)."""
    wide = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(qs), accuracy).alias(c) for c in columns]
    )
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(q)).alias("q"), F.col(c)[i].alias("value"))
        for c in columns
        for i, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*cells)))
