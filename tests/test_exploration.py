"""Profiling and feature jobs agree with reference SQL or with their tolerance rules."""

from __future__ import annotations

import os

import pytest
from conftest import assert_matches_sql, data_root, duck

from loanrisk.plans import exploration as ex
from loanrisk.plans.preparation import COST_TOTALS_SQL, LABELLED_LOANS_SQL

CASES = [
    (ex.index_property_state, ex.STATE_INDEX_SQL),
    (ex.assemble_features, ex.ASSEMBLED_FEATURES_SQL),
    (ex.model_input_columns, ex.MODEL_INPUT_COLUMNS_SQL),
    (ex.holdout_split, ex.HOLDOUT_SPLIT_SQL),
    (ex.correlation_matrix, ex.CORRELATION_MATRIX_SQL),
    (ex.grouped_histograms, ex.GROUPED_HISTOGRAMS_SQL),
    (ex.pair_density, ex.PAIR_DENSITY_SQL),
    (ex.describe_columns, ex.DESCRIBE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, folder), sql, folder, rel=1e-7, abs_tol=1e-9)


def test_model_inputs_refuse_outcomes(spark, small_dir):
    with pytest.raises(ValueError):
        ex.model_input_columns(spark, small_dir, inputs=["intrate", "fcl_costs"])
    with pytest.raises(ValueError):
        ex.model_input_columns(spark, small_dir, inputs=["label"])


def _within_rank(values, v, q, n, tol=0.01):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - tol * n <= q * n <= at_or_below + tol * n


def test_approx_feature_quantiles_rank_error(spark, medium_dir):
    got = ex.approx_feature_quantiles(spark, medium_dir).collect()
    con = duck(medium_dir)
    by_col = {}
    for r in got:
        by_col.setdefault(r.column_name, []).append((r.q, r.value))
    for col, pairs in by_col.items():
        values = [v for (v,) in con.execute(f"SELECT {col} FROM ({LABELLED_LOANS_SQL}) WHERE {col} IS NOT NULL").fetchall()]
        pairs.sort()
        prev = None
        for q, v in pairs:
            assert v in values
            assert _within_rank(values, v, q, len(values))
            assert prev is None or v >= prev
            prev = v


def test_approx_cost_quantiles_rank_error(spark, medium_dir):
    got = ex.approx_cost_quantiles(spark, medium_dir).collect()
    values = [
        float(v)
        for (v,) in duck(medium_dir).execute(f"SELECT fcl_cost_total FROM ({COST_TOTALS_SQL}) WHERE fcl_cost_total > 0").fetchall()
    ]
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        assert _within_rank(values, r.value, r.q, len(values))


def test_describe_and_correlation_edge_cases(spark):
    from loanrisk.operators import profile

    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (None, 9.0, 5.0), (4.0, 5.0, 5.0), (7.0, 6.0, 5.0)],
        "a double, b double, c double",
    )
    r = {(x.x, x.y): x.r for x in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(r[("a", "b")] - 0.8997354108424372) < 1e-12
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert r[("a", "a")] == 1.0
    d = {x.column_name: x for x in profile.describe_columns(df, ["a"], []).collect()}
    assert d["a"].q25 == 1.75 and d["a"]["count"] == 4
    h = profile.grouped_histograms(df.withColumn("g", df.c * 0), ["c"], "g", 20).collect()
    assert [(x.bin, x.n) for x in h] == [(1, 5)]


def test_holdout_share_at_larger_scale(spark):
    from pyspark.sql import functions as F

    rows = ex.holdout_split(spark, os.path.join(data_root(), "sf0.1"))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("part") == "fit").alias("fit")).first()
    assert counts.n >= 5000
    assert abs(counts.fit / counts.n - 0.8) <= 0.02
    # Rows sharing a loan share a part.
    assert rows.groupBy("loan_identifier").agg(F.count_distinct("part").alias("k")).where("k > 1").count() == 0
