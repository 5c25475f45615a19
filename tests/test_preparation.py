"""Preparation jobs agree with reference SQL over the loan tables."""

from __future__ import annotations

import os

import pytest
from conftest import assert_matches_sql, data_root, duck

from loanrisk.plans import preparation as prep

CASES = [
    (prep.labelled_loans, prep.LABELLED_LOANS_SQL),
    (prep.normalize_acquisition, prep.NORMALIZED_ACQUISITION_SQL),
    (prep.encode_channel, prep.ENCODED_CHANNEL_COUNTS_SQL),
    (prep.scale_features, prep.SCALED_FEATURES_SQL),
    (prep.drop_incomplete_loans, prep.INCOMPLETE_LOANS_SQL),
    (prep.loan_cost_totals, prep.COST_TOTALS_SQL),
    (prep.loan_cost_scaled, prep.SCALED_COST_TOTALS_SQL),
    (prep.trim_cost_outliers, prep.TRIMMED_COST_EXTRACT_SQL),
    (prep.float_feature_extract, prep.FLOAT_FEATURE_EXTRACT_SQL),
    (prep.split_train_test, prep.TRAIN_TEST_SPLIT_SQL),
    (prep.loans_with_costs, prep.LOANS_WITH_COSTS_SQL),
    (prep.reported_loans, prep.REPORTED_LOANS_SQL),
    (prep.label_balance, prep.LABEL_BALANCE_SQL),
    (prep.row_counts, prep.STAGE_ROW_COUNTS_SQL),
    (prep.rebuild_derived_tables, prep.DERIVED_TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, folder), sql, folder, rel=1e-6)


def test_labelled_counts_small(spark, small_dir):
    df = prep.labelled_loans(spark, small_dir)
    total, positives = duck(small_dir).execute(
        f"SELECT COUNT(*), SUM(label) FROM ({prep.LABELLED_LOANS_SQL})"
    ).fetchall()[0]
    assert df.count() == total
    assert df.where("label = 1").count() == positives


def test_rebuild_is_repeatable(spark, small_dir):
    first = sorted(prep.rebuild_derived_tables(spark, small_dir).collect())
    second = sorted(prep.rebuild_derived_tables(spark, small_dir).collect())
    assert first == second


def test_preview_rows_are_labelled_rows(spark, small_dir):
    preview = prep.preview_rows(spark, small_dir).collect()
    full = prep.labelled_rows(spark, small_dir).collect()
    assert len(preview) == min(10, len(full))
    remaining = list(full)
    for row in preview:
        remaining.remove(row)


def test_hand_written_cost_edge_cases(spark):
    from decimal import Decimal

    from loanrisk.operators import prepare

    perf = spark.createDataFrame(
        [
            ("A", None),
            ("A", None),
            ("B", Decimal("100")),
            ("B", None),
            ("B", Decimal("172.61")),
            ("C", Decimal("50")),
            ("C", Decimal("-50")),
            ("D", Decimal("0.01")),
        ],
        "loan_identifier string, foreclosure_costs decimal(27,12)",
    )
    got = {r.loan_identifier: (r.fcl_costs, r.label) for r in prepare.loan_cost_scaled(perf).collect()}
    assert got["A"] == (0.0, 0)
    assert got["B"][1] == 1 and abs(got["B"][0] - 0.001) < 1e-12
    assert got["C"] == (0.0, 0)
    assert got["D"][1] == 1
