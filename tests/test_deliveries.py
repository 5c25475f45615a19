"""Delivery parsing, quarantine, merges and external text tables."""

from __future__ import annotations

import os

import pytest
from loanrisk.schemas import ACQUISITION_COLUMNS
from loanrisk.sources import delivery


def _lines(spark, texts):
    rows = [(i + 1, "made_up.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_number int, line string")


def test_damaged_lines_are_quarantined(spark):
    # Made-up delivery lines: one good, the rest damaged in different ways.
    good = "000123|R|Seller \"Q\", Inc|4.5|100000.00|360|07/2011|09/2011|80|80|2||700|N|P|SF|1|P|CA|945||FRM|690||N"
    fields = good.split("|")
    comma = fields.copy()
    comma[3] = "4,5"
    letters = fields.copy()
    letters[12] = "7O0"
    big = fields.copy()
    big[5] = "99999999999"
    texts = [good, "|".join(fields[:-1]), good + "|x", "|".join(comma), "|".join(letters), "|".join(big), ""]
    parsed = delivery.parse_lines(_lines(spark, texts), ACQUISITION_COLUMNS)
    rows = {r.line_id: r for r in parsed.collect()}
    assert rows[1].reason is None
    assert rows[1].loan_identifier == "000123" and rows[1].seller_name == 'Seller "Q", Inc'
    assert rows[1].original_debt_to_income_ratio is None
    assert [rows[i].reason for i in range(2, 8)] == [
        "field_count", "field_count", "bad_original_interest_rate",
        "bad_borrower_credit_score_at_origination", "bad_original_loan_term", "blank_line",
    ]
    assert delivery.valid_rows(parsed, ACQUISITION_COLUMNS).count() == 1


def test_external_text_table_round_trip(spark, scratch_dir):
    good = "000123|R|Seller, Inc|4.5|100000.00|360|07/2011|09/2011|80|80|2||700|N|P|SF|1|P|CA|945||FRM|690||N"
    folder = delivery.write_raw_text(_lines(spark, [good, good]), os.path.join(scratch_dir, "raw"))
    table = delivery.register_external_text_table(spark, "loanrisk_test", "acq_text", ACQUISITION_COLUMNS, folder)
    rows = spark.table(table).collect()
    assert len(rows) == 2 and rows[0].loan_identifier == "000123" and rows[0].seller_name == "Seller, Inc"
    spark.sql(f"DROP TABLE {table}")
    assert os.path.isdir(folder) and os.listdir(folder)
    direct = delivery.read_text(spark, folder, ACQUISITION_COLUMNS, corrupt_column="_corrupt").collect()
    assert len(direct) == 2 and direct[0]._corrupt is None


def test_merging_into_the_merged_rows_changes_nothing(spark, scratch_dir):
    """Missing key parts are keys like all others, in a merge and in its stream. Made-up rows."""
    from loanrisk.operators.merge import classify, upsert
    from loanrisk.streaming.tables import upserted_sql

    schema = "line_id long, a string, b string, v int"
    delivered = spark.createDataFrame([(1, "x", None, 1), (2, "x", None, 2), (3, None, None, 3), (4, "y", "z", 4)], schema)
    table = spark.createDataFrame([("x", None, 7), ("x", "", 8), ("x", "", 8)], "a string, b string, v int")
    once = upsert(table, delivered, ["a", "b"])
    expected = [(None, None, 3), ("x", "", 8), ("x", "", 8), ("x", None, 2), ("y", "z", 4)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, upsert(once, delivered, ["a", "b"]).collect()), key=str) == sorted(expected, key=str)

    once.write.parquet(f"{scratch_dir}/merged")
    delivered.write.parquet(f"{scratch_dir}/delivered")
    view = upserted_sql(f"{scratch_dir}/merged", f"{scratch_dir}/delivered", ["a", "b"], ["a", "b", "v"])
    assert sorted(map(tuple, spark.sql(view).collect()), key=str) == sorted(expected, key=str)
    before = {r.line_id: r.outcome for r in classify(table, delivered, ["a", "b"]).collect()}
    after = {r.line_id: r.outcome for r in classify(once, delivered, ["a", "b"]).collect()}
    assert before == {1: "superseded", 2: "changed", 3: "added", 4: "added"}
    assert after == {1: "superseded", 2: "unchanged", 3: "unchanged", 4: "unchanged"}
    repeated = once.unionByName(spark.createDataFrame([("y", "z", 5)], once.schema))
    assert {r.line_id: r.outcome for r in classify(repeated, delivered, ["a", "b"]).collect()}[4] == "changed"


def test_stored_bytes_are_queried_by_name(spark, scratch_dir):
    from loanrisk.sources.tables import query_stored

    rows = [("L'Étoile \"du\" Nord ", 1, 0.5), (None, 2, None), ("", 2, 1.5), ("", 2, 1.5)]
    stored = spark.createDataFrame(rows, "seller string, n int, x double")
    stored.withColumn("seller", stored.seller.cast("binary")).write.parquet(f"{scratch_dir}/t")
    assert sorted(map(tuple, query_stored(spark, f"{scratch_dir}/t").collect()), key=str) == sorted(rows, key=str)
    counted = query_stored(spark, f"{scratch_dir}/t", "loans", "SELECT seller, count(*) AS n FROM loans WHERE seller LIKE 'L''É%' GROUP BY seller")
    assert [tuple(r) for r in counted.collect()] == [(rows[0][0], 1)] and counted.dtypes[0] == ("seller", "string")


def test_tables_are_replaced_from_any_session_and_survive_failures(spark):
    from pyspark.errors import PySparkException

    from loanrisk.sources.sinks import replace_table

    first = replace_table(spark.range(3), "replaced")
    second = replace_table(spark.newSession().range(5), "replaced")
    assert (first.count(), second.count()) == (3, 5)
    again = replace_table(second.where("id > 1"), "replaced")
    with pytest.raises(PySparkException):
        replace_table(spark.range(4).selectExpr("assert_true(id < 3) AS x"), "replaced")
    assert again.count() == spark.table("loanrisk.replaced").count() == 3


@pytest.mark.parametrize("field", ["12\r", "12\n", " 12"])
def test_numbers_are_not_trimmed(spark, field):
    lines = spark.createDataFrame([(1, "a", 1, f"x|{field}")], "line_id long, source_file string, line_number int, line string")
    assert delivery.parse_lines(lines, [("name", "string"), ("term", "int")]).first().reason is not None


def test_binary_text_is_read_as_text(spark, scratch_dir):
    from loanrisk.sources.tables import read_parquet

    spark.sql("SELECT CAST('é' AS BINARY) AS a, 1 AS b").write.parquet(f"{scratch_dir}/t")
    assert [tuple(r) for r in read_parquet(spark, f"{scratch_dir}/t").collect()] == [("é", 1)]
