"""Column helpers: positions, keys, dates, statuses and view queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanrisk.functions import columns as C
from loanrisk.sources.tables import query_view


def test_position_key_and_dates(spark):
    df = spark.createDataFrame(
        [("314592", "4", "07/2011", "12/01/2015"), ("670", "9", "13/2011", "02/30/2015"), (None, "1", "", "1/1/2015")],
        "digits string, d string, month string, day string",
    )
    rows = df.select(
        C.string_position(F.col("d"), "digits").alias("pos"),
        C.composite_key("digits", "d", F.lit("X")).alias("key"),
        C.parse_month_year("month").alias("m"),
        C.parse_month_day_year("day").alias("day"),
    ).collect()
    assert [r.pos for r in rows] == [3, 0, None]
    assert [r.key for r in rows] == ["3145924X", "6709X", None]
    assert [r.m for r in rows] == [dt.date(2011, 7, 1), None, None]
    assert [r.day for r in rows] == [dt.date(2015, 12, 1), None, None]


def test_delinquency_status_reading(spark):
    df = spark.createDataFrame([("0",), ("3",), ("X",), (None,), ("10",), ("00",)], "s string")
    rows = df.select(C.digits_status("s").alias("n"), C.is_delinquent("s").alias("late")).collect()
    assert [r.n for r in rows] == [0, 3, None, None, 10, 0]
    assert [r.late for r in rows] == [False, True, False, False, True, False]


def test_query_view(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    assert query_view(df, "made_up_values", "SELECT sum(v) AS s FROM made_up_values").first().s == 6
