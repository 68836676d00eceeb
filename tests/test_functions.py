"""Scalar rules checked on hand-computed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import columns as C


def _one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_phone_separators_become_hyphens(spark):
    df = spark.createDataFrame([("(1) 23.45",), ("1. 2",), (None,)], "p string")
    got = [r.v for r in df.select(C.normalize_phone("p").alias("v")).collect()]
    assert got == ["(1)-23-45", "1--2", "NA"]


def test_invalid_region_becomes_placeholder(spark):
    df = spark.createDataFrame([("IncorrectRegion",), (None,), ("WA",)], "r string")
    got = [r.v for r in df.select(C.replace_invalid("r", ["IncorrectRegion"], "NA").alias("v"))
           .collect()]
    assert got == ["NA", "NA", "WA"]


def test_line_revenue_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 1, Decimal("0.10")),
                                (Decimal("0.05"), 1, Decimal("0.10"))],
                               "p decimal(12,2), q int, d decimal(4,2)")
    got = [r.v for r in df.select(C.line_revenue("p", "q", "d").alias("v")).collect()]
    assert got == [Decimal("9.05"), Decimal("0.05")]


def test_delivery_status_first_match_wins(spark):
    high = dt.date(2099, 12, 31)
    rows = [(dt.date(2024, 5, 1), dt.date(2024, 5, 10), dt.date(2024, 5, 10)),
            (dt.date(2024, 5, 1), dt.date(2024, 5, 10), dt.date(2024, 5, 11)),
            (dt.date(2024, 5, 1), dt.date(2024, 5, 10), high),
            (high, dt.date(2024, 5, 10), dt.date(2024, 5, 12))]
    df = spark.createDataFrame(rows, "o date, r date, s date")
    got = [r.v for r in df.select(C.delivery_status("o", "r", "s").alias("v")).collect()]
    assert got == ["On Time", "Delayed", "Not Delivered", "Unvalid"]


def test_calendar_names_and_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 7),), (dt.date(2024, 5, 8),),
                                (dt.date(2024, 5, 29),)], "d date")
    got = df.select(C.week_of_month("d").alias("w"), C.padded_month("d").alias("m"),
                    C.padded_weekday("d").alias("wd"),
                    F.date_format("d", "Q").alias("q")).collect()
    assert [r.w for r in got] == [1, 2, 5]
    assert got[0].m == "May      " and got[0].q == "2"
    assert got[0].wd == "Tuesday  "


def test_calendar_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.date(1937, 1, 1),), (dt.date(2099, 12, 31),),
                                (dt.date(1936, 12, 31),)], "d date")
    got = df.select(C.date_key("d").alias("k")).collect()
    assert [r.k for r in got] == [1, 59535, None]
    back = df.select(C.key_date(C.date_key("d")).alias("b")).collect()
    assert back[1].b == dt.date(2099, 12, 31)


def test_rounded_ratio_is_exact(spark):
    df = spark.createDataFrame([(2, 3), (-1, 8), (1, 0), (5, 1000)], "n long, d long")
    got = [r.v for r in df.select(C.rounded_ratio(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got == [Decimal("0.67"), Decimal("-0.13"), None, Decimal("0.01")]


def test_percent_text_keeps_two_decimals(spark):
    df = spark.createDataFrame([(Decimal("12.5"),), (Decimal("-3"),), (None,)], "v decimal(10,2)")
    got = [r.t for r in df.select(C.percent_text(F.col("v")).alias("t")).collect()]
    assert got == ["12.50%", "-3.00%", None]


def test_sort_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (1, "b"), (1, "a")], "k int, v string")
    best = df.groupBy("k").agg(F.min(F.struct(C.sort_key([("v", False)]).alias("s"), "v"))
                               .alias("m")).first().m.v
    assert best == "a"
