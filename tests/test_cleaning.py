"""Cleaning rules and display formats on hand-written odd cells.

All cell values here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.functions import formatting as fmt


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_money(spark):
    got = one_col(spark, ["₹44,275.00", "1,299.00", "1299", "", "-", None, " $12.5 ", "nan", "abc"], C.money)
    assert got == [Decimal("44275.0000"), Decimal("1299.0000"), Decimal("1299.0000"), Decimal(0),
                   Decimal(0), Decimal(0), Decimal("12.5000"), Decimal(0), Decimal(0)]


def test_count(spark):
    got = one_col(spark, ["2,559", "10.7", "-3.9", "", None, "nan", "x", "2.0"], C.count)
    assert got == [2559, 10, -3, 0, 0, 0, 0, 2]


def test_key_and_text(spark):
    assert one_col(spark, ["  B0A1 ", "", "NaN", None, " B0X "], C.key) == \
        ["B0A1", None, None, None, "B0X"]
    assert one_col(spark, [" Home ", "nan", None, "A  B"], C.text) == ["Home", "", "", "A  B"]


def test_ad_type(spark):
    got = one_col(spark, [" sponsored products", "SP", "sb", "Sponsored Display", "Sponsored Video Ads",
                          "", None], C.ad_type)
    assert got == ["SP", "SP", "SB", "SD", "SPONSORED ", "", None]


def test_dates_and_pins(spark):
    got = one_col(spark, ["2026-03-05", "Mar 05, 2026", " 2026-03-06 ", "n/a", None],
                  lambda c: C.date_of(c, "yyyy-MM-dd", "MMM dd, yyyy"))
    assert got == [dt.date(2026, 3, 5), dt.date(2026, 3, 5), dt.date(2026, 3, 6), None, None]
    assert one_col(spark, ["2026-03-14T23:59:48+05:30", "NaT", ""], C.iso_date_part) == \
        [dt.date(2026, 3, 14), None, None]
    assert one_col(spark, ["560001.0", " 560001", "560001 ", "56O001"], C.pin) == \
        ["560001", "560001", "560001", "56O001"]


def test_formats(spark):
    assert one_col(spark, [151183818.58, -250000.0, 4500.0, 950.9, 0.0], fmt.rupee_compact, "double") == \
        ["₹15.12 Cr", "-₹2.5 L", "₹4.5 K", "₹950", "₹0"]
    assert one_col(spark, [12345.0, 0.0], fmt.whole_number, "double") == ["12,345", "0"]
    assert one_col(spark, [3.45, 0.125, 1234.56], fmt.percent1, "double") == ["3.5%", "0.1%", "1234.6%"]
    assert one_col(spark, [12.5, 3.456, 0.0, 100.0], fmt.percent_text, "double") == \
        ["12.5%", "3.46%", "0.0%", "100.0%"]
