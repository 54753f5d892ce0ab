"""Stored totals, divided FSN costs, and lists of what to do next. All figures are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from souk.operators.numbering import numbered, with_place
from souk.plans import fsn_costs, purchasing
from souk.plans.rollups import COUNTS, MONEY, Rollups

DAY = dt.date(2026, 1, 1)


def mart(spark, rows):
    """The unified mart of (date, portfolio, revenue) rows."""
    frame = spark.createDataFrame(rows, "date date, portfolio string, revenue_net decimal(38,4)")
    return frame.select(F.lit("A").alias("channel"), "date", "portfolio", F.lit("").alias("category"), *[F.lit(2).cast("long").alias(c) for c in COUNTS],
                        "revenue_net", *[F.lit(1).cast("decimal(38,4)").alias(c) for c in MONEY[1:]])


def test_rollups_follow_the_mart(spark, tmp_path):
    rows = [(DAY + dt.timedelta(i), p, Decimal(i) / 4) for i in range(0, 500, 3) for p in ("Pots", None)]
    totals = Rollups(spark, str(tmp_path / "totals"))
    assert len(totals.update(mart(spark, rows))) == 167
    assert totals.update(mart(spark, rows)) == []
    before = {str(p) for p in tmp_path.rglob("*.parquet")}
    rows[6] = (rows[6][0], "Pans", Decimal(1000))  # 10 January: another portfolio and amount
    assert totals.update(mart(spark, rows)) == [rows[6][0]]
    changed = {p.parent.name for p in tmp_path.rglob("*.parquet") if str(p) not in before}
    assert changed == {"start=2026-01-10", "start=2026-01-01"}  # the day, and its month and year
    stored = totals.read().collect()
    assert {r.portfolio for r in stored if r.start == rows[6][0]} == {"Pans", "Unknown"}
    for level in ("day", "month", "year"):
        assert sum(r.revenue for r in stored if r.level == level) == sum(r[2] for r in rows)
    for start, end in ((0, 499), (5, 20), (31, 58), (30, 59), (17, 400), (40, 40)):
        first, last = DAY + dt.timedelta(start), DAY + dt.timedelta(end)
        inside = [r for r in rows if first <= r[0] <= last]
        got = totals.window(first, last).agg(F.sum("revenue"), F.sum("units"), F.count("*")).first()
        assert (got[0] or 0, got[1] or 0) == (sum(r[2] for r in inside), 2 * len(inside)), (first, last)
    assert totals.window(DAY, DAY + dt.timedelta(364)).select("start").distinct().count() == 12


def test_numbers_follow_the_order(spark):
    """Rows of two sorted frames, in several partitions each, get numbers in that order without one task for all."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sides = [with_place(spark.range(1000).select(F.lit(name).alias("side"), (F.col("id") * 7919 % 1000).alias("v")).orderBy(order)) for name, order in (("up", F.col("v")), ("down", F.desc("v")))]
    out = numbered(sides[0].union(sides[1]), "side")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r.side, r.row, r.v) for r in out.collect()} == {("up", i + 1, i) for i in range(1000)} | {("down", i + 1, 999 - i) for i in range(1000)}
    assert "Exchange SinglePartition" not in out._jdf.queryExecution().executedPlan().toString()


def test_divided_costs_add_up(spark):
    traffic = spark.createDataFrame([("f1", DAY + dt.timedelta(i)) for i in (4, 0, 2)] + [("f2", DAY), ("f3", DAY)], "fsn string, date date")
    spend = spark.createDataFrame([("c1", "f1", Decimal("10.004")), ("c2", "f1", Decimal("0.001")), ("c1", "f4", Decimal(5))],
                                  "campaign_id string, fsn_id string, ad_spend decimal(28,4)")
    invoices = spark.createDataFrame([("f1", Decimal("-0.05"), Decimal("0.02"), 1), ("f2", Decimal("7.005"), Decimal(0), 1)],
                                     "fsn string, taxable_value decimal(28,4), invoice_amount decimal(28,4), item_quantity long")
    got = {(r.fsn, r.date.day): tuple(map(str, r[2:])) for r in fsn_costs.fsn_costs_by_day(traffic, spend, invoices).collect()}
    assert got == {("f1", 1): ("3.34", "-0.02", "0.01"), ("f1", 3): ("3.34", "-0.02", "0.01"), ("f1", 5): ("3.33", "-0.01", "0.00"),
                   ("f2", 1): ("0.00", "7.01", "0.00"), ("f3", 1): ("0.00", "0.00", "0.00")}


def test_purchase_list(spark):
    rows = [("a", "north", " Active", "V", "s", "1.5", "2", 0.4, 1.0, 0.0), ("a", "south", " Active", "V", "s", "1.5", "2", 0.7, 1.0, 0.0),
            ("b", "north", "active", " ", "t", "x", None, 9.0, 0.0, 0.0), ("c", "north", "active", "V", "u", "1", "1", 0.0, 0.0, 0.0),
            ("d", "north", "closed", "V", "u", "1", "1", 5.0, 0.0, 0.0)]
    master = spark.createDataFrame(rows, "asin string, cluster string, product_status string, vendor_name string, sku string, act_weight string, "
                                         "volumetric_weight string, p0_qty double, p1_qty double, p2_qty double")
    assert [tuple(r) for r in purchasing.vendor_purchase_list(master).collect()] == [("Unknown", "b", "t", 9, 0, 0, 0.0), ("V", "a", "s", 2, 2, 0, 8.0)]


def test_lost_revenue(spark):
    rows = [("a", 0, 30, 0, 0.0), ("a", 1, 21, 0, 9.0), ("a", 2, 20, 0, 0.0), ("a", 3, 50, 2, 30.0), ("b", 0, 99, 0, 5.0), ("c", 0, 99, 1, 5.0)]
    sales = spark.createDataFrame([(a, DAY + dt.timedelta(d), v, o, r) for a, d, v, o, r in rows], "asin string, date date, pageviews long, orders long, revenue double")
    assert [tuple(r) for r in purchasing.lost_revenue(sales).collect()] == [("a", 2, 15.0, 30.0), ("b", 1, 0.0, 0.0)]
    assert purchasing.lost_revenue(sales, start="2026-01-03").collect() == []


def test_ads_without_stock(spark):
    end = dt.date(2026, 6, 30)
    spend = spark.createDataFrame([("a", end, 5.0), (" a", end - dt.timedelta(6), 1.0), ("a", end - dt.timedelta(7), 9.0), ("b", end, 8.0), ("c", end, 7.0), ("d", end, 0.0)],
                                  "asin string, date date, spend double")
    stock = spark.createDataFrame([("b", "n", 1.0), ("c", "n", 1.0), ("c", "s", -1.0)], "asin string, cluster string, stock_qty double")
    inbound = spark.createDataFrame([("a", None, 1.0, 2.0, 3.0, ""), ("a", "n", 1.0, 0.0, 0.0, "2026-07-03"), ("a", "s", 0.0, 0.0, 0.0, "2026-07-02")],
                                    "asin string, cluster string, pending_qty double, upcoming_qty double, receiving_intransit_qty double, dfc_next_arrival string")
    assert [tuple(r) for r in purchasing.ads_without_stock(spend, stock, inbound).collect()] == [("c", 7.0, 0.0, None), ("a", 6.0, 7.0, dt.date(2026, 7, 2))]


def test_bought_together(spark):
    orders = {"1": "ab", "2": "abca", "3": "a", "4": "c", "": "ab"}
    lines = [(o, f" {a}") for o, products in orders.items() for a in products] + [(None, "a"), ("3", " ")]
    got = purchasing.bought_together(spark.createDataFrame(lines, "amazon_order_id string, asin string")).collect()
    assert {tuple(r) for r in got} == {("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 2, 4 / 6), ("b", "c", 1, 2, 2, 1.0)}
