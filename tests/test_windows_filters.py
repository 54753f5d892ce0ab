"""Date windows, comparison windows and entity filters, checked by properties
that hold between jobs (a window's KPIs equal the trend summed over it, etc.)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.plans import dashboard
from souk.plans import windows as W


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_resolve_presets():
    as_of = dt.date(2026, 3, 10)
    assert W.resolve(as_of, "yesterday").current == (dt.date(2026, 3, 9), dt.date(2026, 3, 9))
    assert W.resolve(as_of, "last_7_days").current == (dt.date(2026, 3, 4), as_of)
    assert W.resolve(as_of, "last_month").current == (dt.date(2026, 2, 1), dt.date(2026, 2, 28))
    assert W.resolve(as_of, "last_3_months").current == (as_of - dt.timedelta(days=90), as_of)
    assert W.resolve(as_of, "last_7_days").previous is None
    w = W.resolve(as_of, start="2026-02-01", end="2026-02-10")
    assert w.previous == (dt.date(2026, 1, 22), dt.date(2026, 1, 31))
    w = W.resolve(as_of, start="2026-02-01", end="2026-02-10", compare_start="2025-02-01",
                  compare_end="2025-02-10")
    assert w.previous == (dt.date(2025, 2, 1), dt.date(2025, 2, 10))
    assert W.year_back(dt.date(2028, 2, 29)) == dt.date(2027, 2, 28)
    with pytest.raises(ValueError):
        W.resolve(as_of, "fortnight")


def test_window_kpis_equal_trend(spark, base):
    start, end = "2026-03-01", "2026-03-31"
    k = jobs.kpi_row(spark, base, start, end).first()
    t = jobs.trend_daily(spark, base, start, end).agg(
        F.sum("revenue").alias("r"), F.sum("spend").alias("s"), F.sum("orders").alias("o"),
        F.sum("pageviews").alias("p")).first()
    assert math.isclose(k.revenue, t.r, rel_tol=1e-9)
    assert math.isclose(k.spend, t.s, rel_tol=1e-9)
    assert k.orders == t.o and k.pageviews == t.p


def test_period_comparison_matches_two_windows(spark, base):
    window = dict(start="2026-03-01", end="2026-03-31", compare_start="2026-02-01",
                  compare_end="2026-02-28")
    cmp = jobs.period_comparison(spark, base, **window).first()
    cur = jobs.kpi_row(spark, base, "2026-03-01", "2026-03-31").first()
    prev = jobs.kpi_row(spark, base, "2026-02-01", "2026-02-28").first()
    want = round((cur.revenue - prev.revenue) / abs(prev.revenue) * 100, 1)
    assert math.isclose(cmp.revenue_change, want, abs_tol=0.051)
    top = jobs.top_products(spark, base, k=3, **window).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert top[0].revenue >= top[1].revenue >= top[2].revenue


def test_platform_and_entity_filters(spark, base):
    a = jobs.entity_filtered_kpis(spark, base, platform="A").first()
    full = jobs.kpi_row(spark, base).first()
    assert math.isclose(a.revenue, full.az_revenue, rel_tol=1e-9)
    some = [r.asin for r in jobs.build_mart_a(spark, base).select("asin").distinct().limit(3).collect()]
    only = jobs.entity_filtered_kpis(spark, base, asin=some).first()
    direct = (jobs.sku_table(spark, base).where(F.col("product_id").isin(some))
              .agg(F.sum("revenue").alias("r")).first().r)
    assert math.isclose(only.revenue, direct, rel_tol=1e-9)
    assert only.active_skus == len(some)
    cats = jobs.entity_filtered_kpis(spark, base, category="Cookware").first()
    cat_rev = (jobs.unified_mart(spark, base).where(F.col("category") == "Cookware")
               .agg(F.sum("revenue_net").alias("r")).first().r)
    assert math.isclose(cats.revenue, cat_rev, rel_tol=1e-9)
    b = jobs.unified_mart(spark, base, platform="B").select("channel").distinct().collect()
    assert [r.channel for r in b] == ["B"]


def test_forecast_early_month_uses_last_week(spark, base):
    rows = jobs.month_forecast_series(spark, base, as_of="2026-06-03").collect()
    assert len(rows) == 30
    last_week = (jobs.unified_mart(spark, base)
                 .where(F.col("date").between("2026-05-25", "2026-05-31"))
                 .agg(F.sum("revenue_net").alias("w")).first().w)
    assert math.isclose(rows[0].daily_avg, round(last_week / 7, 2), abs_tol=0.006)
    assert rows[2].actual is not None and rows[3].actual is None and rows[3].forecast is not None


def test_exports_write_files(spark, base, tmp_path):
    out = str(tmp_path / "sku")
    table = jobs.sku_export(spark, base, out)
    data = spark.read.option("header", True).csv(f"{out}/data")
    assert data.count() == table.count() > 0
    assert spark.read.option("header", True).csv(f"{out}/annexure").count() == 8
    none = str(tmp_path / "none")
    assert jobs.sku_export(spark, base, none, category="no such category").isEmpty()
    msg = spark.read.option("header", True).csv(f"{none}/data").collect()
    assert len(msg) == 1 and msg[0].message.startswith("No data")


def test_filters_as_tables(spark):
    """Long lists come as tables and leave the same rows as lists do."""
    rows = [(c, p, g, g, g) for c in "AB" for p in ("p1", "p2", "p3") for g in ("x", "y")]
    unified = spark.createDataFrame(rows, "channel string, product_id string, category string, portfolio string, subcategory string")
    table = lambda values: spark.createDataFrame([(v,) for v in values + values], "chosen string")
    for given in ({"asin": ["p1", "p2"]}, {"fsn": ["p3"]}, {"asin": ["p1"], "fsn": ["p2", "p9"]}, {"category": ["x"], "asin": ["p2"]}, {"portfolio": ["y"]}):
        want = sorted(dashboard.apply_entity_filters(unified, **given).collect())
        first, *rest = given
        for as_tables in ({k: table(v) for k, v in given.items()}, {first: table(given[first])} | {k: given[k] for k in rest}):
            assert sorted(dashboard.apply_entity_filters(unified, **as_tables).collect()) == want and want
