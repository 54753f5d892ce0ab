"""Dashboard sections over the unified mart.

Everything starts from the SKU table: per-product sums for a date window, the
one grouping every section shares. When a section needs the current and the
comparison window, both are computed in one scan: each mart row is tagged
with the windows it falls in and the SKU table is grouped by (window,
product). Per-window KPI rows are then single-row aggregates, so the final
arithmetic runs on one row per window and never moves data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import formatting as fmt
from souk.functions.metrics import (clamp, conversion, dbl, growth, ratio, roas, tacos)
from souk.operators.materialize import materialize
from souk.operators.totals import totals_with_labels
from souk.plans import windows as W

CUR, PREV = "current", "previous"
MEASURES = ["revenue", "total_spend", "orders", "pageviews", "units",
            "spend_sp", "spend_sb", "spend_sd"]


def in_range(date: Column, rng: W.Range | None) -> Column:
    """Inclusive date predicate; ``None`` is the empty window, open ends allowed."""
    if rng is None:
        return F.lit(False)
    start, end = rng
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date >= F.lit(start))
    if end is not None:
        cond = cond & (date <= F.lit(end))
    return cond


def tag_windows(unified: DataFrame, periods: dict[str, W.Range | None]) -> DataFrame:
    """Rows of ``unified`` with a ``period`` column, one copy per window they fall in."""
    live = {k: v for k, v in periods.items() if v is not None}
    if not live:
        return unified.where(F.lit(False)).withColumn("period", F.lit(None).cast("string"))
    d = F.col("date")
    if len(live) == 1:
        (name, rng), = live.items()
        return unified.where(in_range(d, rng)).withColumn("period", F.lit(name))
    any_window = F.lit(False)
    for rng in live.values():
        any_window = any_window | in_range(d, rng)
    tags = F.array_compact(F.array(*[F.when(in_range(d, r), F.lit(n)) for n, r in live.items()]))
    return unified.where(any_window).withColumn("period", F.explode(tags))


def sku_table_by_period(unified: DataFrame, periods: dict[str, W.Range | None]) -> DataFrame:
    """SKU table per window: one row per (period, product_id) present in it."""
    tagged = tag_windows(unified, periods).withColumn("revenue", F.col("revenue_net"))
    sums = {m: F.col(m) for m in MEASURES}
    split = {f"{prefix}_{name}": F.when(F.col("channel") == channel, F.col(m))
             for m, name in (("revenue", "revenue"), ("orders", "orders"), ("units", "units"), ("total_spend", "spend"))
             for channel, prefix in (("A", "az"), ("B", "fk"))}
    totals = totals_with_labels(tagged, ["period", "product_id"], ["category", "portfolio"], **sums, **split)
    return totals.withColumns({c: F.coalesce(c, F.lit(0).cast(totals.schema[c].dataType)) for c in split})


SKU_COLUMNS = ["product_id", "category", "portfolio", "revenue", "total_spend", "orders",
               "pageviews", "units", "spend_sp", "spend_sb", "spend_sd", "az_revenue",
               "fk_revenue", "az_orders", "fk_orders", "az_units", "fk_units", "az_spend",
               "fk_spend"]


def sku_table(unified: DataFrame, start=None, end=None) -> DataFrame:
    """Per-product totals over an optional inclusive window (unordered)."""
    rng = (W.as_date(start), W.as_date(end))
    return sku_table_by_period(unified, {CUR: rng}).select(*SKU_COLUMNS)


def present_sku_table(sku: DataFrame) -> DataFrame:
    """SKU table as presented: doubles for money, revenue descending."""
    money = ["revenue", "total_spend", "spend_sp", "spend_sb", "spend_sd", "az_revenue",
             "fk_revenue", "az_spend", "fk_spend"]
    out = sku.select(*[dbl(c).alias(c) if c in money else F.col(c) for c in SKU_COLUMNS])
    return out.orderBy(F.col("revenue").desc(), F.col("product_id"))


KPI_COLUMNS = ["revenue", "az_revenue", "fk_revenue", "orders", "az_orders", "fk_orders",
               "units", "az_units", "fk_units", "pageviews", "spend", "az_spend", "fk_spend",
               "active_skus", "cogs", "roas", "conversion", "tacos", "gross_margin",
               "gross_margin_pct", "net_profit", "contribution_margin", "ad_spend_sku_count",
               "selling_sku_count", "zero_sales_pageviews"]

# KPI sums: output name -> (SKU-table column, rows counted) ; None column = count of rows
_MONEY_SUMS = {"revenue": "revenue", "az_revenue": "az_revenue", "fk_revenue": "fk_revenue",
               "spend": "total_spend", "az_spend": "az_spend", "fk_spend": "fk_spend"}
_COUNT_SUMS = {"orders": "orders", "az_orders": "az_orders", "fk_orders": "fk_orders",
               "units": "units", "az_units": "az_units", "fk_units": "fk_units",
               "pageviews": "pageviews"}


def kpi_wide(sku_by_period: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """KPI rows of several windows side by side in one row (columns ``<prefix><kpi>``).

    One global aggregation with conditional sums per window reads the SKU
    table once, so current and comparison KPIs never re-plan their input
    twice; a window without rows gives zeros.
    """
    aggs = []
    for prefix, period in prefixes.items():
        mine = F.col("period") == period

        def s(c, mine=mine):
            return F.sum(F.when(mine, F.col(c)))

        aggs += [s(src).alias(f"{prefix}{name}") for name, src in _MONEY_SUMS.items()]
        aggs += [s(src).alias(f"{prefix}{name}") for name, src in _COUNT_SUMS.items()]
        aggs += [F.count_if(mine).alias(f"{prefix}active_skus"),
                 F.count_if(mine & (F.col("total_spend") > 0)).alias(f"{prefix}ad_spend_sku_count"),
                 F.count_if(mine & (F.col("orders") > 0)).alias(f"{prefix}selling_sku_count"),
                 F.sum(F.when(mine & (F.col("orders") == 0), F.col("pageviews")))
                 .alias(f"{prefix}zero_sales_pageviews")]
    sums = sku_by_period.agg(*aggs)
    cols = []
    for prefix in prefixes:
        def c(name, prefix=prefix):
            return F.col(f"{prefix}{name}")
        money = {n: F.coalesce(dbl(c(n)), F.lit(0.0)) for n in _MONEY_SUMS}
        counts = {n: F.coalesce(c(n).cast("bigint"), F.lit(0).cast("bigint"))
                  for n in list(_COUNT_SUMS) + ["active_skus", "ad_spend_sku_count",
                                                "selling_sku_count", "zero_sales_pageviews"]}
        rev, spend = money["revenue"], money["spend"]
        gm_pct = F.when(rev > 0, F.lit(100.0)).otherwise(F.lit(0.0))
        t = tacos(spend, rev)
        values = {**money, **counts,
                  "cogs": F.lit(0.0),
                  "roas": F.round(roas(rev, spend), 2),
                  "conversion": F.round(conversion(counts["orders"], counts["pageviews"]), 2),
                  "tacos": F.round(t, 2),
                  "gross_margin": rev,
                  "gross_margin_pct": F.round(gm_pct, 2),
                  "net_profit": rev - spend,
                  "contribution_margin": F.round(gm_pct - t, 1)}
        cols += [values[k].alias(f"{prefix}{k}") for k in KPI_COLUMNS]
    return sums.select(*cols)


def kpi_row(unified: DataFrame, start=None, end=None, sku: DataFrame | None = None) -> DataFrame:
    """Headline KPIs of one window (``sku``: a precomputed tagged SKU table to reuse)."""
    if sku is None:
        sku = sku_table_by_period(unified, {CUR: (W.as_date(start), W.as_date(end))})
    return kpi_wide(sku, {"": CUR})


def sku_tables(unified: DataFrame, win: W.Windows) -> DataFrame:
    """SKU tables of the current and the comparison window, tagged by ``period``."""
    return sku_table_by_period(unified, {CUR: win.current, PREV: win.previous})


def current(sku: DataFrame) -> DataFrame:
    """The current window's rows of a tagged SKU table."""
    return sku.where(F.col("period") == CUR).select(*SKU_COLUMNS)


def _both(unified: DataFrame, win: W.Windows,
          sku: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """SKU tables (tagged) and one row of KPIs of both windows (``c_`` / ``p_`` columns)."""
    sku = sku if sku is not None else sku_tables(unified, win)
    return sku, kpi_wide(sku, {"c_": CUR, "p_": PREV})


def _cur_prev(kpis: DataFrame) -> DataFrame:
    """KPIs of both windows as one row (already side by side)."""
    return kpis


def period_comparison(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    _, kpis = _both(unified, win, sku)
    cp = _cur_prev(kpis)
    pairs = [("revenue_change", "revenue"), ("orders_change", "orders"),
             ("units_change", "units"), ("spend_change", "spend"), ("roas_change", "roas"),
             ("tacos_change", "tacos"), ("profit_change", "net_profit")]
    return cp.select(*[growth(f"c_{k}", f"p_{k}").alias(name) for name, k in pairs])


def platform_split(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    _, kpis = _both(unified, win, sku)
    cp = _cur_prev(kpis)
    total = F.col("c_revenue")
    rows = F.array(
        F.struct(F.lit("A").alias("channel"), F.col("c_az_revenue").alias("revenue"),
                 growth("c_az_revenue", "p_revenue").alias("growth")),
        F.struct(F.lit("B").alias("channel"), F.col("c_fk_revenue").alias("revenue"),
                 F.lit(0.0).alias("growth")))
    out = cp.select(total.alias("total"), F.explode(rows).alias("r"))
    return (out.where(F.col("r.revenue") > 0).select(
        F.col("r.channel").alias("channel"), F.col("r.revenue").alias("revenue"),
        F.when(F.col("total") > 0, F.round(F.col("r.revenue") / F.col("total") * 100, 1))
        .otherwise(F.lit(0.0)).alias("pct"),
        F.col("r.growth").alias("growth")).orderBy("channel"))


def kpi_growth(unified: DataFrame, as_of=None) -> DataFrame:
    """MoM / YoY revenue and spend changes around ``as_of`` in one filtered scan."""
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    cm = (W.month_start(as_of), as_of)
    pm = W.prev_month(as_of)
    ppm = W.prev_month(pm[0])
    yoy_cm = (W.year_back(cm[0]), W.year_back(cm[1]))
    yoy_pm = (W.year_back(pm[0]), W.year_back(pm[1]))
    intervals = {"cm": cm, "pm": pm, "ppm": ppm, "ycm": yoy_cm, "ypm": yoy_pm}
    lo = min(r[0] for r in intervals.values())
    d = F.col("date")
    rows = unified.where((d >= F.lit(lo)) & (d <= F.lit(as_of)))
    aggs = []
    for name, rng in intervals.items():
        aggs.append(F.coalesce(F.sum(F.when(in_range(d, rng), F.col("revenue_net"))), F.lit(0))
                    .cast("double").alias(f"rev_{name}"))
    for name in ("cm", "pm"):
        aggs.append(F.coalesce(F.sum(F.when(in_range(d, intervals[name]), F.col("total_spend"))),
                               F.lit(0)).cast("double").alias(f"spend_{name}"))
    s = rows.agg(*aggs)
    return s.select(
        F.col("rev_cm").alias("cm_revenue"), F.col("rev_pm").alias("pm_revenue"),
        growth("rev_cm", "rev_pm").alias("mom_growth"),
        growth("rev_cm", "rev_ycm").alias("yoy_growth"),
        growth("rev_pm", "rev_ppm").alias("prev_mom"),
        growth("rev_pm", "rev_ypm").alias("prev_yoy"),
        growth("spend_cm", "spend_pm").alias("mom_spend_growth"),
        F.round(roas("rev_cm", "spend_cm") - roas("rev_pm", "spend_pm"), 2).alias("mom_roas_change"),
        F.round(tacos("spend_cm", "rev_cm") - tacos("spend_pm", "rev_pm"), 1)
        .alias("mom_tacos_change"))


def trend_daily(unified: DataFrame, start=None, end=None) -> DataFrame:
    """Per-date sums per channel and combined, ordered by date."""
    return _as_double(_trend_exact(unified, start, end)).orderBy("date")


def _as_double(df: DataFrame) -> DataFrame:
    from pyspark.sql.types import DecimalType
    return df.select(*[dbl(f.name).alias(f.name) if isinstance(f.dataType, DecimalType)
                       else F.col(f.name) for f in df.schema.fields])


def _trend_exact(unified: DataFrame, start=None, end=None) -> DataFrame:
    """Per-date sums per channel and combined; money stays exact decimal."""
    rows = unified.where(in_range(F.col("date"), (W.as_date(start), W.as_date(end))))

    def part(m, ch):
        return F.coalesce(F.sum(F.when(F.col("channel") == ch, F.col(m))), F.lit(0))

    g = rows.groupBy("date").agg(
        *[part(m, ch).alias(f"{p}_{n}") for ch, p in (("A", "az"), ("B", "fk"))
          for m, n in (("revenue_net", "revenue"), ("total_spend", "spend"),
                       ("pageviews", "pageviews"), ("orders", "orders"))])
    return g.select(
        "date",
        (F.col("az_revenue") + F.col("fk_revenue")).alias("revenue"),
        (F.col("az_spend") + F.col("fk_spend")).alias("spend"),
        (F.col("az_pageviews") + F.col("fk_pageviews")).cast("bigint").alias("pageviews"),
        (F.col("az_orders") + F.col("fk_orders")).cast("bigint").alias("orders"),
        "az_revenue", "az_spend",
        F.col("az_pageviews").cast("bigint").alias("az_pageviews"),
        F.col("az_orders").cast("bigint").alias("az_orders"),
        "fk_revenue", "fk_spend",
        F.col("fk_pageviews").cast("bigint").alias("fk_pageviews"),
        F.col("fk_orders").cast("bigint").alias("fk_orders"))


def trend_bucketed(unified: DataFrame, n: int = 7, start=None, end=None) -> DataFrame:
    """Daily trend regrouped into buckets of ``n`` consecutive data points.

    Days are numbered after they are summed: one row per calendar day, a few
    thousand in ten years of data, passes through the window.
    """
    pos = F.row_number().over(Window.orderBy("date")) - 1
    b = _trend_exact(unified, start, end).withColumn("bucket", F.floor(pos / n).cast("bigint"))
    g = b.groupBy("bucket").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("revenue").alias("revenue"), F.sum("spend").alias("spend"),
        F.sum("pageviews").alias("pageviews"), F.sum("orders").alias("orders"))
    return g.select(
        "bucket", "first_date", "last_date",
        F.concat(fmt.short_date("first_date"), F.lit(" - "), fmt.short_date("last_date"))
        .alias("label"), dbl("revenue").alias("revenue"), dbl("spend").alias("spend"),
        F.col("pageviews").cast("bigint").alias("pageviews"),
        F.col("orders").cast("bigint").alias("orders")).orderBy("bucket")


def _ranked(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank (k rows pass one task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def portfolio_units_top10(unified: DataFrame, start=None, end=None, sku: DataFrame | None = None) -> DataFrame:
    sku = current(sku) if sku is not None else sku_table(unified, start, end)
    p = F.when(F.col("portfolio").isNull() | (F.col("portfolio") == ""), F.lit("Unmapped")) \
        .otherwise(F.col("portfolio"))
    g = sku.groupBy(p.alias("portfolio")).agg(F.sum("units").cast("bigint").alias("units"))
    return _ranked(g, 10, F.col("units").desc(), F.col("portfolio")) \
        .select("rank", "portfolio", "units").orderBy("rank")


def ad_type_split(unified: DataFrame, start=None, end=None, sku: DataFrame | None = None) -> DataFrame:
    sku = current(sku) if sku is not None else sku_table(unified, start, end)
    s = sku.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c)
                  for c in ("spend_sp", "spend_sb", "spend_sd")])
    total = F.col("spend_sp") + F.col("spend_sb") + F.col("spend_sd")
    rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("ad_type"), F.col(c).alias("spend"))
                     for i, (t, c) in enumerate([("SP", "spend_sp"), ("SB", "spend_sb"),
                                                 ("SD", "spend_sd")])])
    out = s.select(total.alias("total"), F.explode(rows).alias("r"))
    return out.select(
        F.col("r.ad_type").alias("ad_type"), F.col("r.spend").alias("spend"),
        F.when(F.col("total") > 0, F.round(F.col("r.spend") / F.col("total") * 100, 1))
        .otherwise(F.lit(0.0)).alias("pct"), F.col("r.i").alias("i")).orderBy("i").drop("i")


def month_forecast_series(unified: DataFrame, as_of=None, start=None, end=None,
                          sku: DataFrame | None = None) -> DataFrame:
    """Run-rate forecast for ``as_of``'s month, one row per day."""
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    days, e = W.days_in_month(as_of), as_of.day
    rev = kpi_row(unified, start, end, sku).select(F.col("revenue").alias("rev"))
    if e <= 5:
        _, last = W.prev_month(as_of)
        w = (unified.where((F.col("date") >= F.lit(last - dt.timedelta(days=6)))
                           & (F.col("date") <= F.lit(last)))
             .agg(F.coalesce(F.sum("revenue_net"), F.lit(0)).cast("double").alias("w")))
        base = rev.crossJoin(w).withColumn(
            "rate", F.when(F.col("w") > 0, F.col("w") / 7).otherwise(F.col("rev") / e))
    else:
        base = rev.withColumn("rate", F.col("rev") / e)
    day = F.col("day")
    series = base.select("rev", "rate", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day"))
    return series.select(
        day.cast("int").alias("day"),
        F.when(day <= e, F.round(F.col("rate") * day, 2)).alias("actual"),
        F.when(day > e, F.round(F.col("rev") + F.col("rate") * (day - e), 2)).alias("forecast"),
        F.round(F.col("rate") * days, 2).alias("target"),
        F.round(F.col("rate"), 2).alias("daily_avg")).orderBy("day")


def profit_waterfall(unified: DataFrame, start=None, end=None,
                     sku: DataFrame | None = None) -> DataFrame:
    k = kpi_row(unified, start, end, sku)
    def step(i, label, v):
        return F.struct(F.lit(i).alias("step"), F.lit(label).alias("label"),
                        v.cast("double").alias("v"))
    steps = F.array(step(1, "Revenue", F.col("revenue")), step(2, "Ad Spend", -F.col("spend")),
                    step(3, "Gross Profit", F.col("gross_margin")),
                    step(4, "Net Profit", F.col("net_profit")))
    return (k.select(F.inline(steps))
            .select(F.col("step").cast("int"), "label", F.round("v", 2).alias("value"))
            .orderBy("step"))


def inventory_status_of(sku: DataFrame) -> DataFrame:
    """Inventory status per product of a SKU table (first matching rule wins)."""
    avg = sku.agg(F.coalesce(F.avg(F.when(F.col("units") > 0, F.col("units"))), F.lit(1.0))
                  .alias("avg"))
    u = F.col("units")
    status = (F.when(u == 0, F.lit("OOS"))
              .when(u >= 2 * F.col("avg"), F.lit("Overstock"))
              .when(u <= 0.25 * F.col("avg"), F.lit("Low Stock"))
              .otherwise(F.lit("In Stock")))
    klass = {"OOS": "danger", "Overstock": "neutral", "Low Stock": "warn", "In Stock": "good"}
    status_class = F.when(F.lit(False), F.lit(None))
    for s, c in klass.items():
        status_class = status_class.when(F.col("status") == s, F.lit(c))
    # the average is a one-row aggregate: broadcasting it is bounded by construction
    joined = sku.crossJoin(F.broadcast(avg)).withColumn("status", status)
    return joined.select(
        "product_id",
        F.when(F.col("category").isNull() | (F.col("category") == ""), F.lit("Unknown"))
        .otherwise(F.col("category")).alias("category"),
        F.col("units").cast("bigint").alias("units"),
        F.round(dbl("revenue"), 2).alias("revenue"), "status",
        status_class.alias("status_class"), F.round("avg", 1).alias("avg_units"))


def inventory_status(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    # the average and the per-product rows both read the SKU table: written once
    return inventory_status_of(current(sku) if sku is not None
                               else materialize(sku_table(unified, *win.current)))


def inventory_summary_of(status: DataFrame) -> DataFrame:
    def n(s):
        return F.count_if(F.col("status") == s).cast("bigint")
    g = status.agg(n("In Stock").alias("in_stock"), n("Low Stock").alias("low_stock"),
                   n("OOS").alias("oos"), n("Overstock").alias("overstock"),
                   F.coalesce(F.sum(F.when(F.col("status") == "OOS", F.col("revenue"))),
                              F.lit(0.0)).alias("lost"))
    return g.select("in_stock", "low_stock", "oos", "overstock",
                    (F.col("in_stock") + F.col("low_stock") + F.col("overstock")).alias("active_skus"),
                    F.round("lost", 2).alias("lost_sales"), F.col("oos").alias("skus_affected"),
                    F.lit(0).cast("bigint").alias("orders_lost"))


def inventory_summary(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    return inventory_summary_of(inventory_status(unified, win, sku))


POSITION_BUCKETS = ["In Stock (>30 Days)", "Low Stock (15–30D)", "Critical (<15 Days)",
                    "Out of Stock"]


def inventory_position(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    sku = current(sku) if sku is not None else sku_table(unified, *win.current)
    u = F.col("units")
    conds = [u > 30, (u >= 11) & (u <= 30), (u >= 1) & (u <= 10), u == 0]
    s = sku.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("total"),
                *[F.coalesce(F.sum(F.when(c, F.col("az_revenue"))), F.lit(0)).cast("double")
                  .alias(f"b{i}") for i, c in enumerate(conds)])
    rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(lbl).alias("label"), F.col(f"b{i}").alias("revenue"))
                     for i, lbl in enumerate(POSITION_BUCKETS)])
    out = s.where(F.col("total") > 0).select("total", F.explode(rows).alias("r"))
    return out.select(F.col("r.label").alias("label"), F.col("r.revenue").alias("revenue"),
                      F.round(F.col("r.revenue") / F.col("total") * 100, 1).alias("pct"),
                      F.col("r.i").alias("i")).orderBy("i").drop("i")


def with_total(df: DataFrame, col_name: str) -> DataFrame:
    """Attach the grand total of ``col_name`` to every row of a small grouped result.

    ``df`` holds one row per category or portfolio (a few dozen rows), so a
    window over all of it is cheap, and unlike joining back a separate total
    it reads its input once.
    """
    return df.withColumn("total", F.sum(col_name).over(Window.partitionBy()))


def _grouped_performance(sku: DataFrame, dim: str) -> DataFrame:
    name = F.when(F.col(dim).isNull() | (F.col(dim) == ""), F.lit("Unknown")).otherwise(F.col(dim))
    return sku.groupBy("period", name.alias(dim)).agg(F.sum("revenue").cast("double").alias("revenue"))


def category_performance(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    sku = sku.where(F.col("period") == CUR) if sku is not None else \
        sku_table_by_period(unified, {CUR: win.current})
    g = with_total(_grouped_performance(sku, "category"), "revenue")
    total = F.col("total")
    return g.select(
        "category", "revenue", F.lit(0.0).alias("growth"),
        F.when(total > 0, F.round(F.col("revenue") / total * 100, 1)).otherwise(F.lit(0.0))
        .alias("contribution")).orderBy(F.col("revenue").desc(), F.col("category"))


def portfolio_performance(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    sku = sku if sku is not None else sku_tables(unified, win)
    g = _grouped_performance(sku, "portfolio")
    per = g.groupBy("portfolio").agg(
        F.sum(F.when(F.col("period") == CUR, F.col("revenue"))).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("period") == PREV, F.col("revenue"))), F.lit(0.0)).alias("prev"))
    cur = with_total(per.where(F.col("revenue").isNotNull()), "revenue")
    total = F.col("total")
    return cur.select(
        "portfolio", "revenue", growth("revenue", "prev").alias("growth"),
        F.when(total > 0, F.round(F.col("revenue") / total * 100, 1)).otherwise(F.lit(0.0))
        .alias("contribution")).orderBy(F.col("revenue").desc(), F.col("portfolio"))


def top_products(unified: DataFrame, win: W.Windows, k: int = 5,
                 sku: DataFrame | None = None) -> DataFrame:
    sku = sku if sku is not None else sku_tables(unified, win)
    per = sku.groupBy("product_id").agg(
        F.max(F.when(F.col("period") == CUR, F.col("portfolio"))).alias("portfolio"),
        F.sum(F.when(F.col("period") == CUR, F.col("revenue"))).cast("double").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("period") == PREV, F.col("revenue"))), F.lit(0))
        .cast("double").alias("prev"),
        F.count_if(F.col("period") == CUR).alias("in_cur"))
    cur = per.where(F.col("in_cur") > 0).select(
        "product_id",
        F.when(F.col("portfolio") == "", F.lit("Standard")).otherwise(F.col("portfolio")).alias("portfolio"),
        "revenue", growth("revenue", "prev").alias("growth"))
    return (_ranked(cur, k, F.col("revenue").desc(), F.col("product_id"))
            .select("rank", "product_id", "portfolio", "revenue", "growth").orderBy("rank"))


def declining_products(unified: DataFrame, win: W.Windows, k: int = 5, as_of=None,
                       sku: DataFrame | None = None) -> DataFrame:
    """Products of the current window whose revenue fell from last month to this month.

    One grouping of the mart gives each product's presence in the window and
    its revenue in both calendar months, so the mart is read once.
    """
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    cm = (W.month_start(as_of), as_of)
    pm = W.prev_month(as_of)
    d = F.col("date")
    wanted = in_range(d, win.current) | in_range(d, cm) | in_range(d, pm)
    per = unified.where(wanted).groupBy("product_id").agg(
        F.count_if(in_range(d, win.current)).alias("in_window"),
        F.sum(F.when(in_range(d, cm), F.col("revenue_net"))).alias("cm"),
        F.sum(F.when(in_range(d, pm), F.col("revenue_net"))).alias("pm"))
    joined = per.where(F.col("in_window") > 0).select(
        "product_id", F.coalesce(dbl("cm"), F.lit(0.0)).alias("cm_revenue"),
        F.coalesce(dbl("pm"), F.lit(0.0)).alias("pm_revenue"))
    g = joined.withColumn("mom_growth", growth("cm_revenue", "pm_revenue")) \
        .where(F.col("mom_growth") < 0)
    return (_ranked(g, k, F.col("mom_growth"), F.col("product_id"))
            .select("rank", "product_id", "cm_revenue", "pm_revenue", "mom_growth").orderBy("rank"))


def growth_opportunities(unified: DataFrame, as_of=None) -> DataFrame:
    """Subcategories with more page views than last month and less revenue than the average one.

    Both months are summed in one pass; the average runs over the rows of all subcategories.
    """
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    month, before = (W.month_start(as_of), as_of), W.prev_month(as_of)
    d = F.col("date")
    name = F.when(F.col("subcategory").isNull() | (F.col("subcategory") == ""), F.lit("Unknown")).otherwise(F.col("subcategory"))
    of = lambda rng, c: F.coalesce(F.sum(F.when(in_range(d, rng), F.col(c))), F.lit(0))
    g = (unified.where(in_range(d, month) | in_range(d, before)).groupBy(name.alias("subcategory"))
         .agg(F.count_if(in_range(d, month)).alias("rows"), of(month, "pageviews").cast("bigint").alias("pageviews"),
              of(before, "pageviews").cast("bigint").alias("previous_pageviews"), of(month, "revenue_net").alias("exact"))
         .where(F.col("rows") > 0).withColumn("mean", F.avg("exact").over(Window.partitionBy())))
    return (g.withColumn("pageview_growth", growth("pageviews", "previous_pageviews"))
            .where((F.col("pageview_growth") > 0) & (F.col("exact") < F.col("mean")))
            .select("subcategory", "pageviews", "previous_pageviews", "pageview_growth", dbl("exact").alias("revenue"))
            .orderBy(F.col("pageview_growth").desc(), "subcategory"))


def business_health_score(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    # the SKU tables feed both the KPI rows and the inventory counts: written once
    sku, kpis = _both(unified, win, sku if sku is not None else materialize(sku_tables(unified, win)))
    cp = _cur_prev(kpis).select(growth("c_revenue", "p_revenue").alias("revenue_change"),
                                F.col("c_gross_margin_pct").alias("gm"),
                                F.col("c_conversion").alias("conv"))
    inv = inventory_summary_of(inventory_status_of(
        current(sku)))
    row = cp.crossJoin(inv)
    total = F.col("in_stock") + F.col("low_stock") + F.col("oos") + F.col("overstock")
    total = F.when(total == 0, F.lit(1)).otherwise(total)
    parts = row.select(
        clamp(50 + F.col("revenue_change"), 0, 100).alias("growth"),
        clamp(F.col("gm"), 0, 100).alias("profitability"),
        F.least(F.lit(100.0), F.floor(F.col("in_stock") / total * 100).cast("double")).alias("inventory"),
        F.least(F.lit(100.0), F.floor(F.col("conv") * 10).cast("double")).alias("operations"))
    score = (0.3 * F.col("growth") + 0.3 * F.col("profitability") + 0.25 * F.col("inventory")
             + 0.15 * F.col("operations"))
    return parts.select(F.bround(score, 0).cast("bigint").alias("score"),
                        *[F.bround(c, 0).cast("bigint").alias(c)
                          for c in ("growth", "profitability", "inventory", "operations")])


def priority_actions(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    # the SKU tables feed both the KPI rows and the inventory counts: written once
    sku, kpis = _both(unified, win, sku if sku is not None else materialize(sku_tables(unified, win)))
    cp = _cur_prev(kpis).select(growth("c_revenue", "p_revenue").alias("rc"),
                                F.col("c_tacos").alias("tacos"),
                                F.col("c_gross_margin_pct").alias("gm"))
    inv = inventory_summary_of(inventory_status_of(
        current(sku)))
    row = cp.crossJoin(inv)

    def rule(cond, title, prio):
        return F.when(cond, F.struct(title.alias("title"), F.lit(prio).alias("priority")))

    fired = F.array_compact(F.array(
        rule(F.col("tacos") > 15, F.lit("Reduce Ad Spend"), "High"),
        rule(F.col("oos") > 0, F.format_string("Restock %d Out-of-Stock SKUs", F.col("oos")), "High"),
        rule(F.col("low_stock") > 0,
             F.format_string("Replenish %d Low-Stock SKUs", F.col("low_stock")), "Medium"),
        rule(F.col("rc") < -5, F.lit("Investigate Revenue Drop"), "High"),
        rule((F.col("rc") >= -5) & (F.col("rc") > 15), F.lit("Capitalize on Revenue Growth"), "Medium"),
        rule(F.col("gm") < 20, F.lit("Improve Gross Margins"), "Medium")))
    fallback = F.array(F.struct(F.lit("Review Dashboard Metrics").alias("title"),
                                F.lit("Low").alias("priority")))
    actions = F.when(F.size(fired) > 0, fired).otherwise(fallback)
    out = row.select(F.posexplode(actions).alias("pos", "a"))
    return out.select((F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("a.title").alias("title"), F.col("a.priority").alias("priority")) \
        .orderBy("rank")


def marketing_card(unified: DataFrame, win: W.Windows, as_of=None,
                   sku: DataFrame | None = None) -> DataFrame:
    k = kpi_row(unified, *win.current, sku=sku)
    g = kpi_growth(unified, as_of)
    return k.crossJoin(g).select(
        F.col("spend").alias("ad_spend"), F.col("mom_spend_growth").alias("ad_spend_change"),
        "roas", F.col("mom_roas_change").alias("roas_change_pct"), "tacos",
        F.col("mom_tacos_change").alias("tacos_change"), "ad_spend_sku_count",
        "selling_sku_count", "zero_sales_pageviews")


def _listify(v) -> list[str] | None:
    if v is None:
        return None
    return [v] if isinstance(v, str) else list(v)


def apply_entity_filters(unified: DataFrame, platform=None, category=None, asin=None, fsn=None,
                         portfolio=None, subcategory=None) -> DataFrame:
    """The dashboard's entity filters; choosing products of one channel only
    empties the other channel.

    A filter is a value, a list of values, or for long lists a table, whose first column counts.
    """
    out = unified
    if platform:
        out = out.where(F.col("channel") == platform)
    for name, values in (("category", category), ("portfolio", portfolio),
                         ("subcategory", subcategory)):
        if isinstance(values, DataFrame):
            out = out.join(values.select(F.col(values.columns[0]).alias(name)), name, "left_semi").select(*unified.columns)
        elif (vals := _listify(values)) is not None:
            out = out.where(F.col(name).isin(vals))
    chosen = {channel: ids for channel, ids in (("A", asin), ("B", fsn)) if ids is not None}
    if any(isinstance(ids, DataFrame) for ids in chosen.values()):
        def pairs(channel: str, ids) -> DataFrame:
            if not isinstance(ids, DataFrame):
                ids = unified.sparkSession.createDataFrame([(i,) for i in _listify(ids)], "product_id string")
            return ids.select(F.lit(channel).alias("channel"), F.col(ids.columns[0]).alias("product_id"))

        products = reduce(DataFrame.union, [pairs(*c) for c in chosen.items()])
        return out.join(products, ["channel", "product_id"], "left_semi").select(*unified.columns)
    if chosen:
        out = out.where(reduce(or_, [(F.col("channel") == c) & F.col("product_id").isin(_listify(ids)) for c, ids in chosen.items()]))
    return out


ENTITY_KPI_COLUMNS = ["revenue", "orders", "units", "pageviews", "spend", "active_skus", "roas",
                      "conversion", "tacos", "net_profit"]


def entity_filtered_kpis(unified: DataFrame, win: W.Windows, **filters) -> DataFrame:
    return kpi_row(apply_entity_filters(unified, **filters), *win.current) \
        .select(*ENTITY_KPI_COLUMNS)


def formatted_kpis(unified: DataFrame, win: W.Windows, sku: DataFrame | None = None) -> DataFrame:
    k = kpi_row(unified, *win.current, sku=sku)
    metrics = ([(m, fmt.rupee_compact) for m in ("revenue", "spend", "net_profit")]
               + [(m, fmt.whole_number) for m in ("orders", "units", "pageviews")]
               + [(m, fmt.percent1) for m in ("conversion", "tacos", "gross_margin_pct")])
    rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("metric"),
                              dbl(m).alias("value"), f(m).alias("text"))
                     for i, (m, f) in enumerate(metrics)])
    return k.select(F.inline(rows)).orderBy("i").drop("i")


def filter_values(mart_a: DataFrame, mart_b: DataFrame, platform: str | None = None) -> DataFrame:
    """Distinct filter options per field across both marts.

    Every mart row emits its candidate (field, value) pairs, including the
    platform of a listed product, so one distinct over one scan of each mart
    yields all fields.
    """
    def usable(v: Column) -> Column:
        return v.isNotNull() & (F.trim(v) != "") & ~v.isin("nan", "None", "null")

    def pairs(df: DataFrame, key: str, code: str) -> DataFrame:
        k = F.col(key)
        cands = [F.struct(F.lit(key).alias("field"), k.alias("value")),
                 F.struct(F.lit("platform").alias("field"),
                          F.when(usable(k), F.lit(code)).alias("value"))]
        cands += [F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                  for f in ("category", "portfolio", "subcategory")]
        return df.select(F.explode(F.array(*cands)).alias("r")).select("r.*")

    parts = []
    if platform in (None, "A"):
        parts.append(pairs(mart_a, "asin", "A"))
    if platform in (None, "B"):
        parts.append(pairs(mart_b, "fsn", "B"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.where(usable(F.col("value"))).distinct().orderBy("field", "value")


def average_order_value(unified: DataFrame, start=None, end=None) -> DataFrame:
    sku = sku_table(unified, start, end)
    return sku.select("product_id", dbl("revenue").alias("revenue"), "orders",
                      ratio("revenue", "orders").alias("aov"))


def documented_stock_flags(unified: DataFrame, start=None, end=None) -> DataFrame:
    sku = sku_table(unified, start, end)
    pv, o, u = F.col("pageviews"), F.col("orders"), F.col("units")
    return sku.select("product_id", "pageviews", "orders", "units",
                      ((pv > 20) & (o == 0)).alias("oos"),
                      ((o >= 1) & (o <= 3) & (pv > 50)).alias("low"),
                      ((u > 50) & (o > 0) & (u > 10 * o)).alias("over"))


def documented_days_of_cover(unified: DataFrame, start=None, end=None) -> DataFrame:
    sku = sku_table(unified, start, end)
    u, pv = dbl("units"), dbl("pageviews")
    return sku.select("product_id", "units", "pageviews",
                      ((u * 1.5 + pv / 10) / F.greatest(u / 30, F.lit(0.1))).alias("days_of_cover"))
