"""Per-product export tables with profitability metrics and their annexure.

``sku_export`` works on the marts (both channels, dashboard filters applied);
``monthly_sku_report`` is the stand-alone channel-A report that works straight
from one month of raw daily files, spend lines and listing reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.functions.metrics import REVENUE_FACTOR, dbl, ratio
from souk.operators.dedupe import first_by
from souk.operators.totals import totals_with_labels
from souk.plans.dashboard import apply_entity_filters, in_range
from souk.plans.marts import TOTAL
from souk.plans import windows as W

# The metric dictionary written beside every export (metric, formula, meaning).
ANNEXURE = [
    ("ROAS", "(Revenue × 0.7) / Spend",
     "Adjusted revenue earned per rupee of ad spend; revenue is taken net of fees at 70%."),
    ("TACoS (%)", "(Spend / (Revenue × 0.7)) * 100",
     "Ad spend as a share of adjusted revenue."),
    ("CVR (%)", "(Orders / Page Views) * 100", "Share of page views that ended in an order."),
    ("COGS (Total)", "Units * Price", "Cost of goods sold estimated from the listed price."),
    ("Gross Margin", "Revenue - COGS (Total)", "Profit after product cost, before advertising."),
    ("Gross Margin (%)", "(Gross Margin / Revenue) * 100", "Gross margin as a share of revenue."),
    ("Net Profit", "Gross Margin - Spend", "What is left after product cost and advertising."),
    ("Contribution Margin (%)", "Gross Margin (%) - TACoS (%)",
     "What each sale contributes once advertising is paid for."),
]


def annexure(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ANNEXURE, "Metric string, Formula string, Description string")


def profitability(revenue: Column, spend: Column, orders: Column, page_views: Column,
                  units: Column, price: Column) -> list[Column]:
    """Export metrics, each rounded to 2 decimals from unrounded inputs (COGS unrounded)."""
    rev, sp = dbl(revenue), dbl(spend)
    cogs = dbl(units) * dbl(price)
    gm = rev - cogs
    gm_pct = ratio(gm, rev) * 100
    tacos = ratio(sp, rev * REVENUE_FACTOR) * 100
    return [
        F.round(ratio(rev * REVENUE_FACTOR, sp), 2).alias("roas"),
        F.round(tacos, 2).alias("tacos_pct"),
        F.round(ratio(orders, page_views) * 100, 2).alias("cvr_pct"),
        cogs.alias("cogs_total"),
        F.round(gm, 2).alias("gross_margin"),
        F.round(gm_pct, 2).alias("gross_margin_pct"),
        F.round(gm - sp, 2).alias("net_profit"),
        F.round(gm_pct - tacos, 2).alias("contribution_margin_pct"),
    ]


EXPORT_COLUMNS = ["platform", "product_id", "portfolio", "category", "subcategory", "page_views",
                  "units", "orders", "revenue", "price", "spend", "roas", "tacos_pct", "cvr_pct",
                  "cogs_total", "gross_margin", "gross_margin_pct", "net_profit",
                  "contribution_margin_pct", "spend_sp", "spend_sb", "spend_sd"]


def sku_export(unified: DataFrame, win: W.Windows, **filters) -> DataFrame:
    """Both channels' products after the dashboard filters, with export metrics."""
    rows = apply_entity_filters(unified, **filters).where(in_range(F.col("date"), win.current))
    names = ["portfolio", "category", "subcategory"]
    g = totals_with_labels(
        rows.withColumnRenamed("channel", "platform"), ["product_id"], ["platform", *names, "price"],
        page_views=F.col("pageviews"), units=F.col("units"), orders=F.col("orders"), revenue=F.col("revenue_gross"),
        spend=F.col("total_spend"), spend_sp=F.col("spend_sp"), spend_sb=F.col("spend_sb"), spend_sd=F.col("spend_sd"))
    g = g.fillna("Unknown", names)
    out = g.select(
        "platform", "product_id", "portfolio", "category", "subcategory", "page_views", "units",
        "orders", F.round(dbl("revenue"), 2).alias("revenue"), dbl("price").alias("price"),
        F.round(dbl("spend"), 2).alias("spend"),
        *profitability(F.col("revenue"), F.col("spend"), F.col("orders"), F.col("page_views"),
                       F.col("units"), F.col("price")),
        *[F.round(dbl(c), 2).alias(c) for c in ("spend_sp", "spend_sb", "spend_sd")])
    return out.select(*EXPORT_COLUMNS)


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(f"{month}-01")
    return first, first.replace(day=W.days_in_month(first))


MONTHLY_COLUMNS = ["asin"] + EXPORT_COLUMNS[2:19]


def monthly_sku_report(asin_daily: DataFrame, asin_ad_spend: DataFrame, listing_reports: DataFrame,
                       month: str = "2026-03") -> DataFrame:
    """Channel-A report for one month read straight from the raw lines.

    All daily files of the month are selected by name in one scan; sales are
    summed per ASIN (copies once), spend summed per ASIN for days in the month,
    and category and price taken from the first listing line per ASIN.
    """
    first, last = _month_bounds(month)
    suffix = f"-{first:%m}-{first:%Y}.csv"
    days = (asin_daily.where(F.col("file_name").endswith(suffix))
            .select("row_seq", "child_asin", "page_views_total", "units_ordered",
                    "ordered_product_sales", "total_order_items").distinct())
    sales = (days.select(C.key("child_asin").alias("asin"),
                         C.count("page_views_total").alias("page_views"),
                         C.count("units_ordered").alias("units"),
                         C.count("total_order_items").alias("orders"),
                         C.money("ordered_product_sales").alias("revenue"))
             .where(F.col("asin").isNotNull())
             .groupBy("asin").agg(*[F.sum(c).alias(c) for c in ("page_views", "units", "orders",
                                                                 "revenue")]))
    spend_day = C.date_of("report_date", "yyyy-MM-dd", "MMM dd, yyyy")
    spend = (asin_ad_spend.where((spend_day >= F.lit(first)) & (spend_day <= F.lit(last)))
             .select(C.strip("asin").alias("asin"), C.money("spend").alias("spend"))
             .where(F.col("asin").isNotNull())
             .groupBy("asin").agg(F.sum("spend").alias("spend")))
    listing = listing_reports.where(F.col("channel") == "A") \
        .withColumn("pid", C.strip("product_id")).where(F.col("pid").isNotNull())
    cat = first_by(listing.where(F.col("report") == "category")
                   .select(F.col("pid").alias("asin"), "portfolio", "category", "subcategory",
                           "row_seq"), ["asin"]).drop("row_seq")
    prc = first_by(listing.where(F.col("report") == "price")
                   .select(F.col("pid").alias("asin"), C.money("amount").alias("price"), "row_seq"),
                   ["asin"]).drop("row_seq")
    # each input is read once: stack them per ASIN and merge with one aggregation
    # (every input has at most one row per ASIN, so max/first pick its value)
    n = F.lit(None)
    parts = [
        sales.select("asin", "page_views", "units", "orders", "revenue",
                     n.cast(TOTAL).alias("spend"), n.cast("string").alias("portfolio"),
                     n.cast("string").alias("category"), n.cast("string").alias("subcategory"),
                     n.cast(C.MONEY).alias("price")),
        spend.select("asin", n.cast("bigint").alias("page_views"), n.cast("bigint").alias("units"),
                     n.cast("bigint").alias("orders"), n.cast(TOTAL).alias("revenue"), "spend",
                     n.cast("string").alias("portfolio"), n.cast("string").alias("category"),
                     n.cast("string").alias("subcategory"), n.cast(C.MONEY).alias("price")),
        cat.select("asin", n.cast("bigint").alias("page_views"), n.cast("bigint").alias("units"),
                   n.cast("bigint").alias("orders"), n.cast(TOTAL).alias("revenue"),
                   n.cast(TOTAL).alias("spend"), "portfolio", "category", "subcategory",
                   n.cast(C.MONEY).alias("price")),
        prc.select("asin", n.cast("bigint").alias("page_views"), n.cast("bigint").alias("units"),
                   n.cast("bigint").alias("orders"), n.cast(TOTAL).alias("revenue"),
                   n.cast(TOTAL).alias("spend"), n.cast("string").alias("portfolio"),
                   n.cast("string").alias("category"), n.cast("string").alias("subcategory"), "price"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    has_dims = F.col("portfolio").isNotNull() | F.col("category").isNotNull() | \
        F.col("subcategory").isNotNull()
    j = stacked.groupBy("asin").agg(
        *[F.max(c).alias(c) for c in ("page_views", "units", "orders", "revenue", "spend", "price")],
        # dimensions come from the category line as a whole (never mixed across inputs)
        F.max_by(F.struct("portfolio", "category", "subcategory"), has_dims.cast("int")).alias("d"))
    j = j.select("*", "d.portfolio", "d.category", "d.subcategory").drop("d")

    def dim(c):
        return F.when(F.col(c).isNull() | (C.strip(c) == ""), F.lit("Unknown")).otherwise(F.col(c))

    zero = F.lit(0)
    rev = F.coalesce(F.col("revenue"), zero.cast(TOTAL))
    sp = F.coalesce(F.col("spend"), zero.cast(TOTAL))
    units = F.coalesce(F.col("units"), zero.cast("bigint"))
    orders = F.coalesce(F.col("orders"), zero.cast("bigint"))
    pv = F.coalesce(F.col("page_views"), zero.cast("bigint"))
    price = F.coalesce(F.col("price"), zero.cast(C.MONEY))
    return j.select(
        "asin", dim("portfolio").alias("portfolio"), dim("category").alias("category"),
        dim("subcategory").alias("subcategory"), pv.alias("page_views"), units.alias("units"),
        orders.alias("orders"), F.round(dbl(rev), 2).alias("revenue"), dbl(price).alias("price"),
        F.round(dbl(sp), 2).alias("spend"),
        *profitability(rev, sp, orders, pv, units, price))

