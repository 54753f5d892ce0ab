"""Lists that tell what to do next: what to order from whom, what sales were missed, what to stop advertising, what to bundle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.plans import windows as W


def vendor_purchase_list(master: DataFrame) -> DataFrame:
    """Units to order per active product, urgent ones first within a vendor, from the replenishment master report."""
    tiers = {"p0_units": "p0_qty", "p1_units": "p1_qty", "p2_units": "p2_qty"}
    active = master.where(F.lower(C.strip("product_status")) == "active")
    weight = lambda c: C.number(F.col(c).cast("string"))
    products = active.groupBy("asin").agg(
        *[F.ceil(F.sum(F.col(q).cast("decimal(28,6)"))).cast("bigint").alias(n) for n, q in tiers.items()],
        *[F.first(c).alias(c) for c in ("vendor_name", "sku")],  # the same for all clusters of a product
        F.max(F.greatest(weight("act_weight"), weight("volumetric_weight"))).alias("weight"))
    units = F.col("p0_units") + F.col("p1_units") + F.col("p2_units")
    vendor = F.when(F.coalesce(C.strip("vendor_name"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("vendor_name"))
    return (products.where("p0_units <> 0 or p1_units <> 0 or p2_units <> 0")
            .select(vendor.alias("vendor_name"), "asin", "sku", *tiers, (units * F.col("weight")).alias("charged_weight"))
            .orderBy("vendor_name", F.desc("p0_units"), "asin"))


def lost_revenue(sales: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue missed on days without stock: those with more than 20 page views and no order."""
    rows = sales
    if start:
        rows = rows.where(F.col("date") >= F.lit(W.as_date(start)))
    if end:
        rows = rows.where(F.col("date") <= F.lit(W.as_date(end)))
    out = (F.col("pageviews") > 20) & (F.col("orders") == 0)
    days = rows.groupBy("asin").agg(F.count(F.when(out, 1)).alias("oos_days"), F.count(F.when(~out, 1)).alias("other_days"),
                                    F.sum(F.when(~out, F.col("revenue"))).cast("double").alias("revenue"))
    typical = F.when(F.col("other_days") > 0, F.col("revenue") / F.col("other_days")).otherwise(0.0)
    return (days.where("oos_days > 0").select("asin", "oos_days", typical.alias("typical_daily_sales"), (typical * F.col("oos_days")).alias("lost_revenue"))
            .orderBy(F.desc("lost_revenue"), "asin"))


def ads_without_stock(spend: DataFrame, stock: DataFrame, shipments: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Products with ad spend in the last days although no warehouse can sell them, and what is on its way."""
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    asin = C.strip("asin").alias("asin")
    recent = spend.where((F.col("date") > F.lit(as_of - dt.timedelta(days))) & (F.col("date") <= F.lit(as_of)))
    advertised = recent.groupBy(asin).agg(F.sum("spend").cast("double").alias("spend")).where("spend > 0")
    stocked = stock.groupBy(asin).agg(F.sum("stock_qty").alias("stock")).where("stock > 0")
    inbound = shipments.groupBy(asin).agg(
        F.sum(F.col("pending_qty") + F.col("upcoming_qty") + F.col("receiving_intransit_qty")).alias("inbound_qty"),
        F.min(F.try_to_date("dfc_next_arrival", "yyyy-MM-dd")).alias("next_arrival"))
    return (advertised.join(stocked, "asin", "left_anti").join(inbound, "asin", "left")
            .select("asin", "spend", F.coalesce("inbound_qty", F.lit(0.0)).alias("inbound_qty"), "next_arrival")
            .orderBy(F.desc("spend"), "asin"))


def bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products in the same orders, with lift: above 1, more often than by chance."""
    baskets = (order_lines.select(C.strip("amazon_order_id").alias("order"), C.strip("asin").alias("asin"))
               .where((F.col("order") != "") & (F.col("asin") != "")).distinct())
    per_product = baskets.groupBy("asin").agg(F.count("*").alias("n"))
    total = baskets.agg(F.countDistinct("order").alias("baskets"))  # one row
    pairs = (baskets.withColumnRenamed("asin", "asin_a").join(baskets.withColumnRenamed("asin", "asin_b"), "order")
             .where("asin_a < asin_b").groupBy("asin_a", "asin_b").agg(F.count("*").alias("orders")))
    side = lambda name: per_product.select(F.col("asin").alias(f"asin_{name}"), F.col("n").alias(f"orders_{name}"))
    lift = F.col("orders").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side("a"), "asin_a").join(side("b"), "asin_b").crossJoin(F.broadcast(total))
            .select("asin_a", "asin_b", "orders", "orders_a", "orders_b", lift.alias("lift")))
