"""Advertising campaigns of channel B: what each cost and what its products sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.metrics import dbl, roas


def campaign_performance(campaign_map: DataFrame, spend: DataFrame, traffic: DataFrame) -> DataFrame:
    """Products, dates, units, spend, revenue and ROAS per campaign.

    Every spend line counts once, however many map lines name its product. Sales of a product's day
    count in full for each campaign that lists it that day. Each figure is summed where it stands, and
    one grouping brings the parts together.
    """
    key = "campaign_id"
    products = (campaign_map.select(key, "fsn_id").union(spend.select(key, "fsn_id")).distinct()
                .groupBy(key).agg(F.count("*").alias("products")))
    mapped = campaign_map.groupBy(key).agg(
        F.max("campaign_name").alias("campaign_name"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    spent = spend.groupBy(key).agg(F.sum("ad_spend").alias("spend"))
    days = campaign_map.where(F.col("date").isNotNull()).select(key, F.col("fsn_id").alias("fsn"), "date").distinct()
    sold = (days.join(traffic.select("fsn", "date", "units", "revenue"), ["fsn", "date"])
            .groupBy(key).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    parts = products
    for part in (mapped, spent, sold):
        parts = parts.unionByName(part, allowMissingColumns=True)
    # each part has a campaign once, so the largest value is the only one
    g = parts.groupBy(key).agg(*[F.max(c).alias(c) for c in parts.columns if c != key])
    zero = F.lit(0)
    return g.select(
        key, F.coalesce("campaign_name", F.lit("")).alias("campaign_name"), "products", "first_date", "last_date",
        F.coalesce("units", zero.cast("bigint")).alias("units"), F.coalesce(dbl("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(dbl("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(roas("revenue", "spend"), F.lit(0.0)).alias("roas"))
