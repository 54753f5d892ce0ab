"""Channel-B ad spend and invoices divided over the days of each FSN.

The mart repeats an FSN's totals on each of its days, as the dashboard shows them. Here every total is divided in
whole paise, so that sums over any set of days and FSNs count each rupee once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.marts import fsn_invoice_totals

TOTALS = ["total_spend", "taxable_value", "invoice_amount"]


def share(total: str, place: Column, places: Column) -> Column:
    """The part of a total that falls on one of its places; what can't be divided goes to the first places."""
    paise = (F.round(F.coalesce(total, F.lit(0)), 2) * 100).cast("decimal(36,0)")
    whole, left = F.floor(F.abs(paise) / places), F.abs(paise) % places
    part = (whole + F.when(place <= left, 1).otherwise(0)).cast("decimal(36,0)")
    return (F.when(paise < 0, -part).otherwise(part) / 100).cast("decimal(18,2)")


def fsn_costs_by_day(traffic: DataFrame, campaign_spend: DataFrame, invoices: DataFrame) -> DataFrame:
    """``date, fsn`` of every traffic row with its part of the FSN's ad spend and invoices."""
    spend = campaign_spend.groupBy(F.col("fsn_id").alias("fsn")).agg(F.sum("ad_spend").alias("total_spend"))
    totals = spend.join(fsn_invoice_totals(invoices), "fsn", "full")
    of_fsn = Window.partitionBy("fsn")  # a row for each day at most
    days = traffic.select("date", "fsn", F.row_number().over(of_fsn.orderBy("date")).alias("place"), F.count("*").over(of_fsn).alias("places"))
    return days.join(totals, "fsn", "left").select("date", "fsn", *[share(c, F.col("place"), F.col("places")).alias(c) for c in TOTALS])
