"""Business-metric column functions shared by the dashboard, export and plan.

All ratios are guarded so a zero or negative denominator yields 0 instead of
an ANSI division error, mirroring how the dashboard shows missing ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.cleaning import col

# Share of gross revenue the seller keeps after marketplace fees; ROAS and
# TACoS are computed on this adjusted revenue.
REVENUE_FACTOR = 0.7


def dbl(c: str | Column) -> Column:
    return col(c).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, or 0 when den <= 0 (or NULL)."""
    n, d = dbl(num), dbl(den)
    return F.when(d > 0, n / d).otherwise(F.lit(0.0))


def growth(cur: str | Column, prev: str | Column) -> Column:
    """Percentage change (c - p) / |p| * 100 to one decimal; 0 when p = 0."""
    c, p = dbl(cur), dbl(prev)
    return F.when(p != 0, F.round((c - p) / F.abs(p) * 100, 1)).otherwise(F.lit(0.0))


def roas(revenue: str | Column, spend: str | Column) -> Column:
    """Return on ad spend on adjusted revenue (unrounded)."""
    return ratio(dbl(revenue) * REVENUE_FACTOR, spend)


def tacos(spend: str | Column, revenue: str | Column) -> Column:
    """Total advertising cost of sale in percent of adjusted revenue (unrounded)."""
    return ratio(spend, dbl(revenue) * REVENUE_FACTOR) * 100


def conversion(orders: str | Column, pageviews: str | Column) -> Column:
    """Orders per page view in percent (unrounded)."""
    return ratio(orders, pageviews) * 100


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
