"""Display strings for dashboard numbers.

``format_number`` rounds half to even on the exact binary value of a double,
which is what spreadsheet users see in the original dashboard, so all
formatting goes through it (thousands separators removed where unwanted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.cleaning import col


def _plain(c: Column, decimals: int) -> Column:
    return F.regexp_replace(F.format_number(c, decimals), ",", "")


def rupee_compact(c: str | Column) -> Column:
    """'₹1.20 Cr', '₹18.3 L', '₹4.5 K' or '₹950', with a leading '-' for losses."""
    v = col(c).cast("double")
    a = F.abs(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    body = (F.when(a >= 1e7, F.concat(_plain(a / 1e7, 2), F.lit(" Cr")))
            .when(a >= 1e5, F.concat(_plain(a / 1e5, 1), F.lit(" L")))
            .when(a >= 1e3, F.concat(_plain(a / 1e3, 1), F.lit(" K")))
            .otherwise(F.format_number(F.floor(a), 0)))
    return F.concat(sign, F.lit("₹"), body)


def whole_number(c: str | Column) -> Column:
    """Whole value with comma grouping, e.g. '12,345'."""
    return F.format_number(col(c).cast("double"), 0)


def percent1(c: str | Column) -> Column:
    """One decimal and a percent sign, e.g. '3.4%'."""
    return F.concat(_plain(col(c).cast("double"), 1), F.lit("%"))


def percent_text(c: str | Column) -> Column:
    """Value rounded to 2 decimals as the shortest decimal text with at least
    one fractional digit, then '%': '12.5%', '3.46%', '0.0%'."""
    r = F.round(col(c).cast("double"), 2).cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(r, r"0+$", "")
    trimmed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.concat(trimmed, F.lit("%"))


def short_date(c: str | Column) -> Column:
    """'5 Mar' style label."""
    return F.date_format(col(c), "d MMM")
