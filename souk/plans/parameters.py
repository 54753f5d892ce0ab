"""Planning parameters from a key/value input sheet and tenant scoping.

The replenishment plan reads its horizons from a small sheet of
(particular, value) rows such as ('P0 Demand DOC', '15 days'); rows that
are missing or unreadable fall back to the defaults. Dashboards of a
sub-user show the rows of the account owner that created the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.cleaning import day_count, strip
from souk.sources.tables import TENANT

# Planning horizons (days of demand to cover) and their defaults.
HORIZONS = {"P0 Demand DOC": 15, "P1 Demand DOC": 30, "P2 Demand DOC": 60}


def plan_days(sheet: DataFrame) -> tuple[int, int, int]:
    """P0/P1/P2 horizons from a (row_seq, particular, value) sheet, defaults where absent or zero.

    If a name repeats, its first line counts. The sheet is a handful of parameter rows; one aggregate row is fetched.
    """
    aggs = [F.min_by(day_count("value"), F.when(strip("particular") == name, F.col("row_seq"))).alias(f"h{i}")
            for i, name in enumerate(HORIZONS)]
    row = sheet.agg(*aggs).first()
    out = []
    for i, default in enumerate(HORIZONS.values()):
        v = row[f"h{i}"] if row is not None else None
        out.append(v if v else default)
    return out[0], out[1], out[2]


def with_tenant(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows``, which have a ``user_id``, with the tenant that the user works for; a user not listed is its own."""
    owners = users.groupBy("user_id").agg(F.max("created_by").alias("_owner"))
    return rows.join(owners, "user_id", "left").withColumn(TENANT, F.coalesce("_owner", "user_id").cast("bigint")).drop("_owner")


def tenant_scope(df: DataFrame, users: DataFrame, user_id: int, tenant_col: str = TENANT) -> DataFrame:
    """Rows of the tenant that ``user_id`` works for: its creator when it has one, else itself.

    ``users`` holds (user_id, created_by). The owner is resolved by a join, so
    the filter on the tenant column stays a join key that Spark pushes to
    both sides (and to partition folders when the data is laid out by tenant).
    """
    owner = users.where(F.col("user_id") == user_id).select(
        F.coalesce(F.col("created_by"), F.col("user_id")).alias(tenant_col))
    return df.join(F.broadcast(owner), tenant_col, "left_semi")
