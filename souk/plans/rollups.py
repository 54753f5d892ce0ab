"""Totals per day, month and year that every upload keeps current, and that any dashboard window adds up from.

The totals lie in a folder per level and period. An update works out the days' totals of the new mart, compares them
with the stored ones, and rewrites only the days that changed with their months and years. A window is then answered from
its whole months and the days at its edges, however many report lines stand behind them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.materialize import materialize

LEVELS = ("day", "month", "year")
GROUPS = ["channel", "portfolio", "category"]
COUNTS, MONEY = ["pageviews", "units", "orders"], ["revenue", "total_spend", "spend_sp", "spend_sb", "spend_sd"]
SCHEMA = ("level string, start date, channel string, portfolio string, category string, " + ", ".join(f"{c} bigint" for c in COUNTS)
          + ", " + ", ".join(f"{c} decimal(38,4)" for c in MONEY))


def summed(rows: DataFrame, level: str, start: Column) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in COUNTS] + [F.sum(c).cast("decimal(38,4)").alias(c) for c in MONEY]
    return rows.groupBy(F.lit(level).alias("level"), start.cast("date").alias("start"), *GROUPS).agg(*sums)


def day_totals(unified: DataFrame) -> DataFrame:
    """One row per day, channel, portfolio and category of the unified mart."""
    named = lambda c: F.when(F.coalesce(c, F.lit("")) == "", F.lit("Unknown")).otherwise(F.col(c)).alias(c)
    return summed(unified.select("date", "channel", named("portfolio"), named("category"), *COUNTS, F.col("revenue_net").alias("revenue"), *MONEY[1:]),
                  "day", F.col("date"))


class Rollups:
    """The stored totals under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path).select(*columns)

    def _replace(self, totals: DataFrame) -> None:
        """Rewrites the periods that ``totals`` has, and no others."""
        (totals.repartition("level", "start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("level", "start").parquet(self.path))

    def update(self, unified: DataFrame) -> list[dt.date]:
        """Brings the totals up to the mart; returns the days that changed.

        An update that breaks off is put right by the next one: days are written last, so their months and
        years count as changed until all are stored.
        """
        new = materialize(day_totals(unified))
        stored = self.read().where("level = 'day'")
        changed = new.exceptAll(stored).union(stored.exceptAll(new)).select("start").distinct()
        days = sorted(r.start for r in changed.collect())  # dates, not rows
        if not days:
            return days
        within = lambda unit: F.trunc("start", unit).isin(sorted({d.replace(day=1, **({"month": 1} if unit == "year" else {})) for d in days}))
        months = summed(new.where(within("month")), "month", F.trunc("start", "month"))
        years = summed(new.where(within("year")), "year", F.trunc("start", "year"))
        self._replace(months.union(years))
        self._replace(new.where(F.col("start").isin(days)))
        return days

    def window(self, start: dt.date, end: dt.date) -> DataFrame:
        """Rows whose sums are the totals from ``start`` to ``end``, both inclusive: whole months and single days."""
        first = start if start.day == 1 else (start.replace(day=1) + dt.timedelta(32)).replace(day=1)
        behind = (end + dt.timedelta(1)).replace(day=1)  # the month after the last whole one
        at = F.col("start")
        if first >= behind:
            return self.read().where((F.col("level") == "day") & at.between(start, end))
        edge = at.between(start, first - dt.timedelta(1)) | at.between(behind, end)
        return self.read().where(((F.col("level") == "month") & (at >= first) & (at < behind)) | ((F.col("level") == "day") & edge))
