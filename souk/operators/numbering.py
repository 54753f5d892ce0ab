"""Row numbers for ordered results of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.materialize import materialize


def with_place(df: DataFrame) -> DataFrame:
    """``df`` with a column ``place`` that grows in the order of its rows, within and across partitions."""
    return df.withColumn("place", F.monotonically_increasing_id())


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``row``, counted from 1 in each group in the order of ``place``, which is dropped.

    No task sees more than a partition: rows are numbered within the partition that they had, and start from the number of
    rows in the partitions before it.
    """
    part = F.shiftright("place", 33)  # where monotonically increasing ids keep the partition
    rows = materialize(rows.withColumn("part", part))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "part").count().select(group, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("place"))
    return rows.withColumn("within", within).join(starts, [group, "part"]).withColumn("row", F.col("before") + F.col("within")).drop("part", "place", "before", "within")
