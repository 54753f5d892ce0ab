"""Sums per key beside text that describes the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_with_labels(df: DataFrame, keys: Sequence[str], labels: Sequence[str], **sums: Column) -> DataFrame:
    """Per key, the largest value of each label column and the given sums.

    A maximum over text makes Spark sort every row. Rows are therefore summed by key and labels first,
    in hash tables, and only what that leaves (about a row per key) meets the maximum.
    """
    fine = df.groupBy(*keys, *labels).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return fine.groupBy(*keys).agg(*[F.max(c).alias(c) for c in labels], *[F.sum(n).alias(n) for n in sums])
