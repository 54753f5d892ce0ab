"""Keyed de-duplication: last line wins, first line wins, exact copies once.

Implemented as hash aggregates with ``max_by`` / ``min_by`` over a struct of
the value columns instead of a sort-based ``row_number`` window: the partial
aggregate runs map-side, so a key that holds a third of all lines is reduced
to one row per map task before the shuffle and never lands whole on one task.

Lines with a tenant column are compared within their tenant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.sources.tables import tenant


def _pick(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str] | None,
          chooser) -> DataFrame:
    keys = [*(c for c in tenant(df) if c not in keys), *keys]
    # One max_by/min_by per value column: all of them pick the same line (the
    # order column is unique per line, and copies of a line are identical), and
    # fixed-width values keep the aggregate hash-based.
    if values is None:
        values = [c for c in df.columns if c not in keys and c != order]
    return (df.groupBy(*keys)
            .agg(*[chooser(F.col(c), F.col(order)).alias(c) for c in values],
                 (F.max if chooser is F.max_by else F.min)(order).alias(order)))


def latest_by(df: DataFrame, keys: Sequence[str], order: str = "row_seq",
              values: Sequence[str] | None = None) -> DataFrame:
    """One row per key, all values taken from the line with the largest ``order``."""
    return _pick(df, keys, order, values, F.max_by)


def first_by(df: DataFrame, keys: Sequence[str], order: str = "row_seq",
             values: Sequence[str] | None = None) -> DataFrame:
    """One row per key, all values taken from the line with the smallest ``order``."""
    return _pick(df, keys, order, values, F.min_by)


