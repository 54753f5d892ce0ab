"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.materialize import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns a, b): label is the smallest connected node.

    In each step a node takes the smallest label among its neighbours and then the label of that
    label, so chains shorten by half and stars end at once. Every step is written to the checkpoint folder.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        seen = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("seen")))
        lower = labels.join(seen, F.col("node") == F.col("a")).select("node", F.least("label", "seen").alias("low"), F.col("label").alias("old"))
        up = labels.select(F.col("node").alias("low"), F.col("label").alias("next"))
        new = materialize(lower.join(up, "low").select("node", F.least("low", "next").alias("label"), "old"))
        changed = not new.filter("label <> old").isEmpty()
        labels = new.select("node", "label")
        if not changed:
            return labels
