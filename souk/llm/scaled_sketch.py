"""Threshold-scaled document fingerprints.

A fingerprint holds every hash of a five-word shingle that lies in the lowest quarter of the hash
range. As the threshold is the same for all texts, fingerprints of parts merge by union, and the
share of one fingerprint found in another estimates how much of one text the other contains, even
if one is far longer. The smallest hash stays in any case, so no fingerprint is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.shared import bound, shingles, words

FRACTION = 0.25


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """The retained shingle hashes of a text, ascending and distinct. Null counts as empty."""
    limit = -2**63 + int(fraction * 2**64)
    retained = lambda all_: bound(F.array_min(all_), lambda least: F.filter(
        all_, lambda h: (h < F.lit(limit)) | (h == least)))
    return F.array_sort(F.array_distinct(bound(bound(words(text), shingles), retained)))


def merged(left: Column, right: Column) -> Column:
    """The fingerprint of two parts together."""
    return F.array_sort(F.array_union(left, right))


def likeness(left: Column, right: Column) -> Column:
    """The share of the smaller fingerprint that the other one holds: 0 to 1."""
    return F.size(F.array_intersect(left, right)) / F.least(F.size(left), F.size(right))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(rows: DataFrame, key: str, carried: list[str], parts: int) -> DataFrame:
    """Adds ``next``, a struct of the carried columns of the row that follows in descending order
    of ``key``; the last row is followed by the first.

    No task sees all rows: they are dealt into ranges of the key, and the first row of each range
    also goes, as a guest, to the end of the range before it. The driver gets one key per range.
    Rows with equal keys follow each other by the carried columns; rows without a key come last.
    """
    ranges = rows.select(key).repartitionByRange(parts, key).groupBy(F.spark_partition_id()).agg(F.max(key).alias("k"))
    heads = sorted((r.k for r in ranges.collect() if r.k is not None), reverse=True)
    if not heads:
        heads_list, n = F.array().cast("array<bigint>"), 1
    else:
        heads_list, n = F.array(*map(F.lit, heads)), len(heads)
    k = F.col(key)
    part = F.when(k.isNull(), F.lit(n)).otherwise(F.size(F.filter(heads_list, lambda h: h >= k)))
    before = F.when(part == 1, F.lit(n)).otherwise(part - 1)
    first = F.array_contains(heads_list, k) if heads else F.lit(True)
    own, guest = (F.struct(p.alias("part"), F.lit(g).alias("guest")) for p, g in ((part, False), (before, True)))
    dealt = rows.select(key, *carried, F.explode(
        F.when(first, F.array(own, guest)).otherwise(F.array(own))).alias("place"))
    order = Window.partitionBy("place.part").orderBy("place.guest", F.desc_nulls_last(key), *carried)
    return (dealt.withColumn("next", F.lead(F.struct(*carried)).over(order))
            .filter("not place.guest").drop("place"))


def edited(text: Column, donor: Column) -> Column:
    """``text`` with its last half, in code points, replaced by as many from the start of ``donor``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(donor, F.lit(1), half))


def fingerprint_report(documents: DataFrame, parts: int, fraction: float = FRACTION) -> DataFrame:
    """How fingerprints see an edit of half a text and an unrelated text, for every document.

    The edit puts the beginning of the next document in the place of the last half. Null texts
    count as empty; repeated rows each get a row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("print", sketch(F.col("text"), fraction)), "doc_id", ["text", "print"], parts)
    changed = (pairs.withColumn("changed", edited(F.col("text"), F.col("next.text")))
               .withColumn("changed_print", sketch(F.col("changed"), fraction)))
    return changed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("changed", 256).alias("edited_sha256"),
        printed(F.col("print")).alias("fingerprint"), printed(F.col("changed_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("changed_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next.print")).alias("near_next"))
