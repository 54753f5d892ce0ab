"""Benchmark decontamination: finds test items inside documents of any length.

An item may be a few dozen words inside a text of twenty thousand, so the likeness of the two
whole texts says nothing. Items are therefore partitioned by size. For each size class, documents
are seen as overlapping windows twice as wide as the class's largest item, so that an item that
occurs lies wholly in one of them. An item's MinHash signature holds its smallest shingle
hashes; a window that holds enough of them is a candidate, and the exact share of the item's
shingles in the window decides.

Items of fewer than five words are looked for as one run of their own length, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.shared import SHINGLE_WORDS, bound, shingles, words

SIGNATURE = 16
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """The words of a text, regardless of case and punctuation."""
    return words(F.lower(text), r"[^\p{L}\p{N}]+")


def shingled(text: Column) -> Column:
    """Shingle hashes of the plain words of a text."""
    return bound(plain_words(text), shingles)


def signatures(benchmark: DataFrame, size: int = SIGNATURE) -> DataFrame:
    """``item_id, all_hashes, width, signature`` of the items; width is the size class's power of two.

    Items of fewer than five words have no shingle that a longer text could hold and are left to ``short_leaks``.
    """
    enough = F.size(plain_words(F.col("text"))) >= SHINGLE_WORDS
    items = (benchmark.filter(enough).select("item_id", F.array_sort(F.array_distinct(shingled(F.col("text")))).alias("all_hashes"))
             .distinct())
    return (items.withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("all_hashes")))).cast("int"))
            .withColumn("signature", F.slice("all_hashes", 1, size)))


def short_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """``doc_id, item_id, containment``: the documents that hold an item of one to four words. None without such items."""
    items = (benchmark.select("item_id", plain_words(F.col("text")).alias("w")).filter(F.size("w").between(1, SHINGLE_WORDS - 1))
             .select("item_id", F.size("w").alias("n"), F.xxhash64("w").alias("hash")).distinct())
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    if not lengths:
        return None

    def runs(w: Column, n: int) -> Column:
        starts = F.when(F.size(w) >= n, F.sequence(F.lit(1), F.greatest(F.size(w) - (n - 1), F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, n)))

    hashes = bound(plain_words(F.col("text")), lambda w: F.array_distinct(F.flatten(F.array(*(runs(w, n) for n in lengths)))))
    found = documents.select("doc_id", F.explode(hashes).alias("hash")).join(items, "hash")
    return found.select("doc_id", "item_id", F.lit(1.0).alias("containment")).distinct()


def leaks(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
          size: int = SIGNATURE) -> DataFrame:
    """``doc_id, item_id, containment``: every document that holds at least this share of an item.

    Null and empty texts hold nothing. Repeated rows of a document or item count once. Catalyst
    broadcasts the signatures only if they are small, and joins by shuffle beyond that.
    """
    items = signatures(benchmark, size)
    wanted = items.select("item_id", "width", F.size("signature").alias("n"), F.explode("signature").alias("hash"))
    found = (documents.select(F.col("doc_id"), F.posexplode(shingled(F.col("text"))).alias("at", "hash"))
             .join(wanted, "hash"))
    window = F.floor(F.col("at") / F.col("width")).cast("int")
    # an eighth of the signature is far below what an item of the wanted containment shows
    candidates = (found.select("doc_id", "item_id", "n", "hash", F.explode(F.array(window, window - 1)).alias("window"))
                  .groupBy("doc_id", "item_id", "n", "window").agg(F.count_distinct("hash").alias("hits"))
                  .filter(F.col("hits") >= F.greatest(F.lit(1), F.col("n") * containment / 4))
                  .groupBy("doc_id", "item_id").agg(F.collect_set("window").alias("windows")))
    texts = documents.select("doc_id", F.col("text").alias("body"))
    inside = lambda w: F.size(F.array_intersect("all_hashes", F.slice(
        "body_hashes", F.greatest(w * F.col("width"), F.lit(0)) + 1, F.col("width") * 2))) / F.size("all_hashes")
    long = (candidates.join(texts, "doc_id").join(items.drop("signature"), "item_id")
            .withColumn("body_hashes", shingled(F.col("body")))
            .select("doc_id", "item_id", F.array_max(F.transform("windows", inside)).alias("containment"))
            .filter(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
    short = short_leaks(documents, benchmark)
    return long if short is None else long.union(short)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
