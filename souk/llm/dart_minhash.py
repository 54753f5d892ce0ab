"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is a bag of five-word runs: a run's weight is how often it occurs. Every unit of a
run's weight is a region that random darts hit, at times that depend on the region alone. A
document looks at the darts in its own regions, up to a time at which about the same number has
hit any document, and keeps the earliest dart of each coordinate. Two documents keep the same dart
with the probability of their weighted Jaccard similarity. The work per document is its length
plus a fixed number of darts, not their product.

Equal texts are joined first. Different texts that agree in all coordinates of a band share that
band's bucket and are candidates. A pair counts if the exact weighted similarity of its texts is
high enough. All texts of a bucket are first compared with its pivot, the text that meets the most
others over all bands, as the original of many edited copies does. This mostly makes one class of a
large bucket. Where it doesn't, each text outside the bucket's largest class is compared with all
others, in blocks. So every two candidates have been compared or are in one class anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.bytehash import BASE, groups, mix, shingle_cells
from souk.llm.components import components
from souk.llm.shared import map_batches, stored, text_key, unused

BANDS, ROWS = 20, 5
SIMILARITY = 0.8
#: About as much of a bucket is compared with as much of it in one piece, which bounds a task's memory and time.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 1 << 22


def throw(text: np.ndarray, cell: np.ndarray, n_texts: int, coordinates: int) -> np.ndarray:
    """The signature, a row of dart numbers, of each text that has the given regions.

    A coordinate that no dart hit (about one document in 20 has one) gets a number of its own.
    """
    weight = np.maximum(np.bincount(text, minlength=n_texts), 1)
    until = (coordinates * (np.log(coordinates) + 3) / weight)[text]
    dart, time = cell, np.zeros(len(cell))
    out = mix(np.arange(n_texts * coordinates, dtype=np.uint64) ^ np.uint64(int(cell[0]) if len(cell) else 0))
    best = np.full(n_texts * coordinates, np.inf)
    while len(dart):
        dart = mix(dart + BASE)  # a region's next dart follows after an exponential wait
        time = time - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        hit = np.flatnonzero(time <= until)
        dart, time, text, until = dart[hit], time[hit], text[hit], until[hit]
        slot = text * coordinates + ((dart & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(best, slot, time)
        earliest = time == best[slot]
        out[slot[earliest]] = dart[earliest]
    return out.reshape(n_texts, coordinates)


def band_keys(texts: pa.Array, bands: int, rows: int) -> np.ndarray:
    out = np.zeros((len(texts), bands), np.uint64)
    for first, data, starts in groups(texts, size=1 << 20):  # the shortest texts set the number of steps
        n = len(starts) - 1
        signature = throw(*shingle_cells(data, starts), n, bands * rows).reshape(n, bands, rows)
        key = np.zeros((n, bands), np.uint64)
        for r in range(rows):
            key = mix(key * BASE + signature[:, :, r])
        out[first:first + n] = key
    return out


def joining_links(block: pa.Table, least: float) -> pa.Table:
    """``a, b``: similar pairs of a text marked as pivot and one that is not, as few as join all classes that such pairs connect."""
    block = block.sort_by([("pivot", "descending")])
    ids, n_pivots = block.column("id"), pc.sum(block.column("pivot")).as_py() or 0
    parts = [(first + text, cell) for first, data, starts in groups([(t or "").lower() for t in block.column("text").to_pylist()])
             for text, cell in [shingle_cells(data, starts)]]
    text, cell = (np.concatenate(x) for x in zip(*parts))
    size = np.bincount(text, minlength=len(ids))
    by_text = np.argsort(text, kind="stable")
    of_pivot = np.split(cell[by_text], np.cumsum(size)[:n_pivots])[:n_pivots]
    by_cell = np.argsort(cell)
    by_cell = by_cell[text[by_cell] >= n_pivots]
    text, cell = text[by_cell] - n_pivots, cell[by_cell]
    label = pc.dictionary_encode(block.column("label").combine_chunks()).indices.to_numpy().copy()
    a, b = [], []
    for pivot, own in enumerate(of_pivot):
        begin = np.searchsorted(cell, own)
        n = np.searchsorted(cell, own, side="right") - begin
        common = np.bincount(text[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(ids) - n_pivots)
        either = size[pivot] + size[n_pivots:] - common
        near = n_pivots + np.flatnonzero((common / np.maximum(either, 1) >= least) | (either == 0))
        near = near[label[near] != label[pivot]]
        joined, one = np.unique(label[near], return_index=True)
        a += [pivot] * len(one)
        b += near[one].tolist()
        label[np.isin(label, joined)] = label[pivot]
    return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})


def pivot_blocks(others: DataFrame) -> DataFrame:
    """The texts that meet a pivot, and pivots, dealt to blocks: ``id, label, group, block, pivot``.

    A pivot's texts are split into blocks of a bounded size, and the pivot is sent once to each.
    """
    meets = others.select("id", "size", F.col("pivot").alias("group")).distinct()
    sizes = meets.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS + F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    texts = meets.join(sizes, "group").select("id", F.col("id").alias("label"), "group", block.alias("block"), F.lit(False).alias("pivot"))
    pivots = sizes.select(F.col("group").alias("id"), F.col("group").alias("label"), "group",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("pivot"))
    return texts.union(pivots)


def mixed_blocks(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of buckets that hold several classes, dealt to blocks: ``id, label, band, bucket, row, column, pivot``.

    Each text outside its bucket's largest class is a pivot and meets every text of the bucket in one block.
    """
    texts = stored(texts.join(labels, F.col("id") == F.col("node"), "left").select("id", "size", "band", "bucket", F.coalesce("label", "id").alias("label")), "labelled")
    classes = texts.groupBy("band", "bucket", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    mixed = (classes.groupBy("band", "bucket").agg(F.max(F.struct("n", "size", "label")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                                   F.bit_xor("ids").alias("ids"))
             .filter("main.n < n").dropDuplicates(["ids", "n", "size"]))  # bands often share a bucket's texts
    pieces = lambda n, size: F.ceil(n / BLOCK_TEXTS + size / BLOCK_BYTES).cast("int")
    mixed = mixed.select("band", "bucket", F.col("main.label").alias("main"), pieces(F.col("n"), F.col("size")).alias("columns"),
                         pieces(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("rows"))
    placed = texts.join(mixed, ["band", "bucket"])
    one = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    keys = ["id", "label", "band", "bucket"]
    return (placed.select(*keys, each("rows").alias("row"), one("columns").alias("column"), F.lit(False).alias("pivot"))
            .union(placed.filter("label <> main").select(*keys, one("rows").alias("row"), each("columns").alias("column"), F.lit(True).alias("pivot"))))


def near_duplicates(documents: DataFrame, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, text_hash, class_id`` for every row: class_id is the smallest document id of its class.

    A class is what links of at least this similarity connect. Equal texts are one class; null and
    empty texts are equal. Repeated rows get equal rows. Documents without an id are not classified.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(pc.utf8_lower(batch.column("text")), bands, rows).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel())
            size = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), size, lists], ["doc_id", "key", "size", "bands"])

    texts = documents.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = stored(map_batches(texts, sign, f"doc_id {id_type}, key struct<a: bigint, b: bigint>, size bigint, bands array<bigint>"), "signatures")
    distinct = stored(signed.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")), "distinct-texts")

    buckets = distinct.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("band", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(buckets.join(shared, ["band", "bucket"]), "members")
    meets = members.groupBy("id").agg(F.sum("n").alias("meets"))
    pivots = (members.join(meets, "id").groupBy("band", "bucket")
              .agg(F.max(F.struct("meets", F.xxhash64("band", "id").alias("draw"), "id")).alias("pivot")).select("band", "bucket", F.col("pivot.id").alias("pivot")))
    others = stored(members.join(pivots, ["band", "bucket"]).filter("id <> pivot").drop("n"), "bucket-texts")
    placed = stored(pivot_blocks(others), "placed")

    # all whole texts are dealt out once here; what is compared with each other is then brought together
    bodies = stored(texts.join(placed.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id")
                    .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "text"), "bodies")

    def links(blocks: DataFrame, *keys: str) -> DataFrame:
        together = blocks.hint("merge").join(bodies, "id").groupBy(*keys)
        return stored(together.applyInArrow(lambda block: joining_links(block, least), f"a {id_type}, b {id_type}"), "links")

    labels = components(links(placed, "group", "block"))
    more = links(mixed_blocks(others, labels), "band", "bucket", "row", "column")
    if not more.isEmpty():
        labels = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more))
    classes = stored(distinct.join(labels, F.col("id") == F.col("node"), "left").select("key", F.coalesce("label", "id").alias("class_id")), "classes")
    return signed.select("doc_id", "key").join(classes, "key").select("doc_id", F.col("key.a").alias("text_hash"), "class_id")


def one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller id, and with repeated rows once."""
    of, text, here = (unused(documents, name) for name in ("of", "text_hash", "here"))
    gone = (near_duplicates(documents, **options).filter("doc_id <> class_id")
            .select(F.col("doc_id").alias(of), F.col("text_hash").alias(text)).distinct())
    hashed = documents.withColumn(here, F.xxhash64(F.coalesce("text", F.lit(""))))
    rest = hashed.join(gone, (F.col("doc_id") == F.col(of)) & (F.col(here) == F.col(text)), "left_anti")
    return rest.dropDuplicates(["doc_id", here]).select(*documents.columns)
