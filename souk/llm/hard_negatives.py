"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Every anchor meets every vector, in blocks: a cell of the grid holds one block of anchors and one of vectors,
whose inner products one task computes. Two passes answer all anchors:

1. The best vectors of the anchor's own label are its positives.
2. A negative may score from a given share of a positive's score up to all of it, so an anchor has one range of
   scores for each positive, and they overlap. The positives' scores, its ranges' upper limits, cut
   the scores into slots that don't. A task keeps the best few vectors of each slot, and so does merging the tasks'
   results. A range then holds its positive's slot and all lower ones: its best vectors are the first of these
   slots one after the other, as long as they reach its lower limit. No score is looked at once for each range.

Components are taken in fixed point, so that scores are whole numbers, equal on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.shared import send_package, stored

FIXED_POINT = 256
#: Components in a cell's block of vectors, and in its block of anchors; a vector has its length of them.
BLOCK_COMPONENTS = 1 << 24, 1 << 22
TILE = 1 << 20  # scores computed at a time


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of rows with an id, a label and only finite components; repeated ids once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = vectors.select("vec_id", "label", "embedding").filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")


def fixed_point(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row of whole numbers for each vector, with zeros behind shorter ones."""
    vectors = vectors.combine_chunks()
    values = np.floor(FIXED_POINT * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(vectors.offsets.to_numpy())
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest number type in which these rows' inner products are exact."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def best(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores of each anchor's slots; ties go to smaller ids."""
    order = np.lexsort((vec_id, -score, slot, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(slot[order]) != 0)
    at = np.arange(len(order))
    return order[at - np.maximum.accumulate(np.where(new, at, 0)) < most]


def best_in_cell(anchors: pa.Table, vectors: pa.Table, most: int, same_label: bool) -> pa.Table:
    """``anchor_id, slot, score, vec_id``: the best vectors of a cell for each anchor and slot.

    With ``same_label`` there is one slot, of the other vectors with the anchor's label. Otherwise ``limits``
    holds the slots' upper limits, descending, ``least`` the lowest score of any use, and labels must differ.
    """
    width = max(int(np.diff(t.column("embedding").combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, vectors))
    left, right = (fixed_point(t.column("embedding"), width) for t in (anchors, vectors))
    number = exact_type(left, right)
    left, right = left.astype(number), right.astype(number)
    labels = pa.chunked_array(anchors.column("label").chunks + vectors.column("label").chunks).combine_chunks().dictionary_encode().indices.to_numpy()
    own, label = labels[:len(left)], labels[len(left):]
    anchor_id, vec_id = anchors.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
    if same_label:
        by_label = np.argsort(label, kind="stable")
        ranges = [(np.flatnonzero(own == o), by_label[slice(*np.searchsorted(label, [o, o + 1], sorter=by_label))]) for o in np.unique(own)]
        limits = np.full((len(left), 1), np.iinfo(np.int64).max)
        least = np.full(len(left), np.iinfo(np.int64).min)
    else:
        ranges = [(np.arange(len(left)), np.arange(len(right)))]
        count = np.diff(anchors.column("limits").combine_chunks().offsets.to_numpy())
        limits = np.full((len(left), count.max(initial=1)), np.iinfo(np.int64).min)
        limits[np.arange(limits.shape[1]) < count[:, None]] = anchors.column("limits").combine_chunks().flatten().to_numpy()
        least = anchors.column("least").to_numpy()
    lowest = np.full(limits.shape, np.iinfo(np.int64).min)  # a slot's last kept score, once it is full
    kept = [np.zeros(0, np.int64)] * 4
    for some, others in ranges:
        rows = max(1, min(len(some), 1024))
        for i in range(0, len(some), rows):
            a = some[i:i + rows]
            for j in range(0, len(others), TILE // rows):
                b = others[j:j + TILE // rows]
                scores = left[a] @ right[b].T
                floor = np.maximum(least[a], lowest[a].min(1)).astype(number)
                x, y = np.nonzero((scores >= floor[:, None]) & (scores <= limits[a, :1].astype(number)))
                score, x, y = scores[x, y].astype(np.int64), a[x], b[y]
                slot = (limits[x] >= score[:, None]).sum(1) - 1
                good = (score >= lowest[x, slot]) & (((own[x] == label[y]) & (anchor_id[x] != vec_id[y])) if same_label else own[x] != label[y])
                kept = [np.concatenate(pair) for pair in zip(kept, (x[good], slot[good], score[good], vec_id[y[good]]))]
                if len(kept[0]) > TILE:
                    kept = narrowed(kept, lowest, most)
            kept = narrowed(kept, lowest, most)
    anchor, slot, score, found = kept
    return pa.table({"anchor_id": anchor_id[anchor], "slot": pa.array(slot, pa.int32()), "score": score, "vec_id": found})


def narrowed(kept: list[np.ndarray], lowest: np.ndarray, most: int) -> list[np.ndarray]:
    """The best of what was kept; notes in ``lowest`` the last score of full slots."""
    kept = [column[best(*kept, most)] for column in kept]
    anchor, slot, score, _ = kept
    full = np.flatnonzero((anchor[most - 1:] == anchor[:len(anchor) - most + 1]) & (slot[most - 1:] == slot[:len(slot) - most + 1])) + most - 1
    lowest[anchor[full], slot[full]] = score[full]
    return kept


def best_of_all(anchors: DataFrame, vectors: DataFrame, grid: tuple[int, int], most: int, same_label: bool) -> DataFrame:
    """``anchor_id, slot, score, vec_id``: the best vectors of the whole table for each anchor and slot."""
    rows, columns = grid
    cells = rows * columns
    of = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.withColumn("row", of(rows, 0)).withColumn("column", each(columns)).repartition(cells, "row", "column")
    right = vectors.withColumn("column", of(columns, 1)).withColumn("row", each(rows)).repartition(cells, "row", "column")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    send_package(vectors.sparkSession)
    work: Callable[[pa.Table, pa.Table], pa.Table] = lambda a, b: best_in_cell(a, b, most, same_label)
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(
        work, f"anchor_id {id_type}, slot int, score bigint, vec_id {id_type}")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all anchors.

    ``vectors`` has vec_id, label and embedding. The positives are the best rows of the anchor's label, the
    negatives of a positive the best of other labels that score at least ``least_percent`` of it and not more;
    ties go to smaller ids. Where there are fewer, all count. Rows without id or label, or with a missing or
    non-finite component, take no part; an id given twice is one row, and shorter vectors have zeros behind.
    """
    spark = vectors.sparkSession
    points = stored(usable(vectors), "vectors")
    anchors = stored(points.filter(is_anchor), "anchors")
    size = points.agg(F.count("*").alias("n"), F.sum(F.when(is_anchor, 1)).alias("anchors"), F.max(F.size("embedding")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    rows = math.ceil((size["anchors"] or 1) * width / BLOCK_COMPONENTS[1])
    columns = max(math.ceil(size["n"] * width / BLOCK_COMPONENTS[0]), min(3 * spark.sparkContext.defaultParallelism, size["n"] // 1000), 1)

    near = best_of_all(anchors, points, (rows, columns), positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.reverse(F.array_sort(F.collect_list("positive_score"))).alias("limits"))
    least = F.ceil(F.element_at("limits", -1) * F.lit(least_percent).cast("decimal(3,0)") / 100).cast("long")
    ranges = anchors.join(limits, "vec_id").withColumn("least", least)
    slots = best_of_all(ranges, points, (rows, columns), negatives, same_label=False)

    listed = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("down"), "vec_id"))).alias("slots"))
    first = F.slice(F.filter("slots", lambda s: s["slot"] >= F.col("place") - 1), 1, negatives)
    wide = lambda score: score.cast("decimal(20,0)")  # a hundred times a score may exceed a long
    reaching = F.filter(first, lambda s: -wide(s["down"]) * 100 >= wide(F.col("positive_score")) * least_percent)
    return (near.join(listed, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(reaching).alias("rank", "negative"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("negative.down")).alias("negative_score")))
