"""Removal of repeated passages with a hash index of suffixes, kept in levels.

Texts come in batches. Each batch gets an array of its suffixes, dealt and sorted by a hash of
their leading bytes, as repeats need only be equal, not in order. The index is a family of such
arrays, its levels. A new batch is merged against every level, which shows where both hold the
same leading bytes; then it becomes a level itself, and levels of equal size are merged, so n
batches leave at most log n levels and each suffix is rewritten log n times.

The arrays hold only some suffixes. In each window of 100 bytes, the place with the smallest hash
of its next 24 bytes is chosen, which picks the same place wherever the same 100 bytes stand, so
no repeat is missed, and neighbouring windows mostly share their place: one suffix in 39 is kept.
The levels are bucketed tables, so that merging them needs no shuffle of what they hold.

A place stands for the run of windows that chose it, and the array also keeps a hash of their
bytes. Runs that repeat as a whole are settled by it. Only where runs begin alike but differ, at the edges of
repeats, are their windows themselves compared, by 64-bit hashes. Of each run, only the first copy
takes part in that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.bytehash import SubstringHashes, groups
from souk.llm.shared import dealt, map_batches, stored

WINDOW, LEAD = 100, 24
ENTRY = "lead bigint, run bigint, doc_id {id}, at int, windows int"


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` consecutive hashes, the place of the smallest; of equals the first."""
    best, reach = np.arange(len(hashes)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    return best


def sampled_suffixes(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """``text, lead, run, at, windows`` of each place: the hash of its leading bytes, the hash of
    its run of windows together with the place in it, where the run starts, and how many it has."""
    for first, data, starts in groups(texts):
        if len(data) < WINDOW:
            continue
        hashes = SubstringHashes(data)
        lead = hashes.of(np.arange(len(data) - LEAD + 1), np.arange(LEAD, len(data) + 1))
        place = least_places(lead, WINDOW - LEAD + 1)
        text = np.searchsorted(starts, np.arange(len(place)), side="right") - 1
        inside = np.flatnonzero(np.arange(len(place)) + WINDOW <= starts[text + 1])
        if not len(inside):
            continue
        new = np.flatnonzero((np.diff(place[inside], prepend=-1) != 0) | (np.diff(text[inside], prepend=-1) != 0))
        begin = inside[new]
        windows = np.diff(np.append(new, len(inside)))
        run = hashes.of(begin, begin + windows + WINDOW - 1) + (place[begin] - begin).astype(np.uint64)
        yield first + text[begin], lead[place[begin]].view(np.int64), run.view(np.int64), begin - starts[text[begin]], windows


class SuffixLevels:
    """The index. ``add`` takes a batch and notes which leading bytes are repeated."""

    def __init__(self, spark: SparkSession, id_type: str = "bigint"):
        self.spark, self.id_type = spark, id_type
        self.levels: list[tuple[int, str]] = []  # number of batches and table
        self.repeated: list[DataFrame] = []

    def add(self, documents: DataFrame) -> None:
        def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text, lead, run, at, windows in sampled_suffixes(batch.column("text")):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lead), pa.array(run), batch.column("doc_id").take(pa.array(text)), pa.array(at, pa.int32()), pa.array(windows, pa.int32())],
                        ["lead", "run", "doc_id", "at", "windows"])

        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, last), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * n, dealt(self.spark.table(last).union(self.spark.table(other)), "suffix_level", "lead")))
            for table in (last, other):
                self.spark.sql(f"DROP TABLE {table}")
        new = dealt(map_batches(documents.select("doc_id", "text"), suffixes, ENTRY.format(id=self.id_type)), "suffix_level", "lead")
        leads = self.spark.table(new).groupBy("lead").count()
        again = leads.filter("count > 1").select("lead")
        for _, table in self.levels:
            again = again.union(leads.select("lead").join(self.spark.table(table).select("lead"), "lead", "left_semi"))
        self.repeated.append(stored(again, "repeated-leads"))
        self.levels.append((1, new))

    def matches(self) -> DataFrame:
        """The entries of all levels whose leading bytes occur at least twice."""
        repeated = self.repeated[0]
        for more in self.repeated[1:]:
            repeated = repeated.union(more)
        repeated = stored(repeated.distinct(), "repeated-leads")
        found = [self.spark.table(table).join(repeated, "lead", "left_semi") for _, table in self.levels]
        out = found[0]
        for more in found[1:]:
            out = out.union(more)
        return out

    def drop(self) -> None:
        for _, table in self.levels:
            self.spark.sql(f"DROP TABLE {table}")
        self.levels = []


def window_hashes(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run, the place in it and the hash of every window of runs of bytes."""
    sizes = np.array([len(r) for r in runs], np.int64)
    starts, counts = np.cumsum(sizes) - sizes, np.maximum(sizes - WINDOW + 1, 0)
    run = np.repeat(np.arange(len(runs)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = starts[run] + at
    return run, at, SubstringHashes(np.frombuffer(b"".join(runs), np.uint8)).of(begin, begin + WINDOW)


def repeated_windows(texts: DataFrame, index: SuffixLevels) -> DataFrame:
    """``doc_id, at, windows``: runs of 100-byte windows that also start earlier, in any indexed text."""
    place, id_type = F.struct("doc_id", "at"), index.id_type
    matches = stored(index.matches(), "suffix-matches")
    index.drop()
    firsts = stored(matches.groupBy("lead", "run").agg(F.min(place).alias("first"), F.first("windows").alias("windows")), "first-runs")
    whole = matches.join(firsts.select("lead", "run", "first"), ["lead", "run"]).filter(place > F.col("first")).select("doc_id", "at", "windows")

    # runs that begin alike and differ
    mixed = firsts.groupBy("lead").count().filter("count > 1").select("lead")
    edges = (firsts.join(mixed, "lead", "left_semi").groupBy("first.doc_id")
             .agg(F.collect_list(F.struct("lead", "first.at", "windows")).alias("runs")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, runs) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                data, runs = (text.as_py() or "").encode(), runs.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["lead"] for r in runs], pa.int64()), batch.column("doc_id").take(pa.array([i] * len(runs))),
                     pa.array([r["at"] for r in runs], pa.int32()), pa.array([data[r["at"]:r["at"] + r["windows"] + WINDOW - 1] for r in runs], pa.binary())],
                    ["lead", "doc_id", "at", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, seen = None, np.zeros(0, np.uint64)  # the windows of the last group, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            leads = batch.column("lead").to_numpy()
            run, at, window = window_hashes(batch.column("bytes").to_pylist())
            order = np.argsort(window, kind="stable")  # rows come in the order of places
            repeat = np.zeros(len(window), bool)
            repeat[order[1:]] = window[order][1:] == window[order][:-1]
            if leads[0] == lead:
                repeat |= np.isin(window, seen)
            last = window[leads[run] == leads[-1]]
            seen = np.union1d(seen, last) if leads[-1] == lead else np.unique(last)
            lead = leads[-1]
            repeat = np.flatnonzero(repeat)
            new = np.flatnonzero((np.diff(run[repeat], prepend=-1) != 0) | (np.diff(at[repeat], prepend=-2) != 1))
            begin = repeat[new]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(run[begin])), pa.array(batch.column("at").to_numpy()[run[begin]] + at[begin], pa.int32()),
                 pa.array(np.diff(np.append(new, len(repeat))), pa.int32())], ["doc_id", "at", "windows"])

    once = texts.join(edges, "doc_id").dropDuplicates(["doc_id"])  # a repeated row is no repeat of the document's text
    runs = map_batches(once, cut_out, f"lead bigint, doc_id {id_type}, at int, bytes binary")
    in_groups = runs.repartition("lead").sortWithinPartitions("lead", "doc_id", "at")
    return whole.union(map_batches(in_groups, compare, f"doc_id {id_type}, at int, windows int"))


def without_repeats(documents: DataFrame, batches: int = 3) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: every text without the bytes of
    100-byte strings that also start earlier (smaller id, or earlier in the text).

    Overlaps count, and strings are judged on the input. ``kept`` holds the remaining bytes, which
    may cut a character. Null texts are empty. An id stands for one text: its repeated rows are the
    same text, and get equal rows. Documents without an id are left as they are.
    """
    spark, id_type = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    named = F.col("doc_id").isNotNull()
    texts = documents.select("doc_id", "text").filter(named)
    index = SuffixLevels(spark, id_type)
    for i in range(batches):
        index.add(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
    removed = (repeated_windows(texts, index).groupBy("doc_id")
               .agg(F.collect_set(F.struct("at", "windows")).alias("runs")).withColumnRenamed("doc_id", "of"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, runs = (text.as_py() or "").encode(), runs.as_py()
                change = np.zeros(len(data) + 1, np.int64)
                if runs:
                    start = np.array([r["at"] for r in runs])
                    end = start + np.array([r["windows"] for r in runs]) + WINDOW - 1
                    np.add.at(change, start, 1)
                    np.add.at(change, end, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = texts.join(removed, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "runs")
    joined = joined.union(documents.filter(~named).select("doc_id", "text", F.lit(None).cast(joined.schema["runs"].dataType)))
    return map_batches(joined, cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
