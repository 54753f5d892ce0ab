"""Repetitive stretches of documents, found with string synchronising sets.

A run is a stretch of consecutive words with smallest period q (words q apart are the same) that is
at least three periods and 24 words long and that no neighbouring word extends. All runs of a text
are found, whatever their period, without comparing the text with itself at every distance:

* Every stretch of 1, 2, 4, 8, ... words gets a number, the same for equal stretches of a document.
* For a scale t (a power of two), a position is chosen if, among the t + 1 stretches of t words that
  start from here on, the one with the smallest hash is the first or the last. That depends on 2t
  words only, so equal contexts choose alike, and any t consecutive positions hold a chosen one,
  unless the text there has a period of t/3 or less. About 2 in t positions are chosen.
* A run with a period q from 1.5 t to 3 t therefore holds two chosen positions q apart with the same 2t
  words behind them. Such pairs propose q, and the numbers of longer stretches tell how far it reaches.
* Highly periodic regions, in which no position is chosen, come from the runs of the scales before.
  Periods up to 5 are looked for directly.

Documents are dealt out by Spark and worked on in groups, so memory follows the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.bytehash import BASE, groups, mix
from souk.llm.shared import map_batches

LEAST_WORDS, LEAST_PERIODS = 24, 3
SMALL_PERIODS = range(1, 6)
#: Two equal contexts of a chosen position are more than t/3 apart, so at most 8 others lie within a distance of 3t.
NEIGHBOURS = 9


def stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    change = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).astype(np.int8)))
    return change[::2], change[1::2]


def names_by_scale(words: np.ndarray) -> list[np.ndarray]:
    """``names[k][i]`` numbers the 2^k words from i on; ends when no two stretches are the same."""
    names = [words]
    while len(names[-1]) > 1 << (len(names) - 1):
        last, step = names[-1], 1 << (len(names) - 1)
        pair = last[:-step].astype(np.int64) * (int(last.max()) + 1) + last[step:]
        distinct, name = np.unique(pair, return_inverse=True)
        names.append(name)
        if len(distinct) == len(pair):
            break
    return names


def reach(names: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before, and from, two positions are the same."""
    forward, back = np.zeros_like(left), np.zeros_like(left)
    for k in range(len(names) - 1, -1, -1):
        name, size = names[k], 1 << k
        at = right + forward
        inside = np.flatnonzero(at < len(name))
        inside = inside[name[left[inside] + forward[inside]] == name[at[inside]]]
        forward[inside] += size
        at = left - back - size
        inside = np.flatnonzero((at >= 0) & (right - back - size < len(name)))
        inside = inside[name[at[inside]] == name[right[inside] - back[inside] - size]]
        back[inside] += size
    return back, forward


def chosen_positions(name: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set of one scale; ``periodic`` marks starts of highly periodic stretches."""
    order = mix(name.astype(np.uint64) * BASE + np.uint64(scale))
    order[periodic[:len(order)]] = np.iinfo(np.uint64).max
    n = len(order) - scale
    if n <= 0:
        return np.zeros(0, np.int64)
    least, width = order, 1
    while width < scale + 1:
        step = min(width, scale + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first, last = order[:n], order[scale:]
    return np.flatnonzero((least < np.iinfo(np.uint64).max) & ((first == least[:n]) | (last == least[:n])))


def runs_of(words: np.ndarray) -> np.ndarray:
    """``start, end, period`` of every run of a sequence of numbers, by start, then period.

    Texts can be put one after the other if no number occurs in two of them.
    """
    found = np.zeros((0, 3), np.int64)

    def add(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        nonlocal found
        long = end - start >= np.maximum(LEAST_PERIODS * period, LEAST_WORDS)
        found = np.unique(np.concatenate((found, np.stack((start, end, period), 1)[long])), axis=0)
        same = (found[1:, :2] == found[:-1, :2]).all(1)  # multiples of a period reach as far as the period
        found = found[np.concatenate(([True], ~same))] if len(found) else found

    short = []  # highly periodic stretches below the least length
    for period in SMALL_PERIODS:
        start, end = stretches(words[:-period] == words[period:])
        end = end + period
        add(start, end, np.full(len(start), period))
        keep = end - start >= LEAST_PERIODS * period
        short.append(np.stack((start, end, np.full(len(start), period)), 1)[keep])
    short = np.concatenate(short)

    names = names_by_scale(words)
    for k in range(2, len(names) - 1):
        scale = 1 << k
        regions = short if scale < LEAST_WORDS else found
        regions = regions[(regions[:, 2] * 3 <= scale) & (regions[:, 1] - regions[:, 0] >= scale)]
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, regions[:, 0], 1)
        np.add.at(marks, regions[:, 1] - scale + 1, -1)
        at = chosen_positions(names[k], scale, np.cumsum(marks) > 0)
        context = names[k + 1][at]
        order = np.argsort(context, kind="stable")
        at, context = at[order], context[order]
        pairs = []
        for step in range(1, NEIGHBOURS + 1):
            apart = at[step:] - at[:-step]
            near = np.flatnonzero((context[step:] == context[:-step]) & (apart < 3 * scale))
            if not len(near):
                break
            near = near[2 * apart[near] >= 3 * scale - 1]
            pairs.append(np.stack((at[near], apart[near]), 1))
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
        if len(pairs):
            left, period = pairs.T
            back, forward = reach(names, left, left + period)
            add(left - back, left + period + forward, period)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def document_runs(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Each text's words and runs."""
    for _, data, starts in groups(texts):
        split = [data[a:b].tobytes().split() for a, b in zip(starts[:-1], starts[1:])]
        sizes = np.array([len(words) for words in split])
        first = np.concatenate(([0], np.cumsum(sizes)))
        code = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(split)), sizes)
        runs = runs_of(np.unique(text * (len(code) + 1) + code, return_inverse=True)[1]) if len(code) >= LEAST_WORDS else np.zeros((0, 3), np.int64)
        cut = np.searchsorted(runs[:, 0], first)
        for i, words in enumerate(split):
            yield words, runs[cut[i]:cut[i + 1]] - np.array([first[i], first[i], 0])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed``: each text's runs, and its words with every run cut to one period.

    ``runs`` is an array of (start, length, period), in words, by start and period. Words are what stands
    between blanks, tabs and line breaks. A word goes if any run holds it after that run's first period;
    the others are joined by one blank. Null and empty texts have no words. Each row is answered for
    itself, so repeated rows get equal answers, and columns other than doc_id and text don't matter.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, all_runs, offsets, kept = [], [], [0], []
            for words, runs in document_runs(batch.column("text")):
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 1], -1)
                stay = np.cumsum(gone[:-1]) == 0
                kept.append(b" ".join(words if stay.all() else [w for w, s in zip(words, stay) if s]).decode())
                n_words.append(len(words))
                all_runs.append(runs)
                offsets.append(offsets[-1] + len(runs))
            runs = np.concatenate(all_runs) if all_runs else np.zeros((0, 3), np.int64)
            values = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2])], fields=list(run_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return map_batches(documents.select("doc_id", "text"), collapse,
                       f"doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the first. Null if there is none."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and hashes of all runs and of the collapsed text."""
    found = collapse_runs(documents).withColumn("best", strongest(F.col("runs")))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
