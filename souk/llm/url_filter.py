"""A URL filter that learns from its rules.

Rules name hosts and the beginnings of paths. The longest rule that fits a URL decides. URLs that
no rule fits are judged by two character models of variable order, one of the URLs that rules
allow and one of those that they block: the difference of the two log-likelihoods, divided by the
URL's length, is held against a limit that parts URLs best that were kept out of the models.

The models are a table with a row for each run of characters, which grows with the URLs. URLs are
scored in small groups, each joined with the runs that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from souk.llm.bytehash import SubstringHashes, groups
from souk.llm.shared import map_batches, stored

ORDER = 6  # characters of the longest counted run: five of context and the next
GROUP_URLS, GROUP_SIZE = 2000, 1 << 20  # URLs and bytes that are scored together, about
SMOOTHING = 2.0


@dataclass(frozen=True)
class Rule:
    """``text`` is a host and the beginning of a path; it also fits the host's subdomains."""
    text: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.text.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path without query and fragment; both empty without ``://``."""
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def runs(urls: Sequence[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each group of URLs, the URL of every character, and the hash of the 0, 1, ... ORDER
    characters up to there, fewer at a URL's start. An end sign counts as a character."""
    for first, data, starts in groups([f"{u}\n" for u in urls], most=10_000):
        url = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        end = np.arange(1, len(data) + 1)
        hashes = SubstringHashes(data)
        yield first + url, [hashes.of(np.maximum(end - n, starts[url]), end).view(np.int64) for n in range(ORDER + 1)]


def count_runs(urls: DataFrame) -> DataFrame:
    """``run, blocked, allowed``: how often URLs of either kind hold each run; columns text, allow."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            allow = batch.column("allow").to_numpy(zero_copy_only=False).astype(bool)
            for url, hashes in runs(batch.column("text").to_pylist()):
                run, at = np.unique(np.concatenate(hashes), return_inverse=True)
                allowed = np.bincount(at, weights=np.tile(allow[url], len(hashes))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (run, np.bincount(at) - allowed, allowed)], ["run", "blocked", "allowed"])

    return (map_batches(urls, count, "run bigint, blocked bigint, allowed bigint")
            .groupBy("run").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")))


def log_ratio(urls: Sequence[str], run: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The mean over a URL's characters of log P(allowed) - log P(blocked), given what stands before.

    ``run`` is sorted; ``counts`` has the blocked (row 0) and allowed (row 1) occurrences of each.
    """
    run, counts = np.append(run, np.iinfo(np.int64).max), np.pad(counts, ((0, 0), (0, 1)))

    def count(hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(run, hashes)
        return counts[:, at] * (run[at] == hashes)

    out, size = np.zeros(len(urls)), np.zeros(len(urls))
    for url, hashes in runs(urls):
        p = np.full((2, len(url)), 1 / 256)
        total = count(hashes[0][:1])
        context = total
        for n in range(1, ORDER + 1):
            # a run's count backs up the estimate from the next shorter run
            held = count(hashes[n])
            p = (held + SMOOTHING * p) / (context + SMOOTHING)
            context = np.concatenate((total, held[:, :-1]), axis=1)
            context[:, np.flatnonzero(np.diff(url, prepend=-1))] = total
        np.add.at(out, url, np.log(p[1] / p[0]))
        np.add.at(size, url, 1)
    return out / np.maximum(size, 1)


def with_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` (with a column text) and the ``log_ratio`` of each as score."""
    all_ = urls.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()
    n_groups = 1 + all_.n // GROUP_URLS + all_.size // GROUP_SIZE
    grouped = urls.withColumn("part", F.pmod(F.xxhash64("page_id", "text"), F.lit(n_groups)))

    def held(group: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([h for _, hashes in runs(group.column("text").to_pylist()) for h in hashes]))
        return pa.table({"part": pa.array(np.full(len(found), group.column("part")[0].as_py())), "run": pa.array(found)})

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("run")
        run, blocked, allowed = (known.column(c).to_numpy() for c in ("run", "blocked", "allowed"))
        ratio = log_ratio(group.column("text").to_pylist(), run, np.stack((blocked, allowed)).astype(float))
        return group.drop_columns(["part"]).append_column("score", pa.array(ratio))

    needed = grouped.select("part", "text").groupBy("part").applyInArrow(held, "part bigint, run bigint").join(counts, "run")
    return grouped.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(score, StructType([*urls.schema, StructField("score", DoubleType())]))


def best_limit(scored: DataFrame) -> float:
    """The score that parts allowed from blocked URLs with the least mean error rate."""
    bins = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.col("allow").cast("long")).alias("allowed"), F.sum((~F.col("allow")).cast("long")).alias("blocked")).toPandas().sort_values("score")
    if not bins.allowed.sum() or not bins.blocked.sum():
        return 0.0
    errors = bins.allowed.cumsum().shift(fill_value=0) / bins.allowed.sum() + 1 - bins.blocked.cumsum().shift(fill_value=0) / bins.blocked.sum()
    return float(bins.score[errors.idxmin()]) - 0.005


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row.

    Score is positive where the models speak for the URL. Repeated rows get equal rows. A URL without
    ``://`` has neither host nor path. If the rules allow nothing or block nothing, there is nothing to tell apart, and what no
    rule fits is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda r: -len(r.text))
    fitting = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.text).alias("text"), F.lit(r.allow).alias("allow")))
                           for r in longest_first))
    ruled = stored(parts.withColumn("rule", fitting).withColumn("text", F.concat("host", "path")), "urls")
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    learnt = ruled.filter("rule is not null").filter(~held_out).select("text", "rule.allow")
    if learnt.select("allow").distinct().count() == 2:
        scored = stored(with_scores(ruled, count_runs(learnt)), "url-scores")
        limit = best_limit(scored.filter("rule is not null").filter(held_out).select("rule.allow", "score"))
        judged = scored.withColumn("score", F.col("score") - F.lit(limit))
    else:
        judged = ruled.withColumn("score", F.lit(1.0))
    allowed = F.coalesce(F.col("rule.allow"), F.col("score") >= 0)
    return judged.select("page_id", "host", "path", F.col("rule.text").alias("rule"),
                         F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
