"""A quality classifier that finds out by itself which passages of a document matter.

Labels say whether a document is good, not which part of it. Each passage is encoded, gated
attention weighs the passages, and the weighted sum is scored. One pass over the labels teaches
encoder, attention and score together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.bytehash import groups, mix
from souk.llm.shared import map_batches, send_package

PASSAGE_BYTES = 1000
KINDS = 512  # kinds of three-byte runs that are told apart
HIDDEN = 12
SAMPLE = 4000  # labelled documents that are learnt from at most, each with all its passages


def passages(texts: pa.Array | Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group of texts, the text of every passage and the passage's features: the square
    roots of the shares of the kinds of three-byte runs, and how much few kinds prevail.

    Every text has a passage, even an empty one.
    """
    for first, data, starts in groups(texts):
        n = np.maximum(-(-np.diff(starts) // PASSAGE_BYTES), 1)
        begin = np.concatenate(([0], np.cumsum(n)))
        text = np.repeat(np.arange(len(n)), np.diff(starts))
        passage = begin[text] + (np.arange(len(data)) - starts[text]) // PASSAGE_BYTES
        wide = data.astype(np.uint64)
        inside = np.flatnonzero(text[2:] == text[:-2]) if len(data) > 2 else np.zeros(0, int)
        kind = mix(wide[inside] | wide[inside + 1] << np.uint64(8) | wide[inside + 2] << np.uint64(16)) % np.uint64(KINDS)
        counts = np.bincount(passage[inside] * KINDS + kind.astype(np.int64), minlength=begin[-1] * KINDS).reshape(-1, KINDS)
        share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        features = np.column_stack((np.sqrt(share), np.sqrt((share**2).sum(1)), np.ones(len(share))))
        yield first + np.repeat(np.arange(len(n)), n), features.astype(np.float32)


def weigh(x: np.ndarray, document: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """All values of the model on passages x, whose documents ascend from 0 without gaps."""
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    encoded, tanh, gate = np.split(x @ w["project"], 3, axis=1)
    h, t, g = np.tanh(encoded), np.tanh(tanh), 1 / (1 + np.exp(-gate))
    a = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
    a /= np.add.reduceat(a, starts)[document]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["score"] + w["bias"])))}


def gradients(x: np.ndarray, document: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The slope of the mean log loss in each weight."""
    v = weigh(x, document, w)
    error = (v["p"] - y) / x.dtype.type(len(y))
    to_z = (error[:, None] * w["score"])[document]
    value = (to_z * v["h"]).sum(1)
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    to_a = v["a"] * (value - np.add.reduceat(v["a"] * value, starts)[document])
    both = to_a[:, None] * w["attend"]
    back = (v["a"][:, None] * to_z * (1 - v["h"]**2), both * v["g"] * (1 - v["t"]**2), both * v["t"] * v["g"] * (1 - v["g"]))
    return {"project": x.T @ np.concatenate(back, axis=1), "attend": (v["t"] * v["g"]).T @ to_a,
            "score": v["z"].T @ error, "bias": error.sum(keepdims=True)}


def fit(x: np.ndarray, document: np.ndarray, y: np.ndarray, steps: int = 200, rate: float = 0.02, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Weights learnt with Adam. Equal input gives equal weights."""
    random = np.random.default_rng(7)
    shapes = {"project": (x.shape[1], 3 * HIDDEN), "attend": HIDDEN, "score": HIDDEN}
    w = {k: random.normal(0, 0.3, s).astype(x.dtype) for k, s in shapes.items()} | {"bias": np.zeros(1, x.dtype)}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    y = y.astype(x.dtype)
    for step in range(1, steps + 1):
        for k, slope in gradients(x, document, y, w).items():
            slope = slope + decay * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(x.dtype)
    return w


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Weights learnt from at most ``sample`` labelled documents, drawn by a hash of their ids.

    None if no labelled document is found. Documents with contradictory labels count as bad.
    """
    drawn = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for text, x in passages(batch.column("text")):
                for i in np.unique(text):
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, 1), pa.array([float(quality[i])]), pa.array([x[text == i].tobytes()])],
                                                     ["doc_id", "quality", "x"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    sampled = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = map_batches(sampled, encode, f"doc_id {id_type}, quality double, x binary").toArrow().sort_by([("doc_id", "ascending")])
    if not len(rows):
        return None
    x = [np.frombuffer(b, np.float32).reshape(-1, KINDS + 2) for b in rows.column("x").to_pylist()]
    return fit(np.concatenate(x), np.repeat(np.arange(len(x)), [len(p) for p in x]), rows.column("quality").to_numpy())


def quality_score(text: Column, weights: dict[str, np.ndarray] | None) -> Column:
    """How likely a text is good, 0 to 1; null is scored as the empty text. Without weights 0.5."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [weigh(x, document - document[0], weights)["p"] for document, x in passages(texts.tolist())]
        return pd.Series(np.concatenate(found).astype(float) if found else np.zeros(0))

    return score(text) if weights else F.lit(0.5)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely good than not, with all their columns."""
    return documents.filter(quality_score(F.col("text"), learn(documents, labels)) >= 0.5)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learnt from two thirds of the ids.

    The checksum of an id decides whether its label is held out, so accuracy can be measured on the rest.
    """
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    weights = learn(documents, labels.filter(~apart))
    scored = documents.select("doc_id", apart.alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
