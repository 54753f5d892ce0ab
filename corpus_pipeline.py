"""Turns the documents table into token ids to train on.

Each stage gets what the one before it kept, written as Parquet. Bad documents go first, then
repeated lines, then near-duplicates, then documents that hold benchmark items; what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import dart_minhash, decontaminate, jobs, line_dedup, piece_encoding, quality_model
from souk.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_model.good_documents(docs, jobs.table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops repeated lines, and documents that had little else.

    What is left of a near copy is a scrap of lines that differ. Where it is no more of the text than two near-duplicates
    may differ by, the document goes as a near-duplicate would.
    """
    rest = line_dedup.without_repeated_lines(docs)
    return rest.filter((F.col("lines_removed") == 0) | (F.col("share_left") > 1 - dart_minhash.SIMILARITY)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return dart_minhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, jobs.table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return piece_encoding.encode_documents(docs, jobs.tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
