"""Runnable jobs over a folder of tables: ``(spark, folder, **parameters) -> DataFrame``.

The folder holds ``documents.parquet``, ``pages.parquet`` and the other tables that a job names.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import (chat_format, dart_minhash, decontaminate, line_dedup, personal_data, piece_encoding, quality_model,
                      scaled_sketch, suffix_levels, token_files, url_filter)

URL_RULES = [url_filter.Rule("org/", True), url_filter.Rule("example.org/es/", False), url_filter.Rule("example.org/en/1", False),
             url_filter.Rule("com/fr/", True), url_filter.Rule("com/de/", False)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(file: str, path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs to crawl, by rules and by what the rules teach."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes or more that stand earlier."""
    return suffix_levels.without_repeats(table(spark, folder, "documents")).drop("kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one, up to one edited word."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def chats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations as training text, each in its longest logged state."""
    return chat_format.render_chats(table(spark, folder, "conversations"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return dart_minhash.near_duplicates(table(spark, folder, "documents")).select("doc_id", "class_id")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and what they make of an edited and of an unrelated text."""
    return scaled_sketch.fingerprint_report(table(spark, folder, "documents"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def token_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents as equal-length token sequences and reports what the files hold."""
    return token_files.token_files_report(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json", tokenizer_file))


def piece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """All documents as SentencePiece ids."""
    return piece_encoding.encode_documents(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model", model_file))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_model.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents hold email and network addresses, card and phone numbers."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))
