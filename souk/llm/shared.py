"""Small helpers that several text operators use."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5


_with_package: set[str] = set()  # applications whose workers have this package


def send_package(spark: SparkSession) -> None:
    """Lets the session's Python workers import this package, wherever they run."""
    context = spark.sparkContext
    if context.applicationId not in _with_package:
        package = Path(__file__).parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _with_package.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with a function of this package."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path not used before, under the folder that driver and executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


def table_space(spark: SparkSession) -> str:
    """A database for this application's own tables, whose files lie in the shared folder and go with the tables."""
    name = "souk_" + re.sub(r"\W", "_", spark.sparkContext.applicationId)
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{new_folder(spark, 'tables')}'")
    return name


def dealt(df: DataFrame, purpose: str, *keys: str) -> str:
    """Writes ``df`` as a table dealt out by hashes of ``keys`` and sorted by them; returns the table's name.

    Joins and groupings by these keys don't shuffle what the table holds, however many there are.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{table_space(spark)}.{purpose}_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.format("parquet").option("compression", "zstd")
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
    return name


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` names it.

    An expression named inside a lambda is otherwise computed again for each element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column, separator: str = r"\s+") -> Column:
    """The words of a text as an array; null counts as the empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def shingles(word_array: Column) -> Column:
    """The 64-bit hash of every run of five words; a shorter text is one run."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(word_array) - (SHINGLE_WORDS - 1), F.lit(1))),
                       lambda i: F.xxhash64(F.slice(word_array, i, SHINGLE_WORDS)))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins and groupings; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
