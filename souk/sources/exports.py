"""Report tables read from exported comma-separated files, whose headers vary from file to file.

Header names count whatever their case, the spaces around them, and blanks for underscores. Some columns have a second name.
Columns may come in any order, with others between them. Files with the same header are read in one scan, so Spark
splits large files and reads only the columns that a job needs.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.tables import SCHEMAS, MissingColumns

SECOND_NAMES = {"asin": "child_asin", "quantity": "qty", "amazon_order_id": "order_id", "shipment_to_postal_code": "postal_code"}

EMPTY = "\x01"  # stands for "" while a file is read


def plain_name(header: str) -> str:
    return re.sub(r"\s+", "_", header.strip().lower())


def places(headers: list[str], table: str, file: str) -> dict[str, int]:
    """Where a file has each column of a table; its first name counts before the second."""
    names = [plain_name(h) for h in headers]
    found = {c: names.index(n) for c in SCHEMAS[table].names for n in (SECOND_NAMES.get(c), c) if n in names}
    missing = [c for c in SCHEMAS[table].names if c not in found]
    if missing:
        raise MissingColumns(f"{file}: missing required columns {missing}")
    return found


def read_exports(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of all files under ``folder`` as a report table; raises MissingColumns before reading any line."""
    files = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder).select("path").collect()]
    by_header: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in sorted(files):
        first = spark.read.text(file).first()  # the header line alone
        by_header[tuple(next(csv.reader([first.value])) if first else ())].append(file)
    parts = []
    found = {header: places(list(header), table, same[0]) for header, same in by_header.items()}
    for header, same in by_header.items():
        schema = ", ".join(f"c{i} string" for i in range(len(header)))
        # cells without text are null, and those with "" are empty
        rows = spark.read.option("header", True).option("escape", '"').option("emptyValue", EMPTY).schema(schema).csv(same)
        cell = lambda c: F.when(F.col(f"c{found[header][c]}") == EMPTY, "").otherwise(F.col(f"c{found[header][c]}"))
        parts.append(rows.select(*[cell(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]))
    # files alone have a size that Spark knows, so it broadcasts small tables instead of shuffling large ones to join them
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], SCHEMAS[table])


class Exports:
    """Lazy accessor like :class:`~souk.sources.tables.Tables`, for a folder of files per table."""

    def __init__(self, spark: SparkSession, root: str, tables: list[str]):
        self._read = {name: read_exports(spark, f"{root.rstrip('/')}/{name}", name) for name in tables}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._read:
            raise AttributeError(name)
        return self._read[name]
