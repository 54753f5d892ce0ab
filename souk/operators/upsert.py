"""Stored tables that batches of report lines are upserted into.

A batch writes its own lines and nothing else. What a table holds is the latest line per key over the folders that
its newest version names, and a small file says which these are. So a batch of one day writes one day, however large the
table is, and a version, once written, never changes.

So that a reader doesn't meet ever more folders, a folder is merged with the one before it as soon as it holds at
least half as many lines. Folders then at least double in size from the newest to the oldest: a thousand equal batches
leave about ten, and a line is rewritten about ten times.

Every step can be repeated: a batch that breaks off, or that a stream sends again, writes the same folders from the
same older version. The root is a folder that the driver and all executors share.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.operators.dedupe import latest_by
from souk.sources.tables import tenant


def in_folders(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """A writer that gives each value of ``columns`` a folder.

    Rows of a folder are brought together first, in pieces of even size, so that it gets few files and a busy day
    or a large tenant is still written by many tasks.
    """
    together = df.sparkSession.sql(f"SELECT /*+ REBALANCE({', '.join(columns)}) */ * FROM {{df}}", df=df)
    return together.write.mode("overwrite").partitionBy(*columns)


class SmallFile:
    """A short JSON file that readers see whole: the old content or the new."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.name = spark._jvm, path
        self.path = self.jvm.org.apache.hadoop.fs.Path(path)
        self.files = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def write(self, content: object) -> None:
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.path.toUri(), self.files.getConf())
        new = self.jvm.org.apache.hadoop.fs.Path(f"{self.name}.new")
        out = self.files.create(new, True)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        replace = self.jvm.java.lang.reflect.Array.newInstance(self.jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE.getClass(), 1)
        self.jvm.java.lang.reflect.Array.set(replace, 0, self.jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE)
        context.rename(new, self.path, replace)

    def read(self) -> object | None:
        if not self.files.exists(self.path):
            return None
        source = self.files.open(self.path)
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()


class BatchedTable:
    """One keyed table. ``day``, if given, is the column whose values get folders of their own.

    If lines have a tenant, each tenant's lie in folders of their own, too.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], day: str | None = None, order: str = "row_seq"):
        self.spark, self.path, self.keys, self.day, self.order = spark, path.rstrip("/"), list(keys), day, order

    def versions(self) -> list[int]:
        """The batches that were stored in full, ascending."""
        listing = SmallFile(self.spark, f"{self.path}/versions")
        if not listing.files.exists(listing.path):
            return []
        names = [f.getPath().getName() for f in listing.files.listStatus(listing.path)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))

    def folders(self, version: int | None = None) -> list[dict]:
        """Folder and number of lines of each part of a version, oldest first; the newest version by default."""
        known = self.versions()
        version = known[-1] if version is None and known else version
        return SmallFile(self.spark, f"{self.path}/versions/{version}.json").read() if version in known else []

    def _store(self, folder: str, lines: DataFrame) -> dict:
        columns = [*tenant(lines), *([self.day] if self.day else [])]
        (in_folders(lines, columns) if columns else lines.write.mode("overwrite")).parquet(f"{self.path}/{folder}")
        return {"folder": folder, "lines": self._rows(lines.schema, folder).count()}

    def _rows(self, schema: StructType, folder: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}").select(*schema.names)

    def days(self, batch: int) -> list[date]:
        """The days that the lines of a stored batch have, from the names of its folders; no line is read."""
        files = self.spark.read.schema(f"`{self.day}` date").parquet(f"{self.path}/batch={batch}").inputFiles()
        return sorted({date.fromisoformat(d) for f in files for d in re.findall(rf"/{self.day}=(\d{{4}}-\d\d-\d\d)/", f)})

    def upsert(self, batch: int, lines: DataFrame) -> None:
        """Adds the lines of a batch; the same batch again changes nothing."""
        older = [v for v in self.versions() if v < batch]
        parts = self.folders(older[-1]) if older else []
        parts.append(self._store(f"batch={batch}", latest_by(lines, self.keys, self.order).select(*lines.columns)))
        merges = 0
        while len(parts) > 1 and 2 * parts[-1]["lines"] >= parts[-2]["lines"]:
            new, old = parts.pop(), parts.pop()
            both = self._rows(lines.schema, old["folder"]).union(self._rows(lines.schema, new["folder"]))
            merges += 1
            parts.append(self._store(f"merged={batch}-{merges}", latest_by(both, self.keys, self.order).select(*lines.columns)))
        SmallFile(self.spark, f"{self.path}/versions/{batch}.json").write(parts)

    def read(self, schema: StructType, version: int | None = None, days: Sequence[date] | None = None) -> DataFrame:
        """The latest line per key, in columns of ``schema``; of some days only, if given. Without batches it is empty."""
        rows = None
        for part in self.folders(version):
            more = self._rows(schema, part["folder"])
            more = more if days is None else more.where(F.col(self.day).isin(list(days)))
            rows = more if rows is None else rows.union(more)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return latest_by(rows, self.keys, self.order).select(*schema.names)


class TableStore:
    """The tables of one root folder: keyed ones that grow by batches, and ones that every batch replaces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def upsert(self, name: str, batch: int, incoming: DataFrame, keys: Sequence[str], order: str = "row_seq") -> DataFrame:
        """Version ``batch`` of a table: the newest version before it with ``incoming`` upserted by ``keys``."""
        table = BatchedTable(self.spark, f"{self.root}/{name}", keys, order=order)
        table.upsert(batch, incoming)
        return table.read(incoming.schema, batch)

    def write(self, name: str, batch: int, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write version ``batch`` (replacing a partial earlier attempt) and read it back.

        ``partition_by`` lays the version out in folders per value (e.g. per
        day for marts) so readers filtering on it skip whole folders.
        """
        path = f"{self.root}/{name}/batch={batch}"
        (in_folders(df, partition_by) if partition_by else df.write.mode("overwrite")).parquet(path)
        # an empty table laid out in folders has no file that tells its columns
        SmallFile(self.spark, f"{self.root}/{name}/schemas/{batch}.json").write(df.schema.jsonValue())
        return self.read(name, batch)

    def read(self, name: str, batch: int) -> DataFrame:
        """Version ``batch`` of a table that is replaced as a whole."""
        schema = StructType.fromJson(SmallFile(self.spark, f"{self.root}/{name}/schemas/{batch}.json").read())
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={batch}").select(*schema.names)

    def publish(self, batch: int) -> None:
        """Lets readers see version ``batch`` of all tables at once."""
        SmallFile(self.spark, f"{self.root}/current.json").write({"batch": batch})

    def published(self) -> int | None:
        """The version that readers see."""
        current = SmallFile(self.spark, f"{self.root}/current.json").read()
        return current and current["batch"]
