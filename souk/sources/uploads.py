"""Uploaded report files, one row per file, taken apart into lines of the raw report tables.

A file is comma-separated text in UTF-8 or ISO-8859-1. Its type's layout says how many lines stand
before the header, which header names must occur, and which raw table and column the cells below each belong to.
Files may have a tenant, who then owns their lines.

A file may have hundreds of megabytes, far more than others, and a line break in quotes doesn't end a report line. So
a first pass follows the quotes of each file, which is quick, and cuts it between two report lines into pieces of a few
megabytes. Spark deals out the pieces, and each is parsed by itself, with the same lines as the whole file.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.sources.tables import SCHEMAS, TENANT, tenant

LINES_PER_BATCH = 5000
PIECE_BYTES = 4 << 20

OPENING = re.compile(rb'(?<![^,\r\n])"')  # quotes elsewhere in a cell are text
QUOTED = re.compile(rb'"[^"]*+(?:""[^"]*+)*+"')
LINE_END = re.compile(rb"\r\n|\r|\n")

FILE_COLUMNS = f"{TENANT} bigint, file_id bigint, file_name string, report string, table_name string, encoding string, error string"
PIECES = f"{FILE_COLUMNS}, columns array<string>, place bigint, piece binary"
PARSED = f"{FILE_COLUMNS}, line bigint, cells map<string,string>"
PIECE_FIELDS = [("columns", pa.list_(pa.string())), ("place", pa.int64()), ("piece", pa.binary())]
LINE_FIELDS = [("line", pa.int64()), ("cells", pa.map_(pa.string(), pa.string()))]
FILE_FIELDS = [(TENANT, pa.int64()), ("file_id", pa.int64()), *((c, pa.string()) for c in ("file_name", "report", "table_name", "encoding", "error"))]


def encoding_of(content: memoryview) -> str:
    """UTF-8 if all of it is, else ISO-8859-1."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for i in range(0, len(content), PIECE_BYTES):
            decoder.decode(content[i:i + PIECE_BYTES])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "ISO-8859-1"
    return "UTF-8"


def after_preamble(content: memoryview, preamble: int) -> memoryview:
    """The content from the header on: without byte order mark, preamble lines (whose quotes mean nothing) and blank lines."""
    start = len(codecs.BOM_UTF8) if bytes(content[:3]) == codecs.BOM_UTF8 else 0
    for _ in range(preamble):
        end = LINE_END.search(content, start)
        start = end.end() if end else len(content)
    return content[re.compile(rb"[\r\n]*").match(content, start).end():]


def pieces(body: memoryview, size: int) -> Iterator[tuple[int, memoryview]] | None:
    """Start and bytes of pieces of about ``size``, cut between report lines; None if the text ends inside quotes."""
    cuts, at = [0], 0
    while True:
        opening = OPENING.search(body, at)
        outside = opening.start() if opening else len(body)
        while (end := LINE_END.search(body, max(at, cuts[-1] + size), outside) if cuts[-1] + size < outside else None):
            cuts.append(end.end())
        if not opening:
            return ((a, body[a:b]) for a, b in zip(cuts, [*cuts[1:], len(body)]))
        closing = QUOTED.match(body, outside)
        if not closing:
            return None
        at = closing.end()


def csv_lines(piece: bytes, encoding: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return (row for row in csv.reader(io.StringIO(piece.decode(encoding), newline="")) if row)


def cut_file(content: memoryview, encoding: str, preamble: int | None, layout: list[dict] | None, size: int) -> tuple[str | None, list[str], Iterator[tuple[int, memoryview]]]:
    """Why a file is rejected or None, the column name below each header (blank for ignored ones), and the file's pieces."""
    if layout is None:
        return "Unknown report type", [], iter(())
    body = after_preamble(content, preamble or 0)
    if not body:
        return "File is empty or unreadable", [], iter(())
    parts = pieces(body, size)
    if parts is None:
        return "File ends inside quotes", [], iter(())
    parts = list(parts)
    header = next(csv_lines(bytes(parts[0][1]), encoding))
    missing = [c["header"] for c in layout if c["required"] and c["header"] not in header]
    if missing:
        return f"Missing required columns: {', '.join(missing)}", [], iter(())
    names = {header.index(c["header"]): c["column_name"] for c in layout if c["header"] in header}
    return None, [names.get(i, "") for i in range(len(header))], iter(parts)


def cut_files(files: DataFrame, layouts: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row for each file, with ``error`` if it is rejected, and one for each piece of the others."""
    layout = layouts.groupBy("report").agg(
        F.max("preamble_lines").cast("int").alias("preamble"), F.first("table_name").alias("table_name"),
        F.array_sort(F.collect_list(F.struct("layout_id", "header", "required", "column_name"))).alias("layout"))
    # a row for each type of report
    owner = F.col(TENANT) if tenant(files) else F.lit(None)
    known = files.join(F.broadcast(layout), "report", "left").select(owner.cast("bigint").alias(TENANT), "file_id", "file_name", "report", "table_name", "content", "preamble", "layout")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(FILE_FIELDS + PIECE_FIELDS)
        for batch in batches:
            for i in range(batch.num_rows):
                file = {c: batch.column(c)[i].as_py() for c in (TENANT, "file_id", "file_name", "report", "table_name", "preamble", "layout")}
                content = memoryview(batch.column("content")[i].as_buffer() or b"")
                encoding = encoding_of(content)
                error, columns, parts = cut_file(content, encoding, file["preamble"], file["layout"], piece_bytes)
                row = {c: file.get(c) for c, _ in FILE_FIELDS} | {"encoding": encoding if content else None, "error": error}
                yield pa.RecordBatch.from_pylist([row], schema)
                for place, part in parts:
                    yield pa.RecordBatch.from_pylist([row | {"columns": columns, "place": place, "piece": bytes(part)}], schema)

    return known.mapInArrow(cut, PIECES)


def parse_files(files: DataFrame, layouts: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per report line of each readable file, and one per file, whose ``line`` is null.

    ``files`` has file_id, file_name, report and content; ``layouts`` a row per report and column. A file that is
    rejected has an ``error`` in a row without line; if a line has too many cells, other lines of the file
    may have been parsed, so take them by :func:`accepted_lines`.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(FILE_FIELDS + LINE_FIELDS)
        for batch in batches:
            for row in batch.to_pylist():
                piece, place, columns = row.pop("piece"), row.pop("place"), row.pop("columns")
                if piece is None:
                    yield pa.RecordBatch.from_pylist([row], schema)
                    continue
                lines = enumerate(csv_lines(piece, row["encoding"]), place)
                if not place:
                    next(lines)  # the header
                used = [(i, c) for i, c in enumerate(columns) if c]
                while some := list(islice(lines, LINES_PER_BATCH)):
                    if any(len(cells) > len(columns) for _, cells in some):
                        yield pa.RecordBatch.from_pylist([row | {"error": "More cells than columns in a line"}], schema)
                        break
                    same = [pa.array([row[c]] * len(some), t) for c, t in FILE_FIELDS]
                    cells = [[(c, cells[i]) for i, c in used if i < len(cells)] for _, cells in some]
                    yield pa.RecordBatch.from_arrays([*same, pa.array([n for n, _ in some], pa.int64()), pa.array(cells, LINE_FIELDS[1][1])], schema=schema)

    # a sales file tells its day only by its name
    sales = layouts.where(F.col("table_name") == "asin_daily").select("report").distinct()
    sale_file = F.col("report").isin([r.report for r in sales.collect()])  # a name or two
    undated = F.coalesce(sale_file & F.try_to_date(F.substring("file_name", 1, 10), "dd-MM-yyyy").isNull(), F.lit(False))
    error = F.when(undated, "File name does not begin with a date")
    for owner in tenant(files):
        error = F.when(F.col(owner).isNull(), "File belongs to nobody").otherwise(error)
    rejected = files.where(error.isNotNull()).select(*tenant(files), "file_id", "file_name", "report", error.alias("error"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # parsing takes longer than reading so many bytes
    cut = cut_files(files.where(error.isNull()), layouts, piece_bytes).repartition(tasks, "file_id", "place")
    parsed = cut.mapInArrow(parse, PARSED)
    return (parsed if tenant(files) else parsed.drop(TENANT)).unionByName(rejected, allowMissingColumns=True)


def file_results(lines: DataFrame) -> DataFrame:
    """``file_id, file_name, report, encoding, data_lines, error`` per file of :func:`parse_files`, after its tenant if it has one."""
    return lines.groupBy(*tenant(lines), "file_id", "file_name", "report").agg(F.max("encoding").alias("encoding"), F.count("line").alias("data_lines"), F.max("error").alias("error"))


def check_files(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per file: whether it can be read, its encoding, preamble and number of report lines.

    ``error`` says why a file can't be loaded: unknown type, no date in its name, no header line, required columns
    missing, a line with too many cells, or an end inside quotes. Such files have no report lines.
    """
    preamble = layouts.groupBy("report").agg(F.max("preamble_lines").cast("int").alias("preamble_lines"))
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")
    known = files.select("file_id", size.alias("bytes"))
    results = file_results(parse_files(files, layouts)).join(known, "file_id").join(F.broadcast(preamble), "report", "left")
    return results.select("file_id", "file_name", "report", (F.col("bytes") > 0).alias("readable"), "bytes", "encoding", "preamble_lines",
                          F.when(F.col("error").isNull(), F.col("data_lines")).otherwise(0).alias("data_lines"), "error")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The report lines of files that aren't rejected."""
    rejected = lines.where(F.col("line").isNull() & F.col("error").isNotNull()).select("file_id").distinct()
    return lines.where(F.col("line").isNotNull()).join(rejected, "file_id", "left_anti")


def as_report_tables(lines: DataFrame) -> SimpleNamespace:
    """The raw report tables that parsed lines make up; cells a file doesn't have are blank.

    ``row_seq`` orders lines by upload, then place in the file (up to 2^32 bytes each).
    """
    kind = F.substring("report", 3, 100)  # after the channel's letter
    from_file = {"file_name": F.col("file_name"), "channel": F.substring("report", 1, 1), "report": kind, "sheet": kind}
    good = accepted_lines(lines)

    def table(name: str) -> DataFrame:
        cell = lambda c: F.coalesce(F.try_element_at("cells", F.lit(c)), F.lit(""))
        return good.where(F.col("table_name") == name).select(
            *tenant(good),
            (F.shiftleft("file_id", 32) + F.col("line")).alias("row_seq"),
            *[from_file.get(c, cell(c)).alias(c) for c in SCHEMAS[name].names if c != "row_seq"])

    return SimpleNamespace(**{name: table(name) for name in (
        "asin_daily", "asin_ad_spend", "fsn_traffic", "campaign_rows", "invoice_lines", "listing_reports")})
