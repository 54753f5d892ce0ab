"""File sinks for exports: delimited text with a header, a companion table
written beside the data (annexure or column dictionary), and a one-line
message instead of an empty file.

Output is a folder of part files written in parallel by the executors; no
export is funnelled through a single task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_DATA_MESSAGE = "No data available for the selected filters."


def write_csv(df: DataFrame, path: str, headers: list[tuple[str, str]] | None = None) -> str:
    """Write ``df`` as CSV part files with a header row; optional printed header names."""
    out = df if headers is None else df.select(*[F.col(c).alias(h) for c, h in headers])
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_export(df: DataFrame, path: str, companion: DataFrame | None = None,
                 companion_name: str = "annexure",
                 headers: list[tuple[str, str]] | None = None) -> dict[str, str]:
    """Write ``<path>/data`` (or a one-line message when empty) and ``<path>/<companion_name>``."""
    written = {}
    if df.isEmpty():
        msg = df.sparkSession.range(1).select(F.lit(NO_DATA_MESSAGE).alias("message"))
        written["data"] = write_csv(msg, f"{path}/data")
    else:
        written["data"] = write_csv(df, f"{path}/data", headers)
    if companion is not None:
        written[companion_name] = write_csv(companion, f"{path}/{companion_name}")
    return written


def write_by_report(errors: DataFrame, path: str) -> str:
    """Validation errors as CSV, one folder per report type for download."""
    errors.write.mode("overwrite").option("header", True).partitionBy("report").csv(path)
    return path
