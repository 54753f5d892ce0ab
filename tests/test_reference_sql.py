"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from conftest import same_rows
from souk import jobs
from souk.plans import reference_sql as R
from souk.sources.tables import SCHEMAS, table_path

SIZES = ["sf0.01"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return con


@pytest.mark.parametrize("name", sorted(R.LAYOUTS))
@pytest.mark.parametrize("size", SIZES + ["odd"])
def test_matches_reference(spark, data_root, name, size):
    base = f"{data_root}/{size}"
    want = duck(base).execute(R.reference(name)).fetchall()
    df = getattr(jobs, name)(spark, base)
    cols = [c.split()[0].strip('"') for c in R.LAYOUTS[name][1].split(",")]
    got = [tuple(r) for r in df.select(*cols).collect()]
    ok, msg = same_rows(got, want)
    assert ok, f"{name} on {size}: {msg}"
