"""Upserts and streams end equal to the batch jobs over the same lines.

Streams read the table split into several files ordered by row_seq (one
file per micro-batch); a second run after a stop picks up files that arrived
meanwhile, including lines for old days.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from souk import jobs
from souk.operators.upsert import BatchedTable, TableStore
from souk.plans import ingest, marts, upload, validation
from souk.sources.tables import SCHEMAS, Tables, read_table
from souk.streaming import pipelines as P


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def split_files(spark, base, table, out, parts):
    """Write ``table`` as ``parts`` files cut by row_seq ranges (earliest lines first)."""
    df = read_table(spark, base, table)
    edges = df.approxQuantile("row_seq", [i / parts for i in range(1, parts)], 0.0)
    bucket = F.lit(0)
    for e in edges:
        bucket = bucket + F.when(F.col("row_seq") > e, 1).otherwise(0)
    tagged = df.withColumn("part", bucket)
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part{i}")
        tagged.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def move_in(src: str, dst: str):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dst, f"{os.path.basename(src)}-{f}"))


def test_upsert_twice_and_in_two_batches(spark, base, tmp_path):
    raw = Tables(spark, base).asin_daily
    cut = raw.approxQuantile("row_seq", [0.5], 0.0)[0]
    store = TableStore(spark, str(tmp_path / "store"))
    keys = ingest.KEYS["sales"]
    store.upsert("sales", 1, ingest.clean_asin_daily(raw.where(F.col("row_seq") <= cut), keep_seq=True), keys)
    second = ingest.clean_asin_daily(raw.where(F.col("row_seq") > cut), keep_seq=True)
    store.upsert("sales", 2, second, keys)
    again = store.upsert("sales", 2, second, keys)  # replaying batch 2 changes nothing
    cols = ["date", "asin", "pageviews", "units", "orders", "revenue"]
    want = rows(ingest.clean_asin_daily(raw), cols)
    ok, msg = same_rows(rows(again, cols), want)
    assert ok, msg


def test_stream_sales_ingest_with_restart(spark, base, tmp_path):
    parts = split_files(spark, base, "asin_daily", str(tmp_path / "split"), 4)
    arrive = str(tmp_path / "arrive")
    root = str(tmp_path / "state")
    for p in parts[:2]:
        move_in(p, arrive)
    P.sales_ingest(spark, arrive, root, max_files=1)
    for p in parts[2:]:
        move_in(p, arrive)
    out = P.sales_ingest(spark, arrive, root, max_files=1)   # resumes from the checkpoint
    cols = ["date", "asin", "pageviews", "units", "orders", "revenue"]
    ok, msg = same_rows(rows(jobs.edge(out), cols), rows(jobs.ingest_asin_daily(spark, base), cols))
    assert ok, msg


def test_stream_mart_refresh_and_trend(spark, base, tmp_path):
    arrive_s, arrive_p = str(tmp_path / "sales"), str(tmp_path / "spend")
    for p in split_files(spark, base, "asin_daily", str(tmp_path / "s"), 3):
        move_in(p, arrive_s)
    for p in split_files(spark, base, "asin_ad_spend", str(tmp_path / "p"), 3):
        move_in(p, arrive_p)
    mart, trend = P.mart_refresh(spark, arrive_s, arrive_p, base, str(tmp_path / "state"), max_files=1)
    cols = ["date", "asin", "revenue", "total_spend", "units", "pageviews"]
    want = marts.Marts(Tables(spark, base)).mart_a
    ok, msg = same_rows(rows(jobs.edge(mart), cols), rows(jobs.edge(want), cols))
    assert ok, msg
    daily = jobs.trend_daily(spark, base).where(F.col("az_revenue").isNotNull())
    want_t = daily.join(want.select("date").distinct(), "date").select(
        "date", "az_revenue", "az_spend", "az_pageviews", "az_orders")
    ok, msg = same_rows(rows(jobs.edge(trend), ["date", "revenue", "spend", "pageviews", "orders"]),
                        rows(want_t, want_t.columns))
    assert ok, msg


def test_stream_mart_has_few_files_a_day(spark, tmp_path):
    """Lines made up for this test: repeated ones, late ones, and ones without a product or day."""
    def put(table, name, lines):
        spark.createDataFrame(lines, SCHEMAS[table]).repartition(4).write.mode("append").parquet(str(tmp_path / name))
    put("listing_reports", "listing_reports.parquet", [(1, "A", "price", "B1", None, None, None, None, "10")])
    put("asin_daily", "sales", [(i, f"0{1 + i % 3}-06-2026.csv", f"B{i}", "5", "1", "10", "1") for i in range(60)] * 2
        + [(90, "01-06-2026.csv", None, "5", "1", "10", "1"), (91, None, "B1", "5", "1", "10", "1")])
    put("asin_ad_spend", "spend", [(1, "2026-06-04", "x", "SP", "B1", "3"), (2, None, "x", "SP", "B1", "3")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # small tables are written by several tasks, too
    for late in ([], [(99, "02-06-2026.csv", "B1", "5", "1", "30", "1")]):  # B1 has its first line on that day
        if late:
            put("asin_daily", "sales", late)
        _, trend = P.mart_refresh(spark, str(tmp_path / "sales"), str(tmp_path / "spend"), str(tmp_path), str(tmp_path / "state"))
        got = {r.date.day: (int(r.revenue), int(r.spend), r.orders) for r in trend.collect()}
        assert got == {1: (200, 0, 20), 2: (220 if late else 200, 0, 20), 3: (200, 0, 20), 4: (0, 3, 0)}
        assert all(len(list(day.glob("*.parquet"))) == 1 for day in (tmp_path / "state/mart_a").glob("date=*"))
    assert BatchedTable(spark, str(tmp_path / "state/sales"), ["date", "asin"], day="date").days(1) == [dt.date(2026, 6, 2)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_stream_quarantine(spark, base, tmp_path):
    arrive = str(tmp_path / "orders")
    for p in split_files(spark, base, "shipped_orders", str(tmp_path / "o"), 3):
        move_in(p, arrive)
    accepted, quarantine = P.order_line_quarantine(spark, arrive, base, str(tmp_path / "state"),
                                                   max_files=1)
    t = Tables(spark, base)
    want = validation.validate_order_lines(
        t.shipped_orders, validation.Masters(t.fc_directory, t.pin_directory, t.assortment))
    cols = ["report", "row", "column", "value", "message", "asin"]
    ok, msg = same_rows(rows(quarantine, cols), rows(want, cols))
    assert ok, msg
    failed = want.select("row").distinct().count()
    assert accepted.select("row_seq").distinct().count() + failed == \
        t.shipped_orders.select("row_seq").distinct().count()
    assert accepted.count() == accepted.select("row_seq").distinct().count()


def test_upload_batch_equals_unified_mart(spark, base, tmp_path):
    cols = ["channel", "date", "product_id", "revenue_net", "total_spend", "units"]
    root = str(tmp_path / "upload")
    first = rows(jobs.report_upload_batch(spark, base, root, batch=1), cols)
    second = rows(jobs.report_upload_batch(spark, base, root, batch=2), cols)  # same batch again
    want = rows(jobs.unified_mart(spark, base), cols)
    for got in (first, second):
        ok, msg = same_rows(got, want)
        assert ok, msg


def test_dashboard_on_stored_marts(spark, base, tmp_path):
    from souk.plans import dashboard as D
    root = str(tmp_path / "upload")
    jobs.report_upload_batch(spark, base, root, batch=1)
    stored = upload.stored_unified(TableStore(spark, root), 1)
    got = D.kpi_row(stored, "2026-04-01", "2026-04-30")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan
    want = jobs.kpi_row(spark, base, "2026-04-01", "2026-04-30")
    ok, msg = same_rows([tuple(got.first())], [tuple(want.first())])
    assert ok, msg


def test_batched_table(spark, base, tmp_path):
    """Batches in any division give the latest lines, repeats are harmless, and one day is read alone."""
    raw = Tables(spark, base).asin_daily
    cuts = raw.approxQuantile("row_seq", [0.2, 0.4, 0.6, 0.8], 0.0)
    table = BatchedTable(spark, str(tmp_path / "sales"), ingest.KEYS["sales"], day="date")
    schema = ingest.clean_asin_daily(raw, keep_seq=True).schema
    assert table.read(schema).collect() == []
    for batch, (low, high) in enumerate(zip([0, 0, *cuts], [0, *cuts, 1e18])):
        for _ in range(1 + batch % 2):
            table.upsert(batch, ingest.clean_asin_daily(raw.where((F.col("row_seq") > low) & (F.col("row_seq") <= high)), keep_seq=True))
    cols = ["date", "asin", "pageviews", "units", "orders", "revenue"]
    ok, msg = same_rows(rows(table.read(schema), cols), rows(ingest.clean_asin_daily(raw), cols))
    assert ok, msg
    assert len(table.folders()) <= 3
    day = table.read(schema).first().date
    one_day = table.read(schema, days=[day])
    assert {r.date for r in one_day.select("date").collect()} == {day}
    assert "PartitionFilters: []" not in one_day._jdf.queryExecution().executedPlan().toString()


def files_under(path) -> set[str]:
    return {str(p) for p in path.rglob("*.parquet")}


def test_a_batch_of_one_day_writes_one_day(spark, tmp_path):
    days = [dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(40)]
    frame = lambda lines: spark.createDataFrame(lines, "date date, asin string, units long, row_seq long")
    table = BatchedTable(spark, str(tmp_path), ["date", "asin"], day="date")
    table.upsert(1, frame([(d, a, 1, i) for i, d in enumerate(days) for a in "xyz"]))
    before = files_under(tmp_path)
    late = frame([(days[3], "x", 7, 1000)])
    table.upsert(2, late)
    new = files_under(tmp_path) - before
    assert len(new) == 1 and "date=2026-01-04" in new.pop()
    table.upsert(2, late)
    got = {(r.date, r.asin): r.units for r in table.read(late.schema).collect()}
    assert len(got) == 120 and {k for k, units in got.items() if units == 7} == {(days[3], "x")}
    assert all(r.units == 1 for r in table.read(late.schema, version=1).collect())


def test_gap_in_batches_and_unreadable_version_lose_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    line = lambda k, n: spark.createDataFrame([(k, n)], "k string, row_seq long")
    store.upsert("t", 1, line("a", 1), ["k"])
    assert {r.k for r in store.upsert("t", 7, line("b", 2), ["k"]).collect()} == {"a", "b"}
    for part in (tmp_path / "t").glob("merged=7-1/part-*"):
        part.write_bytes(b"broken for this test")
    for crc in (tmp_path / "t").glob("merged=7-1/.part-*"):
        crc.unlink()
    with pytest.raises(Exception):
        store.upsert("t", 8, line("c", 3), ["k"]).collect()


def test_readers_see_both_marts_of_one_version(spark, base, tmp_path, monkeypatch):
    """While a later batch is under way, and after it broke off, readers go on with the marts before."""
    root, seen = str(tmp_path / "upload"), []
    store = TableStore(spark, root)
    jobs.report_upload_batch(spark, base, root, batch=1)
    upload.run_upload_batch(Tables(spark, base), store, 2, progress=lambda _: seen.append(store.published()))
    assert set(seen[:-1]) == {1} and seen[-1] == store.published() == 2
    write = TableStore.write

    def broken(self, name, *args, **options):
        if name == "mart_b":
            raise OSError("broken for this test")
        return write(self, name, *args, **options)

    monkeypatch.setattr(TableStore, "write", broken)
    with pytest.raises(OSError):
        jobs.report_upload_batch(spark, base, root, batch=3)
    assert store.published() == 2 and upload.stored_unified(store).count() == upload.stored_unified(store, 1).count()


def test_order_lines_that_arrive_again_are_stored_once(spark, base, tmp_path):
    arrive, root = str(tmp_path / "orders"), str(tmp_path / "state")
    first, second = split_files(spark, base, "shipped_orders", str(tmp_path / "o"), 2)
    move_in(first, arrive)
    once, errors = (df.count() for df in P.order_line_quarantine(spark, arrive, base, root))
    os.rename(first, again := str(tmp_path / "again"))
    move_in(again, arrive)
    accepted, quarantine = P.order_line_quarantine(spark, arrive, base, root)
    assert (accepted.count(), quarantine.count()) == (once, errors)
    assert accepted.select("row_seq").distinct().count() == once
