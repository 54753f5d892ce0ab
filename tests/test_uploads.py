"""Loading of uploaded report files, and reports on campaigns and subcategories.

All file contents and figures are made up for these tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.functions import cleaning as C
from souk.operators.upsert import TableStore
from souk.plans import campaigns, dashboard, ingest, upload
from souk.sources import uploads
from souk.sources.tables import MissingColumns, read_table

LAYOUTS = [
    (1, "A sales", 0, "(Child) ASIN", True, "asin_daily", "child_asin"),
    (2, "A sales", 0, "Sales", True, "asin_daily", "ordered_product_sales"),
    (3, "B coupon", 2, "Number", True, "listing_reports", "product_id"),
    (4, "B coupon", 2, "Value", True, "listing_reports", "amount"),
]
FILES = [
    (1, "01-02-2026.csv", "A sales", "Sales,Title,(Child) ASIN\r\n\"1,200.50\",\"Shelf\r\n\"\"wide\"\", oak\",B01\r\n\r\n7,x\r\n".encode()),
    (2, "01-02-2026 (1).csv", "A sales", b"\xef\xbb\xbf(Child) ASIN,Sales,x,y\nB01,\xe2\x82\xb95,9,9"),
    (3, "coupons.csv", "B coupon", "Start,\"1\nEnd,2\nNumber,Value,Title\nF01,25,Décor\n".encode("iso-8859-1")),
    (4, "coupons.csv", "B coupon", b"Number,Value\nF01,25\n"),
    (5, "02-02-2026.csv", "A sales", b""),
    (6, "03-02-2026.csv", "A sales", None),
    (7, "04-02-2026.csv", "A sales", b"(Child) ASIN,Sale\nB01,5\n"),
    (8, "Report.csv", "A sales", b"(Child) ASIN,Sales\nB01,5\n"),
    (9, "x.csv", "C stock", b"a,b\n1,2\n"),
    (10, "05-02-2026.csv", "A sales", b"(Child) ASIN,Sales\nB01,5\nB02,6,7\n"),
    (11, "06-02-2026.csv", "A sales", b"(Child) ASIN,Sales\nB01,5\nB02,\"6\n"),
]


@pytest.fixture(scope="module")
def uploaded(spark):
    return (spark.createDataFrame(FILES, "file_id long, file_name string, report string, content binary"),
            spark.createDataFrame(LAYOUTS, "layout_id long, report string, preamble_lines long, header string, required boolean, "
                                           "table_name string, column_name string"))


@pytest.fixture(scope="module")
def lines(uploaded):
    return uploads.parse_files(*uploaded)


def test_each_file_is_checked(uploaded):
    got = {r.file_id: (r.readable, r.encoding, r.preamble_lines, r.data_lines, r.error) for r in uploads.check_files(*uploaded).collect()}
    assert got == {
        1: (True, "UTF-8", 0, 2, None), 2: (True, "UTF-8", 0, 1, None), 3: (True, "ISO-8859-1", 2, 1, None),
        4: (True, "UTF-8", 2, 0, "File is empty or unreadable"), 5: (False, None, 0, 0, "File is empty or unreadable"),
        6: (False, None, 0, 0, "File is empty or unreadable"), 7: (True, "UTF-8", 0, 0, "Missing required columns: Sales"),
        8: (True, None, 0, 0, "File name does not begin with a date"), 9: (True, "UTF-8", None, 0, "Unknown report type"),
        10: (True, "UTF-8", 0, 0, "More cells than columns in a line"), 11: (True, "UTF-8", 0, 0, "File ends inside quotes")}


def test_bad_files_are_rejected_whole(lines):
    errors = {r.file_id: r.error for r in lines.where("error is not null").collect()}
    assert errors == {4: "File is empty or unreadable", 5: "File is empty or unreadable", 6: "File is empty or unreadable",
                      7: "Missing required columns: Sales", 8: "File name does not begin with a date", 9: "Unknown report type",
                      10: "More cells than columns in a line", 11: "File ends inside quotes"}


def test_lines_of_good_files(lines):
    tables = uploads.as_report_tables(lines)
    sales = tables.asin_daily.orderBy("row_seq").select("file_name", "child_asin", "ordered_product_sales", "units_ordered").collect()
    assert [tuple(r) for r in sales] == [("01-02-2026.csv", "B01", "1,200.50", ""), ("01-02-2026.csv", "", "7", ""),
                                         ("01-02-2026 (1).csv", "B01", "₹5", "")]
    assert [tuple(r) for r in tables.listing_reports.select("channel", "report", "product_id", "amount").collect()] == [("B", "coupon", "F01", "25")]
    kept = ingest.clean_asin_daily(tables.asin_daily).collect()
    assert [(r.date, r.asin, r.revenue) for r in kept] == [(dt.date(2026, 2, 1), "B01", Decimal("5.0000"))]


def test_good_files_end_in_the_mart(spark, uploaded, tmp_path):
    for name, table in zip(("report_files", "report_layouts"), uploaded):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.load_report_files(spark, str(tmp_path), store_root=str(tmp_path / "store")).collect()
    assert [(r.channel, r.date, r.product_id, r.revenue_net) for r in got] == [("A", dt.date(2026, 2, 1), "B01", 5.0)]
    rejected = spark.read.parquet(str(tmp_path / "store" / "rejected_files" / "batch=1")).collect()
    assert sorted(r.file_id for r in rejected) == [4, 5, 6, 7, 8, 9, 10, 11]


def test_tenants_are_kept_apart(spark, uploaded, tmp_path):
    """Made-up accounts: user 3 works for user 1, user 2 for itself. Both tenants sell B01 on the same day."""
    users = spark.createDataFrame([(1, None), (2, None), (3, 1)], "user_id long, created_by long")
    named = lambda rows: spark.createDataFrame([(i, name, "A sales", text.encode(), user) for i, name, text, user in rows],
                                               "file_id long, file_name string, report string, content binary, user_id long")
    first = named([(1, "01-02-2026.csv", "(Child) ASIN,Sales\nB01,5\nB02,6\n", 1), (2, "01-02-2026.csv", "(Child) ASIN,Sales\nB01,7\n", 2),
                   (3, "01-02-2026.csv", "(Child) ASIN,Sales\nB02,8\n", 3), (4, "x.csv", "(Child) ASIN,Sales\nB01,9\n", 3),
                   (5, "01-02-2026.csv", "(Child) ASIN,Sales\nB01,9\n", None)])
    root = str(tmp_path / "store")
    load = lambda files, batch: sorted((r.tenant_id, r.product_id, r.revenue_net) for r in jobs.load_tenant_files(
        spark, files, uploaded[1], users, root, batch).collect())
    assert load(first, 1) == [(1, "B01", 5.0), (1, "B02", 8.0), (2, "B01", 7.0)]
    rejected = spark.read.parquet(f"{root}/rejected_files/batch=1").collect()
    assert {(r.file_id, r.tenant_id, r.error) for r in rejected} == {(4, 1, "File name does not begin with a date"), (5, None, "File belongs to nobody")}
    assert load(named([(6, "01-02-2026.csv", "(Child) ASIN,Sales\nB01,1\n", 2)]), 2) == [(1, "B01", 5.0), (1, "B02", 8.0), (2, "B01", 1.0)]

    seen = {user: upload.stored_unified(TableStore(spark, root), platform="A", users=users, user_id=user) for user in (1, 2, 3, 4)}
    rows = {user: sorted((r.product_id, float(r.revenue_net)) for r in found.collect()) for user, found in seen.items()}
    assert rows == {1: [("B01", 5.0), ("B02", 8.0)], 2: [("B01", 1.0)], 3: [("B01", 5.0), ("B02", 8.0)], 4: []}
    assert "dynamicpruning" in seen[3]._jdf.queryExecution().executedPlan().toString()  # other tenants' folders are left out


def test_cuts_between_lines():
    """Made-up texts of few signs meet every state of quotes; pieces hold the same lines as the whole."""
    draw = random.Random(4)
    for _ in range(20_000):
        text = "".join(draw.choices('a",\n\r"é', k=draw.randint(0, 25))).encode()
        parts = uploads.pieces(memoryview(text), draw.choice([1, 3, 8]))
        try:
            list(csv.reader(io.StringIO(text.decode(), newline=""), strict=True))
        except csv.Error as error:
            if "end of data" in str(error):
                assert parts is None
        if parts is not None:
            parts = list(parts)
            assert b"".join(bytes(part) for _, part in parts) == text
            assert [row for _, part in parts for row in uploads.csv_lines(bytes(part), "utf-8")] == list(uploads.csv_lines(text, "utf-8"))


def test_a_large_file_is_parsed_in_pieces(spark, uploaded):
    """A made-up file with quoted line breaks gives the same lines whole and in pieces, and the pieces are dealt out."""
    content = "(Child) ASIN,Note,Sales\n" + "".join(f'B{i},"a, ""b""\n\nB{i},,9\n",{i}\n' for i in range(20_000))
    files = spark.createDataFrame([(1, "01-02-2026.csv", "A sales", content.encode())], "file_id long, file_name string, report string, content binary")
    lines = uploads.parse_files(files, uploaded[1], piece_bytes=20_000)
    assert lines.where("line is not null").select(F.spark_partition_id()).distinct().count() > 1
    sales = uploads.as_report_tables(lines).asin_daily.orderBy("row_seq").select("child_asin", "ordered_product_sales").collect()
    assert [tuple(r) for r in sales] == [(f"B{i}", str(i)) for i in range(20_000)]


def test_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "2026-01-01")], "row_seq long, report_date string").write.parquet(str(tmp_path / "asin_ad_spend.parquet"))
    with pytest.raises(MissingColumns, match="spend"):
        read_table(spark, str(tmp_path), "asin_ad_spend")


def test_large_amounts_are_kept(spark):
    assert spark.range(1).select(C.money(F.lit("₹123,456,789,012,345,678.25")).alias("m")).first().m == Decimal("123456789012345678.25")


def test_campaign_performance(spark):
    day = dt.date(2026, 3, 1)
    mapped = spark.createDataFrame([("c1", "f1", day, ""), ("c1", "f1", None, "Spring"), ("c1", "f2", dt.date(2026, 3, 2), "Spring"), ("c2", "f1", day, "")],
                                   "campaign_id string, fsn_id string, date date, campaign_name string")
    spend = spark.createDataFrame([("c1", "f1", 10.0), ("c1", "f3", 4.0), ("c3", "f1", 1.0)], "campaign_id string, fsn_id string, ad_spend double")
    traffic = spark.createDataFrame([("f1", day, 3, 100.0), ("f2", day, 9, 900.0)], "fsn string, date date, units long, revenue double")
    got = {r.campaign_id: tuple(r)[1:] for r in campaigns.campaign_performance(mapped, spend, traffic).collect()}
    assert got == {"c1": ("Spring", 3, day, dt.date(2026, 3, 2), 3, 14.0, 100.0, pytest.approx(5.0)),
                   "c2": ("", 1, day, day, 3, 0.0, 100.0, 0.0), "c3": ("", 1, None, None, 0, 1.0, 0.0, 0.0)}


def test_growth_opportunities(spark):
    june, may = dt.date(2026, 6, 5), dt.date(2026, 5, 5)
    rows = [(june, "Pots", 30, 10.0), (may, "Pots", 20, 99.0), (june, "Pans", 90, 500.0), (may, "Pans", 10, 1.0),
            (june, None, 5, 1.0), (june, "", 5, 1.0), (may, "", 4, 0.0), (june, "New", 7, 1.0), (may, "Gone", 7, 1.0)]
    unified = spark.createDataFrame(rows, "date date, subcategory string, pageviews long, revenue_net double")
    assert [tuple(r) for r in dashboard.growth_opportunities(unified, "2026-06-30").collect()] == [
        ("Unknown", 10, 4, 150.0, 2.0), ("Pots", 30, 20, 50.0, 10.0)]
