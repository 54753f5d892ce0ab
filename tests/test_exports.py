"""Exported files with varying headers. Their contents are made up for these tests."""

from __future__ import annotations

import pytest

from souk.plans.replenishment import LargeTablesOnce, lines_once
from souk.sources.exports import Exports, read_exports
from souk.sources.tables import MissingColumns


def test_headers_vary(spark, tmp_path):
    (tmp_path / "a.csv").write_text('row_seq,ASIN,cluster,qty\n1,B1,"N, ""x""",4\n2,,"",\n')
    (tmp_path / "b.csv").write_text('Extra, Qty ,CLUSTER,Child ASIN,Row Seq\nx, 7 ,S,B2,3\n')
    (tmp_path / "c.csv").write_text('child asin,asin,cluster,qty,row_seq\nno,B3,S,1,4\n')
    got = read_exports(spark, str(tmp_path), "flex_quantity").orderBy("row_seq").collect()
    assert [tuple(r) for r in got] == [(1, "B1", 'N, "x"', "4"), (2, None, "", None), (3, "B2", "S", " 7 "), (4, "B3", "S", "1")]


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "good.csv").write_text("row_seq,asin,cluster,qty\n")
    (tmp_path / "bad.csv").write_text("row_seq,asin,qty\n1,B1,4\n")
    with pytest.raises(MissingColumns, match="bad.csv.*cluster"):
        read_exports(spark, str(tmp_path), "flex_quantity")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_exports_are_broadcast(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_seq,asin,cluster,qty\n1,B1,N,4\n")
    (tmp_path / "b.csv").write_text("asin,row_seq,cluster,qty\nB2,2,N,4\n")
    flex = read_exports(spark, str(tmp_path), "flex_quantity")
    large = spark.range(10).selectExpr("concat('B', id) asin").repartition(2).checkpoint()
    joined = large.join(flex, "asin", "left")
    assert "BroadcastHashJoin" in plan_text(joined) and joined.where("qty = 4").count() == 2


def test_order_lines_are_read_once(spark, tmp_path):
    names = "row_seq,amazon_order_id,asin,customer_shipment_date,quantity,shipment_to_postal_code,product_amount,shipping_amount,gift_amount,fc_code\n"
    (tmp_path / "shipped_orders").mkdir()
    (tmp_path / "shipped_orders" / "a.csv").write_text(names + '1,O1,B1,,2,"",3,,,F\n' * 2 + '2,O1,B1,,2,"",3,,,F\n')
    lines = lines_once(LargeTablesOnce(Exports(spark, str(tmp_path), ["shipped_orders"])).shipped_orders, "asin", "shipment_to_postal_code")
    assert sorted(map(tuple, lines.collect())) == [(1, "B1", ""), (2, "B1", "")]
    assert "Scan csv" not in plan_text(lines) and "Exchange" not in plan_text(lines)
