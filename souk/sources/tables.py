"""Readers for the raw marketplace report tables.

Every report cell is kept as the text found in the file; only ``row_seq`` (the
upload-then-line order that decides "last wins" and "first wins") is typed.
Schemas are declared, never inferred, so a file with a drifting header cannot
change a column type silently, and Spark prunes unread columns at the scan. A
table that lacks a declared column is rejected, as its cells would read as blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _report(*cols: str) -> StructType:
    return StructType([StructField("row_seq", LongType())]
                      + [StructField(c, StringType()) for c in cols])


SCHEMAS: dict[str, StructType] = {
    "asin_daily": _report("file_name", "child_asin", "page_views_total", "units_ordered",
                          "ordered_product_sales", "total_order_items"),
    "asin_ad_spend": _report("report_date", "ad_account", "ad_type", "asin", "spend"),
    "fsn_traffic": _report("listing_id", "sku_id", "vertical", "impression_date",
                           "product_clicks", "sales", "revenue"),
    "campaign_rows": _report("report", "campaign_id", "campaign_name", "report_date",
                             "fsn_id", "ad_spend"),
    "invoice_lines": _report("sheet", "order_id", "order_item_id", "fsn", "item_quantity",
                             "taxable_value", "invoice_amount"),
    "shipped_orders": _report("amazon_order_id", "asin", "customer_shipment_date", "quantity",
                              "shipment_to_postal_code", "product_amount", "shipping_amount",
                              "gift_amount", "fc_code"),
    "fc_stock": _report("snapshot_date", "asin", "location", "disposition",
                        "ending_warehouse_balance", "in_transit_between_warehouses"),
    "inbound_shipments": _report("shipment_id", "asin", "cluster", "fc", "status", "final_qty",
                                 "appointment_date", "loading_date"),
    "listing_reports": _report("channel", "report", "product_id", "sku", "portfolio",
                               "category", "subcategory", "amount"),
    "assortment": _report("asin", "sku", "hsn_code", "vendor_name", "product_status",
                          "act_weight", "volumetric_weight", "product_type", "product_size",
                          "portfolio", "category", "brand"),
    "fc_directory": _report("fc_code", "fc_type", "cluster_name", "zone"),
    "flex_quantity": _report("asin", "cluster", "qty"),
    "planning_sheet": _report("particular", "value"),
    "pin_directory": _report("pin_code", "fulfilment_cluster", "ideal_cluster", "zone"),
}


#: Report tables and marts of several tenants have this column. It belongs to every key, so tenants' lines never meet.
TENANT = "tenant_id"


def tenant(df: DataFrame) -> list[str]:
    """The tenant column, if ``df`` has one."""
    return [TENANT] if TENANT in df.columns else []


#: Lines with this column have no copies among them, so nobody needs to look for copies again.
ONCE = "read_once"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """A report lacks columns its cleaning needs."""


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one report table stored as ``<base>/<name>.parquet``; raises MissingColumns.

    The check reads the footer of one file, no data.
    """
    found = spark.read.parquet(table_path(base, name)).columns
    missing = [c for c in SCHEMAS[name].names if c not in found]
    if missing:
        raise MissingColumns(f"{name}: missing required columns {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).asin_daily`` reads on first use.

    Reading only builds a plan, so unused tables cost nothing; repeated access
    returns the same DataFrame so Spark can reuse identical scans.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
