"""The replenishment master report and the local-inventory-shipment (LIS) view.

One row per (asin, cluster) of the plan grid, joining the plan figures with
product details, business-report totals, LIS units and inbound shipments by
type, in the 45-column layout planners work with. Column names are snake_case
in the DataFrame; :data:`MASTER_HEADERS` gives the printed header of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.functions.formatting import percent_text
from souk.operators.dedupe import first_by
from souk.plans import replenishment as R


def lis_by_cluster(shipped_orders: DataFrame, pin_directory: DataFrame,
                   fc_directory: DataFrame) -> DataFrame:
    """Local versus total shipped units per (asin, buyer cluster).

    A unit is local when the fulfilment centre that shipped it belongs to the
    buyer's fulfilment cluster. Lines whose pin is unknown have no buyer
    cluster and are left out.
    """
    lines = R.lines_once(shipped_orders, "asin", "quantity", "shipment_to_postal_code", "fc_code")
    pins = R.pin_map(pin_directory).select("pin", F.col("fulfilment_cluster").alias("cluster"))
    fcs = R.fc_map(fc_directory).select(F.col("fc_code"), F.col("cluster_name").alias("fc_cluster"))
    j = (lines.withColumn("pin", C.pin("shipment_to_postal_code"))
         .join(pins, "pin", "inner")
         .join(fcs, "fc_code", "left"))
    qty = C.number("quantity")
    return (j.where(F.col("asin").isNotNull() & F.col("cluster").isNotNull())
            .groupBy("asin", "cluster")
            .agg(F.sum(F.when(F.col("fc_cluster") == F.col("cluster"), qty).otherwise(0.0))
                 .alias("lis_local_qty"),
                 F.sum(qty).alias("lis_total_qty")))


def business_totals(sales: DataFrame) -> DataFrame:
    """Business-report figures per ASIN from the cleaned daily sales table."""
    g = sales.groupBy("asin").agg(F.sum("pageviews").alias("page_views_total"),
                                  F.sum("units").alias("units_ordered"),
                                  F.sum("orders").alias("total_order_items"),
                                  F.sum("revenue").alias("ordered_product_sales"))
    pct = F.when(F.col("page_views_total") > 0,
                 F.col("total_order_items") / F.col("page_views_total") * 100).otherwise(0.0)
    return g.withColumn("conversion_pct", percent_text(pct))


PRODUCT_COLUMNS = ["sku", "hsn_code", "vendor_name", "product_status", "act_weight",
                   "volumetric_weight", "product_type", "product_size", "portfolio", "category",
                   "brand"]

# DataFrame column -> printed header of the master report, in report order.
MASTER_HEADERS = [
    ("bsr", "BSR"), ("asin", "ASIN"), ("cluster", "Ideal Cluster"), ("sku", "SKU"),
    ("hsn_code", "HSN CODE"), ("vendor_name", "VENDOR NAME"), ("product_status", "PRODUCTS STATUS"),
    ("act_weight", "ACT WEIGHT"), ("volumetric_weight", "VOLUMETRIC WEIGHT"),
    ("product_type", "PRODUCT TYPE"), ("product_size", "PRODUCT SIZE"), ("portfolio", "Portfolio"),
    ("category", "Category"), ("brand", "Brand"), ("zone", "Zone"), ("lis_cluster", "LIS_CLUSTER"),
    ("flex_qty", "Flex Qty"), ("national_doc", "National Doc"), ("drr", "DRR"),
    ("sales_qty", "Sales Qty"), ("stock_qty", "Stock Qty"), ("receiving_qty", "Receiving Qty"),
    ("transfer_qty", "Stock Transfer Qty"), ("shipment_qty", "Shipment Qty"), ("p0_qty", "P0"),
    ("p1_qty", "P1"), ("p2_qty", "P2"), ("stock_out_date", "Stock Out Date"),
    ("cover_alert", "Stock cover alert"), ("page_views_total", "Page Views - Total"),
    ("units_ordered", "Units Ordered"), ("total_order_items", "Total Order Items"),
    ("conversion_pct", "Conversion Pct"), ("ordered_product_sales", "Ordered Product Sales"),
    ("lis_local_qty", "LIS_LOCAL_QTY"), ("lis_total_qty", "LIS_TOTAL_QTY"),
    ("dfc_pending_qty", "DFC Appointment Pending Qty"),
    ("dfc_upcoming_qty", "DFC Upcoming Shipment Qty"), ("dfc_intransit_qty", "DFC Intransit Qty"),
    ("dfc_shipment_ids", "DFC Shipment ID"), ("dfc_next_arrival", "DFC Next Arrival Date"),
    ("ixd_pending_qty", "IXD Appointment Pending Qty"),
    ("ixd_upcoming_qty", "IXD Upcoming Shipment Qty"),
    ("ixd_receiving_intransit_qty", "IXD Receiving + Intransit Qty"),
    ("ixd_shipment_ids", "IXD Shipment ID"),
]


def master_report(rep: R.Replenishment, sales: DataFrame, flex: DataFrame | None = None) -> DataFrame:
    """The master report of a replenishment run.

    ``flex`` holds quantities planned by hand (asin, cluster, qty; the first line of a key counts).
    Without a cluster column they apply to all of an ASIN's clusters. What has none gets 0.
    """
    t = rep.t
    product = first_by(t.assortment.where(F.col("asin").isNotNull())
                       .select("asin", *PRODUCT_COLUMNS, "row_seq"), ["asin"]).drop("row_seq")
    ship = rep.summary.where((F.col("source") == "ship") & F.col("cluster").isNotNull())
    by_type = ship.groupBy("asin", "cluster").agg(
        *[F.max(F.when(F.col("type") == "DFC", F.col(c))).alias(f"dfc_{n}")
          for c, n in (("pending_qty", "pending_qty"), ("upcoming_qty", "upcoming_qty"),
                       ("intransit_qty", "intransit_qty"), ("details", "shipment_ids"),
                       ("dfc_next_arrival", "next_arrival"))],
        *[F.max(F.when(F.col("type") == "IXD", F.col(c))).alias(f"ixd_{n}")
          for c, n in (("pending_qty", "pending_qty"), ("upcoming_qty", "upcoming_qty"),
                       ("receiving_intransit_qty", "receiving_intransit_qty"),
                       ("details", "shipment_ids"))])
    lis = lis_by_cluster(t.shipped_orders, t.pin_directory, t.fc_directory)
    j = (rep.plan_detail.join(by_type, ["asin", "cluster"], "left")
         .join(lis, ["asin", "cluster"], "left")
         .join(product, "asin", "left")
         .join(business_totals(sales), "asin", "left"))
    if flex is not None:
        keys = [c for c in ("asin", "cluster") if c in flex.columns]
        planned = first_by(flex.select(*keys, C.number("qty").alias("flex_qty"), "row_seq"), keys).drop("row_seq")
        j = j.join(planned, keys, "left")
    else:
        j = j.withColumn("flex_qty", F.lit(0.0))
    zero = F.lit(0.0)
    fill = {c: zero for c in ("dfc_pending_qty", "dfc_upcoming_qty", "dfc_intransit_qty",
                              "ixd_pending_qty", "ixd_upcoming_qty", "ixd_receiving_intransit_qty",
                              "lis_local_qty", "lis_total_qty")}
    fill.update({c: F.lit("") for c in ("dfc_shipment_ids", "dfc_next_arrival", "ixd_shipment_ids",
                                        *PRODUCT_COLUMNS)})
    out = j.select(
        F.lit("").alias("bsr"), "asin", "cluster",
        *[F.coalesce(F.col(c), fill[c]).alias(c) for c in PRODUCT_COLUMNS],
        "zone", F.col("cluster").alias("lis_cluster"), F.coalesce("flex_qty", zero).alias("flex_qty"), "national_doc", "drr",
        "sales_qty", "stock_qty", "receiving_qty", "transfer_qty", "shipment_qty", "p0_qty",
        "p1_qty", "p2_qty", "stock_out_date", "cover_alert",
        F.coalesce("page_views_total", F.lit(0).cast("bigint")).alias("page_views_total"),
        F.coalesce("units_ordered", F.lit(0).cast("bigint")).alias("units_ordered"),
        F.coalesce("total_order_items", F.lit(0).cast("bigint")).alias("total_order_items"),
        F.coalesce("conversion_pct", F.lit("0.0%")).alias("conversion_pct"),
        F.coalesce(F.col("ordered_product_sales").cast("double"), zero).alias("ordered_product_sales"),
        *[F.coalesce(F.col(c), fill[c]).alias(c) for c in (
            "lis_local_qty", "lis_total_qty", "dfc_pending_qty", "dfc_upcoming_qty",
            "dfc_intransit_qty", "dfc_shipment_ids", "dfc_next_arrival", "ixd_pending_qty",
            "ixd_upcoming_qty", "ixd_receiving_intransit_qty", "ixd_shipment_ids")])
    return out.select(*[c for c, _ in MASTER_HEADERS])


# What each column of the master report means, written beside it.
MASTER_MEANINGS = {
    "bsr": "Best-seller rank; filled in by hand.",
    "asin": "Product (channel-A ASIN).",
    "cluster": "Warehouse cluster the row plans for.",
    "sku": "Seller's own product code.",
    "hsn_code": "Tax classification of the product.",
    "vendor_name": "Supplier of the product.",
    "product_status": "Whether the product is still sold.",
    "act_weight": "Weight of the packed product.",
    "volumetric_weight": "Weight that carriers charge for its volume.",
    "product_type": "Kind of product.",
    "product_size": "Size class for storage and transport.",
    "portfolio": "Portfolio the product belongs to.",
    "category": "Category of the product.",
    "brand": "Brand of the product.",
    "zone": "Zone of the cluster from the fulfilment-centre directory.",
    "lis_cluster": "Cluster under which local shipments are counted.",
    "flex_qty": "Extra units planned by hand.",
    "national_doc": "Days of cover over all clusters: stock divided by run rate.",
    "drr": "Daily run rate: units sold to the cluster per day.",
    "sales_qty": "Units sold to the cluster in the days the sales cover.",
    "stock_qty": "Sellable units in the cluster's fulfilment centres.",
    "receiving_qty": "Direct inbound units being received.",
    "transfer_qty": "Units on their way between warehouses.",
    "shipment_qty": "Direct inbound units pending, upcoming or in transit.",
    "p0_qty": "Units to send to cover the first planning horizon.",
    "p1_qty": "Further units to cover the second horizon.",
    "p2_qty": "Further units to cover the third horizon.",
    "stock_out_date": "Day on which stock is expected to run out.",
    "cover_alert": "Cover bucket, from under 30 to over 120 days.",
    "page_views_total": "Page views of the product in the business report.",
    "units_ordered": "Units ordered in the business report.",
    "total_order_items": "Order items in the business report.",
    "conversion_pct": "Order items per page view, in percent.",
    "ordered_product_sales": "Sales value in the business report.",
    "lis_local_qty": "Units shipped from the buyer's own cluster.",
    "lis_total_qty": "Units shipped to the cluster from anywhere.",
    "dfc_pending_qty": "Units sent directly that await an appointment.",
    "dfc_upcoming_qty": "Units sent directly with an appointment ahead.",
    "dfc_intransit_qty": "Units sent directly that are on the road.",
    "dfc_shipment_ids": "Direct shipments with their quantities.",
    "dfc_next_arrival": "Next day a direct shipment arrives.",
    "ixd_pending_qty": "Units sent through a cross-dock that await an appointment.",
    "ixd_upcoming_qty": "Units sent through a cross-dock with an appointment ahead.",
    "ixd_receiving_intransit_qty": "Units sent through a cross-dock that are on the road or being received.",
    "ixd_shipment_ids": "Cross-dock shipments with their quantities.",
}


# Column dictionary written beside the plan (column, meaning).
PLAN_DICTIONARY = [
    ("asin", "Product (channel-A ASIN)."),
    ("cluster", "Warehouse cluster the row plans for."),
    ("zone", "Zone of the cluster from the fulfilment-centre directory."),
    ("drr", "Daily run rate: units sold to the cluster divided by the days the sales cover."),
    ("stock_qty", "Sellable units in the cluster's fulfilment centres."),
    ("shipment_qty", "Direct inbound units still pending, upcoming or in transit."),
    ("receiving_qty", "Direct inbound units being received."),
    ("p0_qty", "Units to send to cover the first planning horizon (default 15 days)."),
    ("p1_qty", "Further units to cover the second horizon (default 30 days)."),
    ("p2_qty", "Further units to cover the third horizon (default 60 days)."),
    ("days_of_cover", "Stock divided by run rate; 999 when stock does not sell."),
    ("national_doc", "All-cluster stock divided by all-cluster run rate."),
    ("stock_out_date", "Expected day stock runs out, counting shipments that land in time."),
    ("cover_alert", "Cover bucket: <30, <45, Healthy, >60, >90 or >120 days."),
]
