"""Validation of warehouse inputs against master data and recency rules.

Each report is checked in one pass: the master lists (FC codes, ASINs,
clusters, pins) are attached by left joins that Spark broadcasts while they are
under the broadcast threshold, every rule yields an optional error struct, and
``explode`` over the non-null ones
emits one error row per failed check per line. Lines read twice (same
``row_seq``) are checked once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.plans import windows as W
from souk.plans.replenishment import lines_once

ERROR_COLUMNS = ["report", "row", "column", "value", "message", "asin"]

SALES_DAYS = 120
LOADING_DAYS = 15
STOCK_DAYS = 5
CLOSED_EXACT = ("Closed", "STATUS", "(Blanks)")


class Masters:
    """Distinct master value lists, each as a one-column DataFrame named ``value``."""

    def __init__(self, fc_directory: DataFrame, pin_directory: DataFrame, assortment: DataFrame):
        fc = fc_directory.where(F.col("fc_code").isNotNull() & F.col("fc_type").isin("AMAZON", "FLEX"))
        self.fc_codes = fc.select(F.col("fc_code").alias("value")).distinct()
        self.asins = assortment.where(F.col("asin").isNotNull()) \
            .select(F.col("asin").alias("value")).distinct()
        self.clusters = pin_directory.where(F.col("fulfilment_cluster").isNotNull()) \
            .select(F.col("fulfilment_cluster").alias("value")).distinct()
        pins = pin_directory.where(F.col("pin_code").isNotNull()) \
            .select(C.strip("pin_code").try_cast("double").alias("value"))
        self.pin_numbers = pins.where(F.col("value").isNotNull()).distinct()


def _flag(df: DataFrame, on: Column, master: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: the value ``on`` is in ``master``."""
    m = master.withColumn(name, F.lit(True))
    out = df.withColumn("__k", on).join(m, F.col("__k") == m.value, "left").drop("value", "__k")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _error(cond: Column, column: str, value: Column, message: Column | str) -> Column:
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(cond, F.struct(F.lit(column).alias("column"), value.cast("string").alias("value"),
                                 msg.alias("message")))


def _emit(df: DataFrame, report: str, errors: list[Column]) -> DataFrame:
    # explode alone makes Spark filter by the array first, which works out every check once more
    found = df.select("row_seq", "asin", F.explode_outer(F.array(*errors)).alias("e")).where("e is not null")
    return found.select(F.lit(report).alias("report"), F.col("row_seq").alias("row"),
                        F.col("e.column").alias("column"), F.col("e.value").alias("value"),
                        F.col("e.message").alias("message"), "asin")


def validate_order_lines(shipped_orders: DataFrame, masters: Masters, as_of=None) -> DataFrame:
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    cutoff = as_of - dt.timedelta(days=SALES_DAYS)
    lines = lines_once(shipped_orders, "asin", "fc_code", "shipment_to_postal_code",
                       "customer_shipment_date")
    postal = F.col("shipment_to_postal_code")
    lines = lines.withColumn("pin_number", C.plain_number(C.strip(postal)))
    lines = _flag(lines, F.col("fc_code"), masters.fc_codes, "fc_ok")
    lines = _flag(lines, F.col("pin_number"), masters.pin_numbers, "pin_ok")
    lines = _flag(lines, F.col("asin"), masters.asins, "asin_ok")
    shipped = F.coalesce(C.iso_date_part("customer_shipment_date"),
                         C.date_of("customer_shipment_date", "dd/MM/yyyy"))
    has_pin = postal.isNotNull() & (C.strip(postal) != "")
    errors = [
        _error(F.col("fc_code").isNotNull() & ~F.col("fc_ok"), "FC CODE", F.col("fc_code"),
               "FC CODE not found in master"),
        _error(has_pin & F.col("pin_number").isNull(), "Shipment To Postal Code", postal,
               "Invalid Pincode format"),
        _error(has_pin & F.col("pin_number").isNotNull() & ~F.col("pin_ok"),
               "Shipment To Postal Code", postal, "Pincode not found in master"),
        _error(~F.col("asin_ok"), "ASIN", F.col("asin"), "ASIN not found in master"),
        _error(shipped < F.lit(cutoff), "Customer Shipment Date", F.col("customer_shipment_date"),
               f"Date is before Today - {SALES_DAYS} days ({cutoff.isoformat()})"),
    ]
    return _emit(lines, "sales", errors)


def validate_inbound_shipments(inbound_shipments: DataFrame, masters: Masters, as_of=None) -> DataFrame:
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    cutoff = as_of - dt.timedelta(days=LOADING_DAYS)
    lines = lines_once(inbound_shipments, "asin", "fc", "cluster", "status", "loading_date")
    lines = lines.where(F.col("status").isNotNull() & ~C.strip("status").isin(*CLOSED_EXACT))
    lines = _flag(lines, F.col("asin"), masters.asins, "asin_ok")
    lines = _flag(lines, F.col("fc"), masters.fc_codes, "fc_ok")
    lines = _flag(lines, F.col("cluster"), masters.clusters, "cluster_ok")
    loading = C.date_of("loading_date", "dd/MM/yyyy")
    cluster = F.col("cluster")
    errors = [
        _error(F.col("asin").isNotNull() & ~F.col("asin_ok"), "ASIN", F.col("asin"),
               "ASIN not found in master"),
        _error(F.col("fc").isNotNull() & ~F.col("fc_ok"), "FC", F.col("fc"),
               "FC CODE/FC not found in master"),
        _error(cluster.isNotNull() & (C.strip(cluster) != "") & ~F.col("cluster_ok"), "CLUSTER",
               cluster, "Cluster not found in master"),
        _error(loading < F.lit(cutoff), "LOADING DATE", F.col("loading_date"),
               f"Loading Date is before Today-{LOADING_DAYS} days ({cutoff.isoformat()}), "
               "flagged as too old"),
    ]
    return _emit(lines, "shipment", errors)


def validate_fc_stock(fc_stock: DataFrame, masters: Masters, as_of=None) -> DataFrame:
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    lo = as_of - dt.timedelta(days=STOCK_DAYS)
    lines = lines_once(fc_stock, "asin", "location", "snapshot_date")
    lines = _flag(lines, F.col("asin"), masters.asins, "asin_ok")
    lines = _flag(lines, F.col("location"), masters.fc_codes, "fc_ok")
    snap = C.date_of("snapshot_date", "MM/dd/yyyy")
    errors = [
        _error(F.col("asin").isNotNull() & ~F.col("asin_ok"), "ASIN", F.col("asin"),
               "ASIN not found in master"),
        _error(F.col("location").isNotNull() & ~F.col("fc_ok"), "Location", F.col("location"),
               "FC CODE/Location not found in master"),
        _error((snap < F.lit(lo)) | (snap > F.lit(as_of)), "Date", F.col("snapshot_date"),
               f"Date not in range Today-{STOCK_DAYS} to Today ({lo.isoformat()} to "
               f"{as_of.isoformat()})"),
    ]
    return _emit(lines, "stock", errors)


REPORTS = ("sales", "shipment", "stock")


def validation_summary(errors: DataFrame) -> DataFrame:
    """Error count per report (all three always present) plus a 'total' row."""
    counts = errors.groupBy("report").agg(F.count(F.lit(1)).alias("n"))
    spark = errors.sparkSession
    names = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(r).alias("report"))
                                                      for i, r in enumerate(REPORTS)])).alias("r")) \
        .select("r.*")
    per = names.join(counts, "report", "left").select(
        "i", "report", F.coalesce("n", F.lit(0)).cast("bigint").alias("errors"))
    total = per.agg(F.lit(len(REPORTS)).alias("i"), F.lit("total").alias("report"),
                    F.sum("errors").cast("bigint").alias("errors"))
    return per.unionByName(total).orderBy("i").drop("i")
