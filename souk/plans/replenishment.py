"""Warehouse replenishment: sales, stock and inbound shipments per ASIN and
cluster, the ASIN x cluster plan with P0/P1/P2 demand, days of cover and
expected stock-out dates.

Plan shape: every per-(asin, cluster) summary is an aggregate partitioned on
its key; the three summaries are folded into one fact row per key (one
shuffle) and joined once to the plan grid. Master data (pins, fulfilment
centres) is catalogue-sized: Spark broadcasts it when its size is under the
broadcast threshold, so the large order table is not shuffled for a lookup
(a larger directory falls back to a sort-merge join). The hot ASIN that holds
a large share of order lines only meets hash aggregates with map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.functions.formatting import percent_text
from souk.operators.dedupe import first_by
from souk.operators.materialize import materialize, written
from souk.plans import windows as W
from souk.sources.tables import ONCE

# Cross-dock (IXD) hubs: stock passes through them to other centres, so their
# inbound shipments are not counted as direct replenishment.
CROSS_DOCK_FCS = ("RQX1", "MWT4", "PLZ5", "PLZ3", "HGV1", "HGV2")

OPEN_STATUS_EXCLUDED = r"(?i)closed|\(blanks\)|status"
PENDING = ("Appointment Pending",)
UPCOMING = ("Upcoming",)
RECEIVING = ("Receiving",)
INTRANSIT = ("Intransit", "In Transit", "Inbound")


def lines_once(df: DataFrame, *cols: str) -> DataFrame:
    """Project ``cols`` (plus row_seq) and count a line read twice once.

    Copies share ``row_seq`` and all values, so a distinct over the projected
    columns is a hash aggregate with map-side combine (no sort, skew-safe).
    """
    lines = df.select("row_seq", *cols)
    return lines if ONCE in df.columns else lines.distinct()


class LargeTablesOnce:
    """The tables of a run that reads its large ones several times.

    Order lines and the business report are written as Parquet when first used, order lines without copies. Each step then
    reads only the columns it needs, and exported text is parsed once.
    """

    def __init__(self, tables):
        self._tables, self._written = tables, {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ("shipped_orders", "asin_daily"):
            return getattr(self._tables, name)
        if name not in self._written:
            rows = getattr(self._tables, name)
            self._written[name] = written(rows.distinct().withColumn(ONCE, F.lit(True)) if name == "shipped_orders" else rows, name)
        return self._written[name]


# ------------------------------------------------------------------ masters

def pin_map(pin_directory: DataFrame) -> DataFrame:
    """First line per normalised pin: fulfilment cluster, ideal cluster, zone."""
    pins = pin_directory.select(C.pin("pin_code").alias("pin"), "fulfilment_cluster",
                                "ideal_cluster", "zone", "row_seq")
    return first_by(pins.where(F.col("pin").isNotNull()), ["pin"]).drop("row_seq")


def fc_map(fc_directory: DataFrame) -> DataFrame:
    """First line per FC code: type, cluster and zone."""
    return first_by(fc_directory.where(F.col("fc_code").isNotNull()), ["fc_code"]).drop("row_seq")


def zone_of_cluster(fc_directory: DataFrame) -> DataFrame:
    """Zone of each cluster name from its first directory line."""
    rows = fc_directory.where(F.col("cluster_name").isNotNull()).select(
        F.col("cluster_name").alias("cluster"), "zone", "row_seq")
    return first_by(rows, ["cluster"]).drop("row_seq")


def master_sets(fc_directory: DataFrame, pin_directory: DataFrame,
                assortment: DataFrame) -> DataFrame:
    """Reference value lists used by validation and the plan, one row per (set, value)."""
    fc = fc_directory.where(F.col("fc_code").isNotNull())
    ixd = fc_directory.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in CROSS_DOCK_FCS])).alias("value"))
    amazon = fc.where(F.col("fc_type") == "AMAZON").select(F.col("fc_code").alias("value"))
    parts = [
        amazon.withColumn("set_name", F.lit("fc")),
        fc.where(F.col("fc_type") == "FLEX").select(F.col("fc_code").alias("value"))
        .withColumn("set_name", F.lit("flex")),
        ixd.withColumn("set_name", F.lit("ixd")),
        amazon.join(ixd, "value", "left_anti").withColumn("set_name", F.lit("local")),
        assortment.where(F.col("asin").isNotNull()).select(F.col("asin").alias("value"))
        .withColumn("set_name", F.lit("asin")),
        pin_directory.where(F.col("fulfilment_cluster").isNotNull())
        .select(F.col("fulfilment_cluster").alias("value")).withColumn("set_name", F.lit("cluster")),
        pin_directory.where(F.col("pin_code").isNotNull())
        .select(C.strip("pin_code").alias("value")).withColumn("set_name", F.lit("pincode")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("set_name", "value").distinct()


# ------------------------------------------------------------------ sales

def order_lines(shipped_orders: DataFrame, pins: DataFrame) -> DataFrame:
    """Order lines once each, with date, normalised pin, cluster and zone.

    Unknown pins, and pins without one, get cluster and zone 'N/A'. The pin map (one row per pin) is
    broadcast by size, so the order table is not shuffled for this lookup.
    """
    lines = lines_once(shipped_orders, "amazon_order_id", "asin", "customer_shipment_date",
                       "quantity", "shipment_to_postal_code", "product_amount",
                       "shipping_amount", "gift_amount")
    lines = lines.select(
        "row_seq", "asin", "amazon_order_id",
        C.iso_date_part("customer_shipment_date").alias("date"),
        C.pin("shipment_to_postal_code").alias("pin"),
        C.number("quantity").alias("qty"),
        (C.number("product_amount") + C.number("shipping_amount") + C.number("gift_amount"))
        .alias("amount"))
    p = pins.select("pin", F.col("fulfilment_cluster").alias("m_cluster"),
                    F.col("zone").alias("m_zone"))
    j = lines.join(p, "pin", "left")
    return j.select(
        "row_seq", "asin", "amazon_order_id", "date", "pin", "qty", "amount",
        F.coalesce("m_cluster", F.lit("N/A")).alias("cluster"), F.coalesce("m_zone", F.lit("N/A")).alias("zone"))


def sales_cluster_summary(shipped_orders: DataFrame, pin_directory: DataFrame) -> DataFrame:
    lines = order_lines(shipped_orders, pin_map(pin_directory))
    # earliest and latest day do not change when a line is read twice, so the
    # span reads only the date column of the raw lines (no de-duplication pass)
    day = C.iso_date_part("customer_shipment_date")
    span = shipped_orders.agg(F.greatest(F.lit(1), F.coalesce(F.datediff(F.max(day), F.min(day)),
                                                              F.lit(0))).cast("bigint").alias("span"))
    g = (lines.where(F.col("asin").isNotNull())
         .groupBy("asin", "cluster")
         .agg(F.sum("qty").alias("sales_qty"), F.sum("amount").alias("amount"),
              F.count_distinct("amazon_order_id").alias("unique_order_count"),
              F.count_distinct("pin").alias("unique_pincode_count"),
              F.min_by("zone", "row_seq").alias("demand_zone")))
    # the span is a one-row aggregate, so broadcasting it is bounded by construction
    out = g.crossJoin(F.broadcast(span))
    return out.select(
        "asin", "cluster", "sales_qty", F.col("span").alias("sales_day_count"),
        F.round(F.col("sales_qty") / F.col("span"), 2).alias("drr"),
        F.round("amount", 2).alias("total"),
        F.col("unique_order_count").cast("bigint").alias("unique_order_count"),
        F.col("unique_pincode_count").cast("bigint").alias("unique_pincode_count"),
        "demand_zone")


def ideal_cluster_map(shipped_orders: DataFrame, pin_directory: DataFrame) -> DataFrame:
    """First non-null ideal cluster per (asin, fulfilment cluster) over all matching pin lines."""
    lines = lines_once(shipped_orders, "asin", "shipment_to_postal_code").select(
        F.col("row_seq").alias("order_seq"), "asin", C.pin("shipment_to_postal_code").alias("pin"))
    pins = pin_directory.select(C.pin("pin_code").alias("pin"), "fulfilment_cluster",
                                "ideal_cluster", F.col("row_seq").alias("pin_seq"))
    j = lines.join(pins, "pin", "inner")
    order = F.struct(F.col("order_seq"), F.col("pin_seq"))
    return (j.groupBy("asin", "fulfilment_cluster")
            .agg(F.min_by("ideal_cluster", F.when(F.col("ideal_cluster").isNotNull(), order))
                 .alias("ideal_cluster")))


# ------------------------------------------------------------------ stock

def stock_by_cluster(fc_stock: DataFrame, fc_directory: DataFrame) -> DataFrame:
    lines = lines_once(fc_stock, "asin", "location", "disposition", "ending_warehouse_balance",
                       "in_transit_between_warehouses")
    sellable = lines.where(F.lower(C.strip("disposition")) == "sellable")
    fcs = fc_map(fc_directory).select(F.col("fc_code").alias("location"),
                                      F.col("cluster_name").alias("cluster"))
    j = sellable.join(fcs, "location", "inner")
    return (j.groupBy("asin", "cluster")
            .agg(F.sum(C.number("ending_warehouse_balance")).alias("stock_qty"),
                 F.sum(C.number("in_transit_between_warehouses")).alias("transfer_qty"))
            .orderBy("asin", "cluster"))


# ------------------------------------------------------------------ shipments

def fc_types(fc_directory: DataFrame) -> DataFrame:
    """Replenishment type per FC code: 'IXD' for cross-dock hubs, 'DFC' for other own centres."""
    fcs = fc_map(fc_directory)
    return fcs.select(
        "fc_code",
        F.when(F.col("fc_code").isin(*CROSS_DOCK_FCS), F.lit("IXD"))
        .when(F.col("fc_type") == "AMAZON", F.lit("DFC")).otherwise(F.lit("")).alias("fc_kind"))


def _in(c: Column, values) -> Column:
    return c.isin(*values)


def shipment_summary(inbound_shipments: DataFrame, fc_directory: DataFrame, as_of=None) -> DataFrame:
    """Open inbound quantities per (asin, cluster, type) with shipment list and next DFC arrival."""
    as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
    lines = lines_once(inbound_shipments, "shipment_id", "asin", "cluster", "fc", "status",
                       "final_qty", "appointment_date")
    open_lines = lines.where(F.col("status").isNotNull()
                             & ~F.col("status").rlike(OPEN_STATUS_EXCLUDED))
    kinds = fc_types(fc_directory)
    j = open_lines.withColumn("fc_t", C.strip("fc")).join(
        kinds, F.col("fc_t") == kinds.fc_code, "left")
    fc_t = F.col("fc_t")
    typ = (F.when(fc_t.isin(*CROSS_DOCK_FCS), F.lit("IXD"))
           .when(F.col("fc_kind") == "DFC", F.lit("DFC")).otherwise(F.lit("")))
    s = C.strip("status")
    qty = C.number("final_qty")
    appt_text = F.split(C.strip("appointment_date"), " ").getItem(0)
    # a line without shipment or appointment counts in the quantities, but adds no entry to the list
    detail = F.when((C.strip("shipment_id") != "") & (appt_text != ""),
                    F.concat(F.lit('"'), C.strip("shipment_id"), F.lit('":"'), appt_text, F.lit('"')))
    appt = F.try_to_date(appt_text, "yyyy-MM-dd")
    cluster = F.when(C.strip("cluster") == "", F.lit(None)).otherwise(F.col("cluster"))
    rows = j.select(
        "asin", cluster.alias("cluster"), typ.alias("type"), "row_seq", detail.alias("detail"),
        F.when(_in(s, PENDING), qty).otherwise(0.0).alias("pending"),
        F.when(_in(s, UPCOMING), qty).otherwise(0.0).alias("upcoming"),
        F.when(_in(s, RECEIVING + INTRANSIT), qty).otherwise(0.0).alias("recv_transit"),
        F.when(_in(s, RECEIVING), qty).otherwise(0.0).alias("receiving"),
        F.when(_in(s, INTRANSIT), qty).otherwise(0.0).alias("intransit"),
        F.when((typ == "DFC") & (appt >= F.lit(as_of)), appt).alias("dfc_arrival"))
    keys = ["asin", "cluster", "type"]
    # Quantities are summed per distinct shipment detail first, so a group gathers
    # only its distinct entries (the list it must print).
    figures = ["pending", "upcoming", "recv_transit", "receiving", "intransit"]
    by_detail = rows.groupBy(*keys, "detail").agg(
        F.min("row_seq").alias("first_seq"), F.min("dfc_arrival").alias("dfc_arrival"),
        *[F.sum(c).alias(c) for c in figures])
    out = by_detail.groupBy(*keys).agg(
        F.sum("pending").alias("pending_qty"), F.sum("upcoming").alias("upcoming_qty"),
        F.sum("recv_transit").alias("receiving_intransit_qty"),
        F.sum("receiving").alias("receiving_qty"), F.sum("intransit").alias("intransit_qty"),
        F.min("dfc_arrival").alias("next_dfc"),
        F.array_sort(F.collect_list(F.when(F.col("detail").isNotNull(), F.struct("first_seq", "detail")))).alias("d"))
    return out.select(
        *keys, "pending_qty", "upcoming_qty", "receiving_intransit_qty",
        "receiving_qty", "intransit_qty",
        F.concat(F.lit("["), F.array_join(F.transform("d", lambda x: x["detail"]), ", "),
                 F.lit("]")).alias("details"),
        F.coalesce(F.date_format("next_dfc", "yyyy-MM-dd"), F.lit("")).alias("dfc_next_arrival"))


# ------------------------------------------------------------------ plan

def _valid_cluster(c: Column) -> Column:
    t = F.lower(C.strip(c))
    return (c.isNotNull() & ~t.isin("", "nan", "none") & ~F.upper(c).contains("_SF")
            & (c != "N/A"))


def sku_cluster_grid(asins: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every ASIN paired with every valid cluster.

    The cluster list is a catalogue of a few dozen warehouse regions, read
    from the written summary, so Spark knows its size and broadcasts it: each
    ASIN partition expands locally and nothing is shuffled for the pairing.
    """
    a = asins.where(F.col("asin").isNotNull()).distinct()
    c = clusters.where(_valid_cluster(F.col("cluster"))).distinct()
    return a.crossJoin(c)


class Replenishment:
    """Summaries and plan built once per run from the raw tables."""

    def __init__(self, tables, as_of=None, p0: int = 15, p1: int = 30, p2: int = 60):
        self.t = tables
        self.as_of = W.as_date(as_of) or W.DEFAULT_AS_OF
        self.days = (p0, p1, p2)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def sales(self):
        return self._get("sales", lambda: sales_cluster_summary(self.t.shipped_orders,
                                                                self.t.pin_directory))

    @property
    def stock(self):
        return self._get("stock", lambda: stock_by_cluster(self.t.fc_stock, self.t.fc_directory))

    @property
    def shipments(self):
        return self._get("ship", lambda: shipment_summary(self.t.inbound_shipments,
                                                          self.t.fc_directory, self.as_of))

    @property
    def summary(self):
        """Sales, stock and shipment summaries stacked with a ``source`` tag, written once.

        The grid's ASIN and cluster lists, the plan figures and the arrival
        dates all read this one result, so each summary is computed once.
        """
        def build():
            n_d, n_s = F.lit(None).cast("double"), F.lit(None).cast("string")
            ship_cols = ["pending_qty", "upcoming_qty", "receiving_intransit_qty",
                         "receiving_qty", "intransit_qty"]

            def row(source, df, typ=n_s, **given):
                cols = {"drr": n_d, "sales_qty": n_d, "stock_qty": n_d, "transfer_qty": n_d,
                        **{c: n_d for c in ship_cols}, "details": n_s, "dfc_next_arrival": n_s}
                cols.update(given)
                return df.select(F.lit(source).alias("source"), "asin", "cluster",
                                 typ.alias("type"), *[v.alias(k) for k, v in cols.items()])

            sales = row("sales", self.sales, drr=F.col("drr"), sales_qty=F.col("sales_qty"))
            stock = row("stock", self.stock, stock_qty=F.col("stock_qty"),
                        transfer_qty=F.col("transfer_qty"))
            ship = row("ship", self.shipments, F.col("type"),
                       **{c: F.col(c) for c in ship_cols + ["details", "dfc_next_arrival"]})
            return materialize(sales.unionByName(stock).unionByName(ship))
        return self._get("summary", build)

    @property
    def grid(self):
        def build():
            t, s = self.t, self.summary
            asins = (s.select("asin")
                     .unionByName(t.asin_daily.select(C.key("child_asin").alias("asin")))
                     .unionByName(t.assortment.select("asin")))
            clusters = (s.select("cluster")
                        .unionByName(t.pin_directory.select(F.col("fulfilment_cluster").alias("cluster")))
                        .unionByName(t.pin_directory.select(F.col("ideal_cluster").alias("cluster")))
                        .unionByName(t.fc_directory.select(F.col("cluster_name").alias("cluster"))))
            return sku_cluster_grid(asins, clusters)
        return self._get("grid", build)

    @property
    def facts(self):
        """Sales, stock and DFC shipment figures folded into one row per (asin, cluster)."""
        def build():
            s = self.summary.where(F.col("cluster").isNotNull())
            dfc = (F.col("source") == "ship") & (F.col("type") == "DFC")
            return s.groupBy("asin", "cluster").agg(
                F.max("drr").alias("drr"), F.max("sales_qty").alias("sales_qty"),
                F.max("stock_qty").alias("stock_qty"), F.max("transfer_qty").alias("transfer_qty"),
                F.max(F.when(dfc, F.col("receiving_qty"))).alias("receiving_qty"),
                F.max(F.when(dfc, F.col("pending_qty") + F.col("upcoming_qty")
                             + F.col("intransit_qty"))).alias("shipment_qty"),
                F.min(F.when(dfc & (F.col("dfc_next_arrival") != ""),
                             F.to_date("dfc_next_arrival"))).alias("arrival"))
        return self._get("facts", build)

    @property
    def demand(self):
        """Grid rows with plan figures, P0/P1/P2 quantities, cover and next DFC arrival."""
        def build():
            p0, p1, p2 = self.days
            j = self.grid.join(self.facts, ["asin", "cluster"], "left")
            z = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
                 ("drr", "sales_qty", "stock_qty", "transfer_qty", "receiving_qty", "shipment_qty")]
            j = j.select("asin", "cluster", *z, "arrival")
            drr, stock = F.col("drr"), F.col("stock_qty")
            base = stock + F.col("receiving_qty") + F.col("transfer_qty") + F.col("shipment_qty")
            q0 = F.round(F.greatest(F.lit(0.0), drr * p0 - base), 2)
            j = j.withColumn("p0_qty", q0)
            q1 = F.round(F.greatest(F.lit(0.0), drr * p1 - base - F.col("p0_qty")), 2)
            j = j.withColumn("p1_qty", q1)
            q2 = F.round(F.greatest(F.lit(0.0), drr * p2 - base - F.col("p1_qty") - F.col("p0_qty")), 2)
            doc = (F.when(drr != 0, stock / drr).when(stock > 0, F.lit(999.0)).otherwise(F.lit(0.0)))
            return j.withColumn("p2_qty", q2).withColumn("days_of_cover", doc)
        return self._get("demand", build)

    @property
    def national(self):
        def build():
            g = self.demand.groupBy("asin").agg(F.sum("stock_qty").alias("national_stock"),
                                                exact_drr_sum(F.col("drr")).alias("national_drr"))
            return g.withColumn("national_doc", national_doc(F.col("national_stock"),
                                                             F.col("national_drr")))
        return self._get("national", build)

    @property
    def stockout(self):
        return self._get("stockout", lambda: self.demand.select(
            "asin", "cluster", *stockout_columns(self.as_of)))

    @property
    def plan_detail(self):
        """Demand rows with national cover, stock-out date, alert and zone.

        One reading of the demand rows: national cover is a window over the
        ASIN's cluster rows (a few dozen per ASIN), so no second aggregate is
        joined back."""
        def build():
            zones = zone_of_cluster(self.t.fc_directory)
            per_asin = Window.partitionBy("asin")
            d = self.demand.select(
                "*", national_doc(F.sum("stock_qty").over(per_asin),
                                  exact_drr_sum(F.col("drr"), per_asin)).alias("national_doc"),
                *stockout_columns(self.as_of))
            d = d.join(zones, "cluster", "left")
            return d.withColumn("zone", F.coalesce("zone", F.lit("")))
        return self._get("plan_detail", build)

    def write_plan(self) -> None:
        """Computes the plan rows now, for the plan and the master report to read."""
        self._memo["plan_detail"] = materialize(self.plan_detail)

    @property
    def plan(self):
        return self.plan_detail.select(
            "asin", "cluster", "zone", "drr", "stock_qty", "shipment_qty", "receiving_qty",
            "p0_qty", "p1_qty", "p2_qty", "days_of_cover", "national_doc", "stock_out_date",
            "cover_alert")


def exact_drr_sum(drr: Column, window=None) -> Column:
    """Sum of run rates (already rounded to 2 decimals) without float drift, as double."""
    total = F.sum(drr.cast("decimal(20,2)"))
    return (total if window is None else total.over(window)).cast("double")


def national_doc(stock: Column, drr: Column) -> Column:
    """All-cluster stock over all-cluster run rate, 2 decimals; 0 without sales."""
    return F.when(drr != 0, F.round(stock / drr, 2)).otherwise(F.lit(0.0))


COVER_BINS = [(30, "<30 Days"), (45, "<45 Days"), (60, "Healthy"), (90, ">60 Days"),
              (120, ">90 Days")]


def cover_alert(doc: Column) -> Column:
    """Left-closed cover buckets; 120 days and more is '>120 Days'."""
    out = None
    for edge, label in COVER_BINS:
        out = F.when(doc < edge, F.lit(label)) if out is None else out.when(doc < edge, F.lit(label))
    return out.otherwise(F.lit(">120 Days"))


def stockout_columns(as_of: dt.date) -> list[Column]:
    """Stock-out date (shipments count only if they land before stock runs out) and alert."""
    drr = F.col("drr")
    have = F.col("stock_qty") + F.col("receiving_qty")
    a = F.when(drr == 0, F.lit(999.0)).otherwise(have / drr)
    b = F.when(drr == 0, F.lit(999.0)).otherwise((have + F.col("shipment_qty")) / drr)
    arrival = F.col("arrival")
    # as_of + a days is later than the arrival date exactly when a exceeds the
    # (whole) number of days between as_of and the arrival
    use_b = arrival.isNotNull() & (a > F.datediff(arrival, F.lit(as_of)))
    days = F.when(use_b, b).otherwise(a)
    shift = F.bround(F.least(days, F.lit(998.0)), 0).cast("int")
    out_date = F.when(days >= 999, F.lit("Never")).otherwise(
        F.date_format(F.date_add(F.lit(as_of), shift), "yyyy-MM-dd"))
    return [out_date.alias("stock_out_date"), cover_alert(F.col("days_of_cover")).alias("cover_alert")]


def asin_conversion(sales: DataFrame, start=None, end=None) -> DataFrame:
    """Conversion per ASIN from the cleaned daily sales table, as '12.5%' text."""
    rows = sales
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(W.as_date(start)))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(W.as_date(end)))
    g = rows.groupBy("asin").agg(F.sum("pageviews").alias("pageviews"),
                                 F.sum("orders").alias("orders"))
    pct = F.when(F.col("pageviews") > 0, F.col("orders") / F.col("pageviews") * 100).otherwise(0.0)
    return g.select("asin", F.col("pageviews").cast("bigint"), F.col("orders").cast("bigint"),
                    percent_text(pct).alias("conversion_pct"))
