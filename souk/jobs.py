"""Runnable jobs: each takes a session and the folder holding the report
tables (``<base>/<table>.parquet``) and returns the result DataFrame.

Parameters default to the dashboard's defaults (whole history, as-of date
2026-06-30); pass them as keywords to answer other questions. Money stays an
exact decimal inside the plans and is cast to double only here, at the edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from souk.plans import dashboard as D
from souk.plans import marts as M
from souk.plans import windows as W
from souk.sources.tables import Tables


def edge(df: DataFrame) -> DataFrame:
    """Cast exact decimal columns to double for consumers."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name)
                       if isinstance(f.dataType, DecimalType) else F.col(f.name)
                       for f in df.schema.fields])


def tables(spark: SparkSession, base):
    """The report tables of a folder; tables that were opened otherwise are taken as they are."""
    return Tables(spark, base) if isinstance(base, str) else base


def marts(spark: SparkSession, base) -> M.Marts:
    return M.Marts(tables(spark, base))


# ---------------------------------------------------------------- ingest

def _ingest(spark, base, table: str, store_root: str | None, batch: int) -> DataFrame:
    """Upserts the raw lines of one report into its stored table and returns that table."""
    from souk.plans import upload
    stored = upload.ingest_report(tables(spark, base), _store(spark, store_root), table, batch)
    return edge(stored.drop("row_seq"))


def _store(spark, root: str | None):
    """The table store under ``root``, or a new one under the shared checkpoint folder."""
    from souk.operators.upsert import TableStore
    return TableStore(spark, root or work_root(spark, "tables"))


def ingest_asin_daily(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-A daily sales per day and ASIN, with this batch upserted."""
    return _ingest(spark, base, "sales", store_root, batch)


def ingest_asin_ad_spend(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-A ad spend per day, ASIN, account and ad type, with this batch upserted."""
    return _ingest(spark, base, "spend", store_root, batch)


def ingest_category_map(spark, base, store_root: str | None = None, batch: int = 1):
    """Product categories of both channels, with this batch upserted."""
    return _ingest(spark, base, "category", store_root, batch)


def ingest_price_list(spark, base, store_root: str | None = None, batch: int = 1):
    """Product prices of both channels, with this batch upserted."""
    return _ingest(spark, base, "price", store_root, batch)


def ingest_coupons(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-B coupon values per FSN, with this batch upserted."""
    return _ingest(spark, base, "coupons", store_root, batch)


def ingest_fsn_traffic(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-B search traffic per FSN and day, with this batch upserted."""
    return _ingest(spark, base, "traffic", store_root, batch)


def ingest_campaign_map(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-B campaigns and the products they advertise, with this batch upserted."""
    return _ingest(spark, base, "campaign_map", store_root, batch)


def ingest_campaign_spend(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-B ad spend per campaign and FSN, with this batch upserted."""
    return _ingest(spark, base, "campaign_spend", store_root, batch)


def ingest_invoices(spark, base, store_root: str | None = None, batch: int = 1):
    """Channel-B invoices per order item, with this batch upserted."""
    return _ingest(spark, base, "invoices", store_root, batch)


# ---------------------------------------------------------------- marts

def build_mart_a(spark, base, store_root: str | None = None, batch: int = 1):
    """Replaces the channel-A mart, one row per day and ASIN, and returns what is stored."""
    return edge(_store(spark, store_root).write("mart_a", batch, marts(spark, base).mart_a))


def build_mart_b(spark, base, store_root: str | None = None, batch: int = 1):
    """Replaces the channel-B mart, one row per day and FSN, and returns what is stored."""
    return edge(_store(spark, store_root).write("mart_b", batch, marts(spark, base).mart_b))


def fsn_spend_chain(spark, base):
    m = marts(spark, base)
    return edge(M.fsn_spend_chain(m.campaign_map, m.campaign_spend))


def fsn_invoice_totals(spark, base):
    return edge(M.fsn_invoice_totals(marts(spark, base).invoices))


def campaign_performance(spark, base):
    """Spend, products, sales and return on ad spend of every channel-B campaign."""
    from souk.plans import campaigns
    m = marts(spark, base)
    return campaigns.campaign_performance(m.campaign_map, m.campaign_spend, m.traffic)


def fsn_costs_by_day(spark, base):
    """Channel-B ad spend and invoices divided over each FSN's days, so that sums over dates count them once."""
    from souk.plans import fsn_costs
    m = marts(spark, base)
    return fsn_costs.fsn_costs_by_day(m.traffic, m.campaign_spend, m.invoices)


def period_rollups(spark, base, out: str | None = None):
    """Totals per day, month and year, stored under ``out``; later runs rewrite only periods that changed."""
    from souk.plans.rollups import Rollups
    totals = Rollups(spark, out or work_root(spark, "rollups"))
    totals.update(marts(spark, base).unified())
    return edge(totals.read())


def coupon_mismatches(spark, base):
    m = marts(spark, base)
    j = m.coupons.join(M.fsn_invoice_totals(m.invoices), "fsn", "inner")
    total = F.col("coupon_value") * F.col("item_quantity")
    out = (j.select("fsn", "coupon_value", "item_quantity", total.alias("coupon_total"),
                    "invoice_amount")
           .where(M.coupon_check(F.col("coupon_total"), F.col("invoice_amount")))
           .withColumn("difference", F.col("coupon_total") - F.col("invoice_amount")))
    return edge(out)


def unified_mart(spark, base, platform: str | None = None):
    return edge(marts(spark, base).unified(platform))


# ---------------------------------------------------------------- dashboard

def _win(as_of=None, preset=None, start=None, end=None, compare_start=None, compare_end=None):
    return W.resolve(as_of, preset, start, end, compare_start, compare_end)


def sku_table(spark, base, start=None, end=None):
    return D.present_sku_table(D.sku_table(marts(spark, base).unified(), start, end))


def kpi_row(spark, base, start=None, end=None):
    return D.kpi_row(marts(spark, base).unified(), start, end)


def kpi_growth(spark, base, as_of=None):
    return D.kpi_growth(marts(spark, base).unified(), as_of)


def period_comparison(spark, base, **window):
    return D.period_comparison(marts(spark, base).unified(), _win(**window))


def platform_split(spark, base, **window):
    return D.platform_split(marts(spark, base).unified(), _win(**window))


def trend_daily(spark, base, start=None, end=None):
    return D.trend_daily(marts(spark, base).unified(), start, end)


def trend_bucketed(spark, base, n: int = 7, start=None, end=None):
    return D.trend_bucketed(marts(spark, base).unified(), n, start, end)


def portfolio_units_top10(spark, base, start=None, end=None):
    return D.portfolio_units_top10(marts(spark, base).unified(), start, end)


def ad_type_split(spark, base, start=None, end=None):
    return D.ad_type_split(marts(spark, base).unified(), start, end)


def month_forecast_series(spark, base, as_of=None, start=None, end=None):
    return D.month_forecast_series(marts(spark, base).unified(), as_of, start, end)


def profit_waterfall(spark, base, start=None, end=None):
    return D.profit_waterfall(marts(spark, base).unified(), start, end)


def priority_actions(spark, base, **window):
    return D.priority_actions(marts(spark, base).unified(), _win(**window))


def marketing_card(spark, base, **window):
    as_of = window.get("as_of")
    return D.marketing_card(marts(spark, base).unified(), _win(**window), as_of)


def filter_values(spark, base, platform: str | None = None):
    m = marts(spark, base)
    return D.filter_values(m.mart_a, m.mart_b, platform)


def entity_filtered_kpis(spark, base, window: dict | None = None, **filters):
    return D.entity_filtered_kpis(marts(spark, base).unified(), _win(**(window or {})), **filters)


def formatted_kpis(spark, base, **window):
    return D.formatted_kpis(marts(spark, base).unified(), _win(**window))


def category_performance(spark, base, **window):
    return D.category_performance(marts(spark, base).unified(), _win(**window))


def portfolio_performance(spark, base, **window):
    return D.portfolio_performance(marts(spark, base).unified(), _win(**window))


def top_products(spark, base, k: int = 5, **window):
    return D.top_products(marts(spark, base).unified(), _win(**window), k)


def top_products_full(spark, base, **window):
    return top_products(spark, base, k=100, **window)


def declining_products(spark, base, k: int = 5, **window):
    return D.declining_products(marts(spark, base).unified(), _win(**window), k,
                                window.get("as_of"))


def inventory_status(spark, base, **window):
    return D.inventory_status(marts(spark, base).unified(), _win(**window))


def inventory_summary(spark, base, **window):
    return D.inventory_summary(marts(spark, base).unified(), _win(**window))


def inventory_position(spark, base, **window):
    return D.inventory_position(marts(spark, base).unified(), _win(**window))


def growth_opportunities(spark, base, as_of=None):
    """Subcategories to expand: more page views than last month, revenue below average."""
    return D.growth_opportunities(marts(spark, base).unified(), as_of)


def business_health_score(spark, base, **window):
    return D.business_health_score(marts(spark, base).unified(), _win(**window))


def average_order_value(spark, base, start=None, end=None):
    return D.average_order_value(marts(spark, base).unified(), start, end)


def documented_stock_flags(spark, base, start=None, end=None):
    return D.documented_stock_flags(marts(spark, base).unified(), start, end)


def documented_days_of_cover(spark, base, start=None, end=None):
    return D.documented_days_of_cover(marts(spark, base).unified(), start, end)


# ---------------------------------------------------------------- exports

def _exported(table: DataFrame, out: str) -> DataFrame:
    """Writes ``table`` with the metric annexure beside it, and returns it."""
    from souk.operators import sinks
    from souk.operators.materialize import materialize
    from souk.plans import export as X
    table = materialize(table)
    sinks.write_export(table, out, X.annexure(table.sparkSession), "annexure")
    return table


def sku_export(spark, base, out: str | None = None, window: dict | None = None, **filters):
    """The per-product table of both channels, written as CSV under ``out`` with its metric annexure."""
    from souk.plans import export as X
    table = X.sku_export(marts(spark, base).unified(), _win(**(window or {})), **filters)
    return _exported(table, out or work_root(spark, "sku-export"))


def monthly_sku_report(spark, base, month: str = "2026-03", out: str | None = None):
    """The monthly channel-A report, written as CSV under ``out`` with its metric annexure."""
    from souk.plans import export as X
    t = tables(spark, base)
    table = X.monthly_sku_report(t.asin_daily, t.asin_ad_spend, t.listing_reports, month)
    return _exported(table, out or work_root(spark, "monthly-report"))


def asin_conversion(spark, base, start=None, end=None):
    from souk.plans import replenishment as R
    return R.asin_conversion(marts(spark, base).sales, start, end)


# ---------------------------------------------------------------- replenishment

def replenishment(spark, base, as_of=None, p0: int = 15, p1: int = 30, p2: int = 60):
    from souk.plans import replenishment as R
    return R.Replenishment(tables(spark, base), as_of, p0, p1, p2)


def sales_cluster_summary(spark, base):
    return replenishment(spark, base).sales


def stock_by_cluster(spark, base):
    return replenishment(spark, base).stock


def shipment_summary(spark, base, as_of=None):
    return replenishment(spark, base, as_of).shipments


def ideal_cluster_map(spark, base):
    from souk.plans import replenishment as R
    t = tables(spark, base)
    return R.ideal_cluster_map(t.shipped_orders, t.pin_directory)


def sku_cluster_grid(spark, base):
    return replenishment(spark, base).grid


def demand_plan(spark, base, p0: int = 15, p1: int = 30, p2: int = 60):
    return replenishment(spark, base, None, p0, p1, p2).demand.select(
        "asin", "cluster", "drr", "sales_qty", "stock_qty", "transfer_qty", "receiving_qty",
        "shipment_qty", "p0_qty", "p1_qty", "p2_qty", "days_of_cover")


def national_doc(spark, base):
    return replenishment(spark, base).national


def stockout_alerts(spark, base, as_of=None):
    return replenishment(spark, base, as_of).stockout


def zone_of_cluster(spark, base):
    from souk.plans import replenishment as R
    return R.zone_of_cluster(tables(spark, base).fc_directory)


def master_sets(spark, base):
    from souk.plans import replenishment as R
    t = tables(spark, base)
    return R.master_sets(t.fc_directory, t.pin_directory, t.assortment)


def _masters(t):
    from souk.plans import validation as V
    return V.Masters(t.fc_directory, t.pin_directory, t.assortment)


def validate_order_lines(spark, base, as_of=None, out: str | None = None):
    """Failed checks of order lines, written as CSV under ``out`` for download."""
    from souk.operators import sinks
    from souk.operators.materialize import materialize
    from souk.plans import validation as V
    t = tables(spark, base)
    errors = materialize(V.validate_order_lines(t.shipped_orders, _masters(t), as_of))
    sinks.write_by_report(errors, out or work_root(spark, "order-line-errors"))
    return errors


def validate_inbound_shipments(spark, base, as_of=None):
    from souk.plans import validation as V
    t = tables(spark, base)
    return V.validate_inbound_shipments(t.inbound_shipments, _masters(t), as_of)


def validate_fc_stock(spark, base, as_of=None):
    from souk.plans import validation as V
    t = tables(spark, base)
    return V.validate_fc_stock(t.fc_stock, _masters(t), as_of)


def validation_errors(spark, base, as_of=None):
    from souk.plans import validation as V
    t = tables(spark, base)
    m = _masters(t)
    return (V.validate_order_lines(t.shipped_orders, m, as_of)
            .unionByName(V.validate_inbound_shipments(t.inbound_shipments, m, as_of))
            .unionByName(V.validate_fc_stock(t.fc_stock, m, as_of)))


def validation_summary(spark, base, as_of=None):
    from souk.plans import validation as V
    return V.validation_summary(validation_errors(spark, base, as_of))


def replenishment_plan(spark, base, as_of=None, p0: int = 15, p1: int = 30, p2: int = 60):
    return replenishment(spark, base, as_of, p0, p1, p2).plan


# ---------------------------------------------------------------- what to do next

def vendor_purchase_list(spark, base, as_of=None):
    """What to order from each vendor, from the master report with the planning sheet's horizons."""
    from souk.plans import parameters, purchasing
    return purchasing.vendor_purchase_list(master_report(spark, base, as_of, *parameters.plan_days(tables(spark, base).planning_sheet)))


def lost_revenue(spark, base, start=None, end=None):
    """Revenue missed while products were out of stock."""
    from souk.plans import purchasing
    return purchasing.lost_revenue(marts(spark, base).sales, start, end)


def ads_without_stock(spark, base, as_of=None, days: int = 7):
    """Products that are advertised although no warehouse holds sellable stock."""
    from souk.plans import purchasing
    return purchasing.ads_without_stock(marts(spark, base).spend, stock_by_cluster(spark, base), shipment_summary(spark, base, as_of), as_of, days)


def bought_together(spark, base):
    """Products that customers buy in the same order."""
    from souk.plans import purchasing
    return purchasing.bought_together(tables(spark, base).shipped_orders)


# ---------------------------------------------------------------- stateful jobs

def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder of the cluster.

    A local session (a laptop, a test) that names none gets a temporary folder.
    """
    import uuid

    from souk.session import ensure_checkpoint_dir
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def report_upload_batch(spark, base, store_root: str | None = None, batch: int = 1):
    """Ingest all report tables as one upload batch, rebuild both marts, return them stacked."""
    from souk.operators.upsert import TableStore
    from souk.plans import upload
    store = TableStore(spark, store_root or work_root(spark, "upload"))
    unified = upload.run_upload_batch(tables(spark, base), store, batch)
    return edge(unified.select("channel", "date", "product_id", "revenue_net", "total_spend",
                               "units"))


def check_report_files(spark, base):
    """Uploaded report files, one row each: encoding, preamble, report lines, and why a bad one can't be loaded."""
    from souk.sources import uploads
    files, layouts = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("report_files", "report_layouts"))
    return uploads.check_files(files, layouts)


def load_report_files(spark, base, store_root: str | None = None, batch: int = 1):
    """Entry job: parses uploaded report files, rejects bad ones with a reason, and loads the rest.

    The files are one upload batch: their lines are upserted into the report tables, then both marts
    are rebuilt and returned stacked. Rejected files are listed in table ``rejected_files``.
    """
    files, layouts = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("report_files", "report_layouts"))
    return _load_files(_store(spark, store_root), files, layouts, batch)


def _load_files(store, files: DataFrame, layouts: DataFrame, batch: int) -> DataFrame:
    from souk.plans import upload
    from souk.sources import uploads
    lines = store.write("uploaded_lines", batch, uploads.parse_files(files, layouts))
    rejected = uploads.file_results(lines).where("error is not null").drop("encoding", "data_lines")
    store.write("rejected_files", batch, rejected)
    return edge(upload.run_upload_batch(uploads.as_report_tables(lines), store, batch))


def load_tenant_files(spark, files: DataFrame, layouts: DataFrame, users: DataFrame, store_root: str | None = None, batch: int = 1):
    """Entry job: loads the files of all tenants' users in one run, as :func:`load_report_files` does for one tenant.

    ``files`` have a ``user_id``; ``users`` (user_id, created_by) tells who created whom. A user that another one created
    works on that one's data. Tenants' lines never meet, and each tenant has folders of its own in every table and mart.
    """
    from souk.plans.parameters import with_tenant
    return _load_files(_store(spark, store_root), with_tenant(files, users), layouts, batch)


def stream_sales_ingest(spark, base, root: str | None = None, max_files: int | None = None):
    """Channel-A daily report files streamed into the keyed sales table."""
    from souk.streaming import pipelines as P
    out = P.sales_ingest(spark, P.table_files(base, "asin_daily"),
                         root or work_root(spark, "stream-sales"), max_files)
    return edge(out.select("date", "asin", "pageviews", "units", "orders", "revenue"))


def _mart_stream(spark, base, root, max_files):
    from souk.streaming import pipelines as P
    return P.mart_refresh(spark, P.table_files(base, "asin_daily"),
                          P.table_files(base, "asin_ad_spend"), base,
                          root or work_root(spark, "stream-mart"), max_files)


def stream_mart_refresh(spark, base, root: str | None = None, max_files: int | None = None):
    """Channel-A mart kept current from streamed sales and spend files."""
    mart, _ = _mart_stream(spark, base, root, max_files)
    return edge(mart.select("date", "asin", "revenue", "total_spend", "units", "pageviews"))


def stream_daily_trend(spark, base, root: str | None = None, max_files: int | None = None):
    """Channel-A daily trend corrected by every streamed batch, late files included."""
    _, trend = _mart_stream(spark, base, root, max_files)
    return edge(trend.select("date", "revenue", "spend", F.col("pageviews").cast("bigint"),
                             F.col("orders").cast("bigint")))


def stream_order_line_quarantine(spark, base, root: str | None = None, as_of=None,
                                 max_files: int | None = None):
    """Quarantine rows of streamed order lines (clean lines go to an accepted table)."""
    from souk.streaming import pipelines as P
    _, quarantine = P.order_line_quarantine(spark, P.table_files(base, "shipped_orders"), base,
                                            root or work_root(spark, "stream-orders"), as_of,
                                            max_files)
    return quarantine.select("report", "row", "column", "value", "message", "asin")


# ---------------------------------------------------------------- entry jobs

def dashboard_payload(spark, base, window: dict | None = None, top_k: int = 5, **filters):
    """Every dashboard section for one filter set, stacked as (section, row, data)."""
    from souk.plans import payload
    window = window or {}
    return payload.dashboard_payload(marts(spark, base).unified(), _win(**window),
                                     window.get("as_of"), top_k, **filters)


def lis_by_cluster(spark, base):
    from souk.plans import master as MR
    t = tables(spark, base)
    return MR.lis_by_cluster(t.shipped_orders, t.pin_directory, t.fc_directory)


def master_report(spark, base, as_of=None, p0: int = 15, p1: int = 30, p2: int = 60):
    from souk.plans import master as MR
    rep = replenishment(spark, base, as_of, p0, p1, p2)
    return edge(MR.master_report(rep, marts(spark, base).sales, tables(spark, base).flex_quantity))


def run_replenishment(spark, base, out: str, as_of=None, p0: int = 15, p1: int = 30,
                      p2: int = 60, progress=None, sheet: DataFrame | None = None) -> DataFrame:
    """Entry job: validate the inputs, write the error report, then write the plan
    (with its column dictionary) and the master report. Returns the plan.

    A planning ``sheet`` (row_seq, particular, value), if given, sets the horizons p0, p1 and p2."""
    import logging

    from souk.operators import sinks
    from souk.operators.materialize import materialize
    from souk.plans import master as MR
    from souk.plans import parameters
    from souk.plans import validation as V
    from souk.plans.replenishment import LargeTablesOnce
    say = progress or logging.getLogger(__name__).info
    if sheet is not None:
        p0, p1, p2 = parameters.plan_days(sheet)
    base = LargeTablesOnce(tables(spark, base))
    errors = materialize(validation_errors(spark, base, as_of))
    say("validating sales, shipment and stock inputs")
    sinks.write_by_report(errors, f"{out}/validation_errors")
    sinks.write_csv(V.validation_summary(errors), f"{out}/validation_summary")
    say("validation report written")
    rep = replenishment(spark, base, as_of, p0, p1, p2)
    rep.write_plan()
    plan = rep.plan
    dictionary = spark.createDataFrame(MR.PLAN_DICTIONARY, "column string, meaning string")
    sinks.write_export(plan, f"{out}/plan", dictionary, "column_dictionary")
    say("replenishment plan written")
    report = MR.master_report(rep, marts(spark, base).sales, tables(spark, base).flex_quantity)
    meanings = spark.createDataFrame([(h, MR.MASTER_MEANINGS[c]) for c, h in MR.MASTER_HEADERS], "column string, meaning string")
    sinks.write_export(materialize(edge(report)), f"{out}/master_report", meanings, "column_dictionary", headers=MR.MASTER_HEADERS)
    say("master report written")
    return plan


def plan_from_files(spark, folder, out: str | None = None, as_of=None):
    """The replenishment entry job on exported files: a folder of comma-separated files for each table.

    Headers may vary from file to file. A file that lacks a column stops the job before any line is read.
    """
    from souk.sources.exports import Exports
    files = Exports(spark, folder, ["shipped_orders", "pin_directory", "fc_stock", "fc_directory", "inbound_shipments", "asin_daily", "assortment",
                                    "planning_sheet", "flex_quantity"])
    return run_replenishment(spark, files, out or work_root(spark, "replenishment"), as_of, sheet=files.planning_sheet)


def replenishment_plan_run(spark, base):
    """The replenishment entry job run end to end into a fresh shared folder."""
    return run_replenishment(spark, base, work_root(spark, "replenishment"))
