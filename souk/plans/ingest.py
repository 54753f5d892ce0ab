"""Cleaning of raw report lines into keyed report tables (one per report type).

Each ``clean_*`` function takes the raw lines of one report type and returns
the table it maintains: one row per key, values from the line read last
(largest ``row_seq``). Because the result depends only on the set of lines,
re-applying a batch, or applying it after the table already holds it, gives
the same table; :func:`souk.operators.upsert.upsert` exploits this to merge a
new batch into a stored table.

Money columns stay exact decimals here; jobs cast to double at their edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import cleaning as C
from souk.operators.dedupe import latest_by
from souk.sources.tables import MissingColumns, tenant

# Required columns per raw report; a file missing any of them is rejected
# before its rows are read.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "asin_daily": ("child_asin", "page_views_total", "units_ordered",
                   "ordered_product_sales", "total_order_items"),
    "asin_ad_spend": ("report_date", "ad_account", "ad_type", "asin", "spend"),
    "fsn_traffic": ("listing_id", "sku_id", "vertical", "impression_date",
                    "product_clicks", "sales", "revenue"),
    "campaign_map": ("campaign_id", "campaign_name", "report_date", "fsn_id"),
    "campaign_spend": ("campaign_id", "fsn_id", "ad_spend"),
    "category": ("product_id", "portfolio", "category", "subcategory"),
    "price": ("product_id", "amount"),
    "coupon": ("product_id", "amount"),
    "invoice_sales": ("order_item_id", "fsn", "item_quantity"),
    "invoice_cash_back": ("order_id", "order_item_id", "taxable_value", "invoice_amount"),
}


# Key of every report table maintained by upsert.
KEYS: dict[str, list[str]] = {
    "sales": ["date", "asin"],
    "spend": ["date", "asin", "ad_account", "ad_type"],
    "category": ["channel", "product_id"],
    "price": ["channel", "product_id"],
    "coupons": ["fsn"],
    "traffic": ["fsn", "date"],
    "campaign_spend": ["campaign_id", "fsn_id"],
    "invoices": ["order_id", "order_item_id"],
}


def require_columns(df: DataFrame, report: str) -> DataFrame:
    """Fail fast (plan time, no data read) when a report misses required columns."""
    missing = [c for c in REQUIRED_COLUMNS[report] if c not in df.columns]
    if missing:
        raise MissingColumns(f"{report}: missing required columns {missing}")
    return df


def _finish(table: DataFrame, keep_seq: bool) -> DataFrame:
    """Keep ``row_seq`` of the winning line when the table will be merged again later."""
    return table if keep_seq else table.drop("row_seq")


def report_day(file_name) -> "F.Column":
    """Report day from a daily file name 'DD-MM-YYYY*.csv' (first ten characters)."""
    return F.try_to_date(F.substring(C.col(file_name), 1, 10), "dd-MM-yyyy")


def asin_daily_lines(raw: DataFrame) -> DataFrame:
    """Cleaned channel-A daily report lines (with ``row_seq``).

    Lines of files whose name carries no valid day are rejected.
    """
    require_columns(raw, "asin_daily")
    return (raw.select(
        *tenant(raw), report_day("file_name").alias("date"),
        C.key("child_asin").alias("asin"),
        C.count("page_views_total").alias("pageviews"),
        C.count("units_ordered").alias("units"),
        C.count("total_order_items").alias("orders"),
        C.money("ordered_product_sales").alias("revenue"),
        "row_seq")
        .where(F.col("date").isNotNull() & F.col("asin").isNotNull()))


def clean_asin_daily(raw: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Channel-A daily business report -> sales table keyed by (date, asin)."""
    return _finish(latest_by(asin_daily_lines(raw), KEYS["sales"]), keep_seq)


def asin_ad_spend_lines(raw: DataFrame) -> DataFrame:
    """Cleaned channel-A spend lines with normalised ad types (with ``row_seq``)."""
    require_columns(raw, "asin_ad_spend")
    return (raw.select(
        *tenant(raw), C.date_of("report_date", "yyyy-MM-dd", "MMM dd, yyyy").alias("date"),
        C.key("asin").alias("asin"),
        C.strip("ad_account").alias("ad_account"),
        C.ad_type("ad_type").alias("ad_type"),
        C.money("spend").alias("spend"),
        "row_seq")
        .where(F.col("date").isNotNull() & F.col("asin").isNotNull()))


def clean_asin_ad_spend(raw: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Channel-A spend lines -> spend table keyed by (date, asin, ad_account, ad_type)."""
    return _finish(latest_by(asin_ad_spend_lines(raw), KEYS["spend"]), keep_seq)


def clean_category_map(listing: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Category lines of both channels -> one row per (channel, product_id)."""
    lines = (listing.where(F.col("report") == "category").select(
        *tenant(listing), F.col("channel"),
        C.key("product_id").alias("product_id"),
        F.when(F.col("channel") == "A", F.lit("")).otherwise(C.text("sku")).alias("sku"),
        C.text("portfolio").alias("portfolio"),
        C.text("category").alias("category"),
        C.text("subcategory").alias("subcategory"),
        "row_seq")
        .where(F.col("product_id").isNotNull()))
    return _finish(latest_by(lines, ["channel", "product_id"]), keep_seq)


def clean_price_list(listing: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Price lines of both channels -> one row per (channel, product_id)."""
    pid = F.when(F.col("channel") == "B", C.unquote("product_id")).otherwise(F.col("product_id"))
    lines = (listing.where(F.col("report") == "price").select(
        *tenant(listing), F.col("channel"),
        C.key(pid).alias("product_id"),
        C.money("amount").alias("price"),
        "row_seq")
        .where(F.col("product_id").isNotNull()))
    return _finish(latest_by(lines, ["channel", "product_id"]), keep_seq)


def clean_coupons(listing: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Channel-B coupon lines -> one coupon value per FSN."""
    lines = (listing.where((F.col("channel") == "B") & (F.col("report") == "coupon")).select(
        *tenant(listing),
        C.key(C.unquote("product_id")).alias("fsn"),
        C.money("amount").alias("coupon_value"),
        "row_seq")
        .where(F.col("fsn").isNotNull()))
    return _finish(latest_by(lines, ["fsn"]), keep_seq)


def fsn_of_listing(listing_id) -> "F.Column":
    """FSN = characters 4..19 of a trimmed listing id of at least 19 characters."""
    t = C.key(listing_id)
    return F.when(F.length(t) >= 19, F.substring(t, 4, 16))


def clean_sku(c) -> "F.Column":
    """SKU id without quotes or a leading 'SKU:' tag; NULL gives ''."""
    t = C.unquote(C.strip(c))
    return F.coalesce(F.regexp_replace(t, r"(?i)^SKU:\s*", ""), F.lit(""))


def clean_fsn_traffic(raw: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Channel-B search traffic -> traffic table keyed by (fsn, date)."""
    require_columns(raw, "fsn_traffic")
    clicks = C.count("product_clicks")
    lines = (raw.select(
        *tenant(raw), fsn_of_listing("listing_id").alias("fsn"),
        C.date_of("impression_date", "yyyy-MM-dd", "dd-MMM-yyyy").alias("date"),
        clean_sku("sku_id").alias("sku"),
        C.strip("vertical").alias("vertical"),
        clicks.alias("page_views"),
        clicks.alias("product_clicks"),
        C.count("sales").alias("units"),
        C.money("revenue").alias("revenue"),
        "row_seq")
        .where(F.col("fsn").isNotNull() & F.col("date").isNotNull()))
    return _finish(latest_by(lines, ["fsn", "date"]), keep_seq)


def _campaign_lines(campaign_rows: DataFrame, report: str) -> DataFrame:
    """Lines of one campaign report with cleaned campaign and FSN keys (both present)."""
    return (campaign_rows.where(F.col("report") == report)
            .select(*tenant(campaign_rows), C.key(C.unquote("campaign_id")).alias("campaign_id"),
                    C.key(C.unquote("fsn_id")).alias("fsn_id"),
                    "campaign_name", "report_date", "ad_spend", "row_seq")
            .where(F.col("campaign_id").isNotNull() & F.col("fsn_id").isNotNull()))


def clean_campaign_map(campaign_rows: DataFrame, keep_seq: bool = False) -> DataFrame:
    """PCA lines -> campaign-to-FSN map with report dates.

    Dated lines collapse to one row per (campaign, FSN, date); lines whose date
    is missing or unparsable never collide with anything, so each one stays.
    """
    lines = _campaign_lines(campaign_rows, "PCA").select(
        *tenant(campaign_rows),
        "campaign_id", "fsn_id",
        C.date_of("report_date", "yyyy-MM-dd").alias("date"),
        F.coalesce(C.strip("campaign_name"), F.lit("")).alias("campaign_name"),
        "row_seq")
    dated = latest_by(lines.where(F.col("date").isNotNull()),
                      ["campaign_id", "fsn_id", "date"], values=["campaign_name"])
    undated = lines.where(F.col("date").isNull())
    cols = [*tenant(lines), "campaign_id", "fsn_id", "date", "campaign_name"] + (["row_seq"] if keep_seq else [])
    return dated.select(*cols).unionByName(undated.select(*cols))


def clean_campaign_spend(campaign_rows: DataFrame, keep_seq: bool = False) -> DataFrame:
    """PLA lines -> ad spend per (campaign, FSN), last line wins."""
    lines = _campaign_lines(campaign_rows, "PLA").select(
        *tenant(campaign_rows),
        "campaign_id", "fsn_id", C.money("ad_spend").alias("ad_spend"), "row_seq")
    return _finish(latest_by(lines, ["campaign_id", "fsn_id"]), keep_seq)


def clean_invoices(invoice_lines: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Both workbook sheets -> one invoice row per (order_id, order_item_id).

    The 'Sales Report' sheet supplies FSN and quantity per item id (last line
    wins); each 'Cash Back Report' line is an invoice that looks them up. Both
    sides grow with the data, so this is a shuffle join on the item id.
    """
    sales = (invoice_lines.where(F.col("sheet") == "Sales Report").select(
        *tenant(invoice_lines),
        C.key(C.unquote("order_item_id")).alias("order_item_id"),
        C.key(C.unquote("fsn")).alias("fsn"),
        C.count("item_quantity").alias("item_quantity"),
        "row_seq")
        .where(F.col("order_item_id").isNotNull() & F.col("fsn").isNotNull()))
    lookup = latest_by(sales, ["order_item_id"]).drop("row_seq")
    cash = (invoice_lines.where(F.col("sheet") == "Cash Back Report").select(
        *tenant(invoice_lines),
        C.key("order_id").alias("order_id"),
        C.strip("order_item_id").alias("order_item_id"),
        C.money("taxable_value").alias("taxable_value"),
        C.money("invoice_amount").alias("invoice_amount"),
        "row_seq")
        .where(F.col("order_id").isNotNull()))
    invoices = latest_by(cash, ["order_id", "order_item_id"])
    joined = invoices.join(lookup, [*tenant(lookup), "order_item_id"], "left")
    return joined.select(
        *tenant(joined), "order_id", "order_item_id",
        F.coalesce("fsn", F.lit("")).alias("fsn"),
        F.coalesce("item_quantity", F.lit(0).cast("bigint")).alias("item_quantity"),
        "taxable_value", "invoice_amount", *(["row_seq"] if keep_seq else []))
