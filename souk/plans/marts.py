"""Channel marts: one row per (date, product) with traffic, sales and spend.

Mart A merges the channel-A sales table with ad spend pivoted to SP/SB/SD and
attaches category and price. Mart B starts from channel-B traffic and attaches
FSN-level category, price, campaign spend, invoice totals and coupons.
The unified mart stacks both with a ``channel`` column; every dashboard query
reads it.

Plan notes: mart A's full outer join is between two aggregates already hash
partitioned on (date, asin), so it adds no exchange of its own. Mart B first
folds all FSN-level facts into a single FSN dimension (one shuffle), then
joins traffic to it once instead of chaining five joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.cleaning import MONEY
from souk.plans import ingest
from souk.sources.tables import tenant



def _zero():
    return F.lit(0).cast(MONEY)

# Type of money sums (a sum of MONEY values widens by ten digits).
TOTAL = "decimal(38,4)"


def spend_pivot(spend: DataFrame) -> DataFrame:
    """Spend per (date, asin) split into SP / SB / SD; other ad types count nowhere.

    Keys with only other ad types still appear (with zero spend)."""
    def part(code: str):
        return F.sum(F.when(F.col("ad_type") == code, F.col("spend")).otherwise(_zero()))
    return (spend.groupBy(*tenant(spend), "date", "asin")
            .agg(part("SP").alias("spend_sp"), part("SB").alias("spend_sb"),
                 part("SD").alias("spend_sd")))


def build_mart_a(sales: DataFrame, spend: DataFrame, category: DataFrame,
                 price: DataFrame) -> DataFrame:
    """Mart A from cleaned tables (sales, spend, category map, price list)."""
    pivot = spend_pivot(spend)
    of = tenant(sales)
    merged = sales.join(pivot, [*of, "date", "asin"], "full")
    cat = category.where(F.col("channel") == "A").select(
        *of, F.col("product_id").alias("asin"), "portfolio", "category", "subcategory")
    prc = price.where(F.col("channel") == "A").select(
        *of, F.col("product_id").alias("asin"), "price")
    # Category and price are catalogue-sized: the planner broadcasts them when
    # their estimated size (an upper bound taken from the files) is under the
    # broadcast threshold, and falls back to a sort-merge join otherwise.
    out = merged.join(cat, [*of, "asin"], "left").join(prc, [*of, "asin"], "left")
    sp, sb, sd = (F.coalesce(F.col(c), _zero()) for c in ("spend_sp", "spend_sb", "spend_sd"))
    return out.select(
        *of, "date", "asin", text0("portfolio"), text0("category"), text0("subcategory"),
        money0("price"), long0("pageviews"), long0("units"), long0("orders"),
        money0("revenue"), sp.alias("spend_sp"), sb.alias("spend_sb"), sd.alias("spend_sd"),
        (sp + sb + sd).cast(TOTAL).alias("total_spend"))


def money0(c: str):
    return F.coalesce(F.col(c), _zero()).alias(c)


def long0(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def text0(c: str):
    return F.coalesce(F.col(c), F.lit("")).alias(c)


def fsn_spend_chain(campaign_map: DataFrame, campaign_spend: DataFrame) -> DataFrame:
    """Spend per FSN through the campaign map, one count per matching map row.

    The map is pre-aggregated to a row count per (campaign, FSN) pair, so the
    join never fans out: spend x count equals summing the joined rows.
    """
    of = tenant(campaign_map)
    pairs = campaign_map.groupBy(*of, "campaign_id", "fsn_id").agg(F.count(F.lit(1)).alias("n"))
    joined = campaign_spend.join(pairs, [*of, "campaign_id", "fsn_id"], "inner")
    return (joined.groupBy(*of, F.col("fsn_id").alias("fsn"))
            .agg(F.sum(F.col("ad_spend") * F.col("n")).cast(TOTAL).alias("total_spend")))


def fsn_invoice_totals(invoices: DataFrame) -> DataFrame:
    """Invoice sums per FSN (rows with no FSN left out)."""
    return (invoices.where(F.col("fsn").isNotNull() & (F.col("fsn") != ""))
            .groupBy(*tenant(invoices), "fsn")
            .agg(F.sum("taxable_value").alias("taxable_value"),
                 F.sum("invoice_amount").alias("invoice_amount"),
                 F.sum("item_quantity").alias("item_quantity")))


def coupon_check(coupon_total, invoice_amount):
    """True when coupon value x quantity and the invoiced amount differ by >= 1 rupee."""
    return ((coupon_total > 0) & (invoice_amount > 0)
            & (F.abs(coupon_total - invoice_amount) >= 1))


def fsn_dimension(category: DataFrame, price: DataFrame, spend_chain: DataFrame,
                  invoice_totals: DataFrame, coupons: DataFrame) -> DataFrame:
    """All FSN-level facts in one row per FSN (one shuffle on fsn).

    Each input has at most one row per FSN, so stacking them and taking ``max``
    per column merges them exactly.
    """
    n, of = F.lit(None), tenant(category)
    parts = [
        category.where(F.col("channel") == "B").select(
            *of, F.col("product_id").alias("fsn"), "portfolio", "category", "subcategory",
            n.cast(MONEY).alias("price"), n.cast(TOTAL).alias("total_spend"),
            n.cast(TOTAL).alias("taxable_value"),
            n.cast(TOTAL).alias("invoice_amount"),
            n.cast("bigint").alias("item_quantity"), n.cast(MONEY).alias("coupon_value")),
    ]
    blank = {"portfolio": n.cast("string"), "category": n.cast("string"),
             "subcategory": n.cast("string"), "price": n.cast(MONEY),
             "total_spend": n.cast(TOTAL), "taxable_value": n.cast(TOTAL),
             "invoice_amount": n.cast(TOTAL), "item_quantity": n.cast("bigint"),
             "coupon_value": n.cast(MONEY)}
    order = list(blank)

    def as_part(df: DataFrame, **given) -> DataFrame:
        cols = [*of, F.col("fsn")] + [(given[c] if c in given else blank[c]).alias(c) for c in order]
        return df.select(*cols)

    parts.append(as_part(price.where(F.col("channel") == "B")
                         .withColumnRenamed("product_id", "fsn"), price=F.col("price")))
    parts.append(as_part(spend_chain, total_spend=F.col("total_spend")))
    parts.append(as_part(invoice_totals, taxable_value=F.col("taxable_value"),
                         invoice_amount=F.col("invoice_amount"),
                         item_quantity=F.col("item_quantity")))
    parts.append(as_part(coupons, coupon_value=F.col("coupon_value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(*of, "fsn").agg(*[F.max(c).alias(c) for c in order])


def build_mart_b(traffic: DataFrame, category: DataFrame, price: DataFrame,
                 campaign_map: DataFrame, campaign_spend: DataFrame, invoices: DataFrame,
                 coupons: DataFrame) -> DataFrame:
    """Mart B: traffic rows with FSN-level facts repeated on every date row."""
    dim = fsn_dimension(category, price, fsn_spend_chain(campaign_map, campaign_spend),
                        fsn_invoice_totals(invoices), coupons)
    out = traffic.join(dim, [*tenant(traffic), "fsn"], "left")
    z = _zero()
    coupon_total = (F.coalesce(F.col("coupon_value"), z)
                    * F.coalesce(F.col("item_quantity"), F.lit(0).cast("bigint")))
    inv = F.coalesce(F.col("invoice_amount"), z)
    return out.select(
        *tenant(traffic), "date", "fsn",
        F.coalesce("portfolio", F.lit("")).alias("portfolio"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("subcategory", F.lit("")).alias("subcategory"),
        F.coalesce("price", z).alias("price"),
        F.col("page_views").alias("pageviews"), "units",
        F.lit(0).cast("bigint").alias("orders"), "revenue",
        F.coalesce("total_spend", z).alias("total_spend"),
        z.alias("spend_sp"), z.alias("spend_sb"), z.alias("spend_sd"),
        F.coalesce("taxable_value", z).alias("taxable_value"),
        inv.alias("invoice_amount"),
        coupon_total.alias("coupon_total"),
        coupon_check(coupon_total, inv).alias("coupon_error"))


UNIFIED_COLUMNS = ["channel", "date", "product_id", "portfolio", "category", "subcategory",
                   "price", "pageviews", "units", "orders", "revenue_gross", "revenue_net",
                   "total_spend", "spend_sp", "spend_sb", "spend_sd"]


def unify(mart_a: DataFrame, mart_b: DataFrame, platform: str | None = None) -> DataFrame:
    """Stack both marts on their common columns; ``platform`` keeps one channel.

    The channel is a literal per branch, so a platform filter removes the
    other branch from the plan entirely (nothing of it is read).
    """
    m = TOTAL
    a = mart_a.select(
        *tenant(mart_a), F.lit("A").alias("channel"), "date", F.col("asin").alias("product_id"),
        "portfolio", "category", "subcategory", "price", "pageviews", "units", "orders",
        F.col("revenue").cast(m).alias("revenue_gross"), F.col("revenue").cast(m).alias("revenue_net"),
        F.col("total_spend").cast(m).alias("total_spend"), F.col("spend_sp").cast(m).alias("spend_sp"),
        F.col("spend_sb").cast(m).alias("spend_sb"), F.col("spend_sd").cast(m).alias("spend_sd"))
    b = mart_b.select(
        *tenant(mart_b), F.lit("B").alias("channel"), "date", F.col("fsn").alias("product_id"),
        "portfolio", "category", "subcategory", "price", "pageviews", "units", "orders",
        F.col("revenue").cast(m).alias("revenue_gross"),
        F.col("taxable_value").cast(m).alias("revenue_net"),
        F.col("total_spend").cast(m).alias("total_spend"), F.col("spend_sp").cast(m).alias("spend_sp"),
        F.col("spend_sb").cast(m).alias("spend_sb"), F.col("spend_sd").cast(m).alias("spend_sd"))
    if platform == "A":
        return a
    if platform == "B":
        return b
    return a.unionByName(b)


class Marts:
    """Cleaned tables and marts built from the raw report tables of one source.

    Attributes are computed once per instance so several sections of a run
    share one plan (Spark reuses the identical sub-plans as one exchange).
    """

    def __init__(self, tables):
        self.t = tables
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def sales(self):
        return self._get("sales", lambda: ingest.clean_asin_daily(self.t.asin_daily))

    @property
    def spend(self):
        return self._get("spend", lambda: ingest.clean_asin_ad_spend(self.t.asin_ad_spend))

    @property
    def category(self):
        return self._get("category", lambda: ingest.clean_category_map(self.t.listing_reports))

    @property
    def price(self):
        return self._get("price", lambda: ingest.clean_price_list(self.t.listing_reports))

    @property
    def coupons(self):
        return self._get("coupons", lambda: ingest.clean_coupons(self.t.listing_reports))

    @property
    def traffic(self):
        return self._get("traffic", lambda: ingest.clean_fsn_traffic(self.t.fsn_traffic))

    @property
    def campaign_map(self):
        return self._get("campaign_map", lambda: ingest.clean_campaign_map(self.t.campaign_rows))

    @property
    def campaign_spend(self):
        return self._get("campaign_spend",
                         lambda: ingest.clean_campaign_spend(self.t.campaign_rows))

    @property
    def invoices(self):
        return self._get("invoices", lambda: ingest.clean_invoices(self.t.invoice_lines))

    @property
    def mart_a(self):
        return self._get("mart_a", lambda: build_mart_a(self.sales, self.spend, self.category,
                                                         self.price))

    @property
    def mart_b(self):
        return self._get("mart_b", lambda: build_mart_b(
            self.traffic, self.category, self.price, self.campaign_map, self.campaign_spend,
            self.invoices, self.coupons))

    def unified(self, platform: str | None = None) -> DataFrame:
        return self._get(f"unified:{platform}", lambda: unify(self.mart_a, self.mart_b, platform))
