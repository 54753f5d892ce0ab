"""One dashboard request: every section for one filter set, computed together.

The filtered unified mart and its SKU tables are written once and every
section reads them, so the raw reports are scanned and cleaned once per
request instead of once per section. The result stacks the sections as (section, row, data) where
``data`` is the section row as JSON, the shape a web page consumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.materialize import materialize, written
from souk.operators.numbering import numbered, with_place
from souk.plans import dashboard as D
from souk.plans import windows as W


FULL_LIST = 100  # products in the lists behind "show all"


def filter_lists(mart: DataFrame) -> DataFrame:
    """The choices each filter offers, whatever is filtered at present."""
    channel = lambda code, key: mart.where(F.col("channel") == code).withColumnRenamed("product_id", key)
    return D.filter_values(channel("A", "asin"), channel("B", "fsn"))


def sections(unified: DataFrame, win: W.Windows, as_of=None, top_k: int = 5,
             sku: DataFrame | None = None) -> dict[str, DataFrame]:
    c = win.current
    return {
        "kpis": D.kpi_row(unified, *c, sku=sku),
        "growth": D.kpi_growth(unified, as_of),
        "comparison": D.period_comparison(unified, win, sku),
        "platforms": D.platform_split(unified, win, sku),
        "trend_daily": D.trend_daily(unified, *c),
        "trend_weekly": D.trend_bucketed(unified, 7, *c),
        "trend_monthly": D.trend_bucketed(unified, 30, *c),
        "portfolio_units": D.portfolio_units_top10(unified, *c, sku=sku),
        "ad_types": D.ad_type_split(unified, *c, sku=sku),
        "forecast": D.month_forecast_series(unified, as_of, *c, sku=sku),
        "waterfall": D.profit_waterfall(unified, *c, sku=sku),
        "priorities": D.priority_actions(unified, win, sku),
        "marketing": D.marketing_card(unified, win, as_of, sku),
        "formatted": D.formatted_kpis(unified, win, sku),
        "categories": D.category_performance(unified, win, sku),
        "portfolios": D.portfolio_performance(unified, win, sku),
        "top_products": D.top_products(unified, win, top_k, sku),
        "top_products_full": D.top_products(unified, win, FULL_LIST, sku),
        "declining_products": D.declining_products(unified, win, top_k, as_of, sku),
        "declining_products_full": D.declining_products(unified, win, FULL_LIST, as_of, sku),
        "inventory": D.inventory_status(unified, win, sku),
        "inventory_position": D.inventory_position(unified, win, sku),
        "inventory_summary": D.inventory_summary(unified, win, sku),
        "health": D.business_health_score(unified, win, sku),
    }


def dashboard_payload(unified: DataFrame, win: W.Windows, as_of=None, top_k: int = 5,
                      **filters) -> DataFrame:
    """All sections of one request stacked as (section, row, data JSON).

    The mart and its SKU tables are written once, and each section reads the
    columns and days it needs of them, instead of re-deriving them from the raw reports.
    """
    mart = written(unified, "dashboard-mart")
    rows = D.apply_entity_filters(mart, **filters)
    sku = materialize(D.sku_tables(rows, win))
    parts = []
    for name, df in ({"filters": filter_lists(mart)} | sections(rows, win, as_of, top_k, sku)).items():
        data = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        parts.append(with_place(df.select(F.lit(name).alias("section"), data.alias("data"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return numbered(out, "section").select("section", F.col("row").cast("int"), "data")
