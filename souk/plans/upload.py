"""Upload batches: route report lines to their ingest, upsert every report
table, then rebuild both channel marts once.

A batch is any set of raw report lines (each table holds one report family;
listing, campaign and invoice tables carry a column naming the report or
sheet, which decides the ingest a line goes to). Report tables are upserted
into a :class:`~souk.operators.upsert.TableStore` under the batch number;
the marts are rebuilt from the stored tables after the last report and published
together, so cached dashboard results keyed by the published version become stale.

Lines may have a tenant. Tables and marts then hold all tenants, each in folders of its own, and one run serves all.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.upsert import TableStore
from souk.plans import ingest, marts
from souk.plans.parameters import tenant_scope
from souk.sources.tables import tenant

log = logging.getLogger(__name__)

def campaign_lines(raw: DataFrame) -> DataFrame:
    """The campaign map with a key for each undated line, and how often that line was read."""
    cleaned = ingest.clean_campaign_map(raw, keep_seq=True)
    return cleaned.groupBy(*cleaned.columns, F.when(F.col("date").isNull(), F.col("row_seq")).alias("undated")).agg(F.count("*").alias("copies"))


# report table -> (raw table, cleaning with row_seq kept, key)
ROUTES: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str]]] = {
    "sales": ("asin_daily", lambda raw: ingest.clean_asin_daily(raw, keep_seq=True),
              ingest.KEYS["sales"]),
    "spend": ("asin_ad_spend", lambda raw: ingest.clean_asin_ad_spend(raw, keep_seq=True),
              ingest.KEYS["spend"]),
    "category": ("listing_reports", lambda raw: ingest.clean_category_map(raw, keep_seq=True),
                 ingest.KEYS["category"]),
    "price": ("listing_reports", lambda raw: ingest.clean_price_list(raw, keep_seq=True),
              ingest.KEYS["price"]),
    "coupons": ("listing_reports", lambda raw: ingest.clean_coupons(raw, keep_seq=True),
                ingest.KEYS["coupons"]),
    "traffic": ("fsn_traffic", lambda raw: ingest.clean_fsn_traffic(raw, keep_seq=True),
                ingest.KEYS["traffic"]),
    # undated lines of the campaign map never replace each other, so each is a key of its own
    "campaign_map": ("campaign_rows",
                     campaign_lines,
                     ["campaign_id", "fsn_id", "date", "undated"]),
    "campaign_spend": ("campaign_rows",
                       lambda raw: ingest.clean_campaign_spend(raw, keep_seq=True),
                       ingest.KEYS["campaign_spend"]),
    "invoices": ("invoice_lines", lambda raw: ingest.clean_invoices(raw, keep_seq=True),
                 ingest.KEYS["invoices"]),
}


class StoredMarts(marts.Marts):
    """Marts built from stored (already cleaned) report tables."""

    def __init__(self, stored: dict[str, DataFrame]):
        super().__init__(None)
        for name, df in stored.items():
            self._memo[name] = df.drop("row_seq")


def ingest_report(tables, store: TableStore, name: str, batch: int = 1) -> DataFrame:
    """Upserts one batch of report lines into table ``name`` and returns the stored table."""
    raw_name, clean, keys = ROUTES[name]
    stored = store.upsert(name, batch, clean(getattr(tables, raw_name)), keys)
    if name == "campaign_map":
        stored = stored.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("undated", "copies", "col")
    return stored


def run_upload_batch(tables, store: TableStore, batch: int = 1,
                     progress: Callable[[str], None] | None = None) -> DataFrame:
    """Ingest one batch of raw report tables and rebuild the marts.

    Returns the unified mart of the rebuilt marts (read back from storage).
    """
    say = progress or log.info
    stored: dict[str, DataFrame] = {}
    for name in ROUTES:
        stored[name] = ingest_report(tables, store, name, batch)
        say(f"batch {batch}: {name} upserted from {ROUTES[name][0]}")
    built = StoredMarts(stored)
    # marts are laid out per day: dashboard windows read only the days they cover; with tenants, days would make too many folders
    mart_a, mart_b = (store.write(name, batch, mart, partition_by=tenant(mart) or ["date"])
                      for name, mart in (("mart_a", built.mart_a), ("mart_b", built.mart_b)))
    say(f"batch {batch}: marts rebuilt")
    # readers go on with both marts of the version before until this switches them to both new ones
    store.publish(batch)
    say(f"batch {batch}: marts published, cached dashboard results marked stale")
    return marts.unify(mart_a, mart_b)


def stored_unified(store: TableStore, batch: int | None = None, platform: str | None = None,
                   users: DataFrame | None = None, user_id: int | None = None) -> DataFrame:
    """The unified mart of the marts written by upload batch ``batch``, by default the published one.

    Dashboard sections run on it exactly as on marts built from raw reports;
    their date windows become partition filters on the per-day folders. On marts of several
    tenants, ``users`` and ``user_id`` leave the rows that this user may see, and only their folders are read.
    """
    batch = store.published() if batch is None else batch
    if batch is None:
        raise FileNotFoundError(f"no marts published under {store.root}")
    mart_a, mart_b = store.read("mart_a", batch), store.read("mart_b", batch)
    if user_id is not None:
        mart_a, mart_b = (tenant_scope(mart, users, user_id).drop(*tenant(mart)) for mart in (mart_a, mart_b))
    return marts.unify(mart_a, mart_b, platform)
