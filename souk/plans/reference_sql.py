"""Reference SQL (DuckDB dialect) stating what the jobs return.

These are independent formulations used by the tests: they pick the winning
line with a window (``QUALIFY row_number()``) rather than ``max_by``, parse
with DuckDB's own functions, and run over views named after the report
tables. Outputs are cast to BIGINT / DOUBLE / VARCHAR / DATE so both sides
compare on plain types.
"""

from __future__ import annotations


def strip(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"


def key(c: str) -> str:
    t = strip(c)
    return f"(CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END)"


def text(c: str) -> str:
    t = strip(c)
    return f"(CASE WHEN {t} IS NULL OR lower({t}) = 'nan' THEN '' ELSE {t} END)"


def money(c: str) -> str:
    cleaned = f"replace(replace(replace({strip(c)}, '₹', ''), '$', ''), ',', '')"
    return f"coalesce(try_cast({cleaned} AS DECIMAL(18,4)), 0)"


def count(c: str) -> str:
    d = f"try_cast(replace({c}, ',', '') AS DOUBLE)"
    return f"coalesce(try_cast(trunc({d}) AS BIGINT), 0)"


def date(c: str, *fmts: str) -> str:
    t = strip(c)
    return "coalesce(" + ", ".join(f"try_strptime({t}, '{f}')::DATE" for f in fmts) + ")"


SALES_TABLE = f"""
SELECT date, asin, pageviews, units, orders, revenue FROM (
  SELECT try_strptime(substr(file_name, 1, 10), '%d-%m-%Y')::DATE AS date,
         {key('child_asin')} AS asin,
         {count('page_views_total')} AS pageviews, {count('units_ordered')} AS units,
         {count('total_order_items')} AS orders, {money('ordered_product_sales')} AS revenue,
         row_seq
  FROM asin_daily)
WHERE date IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, asin ORDER BY row_seq DESC) = 1
"""

_AD_TYPE = f"upper({strip('ad_type')})"
SPEND_TABLE = f"""
SELECT date, asin, ad_account, ad_type, spend FROM (
  SELECT {date('report_date', '%Y-%m-%d', '%b %d, %Y')} AS date,
         {key('asin')} AS asin, {strip('ad_account')} AS ad_account,
         CASE WHEN {_AD_TYPE} IN ('SPONSORED PRODUCTS', 'SP') THEN 'SP'
              WHEN {_AD_TYPE} IN ('SPONSORED BRANDS', 'SB') THEN 'SB'
              WHEN {_AD_TYPE} IN ('SPONSORED DISPLAY', 'SD') THEN 'SD'
              ELSE substr({_AD_TYPE}, 1, 10) END AS ad_type,
         {money('spend')} AS spend, row_seq
  FROM asin_ad_spend)
WHERE date IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, asin, ad_account, ad_type ORDER BY row_seq DESC) = 1
"""

CATEGORY_TABLE = f"""
SELECT channel, product_id, sku, portfolio, category, subcategory FROM (
  SELECT channel, {key('product_id')} AS product_id,
         CASE WHEN channel = 'A' THEN '' ELSE {text('sku')} END AS sku,
         {text('portfolio')} AS portfolio, {text('category')} AS category,
         {text('subcategory')} AS subcategory, row_seq
  FROM listing_reports WHERE report = 'category')
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel, product_id ORDER BY row_seq DESC) = 1
"""

_PRICE_ID = "CASE WHEN channel = 'B' THEN replace(product_id, '\"', '') ELSE product_id END"
PRICE_TABLE = f"""
SELECT channel, product_id, price FROM (
  SELECT channel, {key(_PRICE_ID)} AS product_id, {money('amount')} AS price, row_seq
  FROM listing_reports WHERE report = 'price')
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel, product_id ORDER BY row_seq DESC) = 1
"""

COUPON_TABLE = f"""
SELECT fsn, coupon_value FROM (
  SELECT {key("replace(product_id, '\"', '')")} AS fsn, {money('amount')} AS coupon_value, row_seq
  FROM listing_reports WHERE channel = 'B' AND report = 'coupon')
WHERE fsn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fsn ORDER BY row_seq DESC) = 1
"""

_LISTING = key("listing_id")
TRAFFIC_TABLE = f"""
SELECT fsn, date, sku, vertical, page_views, product_clicks, units, revenue FROM (
  SELECT CASE WHEN length({_LISTING}) >= 19 THEN substr({_LISTING}, 4, 16) END AS fsn,
         {date('impression_date', '%Y-%m-%d', '%d-%b-%Y')} AS date,
         coalesce(regexp_replace(replace({strip('sku_id')}, '"', ''), '^[Ss][Kk][Uu]:\\s*', ''), '') AS sku,
         {strip('vertical')} AS vertical,
         {count('product_clicks')} AS page_views, {count('product_clicks')} AS product_clicks,
         {count('sales')} AS units, {money('revenue')} AS revenue, row_seq
  FROM fsn_traffic)
WHERE fsn IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fsn, date ORDER BY row_seq DESC) = 1
"""

_CAMPAIGN_LINES = f"""
SELECT {key("replace(campaign_id, '\"', '')")} AS campaign_id,
       {key("replace(fsn_id, '\"', '')")} AS fsn_id, report_date, campaign_name, ad_spend, row_seq, report
FROM campaign_rows
"""

CAMPAIGN_MAP_TABLE = f"""
WITH l AS (SELECT * FROM ({_CAMPAIGN_LINES}) WHERE report = 'PCA'
           AND campaign_id IS NOT NULL AND fsn_id IS NOT NULL),
d AS (SELECT campaign_id, fsn_id, {date('report_date', '%Y-%m-%d')} AS date,
             coalesce({strip('campaign_name')}, '') AS campaign_name, row_seq FROM l)
SELECT campaign_id, fsn_id, date, campaign_name FROM d WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_id, fsn_id, date ORDER BY row_seq DESC) = 1
UNION ALL
SELECT campaign_id, fsn_id, date, campaign_name FROM d WHERE date IS NULL
"""

CAMPAIGN_SPEND_TABLE = f"""
SELECT campaign_id, fsn_id, ad_spend FROM (
  SELECT campaign_id, fsn_id, {money('ad_spend')} AS ad_spend, row_seq
  FROM ({_CAMPAIGN_LINES}) WHERE report = 'PLA' AND campaign_id IS NOT NULL AND fsn_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY campaign_id, fsn_id ORDER BY row_seq DESC) = 1
"""

INVOICE_TABLE = f"""
WITH s AS (
  SELECT item_id, fsn, qty FROM (
    SELECT {key("replace(order_item_id, '\"', '')")} AS item_id, {key("replace(fsn, '\"', '')")} AS fsn,
           {count('item_quantity')} AS qty, row_seq
    FROM invoice_lines WHERE sheet = 'Sales Report')
  WHERE item_id IS NOT NULL AND fsn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY row_seq DESC) = 1),
c AS (
  SELECT order_id, order_item_id, taxable_value, invoice_amount FROM (
    SELECT {key('order_id')} AS order_id, {strip('order_item_id')} AS order_item_id,
           {money('taxable_value')} AS taxable_value, {money('invoice_amount')} AS invoice_amount,
           row_seq
    FROM invoice_lines WHERE sheet = 'Cash Back Report')
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY row_seq DESC) = 1)
SELECT c.order_id, c.order_item_id, coalesce(s.fsn, '') AS fsn,
       coalesce(s.qty, 0) AS item_quantity, c.taxable_value, c.invoice_amount
FROM c LEFT JOIN s ON c.order_item_id = s.item_id
"""

MART_A = f"""
WITH s AS ({SALES_TABLE}), p AS ({SPEND_TABLE}),
pv AS (SELECT date, asin,
              sum(CASE WHEN ad_type = 'SP' THEN spend ELSE 0 END) AS spend_sp,
              sum(CASE WHEN ad_type = 'SB' THEN spend ELSE 0 END) AS spend_sb,
              sum(CASE WHEN ad_type = 'SD' THEN spend ELSE 0 END) AS spend_sd
       FROM p GROUP BY date, asin),
cat AS (SELECT * FROM ({CATEGORY_TABLE}) WHERE channel = 'A'),
prc AS (SELECT * FROM ({PRICE_TABLE}) WHERE channel = 'A'),
k AS (SELECT coalesce(s.date, pv.date) AS date, coalesce(s.asin, pv.asin) AS asin,
             s.pageviews, s.units, s.orders, s.revenue, pv.spend_sp, pv.spend_sb, pv.spend_sd
      FROM s FULL OUTER JOIN pv ON s.date = pv.date AND s.asin = pv.asin)
SELECT k.date, k.asin, coalesce(cat.portfolio, '') AS portfolio,
       coalesce(cat.category, '') AS category, coalesce(cat.subcategory, '') AS subcategory,
       coalesce(prc.price, 0) AS price, coalesce(pageviews, 0) AS pageviews,
       coalesce(units, 0) AS units, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
       coalesce(spend_sp, 0) AS spend_sp, coalesce(spend_sb, 0) AS spend_sb,
       coalesce(spend_sd, 0) AS spend_sd,
       coalesce(spend_sp, 0) + coalesce(spend_sb, 0) + coalesce(spend_sd, 0) AS total_spend
FROM k LEFT JOIN cat ON k.asin = cat.product_id LEFT JOIN prc ON k.asin = prc.product_id
"""

FSN_SPEND_CHAIN = f"""
SELECT m.fsn_id AS fsn, sum(l.ad_spend) AS total_spend
FROM ({CAMPAIGN_MAP_TABLE}) m JOIN ({CAMPAIGN_SPEND_TABLE}) l
  ON m.campaign_id = l.campaign_id AND m.fsn_id = l.fsn_id
GROUP BY m.fsn_id
"""

FSN_INVOICE_TOTALS = f"""
SELECT fsn, sum(taxable_value) AS taxable_value, sum(invoice_amount) AS invoice_amount,
       sum(item_quantity) AS item_quantity
FROM ({INVOICE_TABLE}) WHERE fsn IS NOT NULL AND fsn <> '' GROUP BY fsn
"""

COUPON_MISMATCHES = f"""
SELECT c.fsn, c.coupon_value, i.item_quantity, c.coupon_value * i.item_quantity AS coupon_total,
       i.invoice_amount, c.coupon_value * i.item_quantity - i.invoice_amount AS difference
FROM ({COUPON_TABLE}) c JOIN ({FSN_INVOICE_TOTALS}) i ON c.fsn = i.fsn
WHERE c.coupon_value * i.item_quantity > 0 AND i.invoice_amount > 0
  AND abs(c.coupon_value * i.item_quantity - i.invoice_amount) >= 1
"""

MART_B = f"""
WITH t AS ({TRAFFIC_TABLE}),
cat AS (SELECT * FROM ({CATEGORY_TABLE}) WHERE channel = 'B'),
prc AS (SELECT * FROM ({PRICE_TABLE}) WHERE channel = 'B'),
sp AS ({FSN_SPEND_CHAIN}), inv AS ({FSN_INVOICE_TOTALS}), cp AS ({COUPON_TABLE}),
j AS (SELECT t.date, t.fsn, coalesce(cat.portfolio, '') AS portfolio,
             coalesce(cat.category, '') AS category, coalesce(cat.subcategory, '') AS subcategory,
             coalesce(prc.price, 0) AS price, t.page_views AS pageviews, t.units, 0 AS orders,
             t.revenue, coalesce(sp.total_spend, 0) AS total_spend,
             coalesce(inv.taxable_value, 0) AS taxable_value,
             coalesce(inv.invoice_amount, 0) AS invoice_amount,
             coalesce(cp.coupon_value, 0) * coalesce(inv.item_quantity, 0) AS coupon_total
      FROM t LEFT JOIN cat ON t.fsn = cat.product_id LEFT JOIN prc ON t.fsn = prc.product_id
      LEFT JOIN sp ON t.fsn = sp.fsn LEFT JOIN inv ON t.fsn = inv.fsn LEFT JOIN cp ON t.fsn = cp.fsn)
SELECT date, fsn, portfolio, category, subcategory, price, pageviews, units, orders, revenue,
       total_spend, 0 AS spend_sp, 0 AS spend_sb, 0 AS spend_sd, taxable_value, invoice_amount,
       coupon_total,
       (coupon_total > 0 AND invoice_amount > 0 AND abs(coupon_total - invoice_amount) >= 1)
         AS coupon_error
FROM j
"""

UNIFIED_MART = f"""
SELECT 'A' AS channel, date, asin AS product_id, portfolio, category, subcategory, price,
       pageviews, units, orders, revenue AS revenue_gross, revenue AS revenue_net, total_spend,
       spend_sp, spend_sb, spend_sd FROM ({MART_A})
UNION ALL
SELECT 'B', date, fsn, portfolio, category, subcategory, price, pageviews, units, orders,
       revenue, taxable_value, total_spend, spend_sp, spend_sb, spend_sd FROM ({MART_B})
"""

SKU_TABLE = f"""
SELECT product_id, max(category) AS category, max(portfolio) AS portfolio,
       sum(revenue_net)::DOUBLE AS revenue, sum(total_spend)::DOUBLE AS total_spend,
       sum(orders)::BIGINT AS orders, sum(pageviews)::BIGINT AS pageviews,
       sum(units)::BIGINT AS units, sum(spend_sp)::DOUBLE AS spend_sp,
       sum(spend_sb)::DOUBLE AS spend_sb, sum(spend_sd)::DOUBLE AS spend_sd,
       sum(CASE WHEN channel = 'A' THEN revenue_net ELSE 0 END)::DOUBLE AS az_revenue,
       sum(CASE WHEN channel = 'B' THEN revenue_net ELSE 0 END)::DOUBLE AS fk_revenue,
       sum(CASE WHEN channel = 'A' THEN orders ELSE 0 END)::BIGINT AS az_orders,
       sum(CASE WHEN channel = 'B' THEN orders ELSE 0 END)::BIGINT AS fk_orders,
       sum(CASE WHEN channel = 'A' THEN units ELSE 0 END)::BIGINT AS az_units,
       sum(CASE WHEN channel = 'B' THEN units ELSE 0 END)::BIGINT AS fk_units,
       sum(CASE WHEN channel = 'A' THEN total_spend ELSE 0 END)::DOUBLE AS az_spend,
       sum(CASE WHEN channel = 'B' THEN total_spend ELSE 0 END)::DOUBLE AS fk_spend
FROM ({UNIFIED_MART}) GROUP BY product_id
"""

KPI_ROW = f"""
WITH s AS ({SKU_TABLE}),
t AS (SELECT coalesce(sum(CAST(revenue AS DECIMAL(38,4))), 0)::DOUBLE AS revenue,
             coalesce(sum(CAST(az_revenue AS DECIMAL(38,4))), 0)::DOUBLE AS az_revenue,
             coalesce(sum(CAST(fk_revenue AS DECIMAL(38,4))), 0)::DOUBLE AS fk_revenue,
             coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(az_orders), 0)::BIGINT AS az_orders,
             coalesce(sum(fk_orders), 0)::BIGINT AS fk_orders,
             coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(az_units), 0)::BIGINT AS az_units,
             coalesce(sum(fk_units), 0)::BIGINT AS fk_units,
             coalesce(sum(pageviews), 0)::BIGINT AS pageviews,
             coalesce(sum(CAST(total_spend AS DECIMAL(38,4))), 0)::DOUBLE AS spend,
             coalesce(sum(CAST(az_spend AS DECIMAL(38,4))), 0)::DOUBLE AS az_spend,
             coalesce(sum(CAST(fk_spend AS DECIMAL(38,4))), 0)::DOUBLE AS fk_spend,
             count(*)::BIGINT AS active_skus,
             count(*) FILTER (WHERE total_spend > 0)::BIGINT AS ad_spend_sku_count,
             count(*) FILTER (WHERE orders > 0)::BIGINT AS selling_sku_count,
             coalesce(sum(pageviews) FILTER (WHERE orders = 0), 0)::BIGINT AS zero_sales_pageviews
      FROM s)
SELECT revenue, az_revenue, fk_revenue, orders, az_orders, fk_orders, units, az_units, fk_units,
       pageviews, spend, az_spend, fk_spend, active_skus, 0.0::DOUBLE AS cogs,
       round(CASE WHEN spend > 0 THEN revenue * 0.7 / spend ELSE 0 END, 2)::DOUBLE AS roas,
       round(CASE WHEN pageviews > 0 THEN orders / pageviews * 100 ELSE 0 END, 2)::DOUBLE AS conversion,
       round(CASE WHEN revenue * 0.7 > 0 THEN spend / (revenue * 0.7) * 100 ELSE 0 END, 2)::DOUBLE AS tacos,
       revenue AS gross_margin,
       (CASE WHEN revenue > 0 THEN 100.0 ELSE 0.0 END)::DOUBLE AS gross_margin_pct,
       revenue - spend AS net_profit,
       round((CASE WHEN revenue > 0 THEN 100.0 ELSE 0.0 END)
             - (CASE WHEN revenue * 0.7 > 0 THEN spend / (revenue * 0.7) * 100 ELSE 0 END), 1)::DOUBLE
         AS contribution_margin,
       ad_spend_sku_count, selling_sku_count, zero_sales_pageviews
FROM t
"""

TREND_DAILY = f"""
SELECT date,
       sum(revenue_net)::DOUBLE AS revenue, sum(total_spend)::DOUBLE AS spend,
       sum(pageviews)::BIGINT AS pageviews, sum(orders)::BIGINT AS orders,
       sum(CASE WHEN channel = 'A' THEN revenue_net ELSE 0 END)::DOUBLE AS az_revenue,
       sum(CASE WHEN channel = 'A' THEN total_spend ELSE 0 END)::DOUBLE AS az_spend,
       sum(CASE WHEN channel = 'A' THEN pageviews ELSE 0 END)::BIGINT AS az_pageviews,
       sum(CASE WHEN channel = 'A' THEN orders ELSE 0 END)::BIGINT AS az_orders,
       sum(CASE WHEN channel = 'B' THEN revenue_net ELSE 0 END)::DOUBLE AS fk_revenue,
       sum(CASE WHEN channel = 'B' THEN total_spend ELSE 0 END)::DOUBLE AS fk_spend,
       sum(CASE WHEN channel = 'B' THEN pageviews ELSE 0 END)::BIGINT AS fk_pageviews,
       sum(CASE WHEN channel = 'B' THEN orders ELSE 0 END)::BIGINT AS fk_orders
FROM ({UNIFIED_MART}) GROUP BY date ORDER BY date
"""

AD_TYPE_SPLIT = f"""
WITH s AS (SELECT coalesce(sum(spend_sp), 0)::DOUBLE AS sp, coalesce(sum(spend_sb), 0)::DOUBLE AS sb,
                  coalesce(sum(spend_sd), 0)::DOUBLE AS sd FROM ({SKU_TABLE})),
r AS (SELECT 1 AS i, 'SP' AS ad_type, sp AS spend, sp + sb + sd AS total FROM s
      UNION ALL SELECT 2, 'SB', sb, sp + sb + sd FROM s
      UNION ALL SELECT 3, 'SD', sd, sp + sb + sd FROM s)
SELECT ad_type, spend,
       (CASE WHEN total > 0 THEN round(spend / total * 100, 1) ELSE 0 END)::DOUBLE AS pct
FROM r ORDER BY i
"""

ASIN_CONVERSION_COUNTS = f"""
SELECT asin, sum(pageviews)::BIGINT AS pageviews, sum(orders)::BIGINT AS orders
FROM ({SALES_TABLE}) GROUP BY asin
"""

ZONE_OF_CLUSTER = """
SELECT cluster_name AS cluster, zone FROM fc_directory WHERE cluster_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cluster_name ORDER BY row_seq) = 1
"""

MASTER_SETS = f"""
SELECT DISTINCT set_name, value FROM (
  SELECT 'fc' AS set_name, fc_code AS value FROM fc_directory WHERE fc_type = 'AMAZON'
  UNION ALL SELECT 'flex', fc_code FROM fc_directory WHERE fc_type = 'FLEX'
  UNION ALL SELECT 'ixd', unnest(['RQX1', 'MWT4', 'PLZ5', 'PLZ3', 'HGV1', 'HGV2'])
  UNION ALL SELECT 'local', fc_code FROM fc_directory WHERE fc_type = 'AMAZON'
            AND fc_code NOT IN ('RQX1', 'MWT4', 'PLZ5', 'PLZ3', 'HGV1', 'HGV2')
  UNION ALL SELECT 'asin', asin FROM assortment
  UNION ALL SELECT 'cluster', fulfilment_cluster FROM pin_directory
  UNION ALL SELECT 'pincode', {strip('pin_code')} FROM pin_directory)
WHERE value IS NOT NULL
"""

_STOCK_NUMBER = "coalesce(try_cast(replace({c}, ',', '') AS DOUBLE), 0)"
STOCK_BY_CLUSTER = f"""
WITH l AS (SELECT DISTINCT * FROM fc_stock),
f AS (SELECT fc_code, cluster_name FROM fc_directory
      QUALIFY row_number() OVER (PARTITION BY fc_code ORDER BY row_seq) = 1)
SELECT l.asin, f.cluster_name AS cluster,
       sum({_STOCK_NUMBER.format(c='ending_warehouse_balance')})::DOUBLE AS stock_qty,
       sum({_STOCK_NUMBER.format(c='in_transit_between_warehouses')})::DOUBLE AS transfer_qty
FROM l JOIN f ON l.location = f.fc_code
WHERE lower({strip('l.disposition')}) = 'sellable'
GROUP BY l.asin, f.cluster_name ORDER BY l.asin, cluster
"""



def _pin(c: str) -> str:
    return strip(f"regexp_replace({c}, '[.]0$', '')")


def _num(c: str) -> str:
    d = f"try_cast(replace({strip(c)}, ',', '') AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) OR {d} IS NULL THEN 0 ELSE {d} END)"


SALES_CLUSTER_SUMMARY = f"""
WITH l AS (SELECT DISTINCT * FROM shipped_orders),
p AS (SELECT {_pin('pin_code')} AS pin, fulfilment_cluster, zone FROM pin_directory
      WHERE {_pin('pin_code')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {_pin('pin_code')} ORDER BY row_seq) = 1),
x AS (SELECT l.row_seq, l.asin, l.amazon_order_id,
             try_strptime(split_part({strip('l.customer_shipment_date')}, 'T', 1), '%Y-%m-%d')::DATE AS d,
             {_pin('l.shipment_to_postal_code')} AS pin,
             {_num('l.quantity')} AS qty,
             {_num('l.product_amount')} + {_num('l.shipping_amount')} + {_num('l.gift_amount')} AS amount
      FROM l),
y AS (SELECT x.*, coalesce(p.fulfilment_cluster, 'N/A') AS cluster,
             coalesce(p.zone, 'N/A') AS zone
      FROM x LEFT JOIN p ON x.pin = p.pin),
span AS (SELECT greatest(1, coalesce(date_diff('day', min(d), max(d)), 0))::BIGINT AS span FROM y)
SELECT asin, cluster, sum(qty)::DOUBLE AS sales_qty, any_value(span.span) AS sales_day_count,
       round(sum(qty) / any_value(span.span), 2)::DOUBLE AS drr,
       round(sum(amount), 2)::DOUBLE AS total,
       count(DISTINCT amazon_order_id)::BIGINT AS unique_order_count,
       count(DISTINCT pin)::BIGINT AS unique_pincode_count,
       arg_min(zone, row_seq) AS demand_zone
FROM y, span WHERE asin IS NOT NULL GROUP BY asin, cluster
"""



AS_OF = "DATE '2026-06-30'"
_IXD = "('RQX1', 'MWT4', 'PLZ5', 'PLZ3', 'HGV1', 'HGV2')"

SHIPMENT_SUMMARY = f"""
WITH l AS (SELECT DISTINCT row_seq, shipment_id, asin, cluster, fc, status, final_qty,
                           appointment_date FROM inbound_shipments),
o AS (SELECT * FROM l WHERE status IS NOT NULL
      AND NOT regexp_matches(lower(status), 'closed|\\(blanks\\)|status')),
f AS (SELECT fc_code, fc_type FROM fc_directory WHERE fc_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY fc_code ORDER BY row_seq) = 1),
x AS (SELECT o.row_seq, o.asin,
             CASE WHEN {strip('o.cluster')} = '' THEN NULL ELSE o.cluster END AS cluster,
             CASE WHEN {strip('o.fc')} IN {_IXD} THEN 'IXD'
                  WHEN f.fc_type = 'AMAZON' THEN 'DFC' ELSE '' END AS type,
             {strip('o.status')} AS s, {_num('o.final_qty')} AS qty,
             '"' || nullif({strip('o.shipment_id')}, '') || '":"'
                 || nullif(split_part({strip('o.appointment_date')}, ' ', 1), '') || '"' AS detail,
             try_strptime(split_part({strip('o.appointment_date')}, ' ', 1), '%Y-%m-%d')::DATE AS appt
      FROM o LEFT JOIN f ON {strip('o.fc')} = f.fc_code),
d AS (SELECT asin, cluster, type, detail, min(row_seq) AS first_seq FROM x
      GROUP BY asin, cluster, type, detail),
dl AS (SELECT asin, cluster, type, '[' || coalesce(string_agg(detail, ', ' ORDER BY first_seq), '') || ']' AS details
       FROM d GROUP BY asin, cluster, type)
SELECT x.asin, x.cluster, x.type,
       sum(CASE WHEN s = 'Appointment Pending' THEN qty ELSE 0 END) AS pending_qty,
       sum(CASE WHEN s = 'Upcoming' THEN qty ELSE 0 END) AS upcoming_qty,
       sum(CASE WHEN s IN ('Receiving', 'Intransit', 'In Transit', 'Inbound') THEN qty ELSE 0 END)
         AS receiving_intransit_qty,
       sum(CASE WHEN s = 'Receiving' THEN qty ELSE 0 END) AS receiving_qty,
       sum(CASE WHEN s IN ('Intransit', 'In Transit', 'Inbound') THEN qty ELSE 0 END) AS intransit_qty,
       any_value(dl.details) AS details,
       coalesce(strftime(min(CASE WHEN x.type = 'DFC' AND appt >= {AS_OF} THEN appt END), '%Y-%m-%d'), '')
         AS dfc_next_arrival
FROM x JOIN dl ON x.asin IS NOT DISTINCT FROM dl.asin AND x.cluster IS NOT DISTINCT FROM dl.cluster
              AND x.type = dl.type
GROUP BY x.asin, x.cluster, x.type
"""

SKU_CLUSTER_GRID = f"""
WITH a AS (SELECT asin FROM ({SALES_CLUSTER_SUMMARY}) UNION SELECT asin FROM ({STOCK_BY_CLUSTER})
           UNION SELECT asin FROM ({SHIPMENT_SUMMARY}) UNION SELECT {key('child_asin')} FROM asin_daily
           UNION SELECT asin FROM assortment),
c AS (SELECT cluster FROM ({SALES_CLUSTER_SUMMARY}) UNION SELECT cluster FROM ({STOCK_BY_CLUSTER})
      UNION SELECT cluster FROM ({SHIPMENT_SUMMARY}) UNION SELECT fulfilment_cluster FROM pin_directory
      UNION SELECT ideal_cluster FROM pin_directory UNION SELECT cluster_name FROM fc_directory)
SELECT a.asin, c.cluster FROM a, c
WHERE a.asin IS NOT NULL AND c.cluster IS NOT NULL
  AND lower({strip('c.cluster')}) NOT IN ('', 'nan', 'none')
  AND NOT contains(upper(c.cluster), '_SF') AND c.cluster <> 'N/A'
"""

DEMAND_PLAN = f"""
WITH g AS ({SKU_CLUSTER_GRID}),
s AS ({SALES_CLUSTER_SUMMARY}), k AS ({STOCK_BY_CLUSTER}),
h AS (SELECT * FROM ({SHIPMENT_SUMMARY}) WHERE type = 'DFC' AND cluster IS NOT NULL),
j AS (SELECT g.asin, g.cluster, coalesce(s.drr, 0) AS drr, coalesce(s.sales_qty, 0) AS sales_qty,
             coalesce(k.stock_qty, 0) AS stock_qty, coalesce(k.transfer_qty, 0) AS transfer_qty,
             coalesce(h.receiving_qty, 0) AS receiving_qty,
             coalesce(h.pending_qty + h.upcoming_qty + h.intransit_qty, 0) AS shipment_qty
      FROM g LEFT JOIN s ON g.asin = s.asin AND g.cluster = s.cluster
      LEFT JOIN k ON g.asin = k.asin AND g.cluster = k.cluster
      LEFT JOIN h ON g.asin = h.asin AND g.cluster = h.cluster),
q0 AS (SELECT *, stock_qty + receiving_qty + transfer_qty + shipment_qty AS base,
              round(greatest(0, drr * 15 - (stock_qty + receiving_qty + transfer_qty + shipment_qty)), 2)
                AS p0_qty FROM j),
q1 AS (SELECT *, round(greatest(0, drr * 30 - base - p0_qty), 2) AS p1_qty FROM q0)
SELECT asin, cluster, drr, sales_qty, stock_qty, transfer_qty, receiving_qty, shipment_qty,
       p0_qty, p1_qty, round(greatest(0, drr * 60 - base - p1_qty - p0_qty), 2) AS p2_qty,
       CASE WHEN drr <> 0 THEN stock_qty / drr WHEN stock_qty > 0 THEN 999.0 ELSE 0.0 END
         AS days_of_cover
FROM q1
"""

NATIONAL_DOC = f"""
SELECT asin, national_stock, national_drr,
       CASE WHEN national_drr <> 0 THEN round(national_stock / national_drr, 2) ELSE 0 END AS national_doc
FROM (SELECT asin, sum(stock_qty) AS national_stock,
             sum(CAST(drr AS DECIMAL(20,2)))::DOUBLE AS national_drr
      FROM ({DEMAND_PLAN}) GROUP BY asin)
"""

STOCKOUT_ALERTS = f"""
WITH d AS ({DEMAND_PLAN}),
a AS (SELECT asin, cluster, min(CAST(dfc_next_arrival AS DATE)) AS arrival FROM ({SHIPMENT_SUMMARY})
      WHERE type = 'DFC' AND dfc_next_arrival <> '' GROUP BY asin, cluster),
v AS (SELECT d.*, a.arrival,
             CASE WHEN drr = 0 THEN 999.0 ELSE (stock_qty + receiving_qty) / drr END AS da,
             CASE WHEN drr = 0 THEN 999.0 ELSE (stock_qty + receiving_qty + shipment_qty) / drr END AS db
      FROM d LEFT JOIN a ON d.asin = a.asin AND d.cluster = a.cluster),
w AS (SELECT *, CASE WHEN arrival IS NOT NULL AND da > date_diff('day', {AS_OF}, arrival)
                     THEN db ELSE da END AS days FROM v)
SELECT asin, cluster,
       CASE WHEN days >= 999 THEN 'Never'
            ELSE strftime({AS_OF} + CAST(round_even(least(days, 998), 0) AS INTEGER), '%Y-%m-%d')
       END AS stock_out_date,
       CASE WHEN days_of_cover < 30 THEN '<30 Days' WHEN days_of_cover < 45 THEN '<45 Days'
            WHEN days_of_cover < 60 THEN 'Healthy' WHEN days_of_cover < 90 THEN '>60 Days'
            WHEN days_of_cover < 120 THEN '>90 Days' ELSE '>120 Days' END AS cover_alert
FROM w
"""

REPLENISHMENT_PLAN = f"""
SELECT d.asin, d.cluster, coalesce(z.zone, '') AS zone, d.drr, d.stock_qty, d.shipment_qty,
       d.receiving_qty, d.p0_qty, d.p1_qty, d.p2_qty, d.days_of_cover, n.national_doc,
       s.stock_out_date, s.cover_alert
FROM ({DEMAND_PLAN}) d JOIN ({NATIONAL_DOC}) n ON d.asin = n.asin
JOIN ({STOCKOUT_ALERTS}) s ON d.asin = s.asin AND d.cluster = s.cluster
LEFT JOIN ({ZONE_OF_CLUSTER}) z ON d.cluster = z.cluster
"""

_MASTER_FC = "(SELECT DISTINCT fc_code FROM fc_directory WHERE fc_code IS NOT NULL AND fc_type IN ('AMAZON', 'FLEX'))"
_MASTER_ASIN = "(SELECT DISTINCT asin FROM assortment WHERE asin IS NOT NULL)"
_MASTER_CLUSTER = "(SELECT DISTINCT fulfilment_cluster FROM pin_directory WHERE fulfilment_cluster IS NOT NULL)"
_MASTER_PIN = f"(SELECT DISTINCT try_cast({strip('pin_code')} AS DOUBLE) AS p FROM pin_directory)"

VALIDATE_ORDER_LINES = f"""
WITH l AS (SELECT DISTINCT row_seq, asin, fc_code, shipment_to_postal_code AS postal,
                           customer_shipment_date AS sd FROM shipped_orders),
x AS (SELECT *, try_cast({strip('postal')} AS DOUBLE) AS pn,
             coalesce(try_strptime(split_part({strip('sd')}, 'T', 1), '%Y-%m-%d')::DATE,
                      try_strptime({strip('sd')}, '%d/%m/%Y')::DATE) AS d
      FROM l)
SELECT 'sales' AS report, row_seq AS row, 'FC CODE' AS "column", fc_code AS value,
       'FC CODE not found in master' AS message, asin FROM x
WHERE fc_code IS NOT NULL AND fc_code NOT IN {_MASTER_FC}
UNION ALL
SELECT 'sales', row_seq, 'Shipment To Postal Code', postal, 'Invalid Pincode format', asin FROM x
WHERE postal IS NOT NULL AND {strip('postal')} <> '' AND pn IS NULL
UNION ALL
SELECT 'sales', row_seq, 'Shipment To Postal Code', postal, 'Pincode not found in master', asin FROM x
WHERE postal IS NOT NULL AND {strip('postal')} <> '' AND pn IS NOT NULL
  AND pn NOT IN (SELECT p FROM {_MASTER_PIN} WHERE p IS NOT NULL)
UNION ALL
SELECT 'sales', row_seq, 'ASIN', asin, 'ASIN not found in master', asin FROM x
WHERE asin IS NULL OR asin NOT IN {_MASTER_ASIN}
UNION ALL
SELECT 'sales', row_seq, 'Customer Shipment Date', sd,
       'Date is before Today - 120 days (' || strftime({AS_OF} - 120, '%Y-%m-%d') || ')', asin FROM x
WHERE d < {AS_OF} - 120
"""

VALIDATE_INBOUND_SHIPMENTS = f"""
WITH l AS (SELECT DISTINCT row_seq, asin, fc, cluster, status, loading_date FROM inbound_shipments),
x AS (SELECT *, try_strptime({strip('loading_date')}, '%d/%m/%Y')::DATE AS d FROM l
      WHERE status IS NOT NULL AND {strip('status')} NOT IN ('Closed', 'STATUS', '(Blanks)'))
SELECT 'shipment' AS report, row_seq AS row, 'ASIN' AS "column", asin AS value,
       'ASIN not found in master' AS message, asin FROM x
WHERE asin IS NOT NULL AND asin NOT IN {_MASTER_ASIN}
UNION ALL
SELECT 'shipment', row_seq, 'FC', fc, 'FC CODE/FC not found in master', asin FROM x
WHERE fc IS NOT NULL AND fc NOT IN {_MASTER_FC}
UNION ALL
SELECT 'shipment', row_seq, 'CLUSTER', cluster, 'Cluster not found in master', asin FROM x
WHERE cluster IS NOT NULL AND {strip('cluster')} <> '' AND cluster NOT IN {_MASTER_CLUSTER}
UNION ALL
SELECT 'shipment', row_seq, 'LOADING DATE', loading_date,
       'Loading Date is before Today-15 days (' || strftime({AS_OF} - 15, '%Y-%m-%d')
         || '), flagged as too old', asin FROM x
WHERE d < {AS_OF} - 15
"""

VALIDATE_FC_STOCK = f"""
WITH l AS (SELECT DISTINCT row_seq, asin, location, snapshot_date FROM fc_stock),
x AS (SELECT *, try_strptime({strip('snapshot_date')}, '%m/%d/%Y')::DATE AS d FROM l)
SELECT 'stock' AS report, row_seq AS row, 'ASIN' AS "column", asin AS value,
       'ASIN not found in master' AS message, asin FROM x
WHERE asin IS NOT NULL AND asin NOT IN {_MASTER_ASIN}
UNION ALL
SELECT 'stock', row_seq, 'Location', location, 'FC CODE/Location not found in master', asin FROM x
WHERE location IS NOT NULL AND location NOT IN {_MASTER_FC}
UNION ALL
SELECT 'stock', row_seq, 'Date', snapshot_date,
       'Date not in range Today-5 to Today (' || strftime({AS_OF} - 5, '%Y-%m-%d') || ' to '
         || strftime({AS_OF}, '%Y-%m-%d') || ')', asin FROM x
WHERE d < {AS_OF} - 5 OR d > {AS_OF}
"""

VALIDATION_SUMMARY = f"""
WITH e AS (SELECT * FROM ({VALIDATE_ORDER_LINES}) UNION ALL SELECT * FROM ({VALIDATE_INBOUND_SHIPMENTS})
           UNION ALL SELECT * FROM ({VALIDATE_FC_STOCK})),
r AS (SELECT * FROM (VALUES (0, 'sales'), (1, 'shipment'), (2, 'stock')) AS t(i, report)),
c AS (SELECT r.i, r.report, count(e.report) AS errors FROM r LEFT JOIN e ON r.report = e.report
      GROUP BY r.i, r.report)
SELECT report, errors FROM c
UNION ALL SELECT 'total', sum(errors) FROM c
"""



def rnd(x: str, d: int) -> str:
    """Round half away from zero on the decimal form of the value (as Spark's round does)."""
    return f"round(CAST({x} AS DECIMAL(38,10)), {d})::DOUBLE"


def growth(c: str, p: str) -> str:
    return f"(CASE WHEN ({p}) = 0 THEN 0.0 ELSE {rnd(f'(({c}) - ({p})) / abs({p}) * 100', 1)} END)"


_MONTHS = f"""
SELECT date_trunc('month', {AS_OF})::DATE AS cm0, {AS_OF} AS cm1,
       (date_trunc('month', {AS_OF}) - INTERVAL 1 MONTH)::DATE AS pm0,
       (date_trunc('month', {AS_OF}) - INTERVAL 1 DAY)::DATE AS pm1,
       (date_trunc('month', {AS_OF}) - INTERVAL 2 MONTH)::DATE AS ppm0,
       (date_trunc('month', {AS_OF}) - INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS ppm1
"""

KPI_GROWTH = f"""
WITH m AS ({_MONTHS}),
u AS ({UNIFIED_MART}),
s AS (SELECT
  coalesce(sum(revenue_net) FILTER (WHERE date BETWEEN m.cm0 AND m.cm1), 0)::DOUBLE AS rc,
  coalesce(sum(revenue_net) FILTER (WHERE date BETWEEN m.pm0 AND m.pm1), 0)::DOUBLE AS rp,
  coalesce(sum(revenue_net) FILTER (WHERE date BETWEEN m.ppm0 AND m.ppm1), 0)::DOUBLE AS rpp,
  coalesce(sum(revenue_net) FILTER (WHERE date BETWEEN (m.cm0 - INTERVAL 1 YEAR)::DATE
                                        AND (m.cm1 - INTERVAL 1 YEAR)::DATE), 0)::DOUBLE AS ryc,
  coalesce(sum(revenue_net) FILTER (WHERE date BETWEEN (m.pm0 - INTERVAL 1 YEAR)::DATE
                                        AND (m.pm1 - INTERVAL 1 YEAR)::DATE), 0)::DOUBLE AS ryp,
  coalesce(sum(total_spend) FILTER (WHERE date BETWEEN m.cm0 AND m.cm1), 0)::DOUBLE AS sc,
  coalesce(sum(total_spend) FILTER (WHERE date BETWEEN m.pm0 AND m.pm1), 0)::DOUBLE AS sp
  FROM u, m)
SELECT rc AS cm_revenue, rp AS pm_revenue, {growth('rc', 'rp')} AS mom_growth,
       {growth('rc', 'ryc')} AS yoy_growth, {growth('rp', 'rpp')} AS prev_mom,
       {growth('rp', 'ryp')} AS prev_yoy, {growth('sc', 'sp')} AS mom_spend_growth,
       {rnd("(CASE WHEN sc > 0 THEN 0.7 * rc / sc ELSE 0 END) - (CASE WHEN sp > 0 THEN 0.7 * rp / sp ELSE 0 END)", 2)}
         AS mom_roas_change,
       {rnd("(CASE WHEN rc > 0 THEN sc / (0.7 * rc) * 100 ELSE 0 END) - (CASE WHEN rp > 0 THEN sp / (0.7 * rp) * 100 ELSE 0 END)", 1)}
         AS mom_tacos_change
FROM s
"""

PLATFORM_SPLIT = f"""
WITH k AS ({KPI_ROW})
SELECT channel, revenue,
       CASE WHEN total > 0 THEN {rnd('revenue / total * 100', 1)} ELSE 0.0 END AS pct, 0.0 AS growth
FROM (SELECT 'A' AS channel, az_revenue AS revenue, revenue AS total FROM k
      UNION ALL SELECT 'B', fk_revenue, revenue FROM k)
WHERE revenue > 0
"""

PORTFOLIO_UNITS_TOP10 = f"""
SELECT row_number() OVER (ORDER BY units DESC, portfolio) AS rank, portfolio, units FROM (
  SELECT CASE WHEN portfolio IS NULL OR portfolio = '' THEN 'Unmapped' ELSE portfolio END AS portfolio,
         sum(units)::BIGINT AS units
  FROM ({SKU_TABLE}) GROUP BY 1)
ORDER BY units DESC, portfolio LIMIT 10
"""

MONTH_FORECAST_SERIES = f"""
WITH k AS ({KPI_ROW}),
r AS (SELECT revenue AS rev, revenue / day({AS_OF}) AS rate, day({AS_OF}) AS e,
             day(last_day({AS_OF})) AS dm FROM k)
SELECT d AS day,
       CASE WHEN d <= e THEN {rnd('rate * d', 2)} END AS actual,
       CASE WHEN d > e THEN {rnd('rev + rate * (d - e)', 2)} END AS forecast,
       {rnd('rate * dm', 2)} AS target, {rnd('rate', 2)} AS daily_avg
FROM r, range(1, 32) t(d) WHERE d <= dm
"""

PROFIT_WATERFALL = f"""
WITH k AS ({KPI_ROW})
SELECT 1 AS step, 'Revenue' AS label, {rnd('revenue', 2)} AS value FROM k
UNION ALL SELECT 2, 'Ad Spend', {rnd('-spend', 2)} FROM k
UNION ALL SELECT 3, 'Gross Profit', {rnd('gross_margin', 2)} FROM k
UNION ALL SELECT 4, 'Net Profit', {rnd('net_profit', 2)} FROM k
"""

INVENTORY_STATUS = f"""
WITH s AS ({SKU_TABLE}),
a AS (SELECT coalesce(avg(units) FILTER (WHERE units > 0), 1.0) AS avg FROM s),
x AS (SELECT s.*, a.avg,
             CASE WHEN units = 0 THEN 'OOS' WHEN units >= 2 * avg THEN 'Overstock'
                  WHEN units <= 0.25 * avg THEN 'Low Stock' ELSE 'In Stock' END AS status FROM s, a)
SELECT product_id, CASE WHEN category IS NULL OR category = '' THEN 'Unknown' ELSE category END AS category,
       units, {rnd('revenue', 2)} AS revenue, status,
       CASE status WHEN 'OOS' THEN 'danger' WHEN 'Overstock' THEN 'neutral'
                   WHEN 'Low Stock' THEN 'warn' ELSE 'good' END AS status_class,
       {rnd('avg', 1)} AS avg_units
FROM x
"""

INVENTORY_SUMMARY = f"""
WITH i AS ({INVENTORY_STATUS})
SELECT count(*) FILTER (WHERE status = 'In Stock') AS in_stock,
       count(*) FILTER (WHERE status = 'Low Stock') AS low_stock,
       count(*) FILTER (WHERE status = 'OOS') AS oos,
       count(*) FILTER (WHERE status = 'Overstock') AS overstock,
       count(*) FILTER (WHERE status IN ('In Stock', 'Low Stock', 'Overstock')) AS active_skus,
       {rnd("coalesce(sum(revenue) FILTER (WHERE status = 'OOS'), 0)", 2)} AS lost_sales,
       count(*) FILTER (WHERE status = 'OOS') AS skus_affected, 0 AS orders_lost
FROM i
"""

INVENTORY_POSITION = f"""
WITH s AS ({SKU_TABLE}),
t AS (SELECT coalesce(sum(revenue), 0) AS total,
             coalesce(sum(az_revenue) FILTER (WHERE units > 30), 0) AS b0,
             coalesce(sum(az_revenue) FILTER (WHERE units BETWEEN 11 AND 30), 0) AS b1,
             coalesce(sum(az_revenue) FILTER (WHERE units BETWEEN 1 AND 10), 0) AS b2,
             coalesce(sum(az_revenue) FILTER (WHERE units = 0), 0) AS b3 FROM s)
SELECT label, revenue, {rnd('revenue / total * 100', 1)} AS pct FROM (
  SELECT 0 AS i, 'In Stock (>30 Days)' AS label, b0 AS revenue, total FROM t
  UNION ALL SELECT 1, 'Low Stock (15–30D)', b1, total FROM t
  UNION ALL SELECT 2, 'Critical (<15 Days)', b2, total FROM t
  UNION ALL SELECT 3, 'Out of Stock', b3, total FROM t)
WHERE total > 0 ORDER BY i
"""

BUSINESS_HEALTH_SCORE = f"""
WITH k AS ({KPI_ROW}), v AS ({INVENTORY_SUMMARY}),
p AS (SELECT greatest(0, least(100, 50 + 0.0)) AS g, greatest(0, least(100, k.gross_margin_pct)) AS pr,
             least(100, floor(v.in_stock / CASE WHEN v.in_stock + v.low_stock + v.oos + v.overstock = 0
                                                THEN 1 ELSE v.in_stock + v.low_stock + v.oos + v.overstock END
                              * 100)) AS inv,
             least(100, floor(k.conversion * 10)) AS ops
      FROM k, v)
SELECT round_even(0.3 * g + 0.3 * pr + 0.25 * inv + 0.15 * ops, 0)::BIGINT AS score,
       round_even(g, 0)::BIGINT AS growth, round_even(pr, 0)::BIGINT AS profitability,
       round_even(inv, 0)::BIGINT AS inventory, round_even(ops, 0)::BIGINT AS operations
FROM p
"""

PRIORITY_ACTIONS = f"""
WITH k AS ({KPI_ROW}), v AS ({INVENTORY_SUMMARY}),
r AS (SELECT 1 AS o, 'Reduce Ad Spend' AS title, 'High' AS priority FROM k WHERE tacos > 15
      UNION ALL SELECT 2, 'Restock ' || oos || ' Out-of-Stock SKUs', 'High' FROM v WHERE oos > 0
      UNION ALL SELECT 3, 'Replenish ' || low_stock || ' Low-Stock SKUs', 'Medium' FROM v WHERE low_stock > 0
      UNION ALL SELECT 5, 'Improve Gross Margins', 'Medium' FROM k WHERE gross_margin_pct < 20),
a AS (SELECT * FROM r UNION ALL
      SELECT 6, 'Review Dashboard Metrics', 'Low' WHERE NOT EXISTS (SELECT 1 FROM r))
SELECT row_number() OVER (ORDER BY o) AS rank, title, priority FROM a
"""

MARKETING_CARD = f"""
SELECT k.spend AS ad_spend, g.mom_spend_growth AS ad_spend_change, k.roas,
       g.mom_roas_change AS roas_change_pct, k.tacos, g.mom_tacos_change AS tacos_change,
       k.ad_spend_sku_count, k.selling_sku_count, k.zero_sales_pageviews
FROM ({KPI_ROW}) k, ({KPI_GROWTH}) g
"""

FILTER_VALUES = f"""
WITH a AS ({MART_A}), b AS ({MART_B}),
v AS (SELECT 'asin' AS field, asin AS value FROM a
      UNION ALL SELECT 'fsn', fsn FROM b
      UNION ALL SELECT 'category', category FROM a UNION ALL SELECT 'category', category FROM b
      UNION ALL SELECT 'portfolio', portfolio FROM a UNION ALL SELECT 'portfolio', portfolio FROM b
      UNION ALL SELECT 'subcategory', subcategory FROM a UNION ALL SELECT 'subcategory', subcategory FROM b),
c AS (SELECT DISTINCT field, value FROM v
      WHERE value IS NOT NULL AND trim(value) <> '' AND value NOT IN ('nan', 'None', 'null'))
SELECT field, value FROM c
UNION ALL SELECT DISTINCT 'platform', CASE WHEN field = 'asin' THEN 'A' ELSE 'B' END FROM c
WHERE field IN ('asin', 'fsn')
"""

CATEGORY_PERFORMANCE = f"""
WITH s AS ({SKU_TABLE}),
c AS (SELECT CASE WHEN category IS NULL OR category = '' THEN 'Unknown' ELSE category END AS category,
             sum(revenue) AS revenue FROM s GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM c)
SELECT category, revenue, 0.0 AS growth,
       CASE WHEN total > 0 THEN {rnd('revenue / total * 100', 1)} ELSE 0.0 END AS contribution
FROM c, t
"""

PORTFOLIO_PERFORMANCE = f"""
WITH s AS ({SKU_TABLE}),
c AS (SELECT CASE WHEN portfolio IS NULL OR portfolio = '' THEN 'Unknown' ELSE portfolio END AS portfolio,
             sum(revenue) AS revenue FROM s GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM c)
SELECT portfolio, revenue, 0.0 AS growth,
       CASE WHEN total > 0 THEN {rnd('revenue / total * 100', 1)} ELSE 0.0 END AS contribution
FROM c, t
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id,
       CASE WHEN portfolio = '' THEN 'Standard' ELSE portfolio END AS portfolio, revenue, 0.0 AS growth
FROM ({SKU_TABLE}) ORDER BY revenue DESC, product_id LIMIT 5
"""

DECLINING_PRODUCTS = f"""
WITH m AS ({_MONTHS}), u AS ({UNIFIED_MART}),
r AS (SELECT s.product_id,
             coalesce(sum(u.revenue_net) FILTER (WHERE u.date BETWEEN m.cm0 AND m.cm1), 0)::DOUBLE AS cm,
             coalesce(sum(u.revenue_net) FILTER (WHERE u.date BETWEEN m.pm0 AND m.pm1), 0)::DOUBLE AS pm
      FROM (SELECT DISTINCT product_id FROM u) s CROSS JOIN m
      LEFT JOIN u ON u.product_id = s.product_id
      GROUP BY s.product_id),
g AS (SELECT product_id, cm AS cm_revenue, pm AS pm_revenue, {growth('cm', 'pm')} AS mom_growth FROM r)
SELECT row_number() OVER (ORDER BY mom_growth, product_id) AS rank, product_id, cm_revenue, pm_revenue,
       mom_growth
FROM g WHERE mom_growth < 0 ORDER BY mom_growth, product_id LIMIT 5
"""

AVERAGE_ORDER_VALUE = f"""
SELECT product_id, revenue, orders, CASE WHEN orders > 0 THEN revenue / orders ELSE 0.0 END AS aov
FROM ({SKU_TABLE})
"""

DOCUMENTED_STOCK_FLAGS = f"""
SELECT product_id, pageviews, orders, units, pageviews > 20 AND orders = 0 AS oos,
       orders BETWEEN 1 AND 3 AND pageviews > 50 AS low,
       units > 50 AND orders > 0 AND units > 10 * orders AS "over"
FROM ({SKU_TABLE})
"""

DOCUMENTED_DAYS_OF_COVER = f"""
SELECT product_id, units, pageviews,
       (units * 1.5 + pageviews / 10) / greatest(units / 30, 0.1) AS days_of_cover
FROM ({SKU_TABLE})
"""

_PCT_TEXT = "regexp_replace(CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS VARCHAR), '0+$', '')"
ASIN_CONVERSION = f"""
WITH c AS ({ASIN_CONVERSION_COUNTS}),
t AS (SELECT *, {_PCT_TEXT.format(x='CASE WHEN pageviews > 0 THEN orders / pageviews * 100 ELSE 0 END')} AS txt
      FROM c)
SELECT asin, pageviews, orders,
       (CASE WHEN ends_with(txt, '.') THEN txt || '0' ELSE txt END) || '%' AS conversion_pct
FROM t
"""

IDEAL_CLUSTER_MAP = f"""
WITH l AS (SELECT DISTINCT row_seq, asin, shipment_to_postal_code FROM shipped_orders),
p AS (SELECT {_pin('pin_code')} AS pin, fulfilment_cluster, ideal_cluster, row_seq AS pin_seq
      FROM pin_directory),
j AS (SELECT l.asin, p.fulfilment_cluster, p.ideal_cluster, l.row_seq AS order_seq, p.pin_seq
      FROM l JOIN p ON {_pin('l.shipment_to_postal_code')} = p.pin)
SELECT asin, fulfilment_cluster,
       arg_min(ideal_cluster, (order_seq, pin_seq)) FILTER (WHERE ideal_cluster IS NOT NULL) AS ideal_cluster
FROM j GROUP BY asin, fulfilment_cluster
"""

_EXPORT_METRICS = f"""
       {rnd("CASE WHEN spend > 0 THEN revenue * 0.7 / spend ELSE 0 END", 2)} AS roas,
       {rnd("CASE WHEN revenue > 0 THEN spend / (revenue * 0.7) * 100 ELSE 0 END", 2)} AS tacos_pct,
       {rnd("CASE WHEN page_views > 0 THEN orders / page_views * 100 ELSE 0 END", 2)} AS cvr_pct,
       units * price AS cogs_total,
       {rnd("revenue - units * price", 2)} AS gross_margin,
       {rnd("CASE WHEN revenue > 0 THEN (revenue - units * price) / revenue * 100 ELSE 0 END", 2)}
         AS gross_margin_pct,
       {rnd("revenue - units * price - spend", 2)} AS net_profit,
       {rnd("(CASE WHEN revenue > 0 THEN (revenue - units * price) / revenue * 100 ELSE 0 END) - (CASE WHEN revenue > 0 THEN spend / (revenue * 0.7) * 100 ELSE 0 END)", 2)}
         AS contribution_margin_pct"""

SKU_EXPORT = f"""
WITH g AS (SELECT product_id, max(channel) AS platform, coalesce(max(portfolio), 'Unknown') AS portfolio,
                  coalesce(max(category), 'Unknown') AS category,
                  coalesce(max(subcategory), 'Unknown') AS subcategory, max(price)::DOUBLE AS price,
                  sum(pageviews)::BIGINT AS page_views, sum(units)::BIGINT AS units,
                  sum(orders)::BIGINT AS orders, sum(revenue_gross)::DOUBLE AS revenue,
                  sum(total_spend)::DOUBLE AS spend, sum(spend_sp)::DOUBLE AS spend_sp,
                  sum(spend_sb)::DOUBLE AS spend_sb, sum(spend_sd)::DOUBLE AS spend_sd
           FROM ({UNIFIED_MART}) GROUP BY product_id)
SELECT platform, product_id, portfolio, category, subcategory, page_views, units, orders,
       {rnd('revenue', 2)} AS revenue, price, {rnd('spend', 2)} AS spend, {_EXPORT_METRICS},
       {rnd('spend_sp', 2)} AS spend_sp, {rnd('spend_sb', 2)} AS spend_sb, {rnd('spend_sd', 2)} AS spend_sd
FROM g
"""

MONTHLY_SKU_REPORT = f"""
WITH d AS (SELECT DISTINCT row_seq, child_asin, page_views_total, units_ordered, ordered_product_sales,
                           total_order_items FROM asin_daily WHERE ends_with(file_name, '-03-2026.csv')),
s AS (SELECT {key('child_asin')} AS asin, sum({count('page_views_total')}) AS page_views,
             sum({count('units_ordered')}) AS units, sum({count('total_order_items')}) AS orders,
             sum({money('ordered_product_sales')}) AS revenue
      FROM d WHERE {key('child_asin')} IS NOT NULL GROUP BY 1),
p AS (SELECT {strip('asin')} AS asin, sum({money('spend')}) AS spend FROM asin_ad_spend
      WHERE {date('report_date', '%Y-%m-%d', '%b %d, %Y')} BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
        AND {strip('asin')} IS NOT NULL GROUP BY 1),
l AS (SELECT *, {strip('product_id')} AS pid FROM listing_reports WHERE channel = 'A'),
c AS (SELECT pid AS asin, portfolio, category, subcategory FROM l WHERE report = 'category' AND pid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pid ORDER BY row_seq) = 1),
r AS (SELECT pid AS asin, {money('amount')} AS price FROM l WHERE report = 'price' AND pid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pid ORDER BY row_seq) = 1),
k AS (SELECT asin FROM s UNION SELECT asin FROM p UNION SELECT asin FROM c UNION SELECT asin FROM r),
j AS (SELECT k.asin,
             CASE WHEN c.portfolio IS NULL OR {strip('c.portfolio')} = '' THEN 'Unknown' ELSE c.portfolio END AS portfolio,
             CASE WHEN c.category IS NULL OR {strip('c.category')} = '' THEN 'Unknown' ELSE c.category END AS category,
             CASE WHEN c.subcategory IS NULL OR {strip('c.subcategory')} = '' THEN 'Unknown' ELSE c.subcategory END
               AS subcategory,
             coalesce(s.page_views, 0)::BIGINT AS page_views, coalesce(s.units, 0)::BIGINT AS units,
             coalesce(s.orders, 0)::BIGINT AS orders, coalesce(s.revenue, 0)::DOUBLE AS revenue,
             coalesce(r.price, 0)::DOUBLE AS price, coalesce(p.spend, 0)::DOUBLE AS spend
      FROM k LEFT JOIN s ON k.asin = s.asin LEFT JOIN p ON k.asin = p.asin
      LEFT JOIN c ON k.asin = c.asin LEFT JOIN r ON k.asin = r.asin)
SELECT asin, portfolio, category, subcategory, page_views, units, orders, {rnd('revenue', 2)} AS revenue,
       price, {rnd('spend', 2)} AS spend, {_EXPORT_METRICS}
FROM j
"""


# Output layout of each query with a reference: column name and DuckDB type.
LAYOUTS: dict[str, tuple[str, str]] = {
    "ingest_asin_daily": (SALES_TABLE, "date DATE, asin VARCHAR, pageviews BIGINT, units BIGINT, "
                          "orders BIGINT, revenue DOUBLE"),
    "ingest_asin_ad_spend": (SPEND_TABLE, "date DATE, asin VARCHAR, ad_account VARCHAR, "
                             "ad_type VARCHAR, spend DOUBLE"),
    "ingest_category_map": (CATEGORY_TABLE, "channel VARCHAR, product_id VARCHAR, sku VARCHAR, "
                            "portfolio VARCHAR, category VARCHAR, subcategory VARCHAR"),
    "ingest_price_list": (PRICE_TABLE, "channel VARCHAR, product_id VARCHAR, price DOUBLE"),
    "ingest_coupons": (COUPON_TABLE, "fsn VARCHAR, coupon_value DOUBLE"),
    "ingest_fsn_traffic": (TRAFFIC_TABLE, "fsn VARCHAR, date DATE, sku VARCHAR, vertical VARCHAR, "
                           "page_views BIGINT, product_clicks BIGINT, units BIGINT, revenue DOUBLE"),
    "ingest_campaign_map": (CAMPAIGN_MAP_TABLE, "campaign_id VARCHAR, fsn_id VARCHAR, date DATE, "
                            "campaign_name VARCHAR"),
    "ingest_campaign_spend": (CAMPAIGN_SPEND_TABLE, "campaign_id VARCHAR, fsn_id VARCHAR, "
                              "ad_spend DOUBLE"),
    "ingest_invoices": (INVOICE_TABLE, "order_id VARCHAR, order_item_id VARCHAR, fsn VARCHAR, "
                        "item_quantity BIGINT, taxable_value DOUBLE, invoice_amount DOUBLE"),
    "build_mart_a": (MART_A, "date DATE, asin VARCHAR, portfolio VARCHAR, category VARCHAR, "
                     "subcategory VARCHAR, price DOUBLE, pageviews BIGINT, units BIGINT, "
                     "orders BIGINT, revenue DOUBLE, spend_sp DOUBLE, spend_sb DOUBLE, "
                     "spend_sd DOUBLE, total_spend DOUBLE"),
    "build_mart_b": (MART_B, "date DATE, fsn VARCHAR, portfolio VARCHAR, category VARCHAR, "
                     "subcategory VARCHAR, price DOUBLE, pageviews BIGINT, units BIGINT, "
                     "orders BIGINT, revenue DOUBLE, total_spend DOUBLE, spend_sp DOUBLE, "
                     "spend_sb DOUBLE, spend_sd DOUBLE, taxable_value DOUBLE, "
                     "invoice_amount DOUBLE, coupon_total DOUBLE, coupon_error BOOLEAN"),
    "fsn_spend_chain": (FSN_SPEND_CHAIN, "fsn VARCHAR, total_spend DOUBLE"),
    "fsn_invoice_totals": (FSN_INVOICE_TOTALS, "fsn VARCHAR, taxable_value DOUBLE, "
                           "invoice_amount DOUBLE, item_quantity BIGINT"),
    "coupon_mismatches": (COUPON_MISMATCHES, "fsn VARCHAR, coupon_value DOUBLE, "
                          "item_quantity BIGINT, coupon_total DOUBLE, invoice_amount DOUBLE, "
                          "difference DOUBLE"),
    "unified_mart": (UNIFIED_MART, "channel VARCHAR, date DATE, product_id VARCHAR, "
                     "portfolio VARCHAR, category VARCHAR, subcategory VARCHAR, price DOUBLE, "
                     "pageviews BIGINT, units BIGINT, orders BIGINT, revenue_gross DOUBLE, "
                     "revenue_net DOUBLE, total_spend DOUBLE, spend_sp DOUBLE, spend_sb DOUBLE, "
                     "spend_sd DOUBLE"),
    "sku_table": (SKU_TABLE, "product_id VARCHAR, category VARCHAR, portfolio VARCHAR, "
                  "revenue DOUBLE, total_spend DOUBLE, orders BIGINT, pageviews BIGINT, "
                  "units BIGINT, spend_sp DOUBLE, spend_sb DOUBLE, spend_sd DOUBLE, "
                  "az_revenue DOUBLE, fk_revenue DOUBLE, az_orders BIGINT, fk_orders BIGINT, "
                  "az_units BIGINT, fk_units BIGINT, az_spend DOUBLE, fk_spend DOUBLE"),
    "kpi_row": (KPI_ROW, "revenue DOUBLE, az_revenue DOUBLE, fk_revenue DOUBLE, orders BIGINT, "
                "az_orders BIGINT, fk_orders BIGINT, units BIGINT, az_units BIGINT, "
                "fk_units BIGINT, pageviews BIGINT, spend DOUBLE, az_spend DOUBLE, "
                "fk_spend DOUBLE, active_skus BIGINT, cogs DOUBLE, roas DOUBLE, "
                "conversion DOUBLE, tacos DOUBLE, gross_margin DOUBLE, gross_margin_pct DOUBLE, "
                "net_profit DOUBLE, contribution_margin DOUBLE, ad_spend_sku_count BIGINT, "
                "selling_sku_count BIGINT, zero_sales_pageviews BIGINT"),
    "trend_daily": (TREND_DAILY, "date DATE, revenue DOUBLE, spend DOUBLE, pageviews BIGINT, "
                    "orders BIGINT, az_revenue DOUBLE, az_spend DOUBLE, az_pageviews BIGINT, "
                    "az_orders BIGINT, fk_revenue DOUBLE, fk_spend DOUBLE, fk_pageviews BIGINT, "
                    "fk_orders BIGINT"),
    "ad_type_split": (AD_TYPE_SPLIT, "ad_type VARCHAR, spend DOUBLE, pct DOUBLE"),
    "zone_of_cluster": (ZONE_OF_CLUSTER, "cluster VARCHAR, zone VARCHAR"),
    "master_sets": (MASTER_SETS, "set_name VARCHAR, value VARCHAR"),
    "stock_by_cluster": (STOCK_BY_CLUSTER, "asin VARCHAR, cluster VARCHAR, stock_qty DOUBLE, "
                         "transfer_qty DOUBLE"),
    "sales_cluster_summary": (SALES_CLUSTER_SUMMARY, "asin VARCHAR, cluster VARCHAR, "
                              "sales_qty DOUBLE, sales_day_count BIGINT, drr DOUBLE, "
                              "total DOUBLE, unique_order_count BIGINT, "
                              "unique_pincode_count BIGINT, demand_zone VARCHAR"),
    "shipment_summary": (SHIPMENT_SUMMARY, "asin VARCHAR, cluster VARCHAR, type VARCHAR, "
                         "pending_qty DOUBLE, upcoming_qty DOUBLE, receiving_intransit_qty DOUBLE, "
                         "receiving_qty DOUBLE, intransit_qty DOUBLE, details VARCHAR, "
                         "dfc_next_arrival VARCHAR"),
    "sku_cluster_grid": (SKU_CLUSTER_GRID, "asin VARCHAR, cluster VARCHAR"),
    "demand_plan": (DEMAND_PLAN, "asin VARCHAR, cluster VARCHAR, drr DOUBLE, sales_qty DOUBLE, "
                    "stock_qty DOUBLE, transfer_qty DOUBLE, receiving_qty DOUBLE, "
                    "shipment_qty DOUBLE, p0_qty DOUBLE, p1_qty DOUBLE, p2_qty DOUBLE, "
                    "days_of_cover DOUBLE"),
    "national_doc": (NATIONAL_DOC, "asin VARCHAR, national_stock DOUBLE, national_drr DOUBLE, "
                     "national_doc DOUBLE"),
    "stockout_alerts": (STOCKOUT_ALERTS, "asin VARCHAR, cluster VARCHAR, stock_out_date VARCHAR, "
                        "cover_alert VARCHAR"),
    "replenishment_plan": (REPLENISHMENT_PLAN, "asin VARCHAR, cluster VARCHAR, zone VARCHAR, "
                           "drr DOUBLE, stock_qty DOUBLE, shipment_qty DOUBLE, "
                           "receiving_qty DOUBLE, p0_qty DOUBLE, p1_qty DOUBLE, p2_qty DOUBLE, "
                           "days_of_cover DOUBLE, national_doc DOUBLE, stock_out_date VARCHAR, "
                           "cover_alert VARCHAR"),
    "validate_order_lines": (VALIDATE_ORDER_LINES, 'report VARCHAR, row BIGINT, "column" VARCHAR, '
                             "value VARCHAR, message VARCHAR, asin VARCHAR"),
    "validate_inbound_shipments": (VALIDATE_INBOUND_SHIPMENTS, 'report VARCHAR, row BIGINT, '
                                   '"column" VARCHAR, value VARCHAR, message VARCHAR, asin VARCHAR'),
    "validate_fc_stock": (VALIDATE_FC_STOCK, 'report VARCHAR, row BIGINT, "column" VARCHAR, '
                          "value VARCHAR, message VARCHAR, asin VARCHAR"),
    "validation_summary": (VALIDATION_SUMMARY, "report VARCHAR, errors BIGINT"),
    "kpi_growth": (KPI_GROWTH, "cm_revenue DOUBLE, pm_revenue DOUBLE, mom_growth DOUBLE, "
                   "yoy_growth DOUBLE, prev_mom DOUBLE, prev_yoy DOUBLE, mom_spend_growth DOUBLE, "
                   "mom_roas_change DOUBLE, mom_tacos_change DOUBLE"),
    "platform_split": (PLATFORM_SPLIT, "channel VARCHAR, revenue DOUBLE, pct DOUBLE, growth DOUBLE"),
    "portfolio_units_top10": (PORTFOLIO_UNITS_TOP10, "rank INTEGER, portfolio VARCHAR, units BIGINT"),
    "month_forecast_series": (MONTH_FORECAST_SERIES, "day INTEGER, actual DOUBLE, forecast DOUBLE, "
                              "target DOUBLE, daily_avg DOUBLE"),
    "profit_waterfall": (PROFIT_WATERFALL, "step INTEGER, label VARCHAR, value DOUBLE"),
    "inventory_status": (INVENTORY_STATUS, "product_id VARCHAR, category VARCHAR, units BIGINT, "
                         "revenue DOUBLE, status VARCHAR, status_class VARCHAR, avg_units DOUBLE"),
    "inventory_summary": (INVENTORY_SUMMARY, "in_stock BIGINT, low_stock BIGINT, oos BIGINT, "
                          "overstock BIGINT, active_skus BIGINT, lost_sales DOUBLE, "
                          "skus_affected BIGINT, orders_lost BIGINT"),
    "inventory_position": (INVENTORY_POSITION, "label VARCHAR, revenue DOUBLE, pct DOUBLE"),
    "business_health_score": (BUSINESS_HEALTH_SCORE, "score BIGINT, growth BIGINT, "
                              "profitability BIGINT, inventory BIGINT, operations BIGINT"),
    "priority_actions": (PRIORITY_ACTIONS, "rank INTEGER, title VARCHAR, priority VARCHAR"),
    "marketing_card": (MARKETING_CARD, "ad_spend DOUBLE, ad_spend_change DOUBLE, roas DOUBLE, "
                       "roas_change_pct DOUBLE, tacos DOUBLE, tacos_change DOUBLE, "
                       "ad_spend_sku_count BIGINT, selling_sku_count BIGINT, "
                       "zero_sales_pageviews BIGINT"),
    "filter_values": (FILTER_VALUES, "field VARCHAR, value VARCHAR"),
    "category_performance": (CATEGORY_PERFORMANCE, "category VARCHAR, revenue DOUBLE, growth DOUBLE, "
                             "contribution DOUBLE"),
    "portfolio_performance": (PORTFOLIO_PERFORMANCE, "portfolio VARCHAR, revenue DOUBLE, "
                              "growth DOUBLE, contribution DOUBLE"),
    "top_products": (TOP_PRODUCTS, "rank INTEGER, product_id VARCHAR, portfolio VARCHAR, "
                     "revenue DOUBLE, growth DOUBLE"),
    "declining_products": (DECLINING_PRODUCTS, "rank INTEGER, product_id VARCHAR, "
                           "cm_revenue DOUBLE, pm_revenue DOUBLE, mom_growth DOUBLE"),
    "average_order_value": (AVERAGE_ORDER_VALUE, "product_id VARCHAR, revenue DOUBLE, orders BIGINT, "
                            "aov DOUBLE"),
    "documented_stock_flags": (DOCUMENTED_STOCK_FLAGS, 'product_id VARCHAR, pageviews BIGINT, '
                               'orders BIGINT, units BIGINT, oos BOOLEAN, low BOOLEAN, "over" BOOLEAN'),
    "documented_days_of_cover": (DOCUMENTED_DAYS_OF_COVER, "product_id VARCHAR, units BIGINT, "
                                 "pageviews BIGINT, days_of_cover DOUBLE"),
    "asin_conversion": (ASIN_CONVERSION, "asin VARCHAR, pageviews BIGINT, orders BIGINT, "
                        "conversion_pct VARCHAR"),
    "ideal_cluster_map": (IDEAL_CLUSTER_MAP, "asin VARCHAR, fulfilment_cluster VARCHAR, "
                          "ideal_cluster VARCHAR"),
    "sku_export": (SKU_EXPORT, "platform VARCHAR, product_id VARCHAR, portfolio VARCHAR, "
                   "category VARCHAR, subcategory VARCHAR, page_views BIGINT, units BIGINT, "
                   "orders BIGINT, revenue DOUBLE, price DOUBLE, spend DOUBLE, roas DOUBLE, "
                   "tacos_pct DOUBLE, cvr_pct DOUBLE, cogs_total DOUBLE, gross_margin DOUBLE, "
                   "gross_margin_pct DOUBLE, net_profit DOUBLE, contribution_margin_pct DOUBLE, "
                   "spend_sp DOUBLE, spend_sb DOUBLE, spend_sd DOUBLE"),
    "monthly_sku_report": (MONTHLY_SKU_REPORT, "asin VARCHAR, portfolio VARCHAR, category VARCHAR, "
                           "subcategory VARCHAR, page_views BIGINT, units BIGINT, orders BIGINT, "
                           "revenue DOUBLE, price DOUBLE, spend DOUBLE, roas DOUBLE, tacos_pct DOUBLE, "
                           "cvr_pct DOUBLE, cogs_total DOUBLE, gross_margin DOUBLE, "
                           "gross_margin_pct DOUBLE, net_profit DOUBLE, contribution_margin_pct DOUBLE"),
}


def typed(sql: str, layout: str) -> str:
    """Wrap ``sql`` so every output column has the stated name and type."""
    cols = []
    for part in layout.split(","):
        name, typ = part.split()
        cols.append(f"CAST(q.{name} AS {typ}) AS {name}")
    return f"SELECT {', '.join(cols)} FROM ({sql}) AS q"


def reference(name: str) -> str:
    sql, layout = LAYOUTS[name]
    return typed(sql, layout)
