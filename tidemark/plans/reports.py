"""Read-only jobs over a folder of shop tables.

Each function takes ``(spark, tables_dir)``, reads the tables it names, and
returns a lazy DataFrame; nothing is written.  Reference SQL constants state
the same results for DuckDB over the same tables, registered as views under
their table names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, audits, changelog, current, files, history, marts, reconcile
from ..operators.reference_sql import CURRENT_LINES_SQL, CURRENT_ORDERS_SQL, business_day_sql, business_month_sql
from ..sources.tables import read_table
from ..spec import ORDER_ITEMS, ORDER_SNAPSHOT_COLUMNS, ORDERS

# Drop day at whose end the as-of reports read the feed.
AS_OF_CUTOFF = dt.date(2025, 3, 31)
# Business month that the period revenue report reads.
REPORT_MONTH = "2025-06"
# Drop days of the batch whose touched months are reported.
TOUCHED_BATCH = (dt.date(2025, 6, 10), dt.date(2025, 6, 12))

_DAILY_COLS = ("order_id", "ordered_at", "status", "channel", "total_cents")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"orders": _t(spark, root, "order_feed"), "order_items": _t(spark, root, "line_feed"),
            "customers": _t(spark, root, "customer_feed")}


# ------------------------------------------------------------------ marts


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per business day and channel: orders, earning revenue, cancellations and returns."""
    return marts.daily_sales(current.current_orders(_t(spark, root, "order_feed"), _DAILY_COLS))


def category_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per business month and product category: units and line revenue of earning orders."""
    orders = current.current_orders(_t(spark, root, "order_feed"), ("ordered_at", "status"))
    lines = current.current_lines(_t(spark, root, "line_feed"),
                                  ("order_id", "product_id", "quantity", "line_total_cents"))
    return marts.category_monthly(orders, lines, _t(spark, root, "shop_products"))


def top_category_months(spark: SparkSession, root: str) -> DataFrame:
    """The five month-category rows with the most revenue."""
    return marts.top_category_months(category_monthly(spark, root))


def latest_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent daily sales rows."""
    return marts.latest_daily_sales(daily_sales(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, earning orders and earning revenue per business month."""
    return marts.monthly_revenue(current.current_orders(_t(spark, root, "order_feed"), _DAILY_COLS))


MONTHLY_REVENUE_SQL = marts.MONTHLY_REVENUE_SQL


def period_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Earning revenue of one business month, read by its half-open time range."""
    orders = current.current_orders(_t(spark, root, "order_feed"), _DAILY_COLS)
    return marts.period_revenue_by_range(orders, REPORT_MONTH)


PERIOD_REVENUE_SQL = marts.period_revenue_sql(REPORT_MONTH)


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and total_cents per status over every received version, repeats included."""
    return marts.status_summary(_t(spark, root, "order_feed"))


STATUS_SUMMARY_SQL = marts.STATUS_SUMMARY_SQL


def orders_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per business month and customer segment: orders and earning revenue."""
    orders = current.current_orders(_t(spark, root, "order_feed"),
                                    ("customer_id", "ordered_at", "status", "total_cents"))
    customers = current.current_customers(_t(spark, root, "customer_feed"), ("customer_id", "segment"))
    return marts.orders_by_segment(orders, customers)


ORDERS_BY_SEGMENT_SQL = marts.ORDERS_BY_SEGMENT_SQL


def daily_sales_as_of_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales mart as it read at the end of the as-of drop day."""
    feed = history.arrived_by(_t(spark, root, "order_feed"), AS_OF_CUTOFF)
    return marts.daily_sales(current.current_orders(feed, _DAILY_COLS))


def late_restatement_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Days and channels whose sales figures changed after first publication."""
    return history.late_restatement_by_day(_t(spark, root, "order_feed"))


def state_as_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Current orders as known at the end of the as-of drop day."""
    return history.state_as_of(_t(spark, root, "order_feed"), AS_OF_CUTOFF)


STATE_AS_OF_DAY_SQL = CURRENT_ORDERS_SQL.replace(
    "WHERE ordered_at IS NOT NULL", f"WHERE ordered_at IS NOT NULL AND arrival_day <= DATE '{AS_OF_CUTOFF}'")


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per business day (within 5%)."""
    orders = current.current_orders(_t(spark, root, "order_feed"), ("customer_id", "ordered_at"))
    return approx.approx_daily_customers(orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per business month."""
    orders = current.current_orders(_t(spark, root, "order_feed"), ("ordered_at", "total_cents"))
    return approx.approx_order_value_quantiles(orders)


# ------------------------------------------------------------------ reconciliation


def _current_for_reconcile(spark: SparkSession, root: str, cols=None) -> DataFrame:
    return current.current_orders(_t(spark, root, "order_feed"), cols)


def reconcile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Counts of source tuples missing from current orders and of current tuples not in the source."""
    cur = _current_for_reconcile(spark, root, reconcile.RECONCILED_COLUMNS)
    return reconcile.reconcile_rows(_t(spark, root, "shop_orders"), cur)


_TUPLE = "order_id, status, total_cents, delivered_at"
RECONCILE_ROWS_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT {_TUPLE} FROM shop_orders
                              EXCEPT SELECT {_TUPLE} FROM ({CURRENT_ORDERS_SQL})))::BIGINT
           AS orders_missing_or_different,
       (SELECT count(*) FROM (SELECT {_TUPLE} FROM ({CURRENT_ORDERS_SQL})
                              EXCEPT SELECT {_TUPLE} FROM shop_orders))::BIGINT
           AS orders_not_in_source
"""


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Earning revenue of current orders minus that of the source, and the current revenue."""
    cur = _current_for_reconcile(spark, root, ("status", "total_cents"))
    return reconcile.reconcile_totals(_t(spark, root, "shop_orders"), cur)


_EARN = "status IN ('shipped', 'delivered')"
RECONCILE_TOTALS_SQL = f"""
SELECT (coalesce((SELECT sum(total_cents) FROM ({CURRENT_ORDERS_SQL}) WHERE {_EARN}), 0)
        - coalesce((SELECT sum(total_cents) FROM shop_orders WHERE {_EARN}), 0))::BIGINT
           AS revenue_diff_cents,
       coalesce((SELECT sum(total_cents) FROM ({CURRENT_ORDERS_SQL}) WHERE {_EARN}), 0)::BIGINT
           AS revenue_cents
"""


def reconcile_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Row-by-row and to-the-cent reconciliation of current orders with the source snapshot."""
    cur = _current_for_reconcile(spark, root, reconcile.RECONCILED_COLUMNS)
    return reconcile.reconcile_with_source(_t(spark, root, "shop_orders"), cur)


RECONCILE_WITH_SOURCE_SQL = f"""
SELECT r.orders_missing_or_different, r.orders_not_in_source, t.revenue_diff_cents, t.revenue_cents
FROM ({RECONCILE_ROWS_SQL}) r, ({RECONCILE_TOTALS_SQL}) t
"""


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the ten snapshot columns on one side only: source or current orders."""
    cur = _current_for_reconcile(spark, root, ORDER_SNAPSHOT_COLUMNS)
    return reconcile.table_diff(_t(spark, root, "shop_orders"), cur)


_SNAP = ", ".join(ORDER_SNAPSHOT_COLUMNS)
TABLE_DIFF_SQL = f"""
SELECT 'source_only' AS side, * FROM (SELECT {_SNAP} FROM shop_orders
                                     EXCEPT SELECT {_SNAP} FROM ({CURRENT_ORDERS_SQL}))
UNION ALL
SELECT 'current_only' AS side, * FROM (SELECT {_SNAP} FROM ({CURRENT_ORDERS_SQL})
                                      EXCEPT SELECT {_SNAP} FROM shop_orders)
"""


# ------------------------------------------------------------------ change-feed preparation


def order_versions_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The status versions each final-state order must have passed through."""
    v = changelog.order_versions(_t(spark, root, "shop_orders"))
    return v.select("order_id", "status", "updated_at", "delivered_at", "total_cents")



def late_arrival_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 2% of order versions, chosen by seeded key hash, each with a 1-5 day delay."""
    v = changelog.late_delays(changelog.order_versions(_t(spark, root, "shop_orders")))
    return v.select("order_id", "status", "delay_days")



def lines_with_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Lines with their order's time and business day; lines without an order drop out."""
    out = changelog.lines_with_order_time(_t(spark, root, "shop_order_lines"), _t(spark, root, "shop_orders"))
    return out.select("order_item_id", "order_id", "product_id", "quantity", "line_total_cents",
                      "ordered_at", "arrival_day")


LINES_WITH_ORDER_TIME_SQL = f"""
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.line_total_cents, o.ordered_at,
       {business_day_sql('o.ordered_at')} AS arrival_day
FROM shop_order_lines l JOIN shop_orders o USING (order_id)
"""


def dimension_arrival_days(spark: SparkSession, root: str) -> DataFrame:
    """Customers dated by signup business day; products by the earliest such day."""
    return changelog.dimension_arrival_days(_t(spark, root, "shop_customers"), _t(spark, root, "shop_products"))


DIMENSION_ARRIVAL_DAYS_SQL = f"""
SELECT 'customers' AS table_name, customer_id AS record_id, {business_day_sql('signup_at')} AS arrival_day
FROM shop_customers
UNION ALL
SELECT 'products', product_id, (SELECT min({business_day_sql('signup_at')}) FROM shop_customers)
FROM shop_products
"""


def business_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Business day and month of each order, flagging a business day that differs from the UTC day."""
    return changelog.business_calendar(_t(spark, root, "shop_orders"))


BUSINESS_CALENDAR_SQL = f"""
SELECT order_id, {business_day_sql('ordered_at')} AS business_day,
       {business_month_sql('ordered_at')} AS business_month,
       {business_day_sql('ordered_at')} <> CAST(ordered_at AT TIME ZONE 'UTC' AS DATE) AS shifted
FROM shop_orders
"""


def arrival_days(spark: SparkSession, root: str) -> DataFrame:
    """Every drop date present in the landing feeds, in order."""
    f = _feeds(spark, root)
    return changelog.arrival_days(f["orders"], f["order_items"], f["customers"])


ARRIVAL_DAYS_SQL = """
SELECT arrival_day FROM order_feed UNION SELECT arrival_day FROM line_feed
UNION SELECT arrival_day FROM customer_feed ORDER BY arrival_day
"""


def touched_months(spark: SparkSession, root: str) -> DataFrame:
    """Business months each partitioned table would rewrite for a batch of drop days."""
    lo, hi = TOUCHED_BATCH
    out = None
    for spec, feed in ((ORDERS, "order_feed"), (ORDER_ITEMS, "line_feed")):
        batch = _t(spark, root, feed).where((F.col("arrival_day") >= lo)
                                             & (F.col("arrival_day") <= hi))
        part = current.touched_months(batch, spec).select(
            F.lit(spec.name).alias("table_name"), "order_month", "rows")
        out = part if out is None else out.unionByName(part)
    return out


TOUCHED_MONTHS_SQL = f"""
SELECT 'orders' AS table_name, {business_month_sql('ordered_at')} AS order_month, count(*)::BIGINT AS rows
FROM order_feed WHERE ordered_at IS NOT NULL
  AND arrival_day BETWEEN DATE '{TOUCHED_BATCH[0]}' AND DATE '{TOUCHED_BATCH[1]}' GROUP BY ALL
UNION ALL
SELECT 'order_items', {business_month_sql('ordered_at')}, count(*)::BIGINT FROM line_feed
WHERE arrival_day BETWEEN DATE '{TOUCHED_BATCH[0]}' AND DATE '{TOUCHED_BATCH[1]}' GROUP BY ALL
"""


# ------------------------------------------------------------------ audits


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per event month: versions, late versions and their delays in days."""
    return audits.late_arrival_audit(_t(spark, root, "order_feed"))


LATE_ARRIVAL_AUDIT_SQL = f"""
WITH r AS (SELECT {business_day_sql('updated_at')} AS d, arrival_day FROM order_feed),
s AS (SELECT strftime(d, '%Y-%m') AS month, arrival_day - d AS delay FROM r)
SELECT month, count(*)::BIGINT AS versions, count(*) FILTER (WHERE delay > 0)::BIGINT AS late_versions,
       coalesce(sum(delay) FILTER (WHERE delay > 0), 0)::BIGINT AS delay_days,
       coalesce(max(delay) FILTER (WHERE delay > 0), 0)::INTEGER AS max_delay_days
FROM s GROUP BY ALL
"""


def changelog_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Versions implied by final statuses against versions received."""
    return audits.changelog_completeness(_t(spark, root, "shop_orders"), _t(spark, root, "order_feed"))



def out_of_order_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose versions arrived in a different order than they happened."""
    return audits.out_of_order_orders(_t(spark, root, "order_feed"))


OUT_OF_ORDER_ORDERS_SQL = """
WITH v AS (SELECT * FROM order_feed WHERE ordered_at IS NOT NULL),
q AS (SELECT DISTINCT a.order_id FROM v a JOIN v b
      ON a.order_id = b.order_id AND a.updated_at < b.updated_at AND a.arrival_day > b.arrival_day)
SELECT order_id, count(*)::BIGINT AS versions,
       arg_max(status, (arrival_day, landed_at, -epoch_us(updated_at), status)) AS last_arrived_status
FROM v WHERE order_id IN (SELECT order_id FROM q) GROUP BY order_id
"""


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose order never arrived."""
    lines = current.current_lines(_t(spark, root, "line_feed"),
                                  ("order_id", "product_id", "line_total_cents"))
    return audits.orphan_lines(lines, _t(spark, root, "order_feed"))


ORPHAN_LINES_SQL = f"""
SELECT order_item_id, order_id, product_id, line_total_cents FROM ({CURRENT_LINES_SQL}) l
WHERE order_id NOT IN (SELECT order_id FROM order_feed WHERE ordered_at IS NOT NULL)
"""


def unknown_products(spark: SparkSession, root: str) -> DataFrame:
    """Products named by current lines but absent from the catalog, with their volume."""
    lines = current.current_lines(_t(spark, root, "line_feed"),
                                  ("product_id", "quantity", "line_total_cents"))
    return audits.unknown_products(lines, _t(spark, root, "shop_products"))


UNKNOWN_PRODUCTS_SQL = f"""
SELECT product_id, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(line_total_cents)::BIGINT AS revenue_cents
FROM ({CURRENT_LINES_SQL}) l
WHERE product_id NOT IN (SELECT product_id FROM shop_products) GROUP BY ALL
"""


def order_line_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose subtotal differs from the sum of their current lines."""
    orders = current.current_orders(_t(spark, root, "order_feed"), ("subtotal_cents",))
    lines = current.current_lines(_t(spark, root, "line_feed"), ("order_id", "line_total_cents"))
    return audits.order_line_consistency(orders, lines)


ORDER_LINE_CONSISTENCY_SQL = f"""
WITH l AS (SELECT order_id, sum(line_total_cents)::BIGINT AS lines_total, count(*)::BIGINT AS lines
           FROM ({CURRENT_LINES_SQL}) GROUP BY ALL)
SELECT o.order_id, o.subtotal_cents, l.lines_total, coalesce(l.lines, 0)::BIGINT AS lines
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN l USING (order_id)
WHERE l.lines_total IS NULL OR l.lines_total <> o.subtotal_cents
"""


def order_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with the first time it reached each status and its current status."""
    return audits.order_status_timeline(_t(spark, root, "order_feed"))


ORDER_STATUS_TIMELINE_SQL = f"""
SELECT order_id,
       min(updated_at) FILTER (WHERE status = 'pending') AS pending_at,
       min(updated_at) FILTER (WHERE status = 'shipped') AS shipped_at,
       min(updated_at) FILTER (WHERE status = 'canceled') AS canceled_at,
       min(updated_at) FILTER (WHERE status = 'delivered') AS delivered_at,
       min(updated_at) FILTER (WHERE status = 'returned') AS returned_at,
       (SELECT c.status FROM ({CURRENT_ORDERS_SQL}) c WHERE c.order_id = f.order_id) AS current_status
FROM order_feed f WHERE ordered_at IS NOT NULL GROUP BY order_id
"""


def customer_overwrites_audit(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose later sends overwrote earlier values."""
    return audits.customer_overwrites_audit(_t(spark, root, "customer_feed"))


CUSTOMER_OVERWRITES_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT customer_id, signup_at, segment, email, city FROM customer_feed)
SELECT customer_id, count(*)::BIGINT AS sends,
       count(DISTINCT coalesce(segment, chr(0) || 'null')) > 1 AS segment_changed,
       count(DISTINCT coalesce(email, chr(0) || 'null')) > 1 AS email_changed
FROM s GROUP BY customer_id HAVING count(*) > 1
"""


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per drop month: rows, rows with a promo code, and the first drop day carrying one."""
    return audits.schema_drift_report(_t(spark, root, "order_feed"))


SCHEMA_DRIFT_REPORT_SQL = """
SELECT strftime(arrival_day, '%Y-%m') AS arrival_month, count(*)::BIGINT AS rows,
       count(promo_code)::BIGINT AS promo_rows,
       min(arrival_day) FILTER (WHERE promo_code IS NOT NULL) AS first_promo_day
FROM order_feed GROUP BY ALL
"""


def daily_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per drop day: files, rows and month partitions a daily run rewrites."""
    f = _feeds(spark, root)
    return audits.daily_run_report(f["orders"], f["order_items"], f["customers"])


DAILY_RUN_REPORT_SQL = f"""
WITH r AS (
  SELECT arrival_day, file_name,
         CASE WHEN ordered_at IS NOT NULL THEN 'orders/' || {business_month_sql('ordered_at')} END AS p
  FROM order_feed
  UNION ALL SELECT arrival_day, file_name, 'order_items/' || {business_month_sql('ordered_at')}
  FROM line_feed
  UNION ALL SELECT arrival_day, file_name, 'customers' FROM customer_feed)
SELECT arrival_day, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS rows,
       count(DISTINCT p)::BIGINT AS partitions_touched
FROM r GROUP BY ALL
"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days, rows, partitions written and the median and 95th percentile of rows per day."""
    return audits.run_summary(daily_run_report(spark, root))


RUN_SUMMARY_SQL = f"""
WITH d AS ({DAILY_RUN_REPORT_SQL}),
o AS (SELECT rows, row_number() OVER (ORDER BY rows) - 1 AS i FROM d)
SELECT count(*)::BIGINT AS days, sum(rows)::BIGINT AS rows,
       sum(partitions_touched)::BIGINT AS partitions_written, median(rows)::DOUBLE AS median_rows,
       (SELECT rows FROM o WHERE i = floor(0.95 * ((SELECT count(*) FROM d) - 1)))::BIGINT AS p95_rows
FROM d
"""


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and control sums per feed."""
    return files.control_totals(_feeds(spark, root), {"orders": "total_cents",
                                                      "order_items": "line_total_cents"})


CONTROL_TOTALS_SQL = """
SELECT 'orders' AS table_name, count(*)::BIGINT AS rows, sum(total_cents)::BIGINT AS control_sum
FROM order_feed
UNION ALL SELECT 'order_items', count(*), sum(line_total_cents)::BIGINT FROM line_feed
UNION ALL SELECT 'customers', count(*), NULL::BIGINT FROM customer_feed
"""


def repeated_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows, distinct rows, repeated rows and files."""
    return files.repeated_rows_audit(_feeds(spark, root))


REPEATED_ROWS_AUDIT_SQL = """
WITH c AS (
  SELECT 'orders' AS table_name, (SELECT count(*) FROM order_feed) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, landed_at) FROM order_feed))
             AS distinct_rows,
         (SELECT count(DISTINCT file_name) FROM order_feed) AS files
  UNION ALL
  SELECT 'order_items', (SELECT count(*) FROM line_feed),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, landed_at) FROM line_feed)),
         (SELECT count(DISTINCT file_name) FROM line_feed)
  UNION ALL
  SELECT 'customers', (SELECT count(*) FROM customer_feed),
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, landed_at) FROM customer_feed)),
         (SELECT count(DISTINCT file_name) FROM customer_feed))
SELECT table_name, rows::BIGINT AS rows, distinct_rows::BIGINT AS distinct_rows,
       (rows - distinct_rows)::BIGINT AS repeated_rows, files::BIGINT AS files
FROM c
"""


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that repeat another file of the same feed under a second name."""
    return files.resent_files(_feeds(spark, root))


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Landed and ingested files with rows, ledger checksum and batch, and their state."""
    return files.file_ledger(_feeds(spark, root), _t(spark, root, "ingest_ledger"))


FILE_LEDGER_SQL = """
WITH landed AS (
  SELECT file_name, 'orders' AS t, count(*) AS rows FROM order_feed GROUP BY ALL
  UNION ALL SELECT file_name, 'order_items', count(*) FROM line_feed GROUP BY ALL
  UNION ALL SELECT file_name, 'customers', count(*) FROM customer_feed GROUP BY ALL)
SELECT coalesce(l.file_name, g.file_name) AS file_name, coalesce(l.t, g.table_name) AS table_name,
       l.rows::BIGINT AS rows, g.md5, g.batch_id,
       CASE WHEN l.file_name IS NOT NULL AND g.file_name IS NOT NULL THEN 'taken'
            WHEN l.file_name IS NOT NULL THEN 'new' ELSE 'withdrawn' END AS state
FROM landed l FULL JOIN ingest_ledger g ON l.file_name = g.file_name
"""


def _resent_sql(table: str, feed: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, file_name, min(landed_at) AS landed_at,
       string_agg(CAST(ROW({cols}) AS VARCHAR), chr(10) ORDER BY CAST(ROW({cols}) AS VARCHAR)) AS content
FROM {feed} GROUP BY file_name"""


RESENT_FILES_SQL = f"""
WITH f AS ({_resent_sql('orders', 'order_feed',
                        'order_id, customer_id, ordered_at, status, channel, subtotal_cents, discount_cents, '
                        'shipping_cents, total_cents, delivered_at, updated_at, promo_code, arrival_day')}
  UNION ALL {_resent_sql('order_items', 'line_feed',
                         'order_item_id, order_id, product_id, quantity, unit_price_cents, line_total_cents, '
                         'ordered_at, arrival_day')}
  UNION ALL {_resent_sql('customers', 'customer_feed',
                         'customer_id, signup_at, segment, email, city, arrival_day')}),
o AS (SELECT table_name, content, arg_min(file_name, (landed_at, file_name)) AS copy_of
      FROM f GROUP BY table_name, content)
SELECT f.table_name, f.file_name, o.copy_of FROM f JOIN o USING (table_name, content)
WHERE f.file_name <> o.copy_of
"""
