"""Shared DuckDB SQL fragments for the reference SQL that tests compare the operators with.

Each query module states its result in SQL beside its DataFrame code; these
fragments define the current-state rules once.  Timestamps are read as UTC
whatever the connection's zone.
"""


def business_day_sql(ts: str) -> str:
    """DuckDB expression for the business day (UTC minus 3 hours) of a timestamp column."""
    return f"CAST(({ts} AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE)"


def business_month_sql(ts: str) -> str:
    return f"strftime({business_day_sql(ts)}, '%Y-%m')"


def greatest_first(columns: str) -> str:
    """ORDER BY terms that put the greatest row first, NULL being lowest."""
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in columns.split(","))


# Columns that decide between rows tied on their version.
_ORDER_TIES = greatest_first("customer_id, ordered_at, status, channel, subtotal_cents, discount_cents, shipping_cents, total_cents, "
                             "delivered_at, updated_at, promo_code")
_LINE_TIES = greatest_first("order_id, product_id, quantity, unit_price_cents, line_total_cents, ordered_at")
_CUSTOMER_TIES = greatest_first("signup_at, segment, email, city")


# Current orders: NULL ordered_at rejected; newest updated_at, then newest landed_at, then the greatest row.
CURRENT_ORDERS_SQL = f"""
SELECT order_id, customer_id, ordered_at, status, channel, subtotal_cents, discount_cents,
       shipping_cents, total_cents, delivered_at, updated_at, promo_code,
       {business_month_sql('ordered_at')} AS order_month
FROM order_feed
WHERE ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landed_at DESC, {_ORDER_TIES}) = 1
"""

# Current order lines: the last landed send wins.
CURRENT_LINES_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price_cents, line_total_cents,
       ordered_at, {business_month_sql('ordered_at')} AS order_month
FROM line_feed
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY landed_at DESC, {_LINE_TIES}) = 1
"""

# Current customers: the last landed send wins.
CURRENT_CUSTOMERS_SQL = f"""
SELECT customer_id, signup_at, segment, email, city
FROM customer_feed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, {_CUSTOMER_TIES}) = 1
"""
