"""Gold marts and the queries over them.

"Earning" orders are those whose current status is shipped or delivered.  A
cancellation or return restates the order's own day, not the day it happened.
Marts are full recomputations over the current tables; empty groups give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.calendar import business_day, business_month, instant, month_bounds
from ..spec import EARNING_STATUSES
from .reference_sql import CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL


def is_earning(status: Column | str = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*EARNING_STATUSES)


def earning_sum(value: str, status: str = "status") -> Column:
    """Sum of ``value`` over earning rows, 0 when there is none."""
    return F.coalesce(F.sum(F.when(is_earning(status), F.col(value))), F.lit(0)).cast("bigint")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per business day and channel of current orders: orders, earning revenue, cancellations, returns.

    Each order counts once, on the business day it was placed; channel is compared
    as stored and NULL is its own group.
    """
    return (orders
            .groupBy(business_day("ordered_at").alias("day"), F.col("channel"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 earning_sum("total_cents").alias("revenue_cents"),
                 F.count_if(F.col("status") == "canceled").alias("canceled"),
                 F.count_if(F.col("status") == "returned").alias("returned")))


def category_totals(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`category_monthly` with the number of ``lines`` behind each row.

    Lines are first summed per (month, product) so that the join with the
    catalog sees one row per product and month, however skewed product
    popularity is, and the catalog join never shuffles the line volume.
    """
    earning = orders.where(is_earning()).select("order_id", business_month("ordered_at").alias("month"))
    per_product = (lines.select("order_id", "product_id", "quantity", "line_total_cents")
                   .join(earning, "order_id")
                   .groupBy("month", "product_id")
                   .agg(F.sum("quantity").alias("units"),
                        F.sum("line_total_cents").alias("revenue_cents"), F.count("*").alias("lines")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("month", "category")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("units", "revenue_cents", "lines")]))


def category_monthly(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per business month and category: units and line revenue of earning orders.

    Lines join their current order and their product; lines missing either drop out.
    """
    return category_totals(orders, lines, products).drop("lines")


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in a total ``order``, numbered 1..k in ``rank_col``.

    The limit is the feature: Spark plans ``orderBy().limit()`` as a per-partition
    top-k followed by a single merge of k rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_category_months(category: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` month-category rows with most revenue (ties: month, then category, NULL first)."""
    order = [F.col("revenue_cents").desc(), F.col("month").asc(), F.col("category").asc_nulls_first()]
    return top_k(category, k, order).select("rank", "month", "category", "units", "revenue_cents")


def latest_daily_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent daily_sales rows (day descending, channel ascending, NULL first)."""
    order = [F.col("day").desc(), F.col("channel").asc_nulls_first()]
    return top_k(sales, k, order).select("rank", "day", "channel", "orders", "revenue_cents",
                                         "canceled", "returned")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Per business month: orders, earning orders and their revenue."""
    return (orders.groupBy(business_month("ordered_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(is_earning()).alias("earning_orders"),
                 earning_sum("total_cents").alias("revenue_cents")))


MONTHLY_REVENUE_SQL = f"""
SELECT order_month AS month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE status IN ('shipped', 'delivered'))::BIGINT AS earning_orders,
       coalesce(sum(total_cents) FILTER (WHERE status IN ('shipped', 'delivered')), 0)::BIGINT
           AS revenue_cents
FROM ({CURRENT_ORDERS_SQL}) c
GROUP BY ALL
"""


def in_month(orders: DataFrame, month: str) -> DataFrame:
    """Orders of one business month, by the half-open range of ``ordered_at``."""
    start, end = month_bounds(month)
    return orders.where((F.col("ordered_at") >= instant(start)) & (F.col("ordered_at") < instant(end)))


def revenue_by_range(orders: DataFrame) -> DataFrame:
    """Orders and earning revenue per business month of a copy sorted by ``ordered_at``, in one scan.

    Rows in time order are nearly grouped already, so each task sends one row per month it holds.
    """
    return monthly_revenue(orders).select("month", "orders", "revenue_cents")


def period_revenue_by_range(orders: DataFrame, month: str) -> DataFrame:
    """Earning revenue of one business month, read by the half-open ``ordered_at`` range.

    The range predicate is pushed into the Parquet scan, where min/max statistics
    of a time-sorted copy skip row groups.
    """
    return (in_month(orders, month)
            .agg(earning_sum("total_cents").alias("revenue_cents"))
            .select(F.lit(month).alias("month"), "revenue_cents"))


def period_revenue_by_partition(orders: DataFrame, month: str) -> DataFrame:
    """Earning revenue of one business month, read by the ``order_month`` partition value."""
    return (orders.where(F.col("order_month") == month)
            .agg(earning_sum("total_cents").alias("revenue_cents"))
            .select(F.lit(month).alias("month"), "revenue_cents"))


def period_revenue_sql(month: str) -> str:
    return f"""
SELECT '{month}' AS month,
       coalesce(sum(total_cents) FILTER (WHERE status IN ('shipped', 'delivered')), 0)::BIGINT
           AS revenue_cents
FROM ({CURRENT_ORDERS_SQL}) c
WHERE order_month = '{month}'
"""


def status_summary(versions: DataFrame) -> DataFrame:
    """Row count and ``total_cents`` per status over every received version, repeats included."""
    return (versions.groupBy("status")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("total_cents").cast("bigint").alias("total_cents")))


STATUS_SUMMARY_SQL = """
SELECT status, count(*)::BIGINT AS versions, sum(total_cents)::BIGINT AS total_cents
FROM order_feed GROUP BY ALL
"""


def orders_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per business month and customer segment: orders and earning revenue.

    Orders are first summed per (month, customer), so a hot customer such as a
    shared guest account is one row per month before the join with customers.
    Orders whose customer is unknown keep a NULL segment.
    """
    per_customer = (orders
                    .groupBy(business_month("ordered_at").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         earning_sum("total_cents").alias("revenue_cents")))
    return (per_customer.join(customers.select("customer_id", "segment"), "customer_id", "left")
            .groupBy("month", "segment")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("revenue_cents").cast("bigint").alias("revenue_cents")))


ORDERS_BY_SEGMENT_SQL = f"""
SELECT o.order_month AS month, c.segment, count(*)::BIGINT AS orders,
       coalesce(sum(o.total_cents) FILTER (WHERE o.status IN ('shipped', 'delivered')), 0)::BIGINT
           AS revenue_cents
FROM ({CURRENT_ORDERS_SQL}) o
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
GROUP BY ALL
"""
