"""Small hand-built feed rows for the unit tests (invented values, not real orders)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.UTC
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

ORDER_FEED_SCHEMA = (
    "order_id long, customer_id long, ordered_at timestamp, status string, channel string, "
    "subtotal_cents long, discount_cents long, shipping_cents long, total_cents long, "
    "delivered_at timestamp, updated_at timestamp, promo_code string, arrival_day date, "
    "file_name string, landed_at timestamp")

LINE_FEED_SCHEMA = (
    "order_item_id long, order_id long, product_id long, quantity int, unit_price_cents long, "
    "line_total_cents long, ordered_at timestamp, arrival_day date, file_name string, landed_at timestamp")

CUSTOMER_FEED_SCHEMA = (
    "customer_id long, signup_at timestamp, segment string, email string, city string, "
    "arrival_day date, file_name string, landed_at timestamp")


def ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def order_row(order_id=1, status="pending", updated=0.0, landed=10.0, ordered=0.0, total=100,
              arrival=dt.date(1970, 1, 1), file_name=None, channel="web", promo=None, customer_id=1,
              delivered=None):
    ordered_at = ts(ordered) if ordered is not None else None
    return (order_id, customer_id, ordered_at, status, channel, total, 0, 0, total,
            ts(delivered) if delivered is not None else None, ts(updated), promo, arrival,
            file_name or f"orders/arrival_day={arrival}/000-0.parquet", ts(landed))


def order_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


def line_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LINE_FEED_SCHEMA)


def customer_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CUSTOMER_FEED_SCHEMA)
