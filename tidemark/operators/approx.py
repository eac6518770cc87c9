"""Approximate dashboard figures with stated error bounds.

Both use Spark's mergeable sketches, so each day or month is summarised by
partial sketches on the map side and merged after the shuffle; no group's
values are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import business_day, business_month

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five standard errors.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per business day of current orders."""
    return (orders.groupBy(business_day("ordered_at").alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per business month."""
    q = F.percentile_approx("total_cents", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(business_month("ordered_at").alias("month"))
            .agg(q.alias("_q"))
            .select("month", *[F.col("_q")[i].cast("bigint").alias(n)
                               for i, n in enumerate(("p50_cents", "p90_cents", "p99_cents"))]))
