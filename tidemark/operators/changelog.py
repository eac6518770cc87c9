"""Change-feed preparation: turning final-state snapshots into dated versions and drops.

An upstream system that only exposes its final state can still bootstrap a
change history: each order is unpivoted into the status versions it must have
passed through, and every row is stamped with the business day it would have
arrived on.  All of it is one scan of each snapshot with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import business_day, utc_day
from ..functions.hashing import keyed_delay, seeded_key_hash

# Seed and share of order versions that arrive late, and the longest delay in days.
LATE_SEED = 42
LATE_RATE = 0.02
MAX_DELAY_DAYS = 5


def _plus_hours(ts: str, hours: int) -> Column:
    # Instant arithmetic in hours: one day is 24 hours in every session zone.
    return F.col(ts) + F.make_dt_interval(hours=F.lit(hours))


def order_versions(orders: DataFrame) -> DataFrame:
    """Expand each final-state order into the status versions it passed through.

    pending at ``ordered_at`` (always); shipped one day later (final status
    shipped, delivered or returned); canceled six hours later (canceled);
    delivered at ``delivered_at`` (delivered, returned); returned three days after
    delivery (returned).  Each version repeats the order's columns with its own
    ``status`` and ``updated_at``; ``delivered_at`` is kept only on the delivered
    and returned versions.
    """
    s = F.col("status")
    none_ts = F.lit(None).cast("timestamp")
    steps = [
        ("pending", F.col("ordered_at"), none_ts, F.lit(True)),
        ("shipped", _plus_hours("ordered_at", 24), none_ts, s.isin("shipped", "delivered", "returned")),
        ("canceled", _plus_hours("ordered_at", 6), none_ts, s == "canceled"),
        ("delivered", F.col("delivered_at"), F.col("delivered_at"), s.isin("delivered", "returned")),
        ("returned", _plus_hours("delivered_at", 72), F.col("delivered_at"), s == "returned"),
    ]
    versions = F.array(*[F.struct(F.lit(name).alias("v_status"), ts.alias("v_updated_at"),
                                  dlv.alias("v_delivered_at"), keep.alias("v_keep"))
                         for name, ts, dlv, keep in steps])
    others = [c for c in orders.columns if c not in ("status", "delivered_at")]
    return (orders.select(*others, F.explode(F.filter(versions, lambda v: v["v_keep"])).alias("v"))
            .select(*[c for c in others],
                    F.col("v.v_status").alias("status"),
                    F.col("v.v_updated_at").alias("updated_at"),
                    F.col("v.v_delivered_at").alias("delivered_at")))


def late_delays(versions: DataFrame, seed: int = LATE_SEED, rate: float = LATE_RATE) -> DataFrame:
    """Add ``delay_days``: a reproducible ``rate`` share of versions, chosen by key hash, is 1..5 days late."""
    h = seeded_key_hash(seed, "order_id", "status")
    return versions.withColumn("delay_days", keyed_delay(h, rate, MAX_DELAY_DAYS))


def versions_arrival(versions: DataFrame, seed: int = LATE_SEED, rate: float = LATE_RATE) -> DataFrame:
    """Version rows with ``arrival_day``: the business day of ``updated_at`` plus the keyed delay."""
    delayed = late_delays(versions, seed, rate)
    return delayed.withColumn("arrival_day", F.date_add(business_day("updated_at"), F.col("delay_days")))


def lines_with_order_time(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Copy each line's order time and business day from its order; lines without an order drop out.

    Lines and orders then partition alike, by the order's business month.
    """
    parents = orders.select("order_id", "ordered_at")
    return (lines.join(parents, "order_id")
            .withColumn("arrival_day", business_day("ordered_at")))


def dimension_arrival_days(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Date customers by their signup business day and every product by the earliest of those days."""
    cust = customers.select(F.lit("customers").alias("table_name"),
                            F.col("customer_id").alias("record_id"),
                            business_day("signup_at").alias("arrival_day"))
    first_day = customers.agg(F.min(business_day("signup_at"))).scalar()
    prod = products.select(F.lit("products").alias("table_name"),
                           F.col("product_id").alias("record_id"),
                           first_day.alias("arrival_day"))
    return cust.unionByName(prod)


def business_calendar(orders: DataFrame) -> DataFrame:
    """Business day and month of each order, flagging those whose business day is not the UTC day."""
    day = business_day("ordered_at")
    return orders.select("order_id", day.alias("business_day"),
                         F.date_format(day, "yyyy-MM").alias("business_month"),
                         (day != utc_day("ordered_at")).alias("shifted"))


def arrival_days(*feeds: DataFrame) -> DataFrame:
    """Every distinct drop date present in any feed, in order."""
    days = None
    for f in feeds:
        d = f.select("arrival_day").distinct()
        days = d if days is None else days.union(d)
    return days.distinct().orderBy("arrival_day")
