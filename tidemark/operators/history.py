"""Time travel over the landing feed: state as known on a day, restatements, clean history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.calendar import business_day, business_month
from ..spec import ORDERS, TableSpec
from .current import current_orders, latest_per_key, winner
from .marts import daily_sales


def arrived_by(feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Feed rows that had arrived by the end of drop day ``cutoff``."""
    return feed.where(F.col("arrival_day") <= F.lit(cutoff))


def state_as_of(order_feed: DataFrame, cutoff: dt.date) -> DataFrame:
    """Current orders as known at the end of ``cutoff``, replaying only rows arrived by then."""
    return current_orders(arrived_by(order_feed, cutoff))


def order_version_history(order_feed: DataFrame) -> DataFrame:
    """Every distinct version (order_id, status, updated_at) once: its latest landed send.

    Re-sent files, repeated rows and corrections collapse to one row per version.
    """
    valid = order_feed.where(F.col("ordered_at").isNotNull())
    key = F.concat_ws("|", F.col("order_id").cast("string"), F.col("status"),
                      F.unix_micros("updated_at").cast("string"))
    payload = [c for c in ORDERS.columns]
    hist = latest_per_key(valid.withColumn("_version", key), "_version", ("landed_at",), payload)
    return hist.drop("_version").withColumn("order_month", business_month("ordered_at"))


def first_published_orders(order_feed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each order as the daily mart first published it: its state at the end of the day after its day.

    An order counts in the first figures of day d when its newest version among
    rows arrived by d + 1 has business day d.  Per order, the newest version is
    tracked across its distinct arrival days with a running maximum; each state
    holds from its arrival day until the next, and contributes to day d exactly
    when d + 1 falls in that span.  The window sees one row per (order, arrival
    day), so even an order with many repeated rows stays small.
    """
    valid = order_feed.where(F.col("ordered_at").isNotNull())
    cols = [c for c in columns if c != "order_id"]
    per_arrival = valid.groupBy("order_id", "arrival_day").agg(winner(ORDERS.version, ORDERS.columns).alias("_w"))
    by_arrival = Window.partitionBy("order_id").orderBy("arrival_day")
    states = per_arrival.select(
        "order_id", "arrival_day",
        F.max("_w").over(by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_w"),
        F.lead("arrival_day").over(by_arrival).alias("_next"))
    publish_day = F.date_add(business_day(F.col("_w.ordered_at")), 1)
    held = ((F.col("arrival_day") <= publish_day)
            & (F.col("_next").isNull() | (publish_day < F.col("_next"))))
    return states.where(held).select("order_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def late_restatement_by_day(order_feed: DataFrame) -> DataFrame:
    """Per business day and channel, first-published against final daily sales, where they differ.

    First figures of day d come from orders rebuilt from rows that had arrived by
    the end of d + 1; final figures from all rows.  A side with no row counts 0.
    """
    cols = ("order_id", "ordered_at", "status", "channel", "total_cents")
    first = daily_sales(first_published_orders(order_feed, cols)).select(
        "day", "channel", F.col("orders").alias("first_orders"),
        F.col("revenue_cents").alias("first_revenue_cents"),
        F.lit(0).cast("bigint").alias("final_orders"), F.lit(0).cast("bigint").alias("final_revenue_cents"))
    final = daily_sales(current_orders(order_feed, cols)).select(
        "day", "channel", F.lit(0).cast("bigint").alias("first_orders"),
        F.lit(0).cast("bigint").alias("first_revenue_cents"),
        F.col("orders").alias("final_orders"), F.col("revenue_cents").alias("final_revenue_cents"))
    sums = [F.sum(c).cast("bigint").alias(c) for c in
            ("first_orders", "final_orders", "first_revenue_cents", "final_revenue_cents")]
    return (first.unionByName(final).groupBy("day", "channel").agg(*sums)
            .where((F.col("first_orders") != F.col("final_orders"))
                   | (F.col("first_revenue_cents") != F.col("final_revenue_cents")))
            .select("day", "channel", "first_orders", "final_orders", "first_revenue_cents",
                    "final_revenue_cents"))


def value_periods(sends: DataFrame, spec: TableSpec, at: str) -> DataFrame:
    """The successive values of each key of ``spec`` with the time that each held.

    Of several sends at one time, the one that the current table would keep counts.  A period starts
    with a key's first send and with each that differs from the one before; repeats add none.  ``valid_to`` of
    the last period is NULL.  The result does not depend on the order in which sends were loaded.
    """
    values = [c for c in spec.columns if c != spec.key]
    by_time = Window.partitionBy(spec.key).orderBy(at)
    each = sends.groupBy(spec.key, at).agg(winner((), values).alias("values"))
    starts = (each.withColumn("earlier", F.lag("values").over(by_time))
              .where(F.col("earlier").isNull() | (F.col("values") != F.col("earlier"))))
    until = F.lead(at).over(by_time)
    return starts.select(spec.key, *[F.col(f"values.{c}").alias(c) for c in values], F.col(at).alias("valid_from"),
                         until.alias("valid_to"), until.isNull().alias("is_current"))
