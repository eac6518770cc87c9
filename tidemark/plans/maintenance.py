"""Jobs that correct or watch a lake that is in use: withdrawals, late fixes, histories, reports of its merges.

Like the jobs in :mod:`tidemark.plans.runs`, each takes ``(spark, tables_dir)``, works in a fresh lake and
returns what it reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_label
from ..operators import changes, history, marts, reconcile
from ..operators.current import union_by_name
from ..sources import storage
from ..sources.tables import read_table
from ..spec import CHECKED_ORDERS, CUSTOMERS, ORDER_ITEMS, ORDERS
from . import lake as L
from .mart_upkeep import refresh_marts
from .runs import load_lake, new_lake

# The drops that the withdrawal takes back.
FAULTY_DAYS = [dt.date(2025, 6, day) for day in range(1, 8)]
# Drops before this day are one run; each later month is one.
FIRST_MONTHLY_RUN = dt.date(2025, 6, 1)


def roll_back_drops(spark: SparkSession, root: str, days: list[dt.date] = FAULTY_DAYS) -> DataFrame:
    """Withdraw a faulty week of order drops; lists every order whose current row this changes."""
    lake = load_lake(spark, root, "rollback", "orders")
    changed = changes.differing(L.withdraw_days(spark, lake, ORDERS, days), list(ORDERS.columns))
    return changed.select(F.col("key").alias("order_id"),
                          *[F.col(f"{side}.{c}").alias(f"{name}_{side}") for side in ("before", "after")
                            for c, name in (("status", "status"), ("total_cents", "total_cents"), ("order_month", "month"))])


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's successive values with the time each held, kept as a table beside the current one."""
    lake = load_lake(spark, root, "customer-history", "customers")
    return update_customer_history(spark, lake)


def update_customer_history(spark: SparkSession, lake: L.Lake, changed: DataFrame | None = None) -> DataFrame:
    """Write the customers' periods from the sends in bronze; returns the stored history.

    With ``changed``, a table of customer ids, only their periods are made anew, from all their sends, so drops
    may be loaded in any order.
    """
    path = f"{lake.root}/history/customers"
    sends = L.read_bronze(spark, lake, "customers")
    if changed is not None and storage.has_data(spark, path):
        sends = sends.join(changed, CUSTOMERS.key, "left_semi")
        others = storage.read_published(spark, path).join(changed, CUSTOMERS.key, "left_anti")
        storage.publish(history.value_periods(sends, CUSTOMERS, "landed_at").unionByName(others), path)
    else:
        storage.publish(history.value_periods(sends, CUSTOMERS, "landed_at"), path)
    return storage.read_published(spark, path)


def merge_report_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load all feeds and the later fixes of order times in successive runs; what each run merged, per table.

    Order versions without a time or with an unknown status are quarantined.
    """
    lake = new_lake(spark, "merge-report")
    fixes = read_table(spark, root, "order_fix_feed")
    feeds = {CHECKED_ORDERS: union_by_name(read_table(spark, root, "order_feed"), fixes),
             ORDER_ITEMS: read_table(spark, root, "line_feed"), CUSTOMERS: read_table(spark, root, "customer_feed")}
    run = F.when(F.col("arrival_day") < F.lit(FIRST_MONTHLY_RUN), "base").otherwise(month_label("arrival_day"))
    names = set().union(*({r[0] for r in feed.select(run).distinct().collect()} for feed in feeds.values()))
    for name in sorted(names, key=lambda n: (n != "base", n)):
        for spec, feed in feeds.items():
            L.merge_batch(spark, lake, L.with_lineage(feed.where(run == name), L.run_instant(None)), spec, name)
    return merge_figures(spark, lake)


def merge_figures(spark: SparkSession, lake: L.Lake) -> DataFrame:
    """The journal of the lake's merges as a table: rows merged and rejected, partitions, and months that lost rows."""
    told = L.merge_report(spark, lake, (ORDERS, ORDER_ITEMS, CUSTOMERS))
    rows = [(t["run"], t["table_name"], t["rows"], t["rejected"], len({*t["months"], *t["moved_from"]}) if t["table_name"] != "customers" else 1, t["moved_from"])
            for t in told]
    return spark.createDataFrame(rows, "run string, table_name string, rows bigint, rejected bigint, partitions bigint, moved_from array<string>")


def reconcile_marts(spark: SparkSession, root: str) -> DataFrame:
    """Both published marts against the source snapshots, month by month."""
    lake = load_lake(spark, root, "reconcile-marts", "orders", "order_items")
    products, orders = read_table(spark, root, "shop_products"), read_table(spark, root, "shop_orders")
    refresh_marts(spark, lake, products)
    source = {"daily_sales": marts.daily_sales(orders),
              "category_monthly": marts.category_monthly(orders, read_table(spark, root, "shop_order_lines"), products)}
    month = {"daily_sales": month_label("day"), "category_monthly": F.col("month")}
    return union_by_name(*[reconcile.monthly_difference(storage.read_published(spark, lake.gold(m)), source[m], month[m])
                         .select(F.lit(m).alias("mart"), "*") for m in source])


def apply_order_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the back office's fixes into current orders and restate both marts; lists every published row that this changes."""
    lake = load_lake(spark, root, "fixes", "orders", "order_items")
    products = read_table(spark, root, "shop_products")
    refresh_marts(spark, lake, products)
    before = {}
    for mart in ("daily_sales", "category_monthly"):
        kept = f"{lake.root}/before/{mart}"
        storage.publish(storage.read_published(spark, lake.gold(mart)), kept)
        before[mart] = storage.read_published(spark, kept)
    L.merge_batch(spark, lake, L.with_lineage(read_table(spark, root, "order_fix_feed"), L.run_instant(None)), CHECKED_ORDERS, "fixes")
    refresh_marts(spark, lake, products)
    return union_by_name(*[changed_figures(before[m], storage.read_published(spark, lake.gold(m)), m) for m in before])


def changed_figures(before: DataFrame, after: DataFrame, mart: str) -> DataFrame:
    """Rows of a mart that appeared, vanished or changed: period, label, and volume and revenue on both sides."""
    period, label, volume = {"daily_sales": ("day", "channel", "orders"), "category_monthly": ("month", "category", "units")}[mart]
    sides = [df.select(F.col(period).cast("string").alias("period"), F.col(label).alias("label"), F.struct(*df.columns).alias(side))
             for df, side in ((before, "before"), (after, "after"))]
    a, b = (s.alias(n) for s, n in zip(sides, "ab"))
    both = a.join(b, (F.col("a.period") == F.col("b.period")) & F.col("a.label").eqNullSafe(F.col("b.label")), "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(mart).alias("mart"), F.coalesce("a.period", "b.period").alias("period"), F.coalesce("a.label", "b.label").alias("label"),
        *[F.col(f"{side}.{c}").alias(f"{name}_{side}") for c, name in ((volume, "volume"), ("revenue_cents", "revenue")) for side in ("before", "after")])
