"""Edge cases of the lake on hand-built drops (invented orders, lines and files)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import line_feed, order_feed, order_row, ts
from tidemark.operators import files, marts
from tidemark.plans import lake as L
from tidemark.plans import runs
from tidemark.functions.hashing import row_fingerprint
from tidemark.sources import storage
from tidemark.spec import CUSTOMERS, ORDERS

BASE = dt.datetime(2024, 3, 10, 15, tzinfo=dt.UTC).timestamp()
DAY = dt.date(2024, 3, 10)


def _order(k, status, updated, landed, day=DAY, suffix="0", **kw):
    return order_row(order_id=k, status=status, updated=BASE + updated, landed=BASE + landed,
                     ordered=BASE, arrival=day, file_name=f"orders/arrival_day={day}/000-{suffix}.parquet", **kw)


def test_day_with_only_canceled_orders_has_zero_revenue(spark):
    feed = order_feed(spark, [_order(1, "canceled", 10, 20), _order(2, "canceled", 10, 20)])
    from tidemark.operators.current import current_orders
    row = marts.daily_sales(current_orders(feed)).collect()[0]
    assert (row["orders"], row["revenue_cents"], row["canceled"], row["returned"]) == (2, 0, 2, 0)


def test_item_before_its_order_counts_once_the_order_earns(spark):
    products = spark.createDataFrame([(9, "garden")], "product_id long, category string")
    lines = line_feed(spark, [(71, 1, 9, 3, 10, 30, ts(BASE), DAY, "order_items/a.parquet", ts(BASE + 5))])
    from tidemark.operators.current import current_lines, current_orders
    no_order = order_feed(spark, [_order(2, "shipped", 10, 20)])
    assert marts.category_monthly(current_orders(no_order), current_lines(lines), products).count() == 0
    pending = order_feed(spark, [_order(1, "pending", 0, 20)])
    assert marts.category_monthly(current_orders(pending), current_lines(lines), products).count() == 0
    shipped = order_feed(spark, [_order(1, "pending", 0, 20), _order(1, "shipped", 86400, 86400 * 2)])
    got = marts.category_monthly(current_orders(shipped), current_lines(lines), products).collect()
    assert [(r["category"], r["units"], r["revenue_cents"]) for r in got] == [("garden", 3, 30)]


def test_changed_file_under_same_name_is_skipped_but_its_checksum_differs(spark):
    lake = runs.new_lake(spark, "t-changed")
    first = order_feed(spark, [_order(1, "pending", 0, 10)])
    L.run_days(spark, lake, {"orders": first})
    changed = order_feed(spark, [_order(1, "pending", 0, 10, total=999)])
    assert L.ingest_files(spark, lake, {"orders": changed}).count() == 0
    ledger = spark.read.parquet(lake.ledger).select("file_name", F.col("md5").alias("ledger_md5"))
    content = [c for c in changed.columns if c not in ("file_name", "landed_at")]
    landed = files.file_checksums(changed, "file_name", content)
    row = landed.join(ledger, "file_name").collect()[0]
    assert row["md5"] != row["ledger_md5"]
    assert L.current_table(spark, lake, ORDERS).collect()[0]["total_cents"] == 100


def test_new_column_is_kept_and_null_on_older_rows(spark):
    lake = runs.new_lake(spark, "t-drift")
    L.run_days(spark, lake, {"orders": order_feed(spark, [_order(1, "pending", 0, 10)])})
    later = order_feed(spark, [_order(2, "pending", 0, 86400, day=dt.date(2024, 3, 11))]).withColumn(
        "gift_wrap", F.lit(True))
    L.run_days(spark, lake, {"orders": later})
    stored = {r["order_id"]: r["gift_wrap"] for r in L.read_silver(spark, lake, ORDERS).collect()}
    assert stored == {1: None, 2: True}


def test_new_column_survives_later_merges_and_a_rebuild(spark):
    lake = runs.new_lake(spark, "t-widen")
    jan, feb, mar = (dt.date(2024, m, 5) for m in (1, 2, 3))
    at = {d: dt.datetime.combine(d, dt.time(12), dt.UTC).timestamp() for d in (jan, feb, mar)}

    def drop(k, day, suffix="0"):
        return order_feed(spark, [order_row(order_id=k, updated=at[day], ordered=at[day], landed=at[day] + 10, arrival=day,
                                            file_name=f"orders/arrival_day={day}/{k}-{suffix}.parquet")])

    L.run_days(spark, lake, {"orders": drop(1, jan)})
    L.run_days(spark, lake, {"orders": drop(2, feb).withColumn("gift", F.lit("yes"))})
    L.run_days(spark, lake, {"orders": drop(3, feb)})  # rewrites the month that holds the gift
    L.run_days(spark, lake, {"orders": drop(4, mar)})
    want = {1: None, 2: "yes", 3: None, 4: None}
    assert {r["order_id"]: r["gift"] for r in L.read_silver(spark, lake, ORDERS).collect()} == want
    L.rebuild_current(spark, lake)
    assert {r["order_id"]: r["gift"] for r in L.read_silver(spark, lake, ORDERS).collect()} == want


def test_repeated_merge_adds_no_quarantine_row(spark):
    lake = runs.new_lake(spark, "t-quarantine")
    L.ingest_files(spark, lake, {"orders": order_feed(spark, [order_row(order_id=1, ordered=None), order_row(order_id=2)])})
    for _ in range(2):
        L.merge_days(spark, lake, None, (ORDERS,))
    L.rebuild_current(spark, lake)
    assert spark.read.parquet(lake.quarantine("orders")).count() == 1


def test_fingerprint_tells_where_a_null_stands(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    assert rows.select(row_fingerprint(["x", "y"])).distinct().count() == 2


def test_written_drops_are_counted_once(spark):
    lake = runs.new_lake(spark, "t-counts")
    feed = order_feed(spark, [order_row(order_id=k) for k in range(50)])
    assert runs.write_drops({"orders": feed}, lake) == {"orders": 50}


def test_month_without_restated_rows_is_emptied(spark):
    path = f"{runs.new_lake(spark, 't-empty').root}/table"
    storage.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "k long, m string"), path, ["m"])
    storage.replace_partitions(spark.createDataFrame([], "k long, m string"), path, "m", ["a"])
    assert [r["k"] for r in storage.read_table(spark, path).collect()] == [2]


def test_runs_in_the_same_instant_get_distinct_instants(spark):
    lake = runs.new_lake(spark, "t-instant")
    at = dt.datetime(2024, 3, 12, tzinfo=dt.UTC)
    a = L.ingest_files(spark, lake, {"orders": order_feed(spark, [_order(1, "pending", 0, 10)])}, at)
    b = L.ingest_files(spark, lake, {"orders": order_feed(spark, [_order(2, "pending", 0, 10, suffix="1")])}, at)
    assert [r["file_name"][-9:] for r in a.collect()] == ["0.parquet"]
    assert [r["file_name"][-9:] for r in b.collect()] == ["1.parquet"]


def test_dimension_resend_replaces_only_that_customer(spark):
    from builders import customer_feed
    lake = runs.new_lake(spark, "t-dim")
    first = customer_feed(spark, [
        (1, ts(BASE), "consumer", "a@x", None, DAY, "customers/a.parquet", ts(BASE)),
        (2, ts(BASE), "business", "b@x", "Rio", DAY, "customers/a.parquet", ts(BASE))])
    L.run_days(spark, lake, {"customers": first})
    resend = customer_feed(spark, [
        (1, ts(BASE), "reseller", "A@X ", None, dt.date(2024, 3, 11), "customers/b.parquet", ts(BASE + 86400))])
    stats = L.run_days(spark, lake, {"customers": resend})
    assert stats == {"customers": ["all"]}
    got = {r["customer_id"]: (r["segment"], r["email"]) for r in
           L.current_table(spark, lake, CUSTOMERS).collect()}
    assert got == {1: ("reseller", "A@X "), 2: ("business", "b@x")}
