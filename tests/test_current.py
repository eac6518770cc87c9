"""Current-state rules on hand-built versions: newest event wins, ties go to the later landing."""

from __future__ import annotations

import datetime as dt

from builders import customer_feed, line_feed, order_feed, order_row, ts
from tidemark.operators.current import current_customers, current_lines, current_orders, latest_per_key


def test_late_older_version_loses(spark):
    feed = order_feed(spark, [
        order_row(status="delivered", updated=3, landed=1, arrival=dt.date(1970, 1, 1)),
        order_row(status="shipped", updated=2, landed=2, arrival=dt.date(1970, 1, 2)),
    ])
    rows = current_orders(feed).collect()
    assert len(rows) == 1 and rows[0]["status"] == "delivered"
    # The epoch is still December in business time (UTC minus 3 hours).
    assert rows[0]["order_month"] == "1969-12"


def test_equal_event_time_later_landing_wins(spark):
    feed = order_feed(spark, [
        order_row(status="shipped", updated=5, landed=10, total=100),
        order_row(status="shipped", updated=5, landed=20, total=90),
        order_row(status="shipped", updated=5, landed=15, total=80),
    ])
    assert current_orders(feed).collect()[0]["total_cents"] == 90


def test_null_order_time_takes_no_part(spark):
    feed = order_feed(spark, [
        order_row(order_id=1, status="shipped", updated=9, ordered=None),
        order_row(order_id=1, status="pending", updated=1),
        order_row(order_id=2, status="pending", updated=1, ordered=None),
    ])
    rows = current_orders(feed).collect()
    assert [(r["order_id"], r["status"]) for r in rows] == [(1, "pending")]


def test_result_ignores_batch_order_and_repeats(spark):
    rows = [order_row(order_id=k, status=s, updated=u, landed=l)
            for k in (1, 2, 3) for s, u, l in (("pending", 1, 5), ("shipped", 2, 3), ("delivered", 3, 9))]
    once = sorted(current_orders(order_feed(spark, rows)).collect())
    twice = sorted(current_orders(order_feed(spark, list(reversed(rows)) + rows)).collect())
    assert once == twice and {r["status"] for r in once} == {"delivered"}


def test_values_copied_as_stored(spark):
    feed = order_feed(spark, [order_row(channel=" Web ", promo="x")])
    row = current_orders(feed).collect()[0]
    assert row["channel"] == " Web " and row["promo_code"] == "x"


def test_last_landed_line_and_customer_win(spark):
    lines = line_feed(spark, [
        (7, 1, 3, 2, 50, 100, ts(0), dt.date(1970, 1, 1), "order_items/a.parquet", ts(10)),
        (7, 1, 3, 5, 50, 250, ts(0), dt.date(1970, 1, 4), "order_items/b.parquet", ts(99)),
    ])
    row = current_lines(lines).collect()[0]
    assert row["quantity"] == 5 and row["order_month"] == "1969-12"
    cust = customer_feed(spark, [
        (1, ts(0), "consumer", "A@X", None, dt.date(1970, 1, 1), "customers/a.parquet", ts(1)),
        (1, ts(0), "business", " a@x ", None, dt.date(1970, 1, 3), "customers/b.parquet", ts(5)),
        (2, ts(0), None, "b@x", "Rio", dt.date(1970, 1, 1), "customers/a.parquet", ts(1)),
    ])
    got = {r["customer_id"]: r for r in current_customers(cust).collect()}
    assert got[1]["segment"] == "business" and got[1]["email"] == " a@x " and got[2]["segment"] is None


def test_latest_per_key_with_nulls_in_payload(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, "b"), (2, 1, None)], "k long, v long, p string")
    got = {r["k"]: r["p"] for r in latest_per_key(df, "k", ["v"]).collect()}
    assert got == {1: "b", 2: None}
