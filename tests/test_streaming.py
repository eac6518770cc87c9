"""File-stream jobs over hand-built landing files: restart-safe and equal to the batch rules."""

from __future__ import annotations

import datetime as dt

from builders import order_feed, order_row
from compare import rows_of
from tidemark.operators.audits import late_by_drop_day
from tidemark.operators.current import current_orders
from tidemark.operators.marts import daily_sales
from tidemark.plans import runs
from tidemark.plans import lake as L
from tidemark.plans.mart_upkeep import refresh_daily_sales
from tidemark.sources import storage
from tidemark.spec import ORDERS
from tidemark.streaming import streams

BASE = dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC).timestamp()
H = 3600


def _v(k, status, updated_h, day, suffix="0", ordered=BASE, **kw):
    return order_row(order_id=k, status=status, updated=BASE + updated_h * H, landed=BASE + updated_h * H + 60,
                     ordered=ordered, arrival=day, file_name=f"orders/arrival_day={day}/000-{suffix}.parquet", **kw)


D = [dt.date(2024, 5, 1) + dt.timedelta(days=i) for i in range(6)]
WAVE1 = [_v(1, "pending", 0, D[0]), _v(2, "pending", 0, D[0]), _v(2, "pending", 0, D[0]),
         _v(3, "pending", 0, D[0], ordered=None), _v(1, "shipped", 24, D[1]), _v(2, "canceled", 6, D[1])]
# Wave two: a delivered version, an older shipped version of order 2 arriving late, and a re-sent file.
WAVE2 = [_v(1, "delivered", 72, D[3]), _v(2, "shipped", 5, D[4], suffix="1"),
         _v(1, "delivered", 72, D[3], suffix="0-resend")]


def _land(spark, landing, rows):
    storage.append(order_feed(spark, rows).repartition(2, "file_name"), landing, ["arrival_day"])


def test_stream_keeps_current_orders_and_survives_a_restart(spark):
    lake = runs.new_lake(spark, "t-stream")
    landing, checkpoint = lake.landing("orders"), f"{lake.root}/_checkpoints/orders"
    sales = []

    def refresh():
        refresh_daily_sales(spark, lake)
        sales.append(1)

    _land(spark, landing, WAVE1)
    schema = streams.landing_schema(spark, landing)
    streams.merge_stream(spark, lake, "orders", streams.feed_stream(spark, landing, schema, 1), checkpoint, refresh)
    assert {r["order_id"]: r["status"] for r in L.current_table(spark, lake, ORDERS).collect()} == {
        1: "shipped", 2: "canceled"}
    _land(spark, landing, WAVE2)
    streams.merge_stream(spark, lake, "orders", streams.feed_stream(spark, landing, schema, 1), checkpoint, refresh)
    everything = order_feed(spark, WAVE1 + WAVE2)
    assert rows_of(L.current_table(spark, lake, ORDERS)) == rows_of(current_orders(everything))
    bronze = L.read_bronze(spark, lake, "orders")
    assert bronze.count() == len(WAVE1) + len(WAVE2)
    mart = storage.read_published(spark, lake.gold("daily_sales"))
    assert rows_of(mart) == rows_of(daily_sales(current_orders(everything)))
    assert len(sales) >= 2


def test_late_monitor_counts_every_row_across_a_restart(spark):
    lake = runs.new_lake(spark, "t-monitor")
    landing, checkpoint = lake.landing("orders"), f"{lake.root}/_checkpoints/late"
    target = lake.gold("late")
    _land(spark, landing, WAVE1)
    schema = streams.landing_schema(spark, landing)

    def sink(df):
        storage.publish(df, target)

    streams.late_monitor(streams.feed_stream(spark, landing, schema, 1), sink, checkpoint)
    _land(spark, landing, WAVE2)
    streams.late_monitor(streams.feed_stream(spark, landing, schema, 1), sink, checkpoint)
    got = storage.read_published(spark, target)
    want = late_by_drop_day(order_feed(spark, WAVE1 + WAVE2))
    assert rows_of(got.select(*want.columns)) == rows_of(want)
