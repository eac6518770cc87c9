"""Files as the unit of ingest: half-written files, repeated names in a stream, drops made from snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import LINE_FEED_SCHEMA, order_feed, order_row
from compare import rows_of
from tidemark.operators.marts import category_monthly
from tidemark.plans import lake as L
from tidemark.plans import runs
from tidemark.plans.mart_upkeep import refresh_category_monthly, refresh_daily_sales
from tidemark.sources import storage
from tidemark.spec import ORDER_ITEMS, ORDERS
from tidemark.streaming import streams

DAY = dt.date(2024, 5, 1)
BASE = dt.datetime(2024, 5, 1, 12, tzinfo=dt.UTC).timestamp()


def _order(k, **kw):
    return order_row(**({"order_id": k, "status": "shipped", "updated": BASE, "landed": BASE, "ordered": BASE, "arrival": DAY} | kw))


def test_half_written_file_is_taken_whole(spark):
    lake = runs.new_lake(spark, "t-half")
    L.ingest_files(spark, lake, {"orders": order_feed(spark, [_order(100, file_name="earlier")])})
    feed = order_feed(spark, [_order(k, file_name="new") for k in range(10)])
    L.begin_ingest(spark, lake, "orders")
    part = L.with_lineage(feed.where("order_id < 4"), dt.datetime(2024, 5, 2, tzinfo=dt.UTC)).withColumn("ingest_day", F.col("arrival_day"))
    storage.append(part, lake.bronze("orders"), ["ingest_day"])
    taken = L.ingest_files(spark, lake, {"orders": feed}).collect()
    assert [(r["file_name"], r["rows"]) for r in taken] == [("new", 10)]
    assert sorted(r["order_id"] for r in L.read_bronze(spark, lake, "orders").collect()) == [*range(10), 100]


def test_stream_keeps_landed_files_that_carry_one_name(spark):
    lake = runs.new_lake(spark, "t-names")
    landing = lake.landing("orders")
    for k in (1, 2):
        storage.append(order_feed(spark, [_order(k, file_name="same")]).coalesce(1), landing, ["arrival_day"])
    stream = streams.feed_stream(spark, landing, streams.landing_schema(spark, landing), 1)
    streams.merge_stream(spark, lake, "orders", stream, f"{lake.root}/_checkpoints/orders")
    assert sorted(r["order_id"] for r in L.current_table(spark, lake, ORDERS).collect()) == [1, 2]


def test_streamed_category_mart_follows_an_order_to_another_month(spark):
    lake = runs.new_lake(spark, "t-moved")
    products = spark.createDataFrame([(7, "toys")], "product_id long, category string")
    line = (1, 1, 7, 2, 50, 100, dt.datetime.fromtimestamp(BASE, dt.UTC), DAY, "lines", dt.datetime.fromtimestamp(BASE, dt.UTC))
    L.run_days(spark, lake, {"order_items": spark.createDataFrame([line], LINE_FEED_SCHEMA)})
    june = BASE + 40 * 86400
    for order in (_order(1, file_name="a"), _order(1, file_name="b", ordered=june, updated=june, landed=june)):
        L.run_days(spark, lake, {"orders": order_feed(spark, [order])})
        refresh_category_monthly(spark, lake, products)
    got = storage.read_published(spark, lake.gold("category_monthly"))
    want = category_monthly(L.current_table(spark, lake, ORDERS), L.current_table(spark, lake, ORDER_ITEMS), products)
    assert rows_of(got) == rows_of(want)
    assert [(r["month"], r["units"], r["revenue_cents"]) for r in got.collect()] == [("2024-06", 2, 100)]


def test_stream_restates_a_mart_that_a_batch_published(spark):
    lake = runs.new_lake(spark, "t-both")
    L.run_days(spark, lake, {"orders": order_feed(spark, [_order(1, file_name="a")])})
    for _ in range(2):
        refresh_daily_sales(spark, lake)
        assert [r["orders"] for r in storage.read_published(spark, lake.gold("daily_sales")).collect()] == [1]
    storage.publish(storage.read_published(spark, lake.gold("daily_sales")), lake.gold("daily_sales"))
    refresh_daily_sales(spark, lake)
    assert runs.register_views(spark, lake) == ["silver.orders", "gold.daily_sales"]


def test_run_from_snapshots_agrees_with_them(spark, sf0001):
    row = runs.run_from_snapshots(spark, sf0001).first()
    drops = runs.daily_drops(spark, sf0001)
    assert row["bronze_rows"] == sum(d.count() for d in drops.values())
    assert row["days"] == len({r[0] for d in drops.values() for r in d.select("arrival_day").distinct().collect()})
    assert row[2:5] == (0, 0, 0) and row["revenue_cents"] > 0


def test_sql_joins_the_catalog_with_a_mart(spark, sf0001):
    out = runs.sql_over_layers(spark, sf0001, """
        SELECT p.category, count(DISTINCT p.product_id) AS products, max(m.units) AS units
        FROM silver.products p JOIN gold.category_monthly m USING (category) GROUP BY p.category""")
    rows = out.collect()
    assert rows and all(r["products"] > 0 and r["units"] > 0 for r in rows)
