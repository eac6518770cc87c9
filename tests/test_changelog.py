"""Change-history preparation on hand-built orders (invented values)."""

import hashlib
from collections import Counter

from builders import order_feed, order_row, ts
from tidemark.operators import audits, changelog
from tidemark.plans import runs
from tidemark.sources.tables import read_table

HOUR = 3600
ORDERS = [(1, ts(0), "pending", None), (2, ts(0), "shipped", None), (3, ts(0), "canceled", None),
          (4, ts(0), "delivered", ts(50 * HOUR)), (5, ts(0), "returned", ts(60 * HOUR))]
SCHEMA = "order_id long, ordered_at timestamp, status string, delivered_at timestamp"
# order, status, hours after the order, whether the version knows the delivery
VERSIONS = {(1, "pending", 0, False), (2, "pending", 0, False), (2, "shipped", 24, False), (3, "pending", 0, False),
            (3, "canceled", 6, False), (4, "pending", 0, False), (4, "shipped", 24, False), (4, "delivered", 50, True),
            (5, "pending", 0, False), (5, "shipped", 24, False), (5, "delivered", 60, True), (5, "returned", 132, True)}


def test_versions_that_a_final_state_implies(spark):
    rows = changelog.order_versions(spark.createDataFrame(ORDERS, SCHEMA)).selectExpr(
        "order_id", "status", "(unix_seconds(updated_at) - unix_seconds(ordered_at)) div 3600", "delivered_at is not null").collect()
    assert len(rows) == len(VERSIONS) and {tuple(r) for r in rows} == VERSIONS


def test_delays_follow_the_key_hash(spark):
    keys = spark.range(3000).selectExpr("id as order_id", "'shipped' as status")
    got = {r["order_id"]: r["delay_days"] for r in changelog.late_delays(keys).collect()}
    for k, delay in got.items():
        h = int(hashlib.md5(f"42:{k}:shipped".encode()).hexdigest()[:15], 16)
        assert delay == (1 + h // 10000 % 5 if h % 10000 < 200 else 0)
    assert any(got.values())


def test_completeness_counts_missing_and_unexpected_versions(spark):
    feed = order_feed(spark, [order_row(order_id=1), order_row(order_id=1), order_row(order_id=1, status="shipped"),
                              order_row(order_id=2)])
    row = audits.changelog_completeness(spark.createDataFrame(ORDERS[:2], SCHEMA), feed).first()
    assert row.asDict() == {"expected": 3, "received": 3, "received_rows": 4, "missing": 1, "unexpected": 1}


def test_daily_drops_hold_every_record(spark, sf0001):
    landed = Counter(r["table_name"] for r in runs.land_daily_drops(spark, sf0001).collect())
    assert landed["orders"] == changelog.order_versions(read_table(spark, sf0001, "shop_orders")).count()
    assert landed["customers"] == read_table(spark, sf0001, "shop_customers").count()
    assert landed["products"] == read_table(spark, sf0001, "shop_products").count()
