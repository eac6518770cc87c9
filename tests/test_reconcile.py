"""Reconciliation counts exact faults chosen by key (invented orders)."""

from __future__ import annotations

from builders import ts
from tidemark.operators.reconcile import reconcile_rows, reconcile_totals, reconcile_with_source, table_diff

SCHEMA = ("order_id long, customer_id long, ordered_at timestamp, status string, channel string, "
          "subtotal_cents long, discount_cents long, shipping_cents long, total_cents long, "
          "delivered_at timestamp")


def orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def row(k, status="shipped", total=100, delivered=None):
    return (k, 1, ts(0), status, "web", total, 0, 0, total, delivered)


def test_clean_data_gives_zeros(spark):
    src = orders(spark, [row(1), row(2, "delivered", 50, ts(9)), row(3, "pending")])
    out = reconcile_with_source(src, src).collect()[0]
    assert tuple(out) == (0, 0, 0, 150)


def test_missing_extra_and_changed_orders(spark):
    src = orders(spark, [row(1), row(2), row(3)])
    cur = orders(spark, [row(1), row(3, total=130), row(4)])
    r = reconcile_rows(src, cur).collect()[0]
    assert (r["orders_missing_or_different"], r["orders_not_in_source"]) == (2, 2)
    t = reconcile_totals(src, cur).collect()[0]
    assert (t["revenue_diff_cents"], t["revenue_cents"]) == (30, 330)
    diff = {(x["side"], x["order_id"]) for x in table_diff(src, cur).collect()}
    assert diff == {("source_only", 2), ("source_only", 3), ("current_only", 3), ("current_only", 4)}


def test_duplicated_order_shows_only_in_revenue(spark):
    src = orders(spark, [row(1), row(2)])
    cur = orders(spark, [row(1), row(2), row(2)])
    out = reconcile_with_source(src, cur).collect()[0]
    assert tuple(out) == (0, 0, 100, 300)
    assert reconcile_totals(src, cur).collect()[0]["revenue_diff_cents"] == 100


def test_nulls_compare_equal(spark):
    src = orders(spark, [row(1, delivered=None)])
    assert tuple(reconcile_rows(src, src).collect()[0]) == (0, 0)


def test_tampered_mart_shows_its_difference(spark):
    src = orders(spark, [row(1), row(2), row(3, "pending")])
    mart = spark.createDataFrame([(150,), (57,)], "revenue_cents long")
    assert tuple(reconcile_with_source(src, src, mart).collect()[0]) == (0, 0, 7, 207)
