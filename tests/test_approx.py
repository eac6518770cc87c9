"""Approximate dashboard figures stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.calendar import business_day, business_month
from tidemark.operators.current import current_orders
from tidemark.plans import reports
from tidemark.sources.tables import read_table


def test_daily_customers_within_five_percent(spark, sf001):
    est = {r["day"]: r["customers_estimate"] for r in reports.approx_daily_customers(spark, sf001).collect()}
    cur = current_orders(read_table(spark, sf001, "order_feed"), ("customer_id", "ordered_at"))
    exact = {r[0]: r[1] for r in cur.groupBy(business_day("ordered_at"))
             .agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n < 40 else 0.05 * n), (day, n, est[day])


def test_order_value_quantiles_within_rank_error(spark, sf001):
    got = {r["month"]: r for r in reports.approx_order_value_quantiles(spark, sf001).collect()}
    cur = current_orders(read_table(spark, sf001, "order_feed"), ("ordered_at", "total_cents"))
    ranked = (cur.select(business_month("ordered_at").alias("month"), "total_cents")
              .withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy("total_cents")))
              .collect())
    by_month: dict[str, list[int]] = {}
    for r in ranked:
        by_month.setdefault(r["month"], []).append(r["total_cents"])
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_cents"), (0.9, "p90_cents"), (0.99, "p99_cents")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[month][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (month, q)
