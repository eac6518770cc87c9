"""Plan assertions: pruned scans, pushed filters, partition pruning, no Python in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import reports, runs
from tidemark.plans import lake as L
from tidemark.sources.tables import read_table
from tidemark.spec import ORDERS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_anywhere(spark, sf0001):
    for name in ("daily_sales", "category_monthly", "orders_by_segment", "late_restatement_by_day",
                 "out_of_order_orders", "resent_files", "reconcile_with_source", "run_summary"):
        plan = _plan(getattr(reports, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_lines_are_summed_before_the_catalog_join(spark, sf0001):
    plan = _plan(reports.category_monthly(spark, sf0001))
    join_at = plan.index("product_id")
    assert "keys=[month" in plan and join_at >= 0
    lines = plan.splitlines()
    join_line = next(i for i, s in enumerate(lines) if "Join" in s and "product_id" in s)
    assert any("HashAggregate(keys=[month" in s and "product_id" in s for s in lines[join_line:join_line + 3])


def test_month_read_prunes_partitions(spark, sf0001):
    lake = runs.new_lake(spark, "t-prune")
    L.run_days(spark, lake, {"orders": read_table(spark, sf0001, "order_feed")})
    df = L.current_table(spark, lake, ORDERS).where(F.col("order_month") == "2025-06")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2025-06" in plan
    one_month = spark.read.parquet(f"{lake.silver('orders')}/order_month=2025-06")
    assert df.count() == one_month.count() > 0


def test_time_range_filter_reaches_the_scan(spark, sf0001):
    from tidemark.operators import marts
    lake = runs.new_lake(spark, "t-range")
    orders = read_table(spark, sf0001, "shop_orders")
    from tidemark.sources import storage
    storage.write_clustered(orders, lake.clustered("orders"), "ordered_at", files=2)
    df = marts.period_revenue_by_range(spark.read.parquet(lake.clustered("orders")), "2025-06")
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(ordered_at" in scan and "LessThan(ordered_at" in scan
