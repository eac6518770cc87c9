"""Bronze, silver and gold jobs on a lake in a private folder: idempotence, pruning, equality."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import order_feed, order_row
from compare import rows_of
from tidemark.operators import files
from tidemark.operators.current import current_orders
from tidemark.plans import lake as L
from tidemark.plans import runs
from tidemark.sources import storage
from tidemark.sources.tables import read_table
from tidemark.spec import ORDERS

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 5)


def _lake(spark, name):
    return runs.new_lake(spark, name)


def _rows(day, k, status, updated_s, landed_s, file_suffix="0", ordered_s=None):
    base = dt.datetime(2024, 1, 1, 12, tzinfo=dt.UTC).timestamp()
    ordered = (ordered_s if ordered_s is not None else 0) + base
    return order_row(order_id=k, status=status, updated=base + updated_s, landed=base + landed_s,
                     ordered=ordered, arrival=day,
                     file_name=f"orders/arrival_day={day}/000-{file_suffix}.parquet")


def _files(spark, path):
    return sorted(storage.list_data_files(spark, path))


def test_repeated_ingest_adds_nothing_and_keeps_both_files_of_a_drop(spark):
    lake = _lake(spark, "t-ingest")
    feed = order_feed(spark, [_rows(D1, 1, "pending", 0, 10), _rows(D1, 2, "pending", 0, 10),
                              _rows(D1, 1, "pending", 0, 10, file_suffix="0-resend")])
    first = L.ingest_files(spark, lake, {"orders": feed}).collect()
    assert sorted((r["file_name"], r["rows"]) for r in first) == [
        ("orders/arrival_day=2024-01-01/000-0-resend.parquet", 1),
        ("orders/arrival_day=2024-01-01/000-0.parquet", 2)]
    assert first[0]["batch_id"] == "b20240101"
    assert L.ingest_files(spark, lake, {"orders": feed}).count() == 0
    assert L.read_bronze(spark, lake, "orders").count() == 3
    later = feed.unionByName(order_feed(spark, [_rows(D1, 3, "pending", 0, 50, file_suffix="1")]))
    again = L.ingest_files(spark, lake, {"orders": later}).collect()
    assert [r["file_name"] for r in again] == ["orders/arrival_day=2024-01-01/000-1.parquet"]
    bronze = L.read_bronze(spark, lake, "orders")
    assert set(bronze.columns) >= {"_source_file", "_batch_id", "_ingested_at", "ingest_day"}


def test_ledger_listed_file_is_skipped_whatever_its_content(spark):
    lake = _lake(spark, "t-ledger")
    ledger = spark.createDataFrame(
        [("orders/arrival_day=2024-01-01/000-0.parquet", "orders", "0" * 32, "b20240101",
          dt.datetime(2024, 1, 2, tzinfo=dt.UTC))],
        "file_name string, table_name string, md5 string, batch_id string, ingested_at timestamp")
    L.seed_ledger(spark, lake, ledger)
    feed = order_feed(spark, [_rows(D1, 1, "pending", 0, 10), _rows(D2, 2, "pending", 0, 10)])
    taken = L.ingest_files(spark, lake, {"orders": feed}).collect()
    assert [r["file_name"] for r in taken] == ["orders/arrival_day=2024-01-02/000-0.parquet"]


def test_merge_rewrites_only_touched_months(spark):
    lake = _lake(spark, "t-merge")
    feb = 40 * 86400
    feed = order_feed(spark, [_rows(D1, 1, "pending", 0, 10), _rows(D3, 2, "pending", feb, feb + 10,
                                                                      ordered_s=feb)])
    L.run_days(spark, lake, {"orders": feed})
    jan_files = _files(spark, f"{lake.silver('orders')}/order_month=2024-01")
    feb_files = _files(spark, f"{lake.silver('orders')}/order_month=2024-02")
    late = order_feed(spark, [_rows(D3, 1, "shipped", 86400, feb + 20, file_suffix="9")])
    stats = L.run_days(spark, lake, {"orders": late})
    assert stats == {"orders": ["2024-01"]}
    assert _files(spark, f"{lake.silver('orders')}/order_month=2024-02") == feb_files
    assert _files(spark, f"{lake.silver('orders')}/order_month=2024-01") != jan_files
    cur = {r["order_id"]: r["status"] for r in L.current_table(spark, lake, ORDERS).collect()}
    assert cur == {1: "shipped", 2: "pending"}
    # An empty batch writes nothing; the same batch again changes nothing.
    assert L.merge_batch(spark, lake, L.read_bronze(spark, lake, "orders").limit(0), ORDERS) == []
    before = rows_of(L.current_table(spark, lake, ORDERS))
    L.merge_days(spark, lake, [D3], (ORDERS,))
    assert rows_of(L.current_table(spark, lake, ORDERS)) == before


def test_key_that_changes_month_leaves_no_stale_row(spark):
    lake = _lake(spark, "t-move")
    feb = 40 * 86400
    L.run_days(spark, lake, {"orders": order_feed(spark, [_rows(D1, 1, "pending", 0, 10)])})
    moved = order_feed(spark, [_rows(D3, 1, "shipped", feb, feb, ordered_s=feb, file_suffix="5")])
    stats = L.run_days(spark, lake, {"orders": moved})
    assert sorted(stats["orders"]) == ["2024-01", "2024-02"]
    rows = L.current_table(spark, lake, ORDERS).collect()
    assert [(r["order_id"], r["order_month"]) for r in rows] == [(1, "2024-02")]


def test_null_order_time_is_quarantined(spark):
    lake = _lake(spark, "t-quarantine")
    feed = order_feed(spark, [_rows(D1, 1, "pending", 0, 10), order_row(order_id=2, ordered=None, arrival=D1)])
    L.run_days(spark, lake, {"orders": feed})
    q = spark.read.parquet(lake.quarantine("orders")).collect()
    assert [(r["order_id"], r["reason"]) for r in q] == [(2, "ordered_at_null")]
    assert L.current_table(spark, lake, ORDERS).count() == 1


def test_incremental_equals_rebuild(spark, sf0001):
    feed = read_table(spark, sf0001, "order_feed")
    lake = _lake(spark, "t-incr")
    days = sorted(r[0] for r in feed.select("arrival_day").distinct().collect())
    cut = days[len(days) // 2]
    L.run_days(spark, lake, {"orders": feed}, [d for d in days if d < cut])
    for d in [d for d in days if d >= cut][:5]:
        L.run_days(spark, lake, {"orders": feed}, [d])
    L.run_days(spark, lake, {"orders": feed}, [d for d in days if d >= cut])
    incremental = L.current_table(spark, lake, ORDERS)
    assert rows_of(incremental) == rows_of(current_orders(feed))
    other = _lake(spark, "t-rebuild")
    L.ingest_files(spark, other, {"orders": feed})
    L.rebuild_current(spark, other, (ORDERS,))
    assert rows_of(L.current_table(spark, other, ORDERS)) == rows_of(incremental)


def test_publish_replaces_whole_table_and_survives_failure(spark):
    lake = _lake(spark, "t-publish")
    path = lake.gold("mart")
    assert storage.publish(spark.createDataFrame([(1,), (2,)], "x long"), path) == 2
    bad = spark.createDataFrame([(1,)], "x long").select(
        F.when(F.col("x") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).cast("long").alias("x"))
    with pytest.raises(Exception):
        storage.publish(bad, path)
    assert sorted(r["x"] for r in storage.read_published(spark, path).collect()) == [1, 2]
    assert storage.publish(spark.createDataFrame([], "x long"), path) == 0
    assert storage.read_published(spark, path).count() == 0


def test_compaction_keeps_every_row_with_fewer_files(spark, sf0001):
    out = runs.compact_bronze(spark, sf0001)
    got = {(r["table_name"], r["ingest_month"]): (r["rows"], r["control_sum"]) for r in out.collect()}
    feed = read_table(spark, sf0001, "order_feed")
    want = {("orders", r[0]): (r[1], r[2]) for r in feed.groupBy(F.date_format("arrival_day", "yyyy-MM"))
            .agg(F.count(F.lit(1)), F.sum("total_cents")).collect()}
    assert {k: v for k, v in got.items() if k[0] == "orders"} == want


def test_compacted_copy_has_fewer_files(spark, sf0001):
    lake = _lake(spark, "t-compact")
    L.ingest_files(spark, lake, {"orders": read_table(spark, sf0001, "order_feed")})
    bronze = L.read_bronze(spark, lake, "orders")
    counts = runs.compact_table(spark, bronze, lake.bronze("orders"), lake.compacted("orders"), 128 * 1024 * 1024)
    assert counts["files_after"] < counts["files_before"] == len(_files(spark, lake.bronze("orders")))
    compacted = spark.read.parquet(lake.compacted("orders"))
    check = files.rewrite_check(bronze, compacted, "total_cents").first()
    assert check["unchanged"] and check["rows_after"] == bronze.count()
    broken = files.rewrite_check(bronze, compacted.limit(3), "total_cents").first()
    assert not broken["unchanged"]


def test_large_tables_are_compacted_by_more_tasks(spark, sf0001):
    lake = _lake(spark, "t-compact-tasks")
    L.ingest_files(spark, lake, {"orders": read_table(spark, sf0001, "order_feed")})
    bronze = L.read_bronze(spark, lake, "orders")
    counts = runs.compact_table(spark, bronze, lake.bronze("orders"), lake.compacted("orders"), 128 * 1024 * 1024, task_rows=10)
    compacted = spark.read.parquet(lake.compacted("orders"))
    largest = compacted.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < bronze.count() / 20 and counts["files_after"] < counts["files_before"]
    assert files.rewrite_check(bronze, compacted, "total_cents").first()["unchanged"]


def test_replaced_rows_are_shuffled_once(spark):
    def rows(*values):
        return spark.createDataFrame(values, "order_id long, status string, order_month string")

    stored = rows((1, "pending", "2025-01"), (2, "pending", "2025-01"), (3, "pending", "2025-02"), (5, "pending", "2025-02"))
    gone = rows((1, "pending", "2025-01"), (3, "pending", "2025-02"), (5, "pending", "2025-02")).drop("status")
    new = rows((1, "shipped", "2025-02"), (3, "shipped", "2025-02"), (4, "shipped", "2025-01"))
    for table in (stored, stored.where("order_id = 2").union(new)):  # the second as a write that stopped halfway leaves it
        out = L.replaced_rows(table, gone, new, "order_id")
        assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(map(tuple, out.collect())) == [(1, "shipped", "2025-02"), (2, "pending", "2025-01"), (3, "shipped", "2025-02"), (4, "shipped", "2025-01")]


def test_clustered_copy_skips_row_groups_and_keeps_answers(spark, sf001):
    import pyarrow.parquet as pq
    from tidemark.operators import marts
    lake = _lake(spark, "t-cluster")
    orders = current_orders(read_table(spark, sf001, "order_feed"))
    storage.write_clustered(orders, lake.clustered("orders"), "ordered_at", files=4, row_group_bytes=16 * 1024)
    files = _files(spark, lake.clustered("orders"))
    stats = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        col = meta.schema.names.index("ordered_at")
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(col).statistics
            assert st is not None and st.has_min_max
            stats.append((st.min, st.max))
    assert len(stats) > 8
    start, end = dt.datetime(2025, 6, 1, 3, tzinfo=dt.UTC), dt.datetime(2025, 7, 1, 3, tzinfo=dt.UTC)
    overlapping = [s for s in stats if s[1] >= start and s[0] < end]
    assert len(overlapping) < len(stats) / 4
    sorted_copy = spark.read.parquet(lake.clustered("orders"))
    assert (rows_of(marts.period_revenue_by_range(sorted_copy, "2025-06"))
            == rows_of(marts.period_revenue_by_partition(orders, "2025-06")))


def test_lake_folders_live_under_the_checkpoint_folder(spark):
    root = runs.new_lake(spark, "t-where").root
    assert root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.basename(root).startswith("tidemark-t-where-")


def test_fixed_partition_spec_skips_the_key_lookup(spark):
    import dataclasses
    lake = _lake(spark, "t-fixed")
    fixed = dataclasses.replace(ORDERS, fixed_partition=True)
    L.merge_batch(spark, lake, L.with_lineage(order_feed(spark, [_rows(D1, 1, "pending", 0, 10)]),
                                              dt.datetime(2024, 1, 2, tzinfo=dt.UTC)), fixed)
    late = order_feed(spark, [_rows(D1, 1, "shipped", 60, 70, file_suffix="1")])
    parts = L.merge_batch(spark, lake, L.with_lineage(late, dt.datetime(2024, 1, 3, tzinfo=dt.UTC)), fixed)
    assert parts == ["2024-01"]
    assert [r["status"] for r in L.current_table(spark, lake, ORDERS).collect()] == ["shipped"]


def test_bronze_layout_report_counts_every_row_and_file(spark, sf0001):
    out = runs.bronze_small_files(spark, sf0001).where(F.col("table_name") == "orders").collect()
    feed = read_table(spark, sf0001, "order_feed")
    assert sum(r["rows"] for r in out) == feed.count()
    days = feed.select("arrival_day").distinct().count()
    assert sum(r["files"] for r in out) >= days
    assert all(r["bytes"] > 0 for r in out) and any(r["compact"] for r in out)
