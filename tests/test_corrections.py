"""Merges that stop, drops that are withdrawn, late fixes and the marts that follow them, on hand-built rows."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from builders import customer_feed, line_feed, order_feed, order_row, ts
from compare import rows_of
from tidemark.operators import changes, files
from tidemark.operators.current import current_orders
from tidemark.operators.marts import category_monthly, daily_sales
from tidemark.plans import lake as L
from tidemark.plans import maintenance, runs
from tidemark.plans.mart_upkeep import refresh_marts
from tidemark.sources import key_directory, storage
from tidemark.spec import CHECKED_ORDERS, ORDER_ITEMS, ORDERS

DAY = 86400
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]
JAN, FEB, MAR = (dt.datetime(2024, m, 10, 12, tzinfo=dt.UTC).timestamp() for m in (1, 2, 3))


def order(k, status="shipped", version=0, at=JAN, day=0, **kw):
    return order_row(order_id=k, status=status, updated=at + version, landed=JAN + day * DAY, ordered=at, arrival=DAYS[day],
                     file_name=kw.pop("file", f"orders/{day}-{k}"), **kw)


def line(k, of, cents=100, at=JAN, day=0, product=7):
    return (k, of, product, 2, cents // 2, cents, ts(at), DAYS[day], f"lines/{day}-{k}", ts(JAN + day * DAY))


@pytest.fixture
def products(spark):
    return spark.createDataFrame([(7, "toys"), (8, None)], "product_id long, category string")


def merge(spark, lake, orders=(), lines=()):
    return L.run_days(spark, lake, {n: make(spark, list(rows)) for n, make, rows in (("orders", order_feed, orders), ("order_items", line_feed, lines)) if rows})


def assert_marts_follow(spark, lake, products):
    orders, lines = (L.current_table(spark, lake, s) for s in (ORDERS, ORDER_ITEMS))
    assert rows_of(storage.read_published(spark, lake.gold("daily_sales"))) == rows_of(daily_sales(orders))
    assert rows_of(storage.read_published(spark, lake.gold("category_monthly"))) == rows_of(category_monthly(orders, lines, products))


def test_marts_move_by_changed_rows_alone(spark, products, monkeypatch):
    lake = runs.new_lake(spark, "t-moves")
    merge(spark, lake, [order(1), order(2, at=FEB), order(3, at=MAR)], [line(1, 1), line(2, 2, at=FEB), line(3, 3, at=MAR), line(4, 1, product=8)])
    refresh_marts(spark, lake, products)
    assert_marts_follow(spark, lake, products)
    moves = []
    monkeypatch.setattr(changes, "moved_category_totals", lambda *a, move=changes.moved_category_totals: moves.append(1) or move(*a))
    steps = [((), [line(1, 2, 300, day=1)]),  # a line moves to an order of another month
             ([order(1, version=9, at=FEB, day=1)], ()),  # an order moves and takes its lines along
             ([order(2, "canceled", 9, FEB, 2)], [line(2, 1, 40, FEB, 2)]),
             ([order(3, "returned", 9, MAR, 3)], ()),  # the month's last earning order
             ([order(4, day=4)], [line(9, 5, day=4)])]
    for orders, lines in steps:
        merge(spark, lake, orders, lines)
        refresh_marts(spark, lake, products)
        assert_marts_follow(spark, lake, products)
    merge(spark, lake, [order(3, "delivered", 99, MAR, 5)])
    merge(spark, lake, [order(3, "canceled", 999, FEB, 6), order(5, day=6)], [line(3, 5, day=6)])
    refresh_marts(spark, lake, products)  # sees both merges at once
    assert_marts_follow(spark, lake, products)
    assert len(moves) == len(steps) + 1


def test_marts_follow_large_merges(spark, products, monkeypatch):
    monkeypatch.setattr(L, "MANY_ROWS", 2)
    lake = runs.new_lake(spark, "t-large")
    merge(spark, lake, [order(1), order(2, at=FEB), order(3, at=MAR)], [line(1, 1), line(2, 2, at=FEB), line(3, 3, at=MAR)])
    refresh_marts(spark, lake, products)
    merge(spark, lake, (), [line(1, 2, 300, day=1), line(4, 3, 70, MAR, 1, 8), line(3, 3, at=MAR, day=1)])
    refresh_marts(spark, lake, products)
    assert_marts_follow(spark, lake, products)
    merge(spark, lake, [order(2, version=9, at=MAR, day=2), order(3, "canceled", 9, MAR, 2), order(4, day=2)], [line(2, 4, day=2), line(5, 2, day=2)])
    refresh_marts(spark, lake, products)
    assert_marts_follow(spark, lake, products)


def test_a_large_merge_shuffles_stored_rows_once(spark):
    schema = "id long, version int, said string"
    stored = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 5, "c"), (None, 1, "d")], schema)
    incoming = spark.createDataFrame([(2, 2, "new"), (3, 4, "late"), (4, 1, "first"), (None, 2, "e")], schema)
    large, small = (changes.merged_changes(stored, incoming, "id", ["version"], many) for many in (True, False))
    assert rows_of(large) == rows_of(small) and large.count() == 3
    assert large._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_a_stopped_merge_is_finished_and_reaches_the_marts_once(spark, products, monkeypatch):
    lake = runs.new_lake(spark, "t-stopped")
    merge(spark, lake, [order(1), order(2)], [line(1, 1), line(2, 2)])
    refresh_marts(spark, lake, products)
    with monkeypatch.context() as m:
        m.setattr(L, "_write_months", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(spark, lake, [order(1, version=9, at=FEB, day=1)])
    assert {r["order_month"] for r in L.current_table(spark, lake, ORDERS).collect()} == {"2024-01"}
    refresh_marts(spark, lake, products)
    assert {r["order_id"]: r["order_month"] for r in L.current_table(spark, lake, ORDERS).collect()} == {1: "2024-02", 2: "2024-01"}
    merge(spark, lake, [order(1, version=9, at=FEB, day=1)])  # the run is repeated
    refresh_marts(spark, lake, products)
    assert_marts_follow(spark, lake, products)


def test_withdrawn_drops_leave_no_trace_and_can_land_again(spark, products):
    lake = runs.new_lake(spark, "t-withdrawn")
    good = [order(1), order(2), order(3, at=FEB), order(4, version=5, day=8), order(6)]
    faulty = [order(1, "canceled", 9, FEB, day=2), order(2, "canceled", -9, day=2), order(5, at=MAR, day=3), order(4, "shipped", 1, day=3),
              order(6, day=3), (*order(7, day=3)[:2], None, *order(7, day=3)[3:])]
    merge(spark, lake, good + faulty, [line(1, 1), line(5, 5)])
    refresh_marts(spark, lake, products)
    before = rows_of(L.current_table(spark, lake, ORDERS))
    march = storage.list_data_files(spark, f"{lake.silver('orders')}/order_month=2024-03")
    changed = L.withdraw_days(spark, lake, ORDERS, DAYS[1:4]).select("key", "before.status", "after.status", "after.order_month").collect()
    assert sorted(map(tuple, changed)) == [(1, "canceled", "shipped", "2024-01"), (5, "shipped", None, None), (6, "shipped", "shipped", "2024-01")]
    assert rows_of(L.current_table(spark, lake, ORDERS)) == rows_of(current_orders(order_feed(spark, good)))
    assert L.read_bronze(spark, lake, "orders").count() == len(good) and march != storage.list_data_files(spark, f"{lake.silver('orders')}/order_month=2024-03")
    refresh_marts(spark, lake, products)
    assert_marts_follow(spark, lake, products)
    assert L.withdraw_days(spark, lake, ORDERS, DAYS[1:4]).count() == 0
    assert L.ingest_files(spark, lake, {"orders": order_feed(spark, good)}).count() == 0
    merge(spark, lake, good + faulty)
    assert rows_of(L.current_table(spark, lake, ORDERS)) == before
    assert L.read_bronze(spark, lake, "orders").count() == len(good + faulty)


def test_drops_may_lack_a_column_and_bring_other_types(spark):
    lake = runs.new_lake(spark, "t-columns")
    L.run_days(spark, lake, {"orders": order_feed(spark, [order(1)]).drop("promo_code")})
    L.run_days(spark, lake, {"orders": order_feed(spark, [order(2, promo="x", day=1)])})
    narrow = order_feed(spark, [order(3, day=2), order(1, "returned", 9, day=2)]).drop("promo_code")
    L.run_days(spark, lake, {"orders": narrow.withColumn("total_cents", narrow["total_cents"].cast("int"))})
    want = {1: None, 2: "x", 3: None}
    runs.register_views(spark, lake)
    assert dict(map(tuple, spark.sql("SELECT order_id, promo_code FROM silver.orders").collect())) == want
    L.rebuild_current(spark, lake, (ORDERS,))
    assert {r["order_id"]: r["promo_code"] for r in L.current_table(spark, lake, ORDERS).collect()} == want


def test_journal_tells_what_each_merge_did(spark):
    lake = runs.new_lake(spark, "t-journal")
    for run, rows in (("a", [order(1), order(2, at=FEB), order(2, at=FEB)]), ("b", [order(1, version=9, at=FEB), order(2, "lost", 9, FEB), order(2, "pending", -9, MAR)]),
                      ("c", [order(9, "?")])):
        L.merge_batch(spark, lake, L.with_lineage(order_feed(spark, rows), L.run_instant(None)), CHECKED_ORDERS, run)
    figures = [tuple(r) for r in maintenance.merge_figures(spark, lake).collect()]
    assert figures == [("a", "orders", 3, 0, 2, []), ("b", "orders", 2, 1, 3, ["2024-01", "2024-02"]), ("c", "orders", 0, 1, 0, [])]
    assert {(r["order_id"], r["reason"]) for r in storage.read_table(spark, lake.quarantine("orders")).collect()} == {(2, "unknown_status"), (9, "unknown_status")}


def test_directory_reads_only_matching_buckets(spark, tmp_path):
    table = spark.range(1000).selectExpr("id", "concat('2024-0', id % 3 + 1) as order_month")
    path = f"{runs.new_lake(spark, 't-directory').root}/months"
    key_directory.build(table, path, "id", keys_per_bucket=50)
    keys = spark.createDataFrame([(4,), (7,)], "id long")
    assert len(key_directory.matching_folders(keys, path)) <= 2 and len(storage.partition_values(spark, f"{path}/of=20", "bucket")) == 20
    assert key_directory.months_of(keys, path) == ["2024-02"]
    key_directory.add(spark.createDataFrame([(4, "2025-01")], "id long, order_month string"), path, "id")
    assert key_directory.months_of(keys, path) == ["2024-02", "2025-01"]
    assert key_directory.months_of(spark.createDataFrame([(-5,)], "id long"), path) == []
    assert key_directory.months_of(keys, f"{path}-none") is None


def test_customer_periods_do_not_depend_on_the_order_of_loading(spark):
    def send(at, segment, day):
        return (1, ts(0), segment, "a@x", None, DAYS[day], f"customers/{at}", ts(at))

    sends = [send(10, "a", 0), send(30, "a", 1), send(20, "b", 2), send(40, None, 3)]
    lake = runs.new_lake(spark, "t-periods")
    for rows in (sends[:2], sends[2:]):
        L.run_days(spark, lake, {"customers": customer_feed(spark, rows)})
        got = maintenance.update_customer_history(spark, lake, customer_feed(spark, rows).select("customer_id").distinct())
    assert sorted((r["valid_from"].timestamp(), r["segment"], r["valid_to"] and r["valid_to"].timestamp(), r["is_current"]) for r in got.collect()) == [
        (10, "a", 20, False), (20, "b", 30, False), (30, "a", 40, False), (40, None, None, True)]


def test_fixes_restate_both_marts(spark, products):
    before = spark.createDataFrame([(dt.date(2024, 1, 1), None, 2, 50, 0, 0), (dt.date(2024, 1, 2), "web", 1, 5, 0, 0)],
                                   "day date, channel string, orders long, revenue_cents long, canceled long, returned long")
    after = spark.createDataFrame([(dt.date(2024, 1, 1), None, 2, 50, 1, 0), (dt.date(2024, 1, 3), "web", 1, 5, 0, 0)], before.schema)
    got = maintenance.changed_figures(before, after, "daily_sales").collect()
    assert sorted(map(tuple, got)) == [("daily_sales", "2024-01-01", None, 2, 2, 50, 50), ("daily_sales", "2024-01-02", "web", 1, None, 5, None),
                                       ("daily_sales", "2024-01-03", "web", None, 1, None, 5)]


def test_resent_files_are_found_at_ingest(spark):
    lake = runs.new_lake(spark, "t-resent")
    rows = [order(1, file="a"), order(2, file="a"), order(2, file="a"), order(2, file="c"), order(1, file="c"), order(2, file="c"),
            order(1, file="b"), order(1, file="b"), order(2, file="b"), order(9, file="d", day=2), order(9, file="e", day=2)]
    feed = order_feed(spark, rows)
    L.ingest_files(spark, lake, {"orders": feed})
    want = {("c", "a"), ("e", "d")}
    assert {tuple(r) for r in L.resent_files(spark, lake, "orders").collect()} == want
    assert {tuple(r)[1:] for r in files.resent_files({"orders": feed}).collect()} == want
    forged = feed.where("file_name in ('a', 'b')").selectExpr("file_name", "'same' as md5", "3L as rows", "landed_at").distinct()
    assert files.verified_copies(feed, files.suspected_resends(forged), ["order_id"]).count() == 0  # equal sums, other rows
