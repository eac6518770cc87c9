"""The marts and the reports over them, against plain Python over the same rows."""

from __future__ import annotations

import pytest

import plain_shop as plain
from tidemark.plans import maintenance, reports, runs
from tidemark.sources.tables import read_table
from tidemark.spec import CUSTOMERS, ORDER_ITEMS, ORDERS


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def shop(request, spark):
    root = request.getfixturevalue(request.param)
    rows = {t: read_table(spark, root, t).collect() for t in ("order_feed", "line_feed", "customer_feed", "shop_products")}
    orders, lines = plain.current(rows["order_feed"], ORDERS), plain.current(rows["line_feed"], ORDER_ITEMS)
    categories = {r["product_id"]: r["category"] for r in rows["shop_products"]}
    return {"root": root, "rows": rows, "orders": orders, "sales": plain.daily_sales(orders.values()),
            "categories": plain.category_monthly(orders, lines.values(), categories)}


def tuples(df) -> set[tuple]:
    rows = df.collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def test_daily_sales(spark, shop):
    assert tuples(reports.daily_sales(spark, shop["root"])) == shop["sales"]
    latest = sorted(shop["sales"], key=lambda r: (-r[0].toordinal(), r[1] is not None, r[1] or ""))[:5]
    assert tuples(reports.latest_daily_sales(spark, shop["root"])) == {(i, *r) for i, r in enumerate(latest, 1)}


def test_category_monthly(spark, shop):
    assert tuples(reports.category_monthly(spark, shop["root"])) == shop["categories"]
    top = sorted(shop["categories"], key=lambda r: (-r[3], r[0], r[1] is not None, r[1] or ""))[:5]
    assert tuples(reports.top_category_months(spark, shop["root"])) == {(i, *r) for i, r in enumerate(top, 1)}


def test_sales_as_known_on_a_day(spark, shop):
    known = plain.current((r for r in shop["rows"]["order_feed"] if r["arrival_day"] <= reports.AS_OF_CUTOFF), ORDERS)
    assert tuples(reports.daily_sales_as_of_day(spark, shop["root"])) == plain.daily_sales(known.values())


def test_restatements(spark, shop):
    assert tuples(reports.late_restatement_by_day(spark, shop["root"])) == plain.restatements(shop["rows"]["order_feed"])


def test_published_marts_have_all_rows(spark, shop):
    assert tuples(runs.publish_marts(spark, shop["root"])) == {("daily_sales", len(shop["sales"])), ("category_monthly", len(shop["categories"]))}


def test_marts_against_the_snapshots(spark, shop):
    source = {t: read_table(spark, shop["root"], t).collect() for t in ("shop_orders", "shop_order_lines")}
    categories = {r["product_id"]: r["category"] for r in shop["rows"]["shop_products"]}
    orders = {r["order_id"]: r for r in source["shop_orders"]}
    want = {}
    for side, sales, by_category in ((0, shop["sales"], shop["categories"]),
                                     (1, plain.daily_sales(orders.values()), plain.category_monthly(orders, source["shop_order_lines"], categories))):
        for mart, month, cents in [*(("daily_sales", r[0].isoformat()[:7], r[3]) for r in sales), *(("category_monthly", r[0], r[3]) for r in by_category)]:
            want.setdefault((mart, month), [0, 0])[side] += cents
    assert tuples(maintenance.reconcile_marts(spark, shop["root"])) == {(*k, a, b, a - b) for k, (a, b) in want.items()}


def test_customer_periods(spark, shop):
    values = [c for c in CUSTOMERS.columns if c != "customer_id"]
    sends = {}
    for r in shop["rows"]["customer_feed"]:
        k, rank = (r["customer_id"], r["landed_at"]), plain.lowest_first(r, values)
        if k not in sends or rank > sends[k][0]:
            sends[k] = rank, tuple(r[c] for c in values)
    periods = []
    for (customer, at), (_, now) in sorted(sends.items(), key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[0][1])):
        if periods and periods[-1][0] == customer:
            if periods[-1][1] == now:
                continue
            periods[-1][3] = at
        periods.append([customer, now, at, None])
    got = maintenance.customer_history(spark, shop["root"])
    assert tuples(got) == {(c, *now, start, end, end is None) for c, now, start, end in periods}
    current = plain.current(shop["rows"]["customer_feed"], CUSTOMERS)
    assert tuples(got.where("is_current").select(*CUSTOMERS.columns)) == {tuple(r[c] for c in CUSTOMERS.columns) for r in current.values()}
