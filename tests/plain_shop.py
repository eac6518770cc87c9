"""The shop's rules over plain Python rows, one at a time, to compare the Spark results with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tidemark.spec import EARNING_STATUSES, ORDERS, TableSpec


def business_day(instant: dt.datetime) -> dt.date:
    return (dt.datetime.fromtimestamp(instant.timestamp(), dt.UTC) - dt.timedelta(hours=3)).date()


def month(instant: dt.datetime) -> str:
    return business_day(instant).isoformat()[:7]


def lowest_first(row, columns) -> tuple:
    """A sort key in which a missing value comes first."""
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in columns)


def current(rows, spec: TableSpec) -> dict:
    """The winning row per key."""
    best = {}
    for r in rows:
        if all(r[c] is not None for c in spec.required):
            rank = lowest_first(r, (*spec.version, *spec.columns))
            if r[spec.key] not in best or rank > best[r[spec.key]][0]:
                best[r[spec.key]] = rank, r
    return {k: r for k, (_, r) in best.items()}


def daily_sales(orders) -> set[tuple]:
    groups = defaultdict(list)
    for r in orders:
        groups[business_day(r["ordered_at"]), r["channel"]].append(r)
    return {(*k, len(own), sum(r["total_cents"] for r in own if r["status"] in EARNING_STATUSES),
             sum(r["status"] == "canceled" for r in own), sum(r["status"] == "returned" for r in own)) for k, own in groups.items()}


def category_monthly(orders: dict, lines, categories: dict) -> set[tuple]:
    """``orders`` by id and ``categories`` by product."""
    groups = defaultdict(lambda: [0, 0])
    for line in lines:
        order = orders.get(line["order_id"])
        if order is not None and order["status"] in EARNING_STATUSES and line["product_id"] in categories:
            own = groups[month(order["ordered_at"]), categories[line["product_id"]]]
            own[0] += line["quantity"]
            own[1] += line["line_total_cents"]
    return {(*k, *v) for k, v in groups.items()}


def restatements(rows) -> set[tuple]:
    """First against final daily sales: an order counts first as it was known by the end of the day after its day."""
    by_order = defaultdict(list)
    for r in rows:
        if r["ordered_at"] is not None:
            by_order[r["order_id"]].append(r)
    first, final = [], []
    for own in by_order.values():
        final += current(own, ORDERS).values()
        for day in {business_day(r["ordered_at"]) for r in own}:
            known = current((r for r in own if r["arrival_day"] <= day + dt.timedelta(days=1)), ORDERS)
            first += [r for r in known.values() if business_day(r["ordered_at"]) == day]
    a, b = ({x[:2]: x[2:4] for x in daily_sales(side)} for side in (first, final))
    both = {k: (a.get(k, (0, 0)), b.get(k, (0, 0))) for k in {*a, *b}}
    return {(*k, x[0], y[0], x[1], y[1]) for k, (x, y) in both.items() if x != y}
