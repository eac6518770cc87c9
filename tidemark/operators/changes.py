"""What a merge changes: the old and new row of every key, and the marts' figures that follow from them.

A change has the columns ``key``, ``before`` and ``after``; the latter hold whole rows of the current
table, NULL where the key had or has none.  A mart over current rows moves by the figures of the new
rows less those of the old ones, so its other rows need not be read again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .current import align, union_by_name, winner
from .marts import category_totals, daily_sales

# Columns that tell how a row came, not what it says: a change in them alone is none.
_LINEAGE = ("_batch_id", "_ingested_at")


def differing(changes: DataFrame, columns: list[str]) -> DataFrame:
    """``changes`` without those whose old and new row say the same in ``columns``."""
    said = [c for c in columns if c not in _LINEAGE]
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in said]) for side in ("before", "after"))
    return changes.where(F.col("before").isNull() | F.col("after").isNull() | (old != new))


def paired(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Changes from the rows ``before`` to the rows ``after``, one per key whose row differs."""
    after = align(after, before.schema)
    sides = [align(df, after.schema).select(F.col(key).alias("key"), F.struct(*after.columns).alias(side))
             for df, side in ((before, "before"), (after, "after"))]
    return differing(sides[0].join(sides[1], "key", "full"), after.columns)


def merged_changes(stored: DataFrame, incoming: DataFrame, key: str, version: Iterable[str], many: bool = False) -> DataFrame:
    """Changes that ``incoming`` rows make to the ``stored`` current rows, by the rule of the latest version.

    The stored rows of the incoming keys are looked up first, so that a small batch leaves the others where they are.
    ``many`` incoming rows meet all stored ones at once, in one shuffle instead of two.
    """
    held = stored.where(F.col(key).isNotNull()) if many else stored.join(incoming.select(key).distinct(), key, "left_semi")
    rows = union_by_name(held.withColumn("_held", F.lit(True)), incoming)
    columns = [c for c in rows.columns if c != "_held"]
    best = rows.groupBy(F.col(key).alias("key")).agg(
        F.any_value(F.when(F.col("_held"), F.struct(*columns)), True).alias("before"), winner(version, columns).alias("after"))
    return differing(best.select("key", "before", F.struct(*[F.col(f"after.{c}") for c in columns]).alias("after")), columns)


def side_rows(changes: DataFrame, side: str, columns: Iterable[str]) -> DataFrame:
    """``columns`` of the rows that ``changes`` have on one ``side``, before or after."""
    return changes.where(F.col(side).isNotNull()).select(*[F.col(f"{side}.{c}").alias(c) for c in columns])


def signed_rows(changes: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``columns`` of the new rows, with ``sign`` 1, and of the old ones, with ``sign`` -1."""
    sides = [side_rows(changes, side, columns).withColumn("sign", F.lit(sign)) for side, sign in (("after", 1), ("before", -1))]
    return sides[0].unionByName(sides[1])


def net_changes(entries: list[DataFrame]) -> DataFrame:
    """Successive ``entries`` of changes as one: the first old and the last new row of each key."""
    numbered = union_by_name(*[e.withColumn("at", F.lit(i)) for i, e in enumerate(entries)])
    return numbered.groupBy("key").agg(F.min_by("before", "at").alias("before"), F.max_by("after", "at").alias("after"))


def moved(mart: DataFrame, plus: DataFrame, minus: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``mart`` with the figures of ``plus`` added and those of ``minus`` taken away.

    ``count`` is the figure that tells how many rows a group rests on; groups left without rows go.
    """
    figures = [c for c in mart.columns if c not in keys]
    negative = minus.select(*keys, *[(-F.col(c)).alias(c) for c in figures])
    both = mart.unionByName(plus.select(*mart.columns)).unionByName(negative)
    return both.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in figures]).where(F.col(count) != 0).select(*mart.columns)


def moved_daily_sales(mart: DataFrame, entries: list[DataFrame]) -> DataFrame:
    """The daily sales mart after successive ``entries`` of changed orders."""
    if not entries:
        return mart
    rows = union_by_name(*[signed_rows(e, ("ordered_at", "status", "channel", "total_cents")) for e in entries])
    return moved(mart, daily_sales(rows.where("sign > 0")), daily_sales(rows.where("sign < 0")), ["day", "channel"], "orders")


def restored(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``current`` rows as they were before ``changes``."""
    return current.join(changes.select(F.col("key").alias(key)), key, "left_anti").unionByName(side_rows(changes, "before", current.columns))


def orders_of_lines(line_changes: DataFrame) -> DataFrame:
    """Orders that changed lines belong or belonged to."""
    ids = line_changes.select(F.explode(F.array("before.order_id", "after.order_id")).alias("order_id"))
    return ids.where(F.col("order_id").isNotNull()).distinct()


def moved_category_totals(mart: DataFrame, orders: DataFrame | None, lines: DataFrame | None, products: DataFrame,
                          order_changes: DataFrame | None, line_changes: DataFrame | None) -> DataFrame:
    """The category mart after changes of orders and lines; None stands for no changes.

    First the changed orders move the lines as they were, then the changed lines move under the orders as they are.
    ``orders`` are current rows with at least those of changed lines, ``lines`` with at least those of changed orders.
    """
    plus, minus = [], []
    if order_changes is not None:
        then = lines if line_changes is None else restored(lines, line_changes, "order_item_id")
        for side, into in (("after", plus), ("before", minus)):
            into.append(category_totals(side_rows(order_changes, side, ("order_id", "ordered_at", "status")), then, products))
    if line_changes is not None:
        for side, into in (("after", plus), ("before", minus)):
            rows = side_rows(line_changes, side, ("order_id", "product_id", "quantity", "line_total_cents"))
            into.append(category_totals(orders, rows, products))
    return moved(mart, union_by_name(*plus), union_by_name(*minus), ["month", "category"], "lines")
