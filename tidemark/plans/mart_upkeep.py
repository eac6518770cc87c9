"""Keeping the published marts in step with the current tables.

Each published mart carries the number of the last merge it has seen per table, in hidden columns of
its own rows, so figures and numbers are replaced together.  A refresh moves the mart by what later merges changed,
and reads besides only rows that the changed ones are joined with.  Whatever stops between a merge and a refresh, the next refresh
sees the merges that are left, each once.  After a table was written whole, the mart is computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, marts
from ..sources import key_directory, storage
from ..spec import ORDER_ITEMS, ORDERS, TableSpec
from . import lake as L


def last_merge(spark: SparkSession, lake: L.Lake, spec: TableSpec) -> int:
    return L.next_merge(spark, lake, spec) - 1


def _publish(spark: SparkSession, lake: L.Lake, mart: str, rows: DataFrame, seen: dict[str, int]) -> None:
    storage.publish(rows.withColumns({f"{storage.KEPT}{table}": F.lit(n).cast("bigint") for table, n in seen.items()}), lake.gold(mart))


def _published(spark: SparkSession, lake: L.Lake, mart: str, columns: list[str], tables: list[str]) -> tuple[DataFrame, dict[str, int]] | None:
    """The mart's rows and the merges it has seen; None if there is no mart that tells."""
    path = lake.gold(mart)
    if not storage.has_data(spark, path):
        return None
    rows = spark.read.parquet(f"{path}/{storage.SNAPSHOT_PARTITION}={storage.SNAPSHOT_VALUE}")
    kept = [f"{storage.KEPT}{t}" for t in tables]
    if not {*kept, *columns} <= set(rows.columns):
        return None
    first = rows.select(*kept).first()
    return None if first is None else (rows.select(*columns), dict(zip(tables, first)))


def _later_changes(spark: SparkSession, lake: L.Lake, spec: TableSpec, seen: int) -> list[DataFrame] | None:
    """Changes of the merges after number ``seen``; None if one of them wrote the table whole."""
    out = []
    for told in L.merge_report(spark, lake, (spec,)):
        if told["merge"] > seen:
            if told.get("whole"):
                return None
            if told["written"]:
                out.append(L.read_changes(spark, lake, spec, told["merge"]))
    return out


def refresh_daily_sales(spark: SparkSession, lake: L.Lake) -> None:
    """Bring the daily sales mart up to the current orders; past days are restated when a late version landed."""
    if not storage.has_data(spark, lake.silver("orders")):
        return
    L.finish_merges(spark, lake, ORDERS)
    seen = {"orders": last_merge(spark, lake, ORDERS)}
    columns = ["day", "channel", "orders", "revenue_cents", "canceled", "returned"]
    old = _published(spark, lake, "daily_sales", columns, ["orders"])
    if old is not None and old[1] == seen:
        return
    entries = _later_changes(spark, lake, ORDERS, old[1]["orders"]) if old is not None else None
    rows = (marts.daily_sales(L.current_table(spark, lake, ORDERS)) if entries is None
            else changes.moved_daily_sales(old[0], entries))
    _publish(spark, lake, "daily_sales", rows, seen)


def _rows_of_orders(spark: SparkSession, lake: L.Lake, spec: TableSpec, order_ids: DataFrame, many: bool) -> DataFrame:
    """Current rows of ``spec`` with at least those that belong to ``order_ids``.

    They are looked up in the months that may hold them, unless they are so ``many`` that reading all months costs less.
    """
    table = L.read_silver(spark, lake, spec).select(*spec.columns, "order_month")
    if not many:
        months = key_directory.months_of(order_ids, lake.months(spec.name, "order_id"))
        if months is not None:
            table = table.where(F.col("order_month").isin(months))
        table = table.join(order_ids, "order_id", "left_semi")
    return table.select(*spec.columns)


def _many_merged(spark: SparkSession, lake: L.Lake, spec: TableSpec, seen: int) -> bool:
    """Whether merges after number ``seen`` brought many rows."""
    return sum(told["rows"] for told in L.merge_report(spark, lake, (spec,)) if told["merge"] > seen) >= L.MANY_ROWS


def refresh_category_monthly(spark: SparkSession, lake: L.Lake, products: DataFrame) -> None:
    """Bring the category mart up to the current orders and lines.

    A line counts in the month of its order, so an order that moves takes its lines along, and a line that
    moves to another order leaves the old order's month.
    """
    if not all(storage.has_data(spark, lake.silver(s.name)) for s in (ORDERS, ORDER_ITEMS)):
        return
    for spec in (ORDERS, ORDER_ITEMS):
        L.finish_merges(spark, lake, spec)
    seen = {s.name: last_merge(spark, lake, s) for s in (ORDERS, ORDER_ITEMS)}
    columns = ["month", "category", "units", "revenue_cents", "lines"]
    old = _published(spark, lake, "category_monthly", [*columns[:-1], f"{storage.KEPT}lines"], list(seen))
    if old is not None and old[1] == seen:
        return
    entries = None if old is None else [_later_changes(spark, lake, s, old[1][s.name]) for s in (ORDERS, ORDER_ITEMS)]
    if entries is None or None in entries:
        rows = marts.category_totals(L.current_table(spark, lake, ORDERS), L.current_table(spark, lake, ORDER_ITEMS), products)
    elif not any(entries):
        rows = old[0].toDF(*columns)
    else:
        order_changes, line_changes = (_netted(s, e) for s, e in zip((ORDERS, ORDER_ITEMS), entries))
        many = {s.name: _many_merged(spark, lake, s, old[1][s.name]) for s in (ORDERS, ORDER_ITEMS)}
        orders = lines = None
        if line_changes is not None:
            orders = _rows_of_orders(spark, lake, ORDERS, changes.orders_of_lines(line_changes), many["order_items"])
        if order_changes is not None:
            lines = _rows_of_orders(spark, lake, ORDER_ITEMS, order_changes.select(F.col("key").alias("order_id")), many["orders"])
        rows = changes.moved_category_totals(old[0].toDF(*columns), orders, lines, products, order_changes, line_changes)
    _publish(spark, lake, "category_monthly", rows.withColumnRenamed("lines", f"{storage.KEPT}lines"), seen)


def _netted(spec: TableSpec, entries: list[DataFrame]) -> DataFrame | None:
    """``entries`` as one table of changes with the table's own columns; None without entries."""
    sides = [F.when(F.col(side).isNotNull(), F.struct(*[F.col(f"{side}.{c}").alias(c) for c in spec.columns])).alias(side) for side in ("before", "after")]
    own = [e.select("key", *sides) for e in entries]
    return changes.net_changes(own) if len(own) > 1 else own[0] if own else None


def refresh_marts(spark: SparkSession, lake: L.Lake, products: DataFrame) -> None:
    """Bring both marts up to the current tables."""
    refresh_daily_sales(spark, lake)
    refresh_category_monthly(spark, lake, products)
