"""Current state: one row per key from any number of received versions.

The winner of a key is the row with the greatest version tuple (event time, then
landing time for orders; landing time for lines and customers).  Rows still tied can
differ; then the greatest wins, comparing the table's columns in their order.  All of
those columns take part whatever a caller reads, so reports, merges, rebuilds and
streams keep the same row.

The winner is found with a grouped ``max`` over a struct whose leading fields are
the version columns.  That is an aggregation, so Spark combines partial maxima on
the map side before the shuffle: a key with millions of repeated rows sends one
row per map task, never the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import business_month
from ..spec import CUSTOMERS, ORDER_ITEMS, ORDERS, TableSpec

_WINNER = "_winner"


def winner(version: Iterable[str], columns: Iterable[str]) -> Column:
    """The greatest row of a group by ``version``, then by ``columns`` in their order, as a struct with ``columns``."""
    return F.max(F.struct(*[F.col(v).alias(f"_v{i}") for i, v in enumerate(version)], *[F.col(c) for c in columns]))


def latest_per_key(df: DataFrame, key: str, version: Iterable[str],
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the greatest ``version`` tuple, then the greatest payload.

    ``columns`` are the output columns (default: all of ``df``); the key comes first.
    Version columns that are not output columns are only used for ordering.
    """
    out = [c for c in (columns if columns is not None else df.columns) if c != key]
    return (df.groupBy(key)
              .agg(winner(version, out).alias(_WINNER))
              .select(F.col(key), *[F.col(f"{_WINNER}.{c}").alias(c) for c in out]))


def align(df: DataFrame, known: T.StructType) -> DataFrame:
    """``df`` with every column of ``known`` in its type: one that ``df`` lacks is NULL, and new ones follow."""
    own = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in known],
                     *[c for c in df.columns if c not in known.names])


def rejection(spec: TableSpec) -> Column:
    """Why a row cannot be merged: the first required column it lacks, or a value that is unknown; NULL when it can."""
    reason = F.lit(None).cast("string")
    for c, values in reversed(spec.allowed):
        reason = F.when(F.coalesce(~F.col(c).isin(*values), F.lit(True)), F.lit(f"unknown_{c}")).otherwise(reason)
    for c in reversed(spec.required):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c}_null")).otherwise(reason)
    return reason


def valid_rows(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that can be merged into the table of ``spec`` (others go to quarantine)."""
    return feed.where(rejection(spec).isNull()) if spec.required or spec.allowed else feed


def current_state(feed: DataFrame, spec: TableSpec,
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Current rows of ``spec`` from feed or bronze rows, with ``order_month`` when partitioned.

    ``columns`` narrows the result to what the caller needs (default: all of the
    spec's columns); the winner is the same either way.  Columns that drops may lack are NULL.
    """
    cols = [c for c in (columns if columns is not None else spec.columns)]
    if spec.partitioned and spec.partition_time not in cols:
        cols.append(spec.partition_time)
    rows = align(valid_rows(feed, spec), T.StructType.fromDDL(spec.optional)) if spec.optional else valid_rows(feed, spec)
    cur = latest_per_key(rows, spec.key, spec.version, spec.columns).select(spec.key, *[c for c in cols if c != spec.key])
    if spec.partitioned:
        cur = cur.withColumn("order_month", business_month(spec.partition_time))
    return cur


def current_orders(order_feed: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Current orders: NULL ``ordered_at`` rejected; newest ``updated_at``, then newest ``landed_at``."""
    return current_state(order_feed, ORDERS, columns)


def current_lines(line_feed: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Current order lines: the last landed send of each ``order_item_id`` wins."""
    return current_state(line_feed, ORDER_ITEMS, columns)


def current_customers(customer_feed: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Current customers, type 1: the last landed send of each ``customer_id`` wins."""
    return current_state(customer_feed, CUSTOMERS, columns)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; a column missing from one side is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def touched_months(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct business months a batch of ``spec`` rows would rewrite, with their row counts."""
    valid = valid_rows(batch, spec)
    return (valid.groupBy(business_month(spec.partition_time).alias("order_month"))
                 .agg(F.count(F.lit(1)).alias("rows")))
