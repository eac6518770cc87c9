"""Jobs that write a lake: ingest, merge, rebuild, publish, compact, cluster and the whole run.

Each function takes ``(spark, tables_dir)``, builds a fresh lake in the
session's shared checkpoint folder (see :func:`tidemark.sources.storage.lake_location`),
does its work there, and returns what it reads back from the files it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import business_day, business_month, month_label
from ..operators import audits, changelog, current, files, history, marts, reconcile
from ..sources import storage
from ..sources.tables import read_table
from ..spec import CUSTOMERS, LAKE_SPECS, ORDER_ITEMS, ORDER_SNAPSHOT_COLUMNS, ORDERS, SPECS
from . import lake as L
from .mart_upkeep import refresh_marts
from ..operators.reference_sql import (CURRENT_CUSTOMERS_SQL, CURRENT_LINES_SQL, CURRENT_ORDERS_SQL,
                                       business_day_sql, business_month_sql)
from .reports import RECONCILE_WITH_SOURCE_SQL

# Base load takes drops before this day; each later day up to the last is one increment.
INCREMENT_START = dt.date(2025, 6, 1)
INCREMENT_END = dt.date(2025, 6, 7)
# Month that the partition replacement restates, from drops up to its last day.
RESTATED_MONTH = "2025-06"
RESTATED_CUTOFF = dt.date(2025, 6, 30)
# Bronze tables and the money column whose sum checks a rewrite.
CONTROL_SUMS = {"orders": "total_cents", "order_items": "line_total_cents", "customers": None}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _feeds(spark: SparkSession, root: str, *tables: str) -> dict[str, DataFrame]:
    specs = [s for s in SPECS if not tables or s.name in tables]
    return {s.name: _t(spark, root, s.feed) for s in specs}


def new_lake(spark: SparkSession, name: str) -> L.Lake:
    return L.Lake(storage.lake_location(spark, name))


def _all_days(spark: SparkSession, lake: L.Lake, table: str) -> list[dt.date]:
    bronze = L.read_bronze(spark, lake, table)
    if bronze is None:
        return []
    return sorted(r[0] for r in bronze.select("ingest_day").distinct().collect())


def load_lake(spark: SparkSession, root: str, name: str, *tables: str) -> L.Lake:
    """A new lake with every landed file of ``tables`` ingested and merged as one batch."""
    lake = new_lake(spark, name)
    L.run_days(spark, lake, _feeds(spark, root, *tables))
    return lake


# ------------------------------------------------------------------ bronze


def ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Append every landed file the ledger does not list to bronze; a second run takes nothing.

    Returns one row per file taken: table_name, file_name, arrival_day, batch_id, rows.
    """
    lake = new_lake(spark, "ingest")
    L.seed_ledger(spark, lake, _t(spark, root, "ingest_ledger"))
    taken = L.ingest_files(spark, lake, _feeds(spark, root))
    again = L.ingest_files(spark, lake, _feeds(spark, root))
    if not again.isEmpty():
        raise RuntimeError("a repeated ingest took files again")
    return taken


def validate_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine order versions that cannot be placed or classified, with a reason per row.

    Failing rows are written to the lake's quarantine table and read back; the others are merged into
    current orders.
    """
    lake = new_lake(spark, "validate")
    feed = _t(spark, root, "order_feed")
    bad = audits.validate_order_feed(feed)
    L.merge_batch(spark, lake, L.with_lineage(audits.valid_order_versions(feed), L.run_instant(None)), ORDERS)
    storage.append(bad, lake.quarantine("orders"))
    if not storage.has_data(spark, lake.quarantine("orders")):
        return bad.select("file_name", "order_id", "status", "updated_at", "reason")
    return (spark.read.parquet(lake.quarantine("orders"))
            .select("file_name", "order_id", "status", "updated_at", "reason"))


VALIDATE_ORDER_FEED_SQL = """
SELECT file_name, order_id, status, updated_at,
       CASE WHEN ordered_at IS NULL THEN 'ordered_at_null' ELSE 'unknown_status' END AS reason
FROM order_feed
WHERE ordered_at IS NULL OR status NOT IN ('pending', 'shipped', 'canceled', 'delivered', 'returned')
"""


# ------------------------------------------------------------------ silver


def _current(spark: SparkSession, lake: L.Lake, spec) -> DataFrame:
    return L.current_table(spark, lake, spec)


def merge_orders_current(spark: SparkSession, root: str) -> DataFrame:
    """Current orders merged from all order versions, stored by business month."""
    lake = load_lake(spark, root, "orders", "orders")
    return _current(spark, lake, ORDERS)


def merge_lines_current(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines, last landed send winning, stored by their order's business month."""
    lake = load_lake(spark, root, "lines", "order_items")
    return _current(spark, lake, ORDER_ITEMS)


def merge_customers_current(spark: SparkSession, root: str) -> DataFrame:
    """Current customers (type 1), last landed send winning, replaced as a whole table."""
    lake = load_lake(spark, root, "customers", "customers")
    return _current(spark, lake, CUSTOMERS)


def rebuild_current(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every current table from all of bronze; rows per table and month."""
    lake = new_lake(spark, "rebuild")
    L.ingest_files(spark, lake, _feeds(spark, root))
    L.rebuild_current(spark, lake)
    out = None
    for spec in SPECS:
        df = L.read_silver(spark, lake, spec)
        if df is None:
            continue
        month = F.col("order_month") if spec.partitioned else F.lit(None).cast("string")
        part = (df.groupBy(month.alias("order_month")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(spec.name).alias("table_name"), "order_month", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def run_increments(spark: SparkSession, root: str) -> tuple[L.Lake, list[dt.date]]:
    """Base load of order drops before the first increment day, then one merge per drop day."""
    lake = new_lake(spark, "increments")
    L.ingest_files(spark, lake, _feeds(spark, root, "orders"))
    days = _all_days(spark, lake, "orders")
    base = [d for d in days if d < INCREMENT_START]
    increments = [d for d in days if INCREMENT_START <= d <= INCREMENT_END]
    L.merge_days(spark, lake, base, (ORDERS,))
    for d in increments:
        L.merge_days(spark, lake, [d], (ORDERS,))
    return lake, increments


def merge_increments(spark: SparkSession, root: str) -> DataFrame:
    """Base load, then one merge per drop day; per increment day, the months it rewrites."""
    lake, increments = run_increments(spark, root)
    batch = L.read_bronze(spark, lake, "orders", increments)
    if batch is None:  # no drop in the window
        return spark.createDataFrame([], "batch_day date, order_month string, rows bigint")
    return (batch.where(F.col("ordered_at").isNotNull())
            .groupBy(F.col("ingest_day").alias("batch_day"), business_month("ordered_at").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def incremental_vs_rebuild_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows on one side only between incremental current orders and a rebuild; empty when correct."""
    lake, _ = run_increments(spark, root)
    incremental = _current(spark, lake, ORDERS)
    feed = _t(spark, root, "order_feed").where(F.col("arrival_day") <= F.lit(INCREMENT_END))
    rebuilt = current.current_orders(feed)
    cols = list(ORDERS.columns) + ["order_month"]
    diff = reconcile.symmetric_difference(incremental, rebuilt, cols, "incremental_only", "rebuild_only")
    return diff.select("side", "order_id", "status", "updated_at", "total_cents")


def replace_month_partition(spark: SparkSession, root: str) -> DataFrame:
    """Replace one business month of stored current orders with a restated version.

    Only that month's partition is overwritten; every other month keeps its files.
    """
    lake = new_lake(spark, "replace")
    feed = _t(spark, root, "order_feed")
    cols = list(ORDER_SNAPSHOT_COLUMNS)
    stored = current.current_orders(feed, cols)
    storage.overwrite(L.write_layout(stored, "order_month"), lake.silver("orders"), ["order_month"])
    restated = (current.current_orders(feed.where(F.col("arrival_day") <= F.lit(RESTATED_CUTOFF)), cols)
                .where(F.col("order_month") == RESTATED_MONTH))
    storage.replace_partitions(restated, lake.silver("orders"), "order_month", [RESTATED_MONTH])
    return spark.read.parquet(lake.silver("orders")).select(*cols, "order_month")


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order version once, written partitioned by business month."""
    lake = new_lake(spark, "history")
    hist = history.order_version_history(_t(spark, root, "order_feed"))
    storage.overwrite(L.write_layout(hist, "order_month"),
                      f"{lake.root}/history/orders", ["order_month"])
    return spark.read.parquet(f"{lake.root}/history/orders").select(*ORDERS.columns, "order_month")


# ------------------------------------------------------------------ gold


def publish_marts(spark: SparkSession, root: str, lake: L.Lake | None = None) -> DataFrame:
    """Publish daily_sales and category_monthly over the current tables, each replaced whole; rows per mart."""
    if lake is None:
        lake = load_lake(spark, root, "marts", "orders", "order_items")
    refresh_marts(spark, lake, _t(spark, root, "shop_products"))
    return current.union_by_name(*[storage.read_published(spark, lake.gold(name)).agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows"))
                                   for name in ("daily_sales", "category_monthly")])


def run_lakehouse(spark: SparkSession, root: str) -> DataFrame:
    """The whole job: landed files to bronze, current tables, both marts, then reconciliation."""
    lake = new_lake(spark, "run")
    L.run_days(spark, lake, _feeds(spark, root))
    publish_marts(spark, root, lake)
    sales = storage.read_published(spark, lake.gold("daily_sales"))
    return reconcile.reconcile_with_source(_t(spark, root, "shop_orders"), _current(spark, lake, ORDERS), sales)


# ------------------------------------------------------------------ layout


def compact_bronze(spark: SparkSession, root: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite bronze's daily files as one set per ingest month in a separate location.

    Returns rows and control sum per table and ingest month, read from the
    compacted copy; a rewrite check against the daily layout must agree, or
    the job fails.
    """
    lake = new_lake(spark, "compact")
    L.ingest_files(spark, lake, _feeds(spark, root))
    out = None
    for spec in SPECS:
        bronze = L.read_bronze(spark, lake, spec.name)
        if bronze is None:
            continue
        counts = compact_table(spark, bronze, lake.bronze(spec.name), lake.compacted(spec.name), target_file_bytes)
        if counts["files_after"] > counts["files_before"]:
            raise RuntimeError(f"compaction of {spec.name} made more files: {counts}")
        compacted = spark.read.parquet(lake.compacted(spec.name))
        check = files.rewrite_check(bronze, compacted, CONTROL_SUMS.get(spec.name)).first()
        if not check["unchanged"]:
            raise RuntimeError(f"compaction of {spec.name} changed its rows: {check.asDict()}")
        part = control_by_month(compacted, spec.name, "ingest_month")
        out = part if out is None else out.unionByName(part)
    return out


def compact_table(spark: SparkSession, bronze: DataFrame, source_path: str, target: str,
                  target_file_bytes: int, task_rows: int = 1_000_000) -> dict[str, int]:
    """Rewrite a day-partitioned table as month partitions of at most about ``target_file_bytes`` per file.

    Rows are range-partitioned by (month, source file, row hash), so a month, or
    even one huge source file, spreads over as many tasks as its size needs, and
    each task writes one file per month it holds; no row is dropped, merged or
    changed.  A task sorts its rows, which can take many times their compressed size, so it gets about
    ``task_rows`` of them, as long as that leaves half as many files as before.
    """
    before = storage.count_data_files(spark, source_path)
    files = max(1, -(-storage.total_bytes(spark, source_path) // target_file_bytes), min(-(-bronze.count() // task_rows), before // 2))
    monthly = bronze.withColumn("ingest_month", month_label("ingest_day")).drop("ingest_day")
    spread = F.xxhash64(*[F.col(c) for c in monthly.columns])
    storage.overwrite(monthly.repartitionByRange(files, "ingest_month", "_source_file", spread), target,
                      ["ingest_month"])
    return {"files_before": before,
            "files_after": storage.count_data_files(spark, target)}


def bronze_small_files(spark: SparkSession, root: str, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Ingest every landed file, then report bronze's layout per table and ingest month.

    One row per table and month: data files, rows, bytes, and ``compact`` when the
    month's many small daily files are worth rewriting with :func:`compact_table`.
    """
    lake = new_lake(spark, "layout")
    L.ingest_files(spark, lake, _feeds(spark, root))
    out = None
    for spec in SPECS:
        bronze = L.read_bronze(spark, lake, spec.name)
        if bronze is None:
            continue
        part = (files.layout_report(bronze, month_label("ingest_day"), target_file_bytes)
                .select(F.lit(spec.name).alias("table_name"), F.col("month").alias("ingest_month"),
                        "files", "rows", "bytes", "compact"))
        out = part if out is None else out.unionByName(part)
    return out


def control_by_month(df: DataFrame, table: str, month_col: str) -> DataFrame:
    col = CONTROL_SUMS.get(table)
    total = F.sum(col).cast("bigint") if col else F.lit(None).cast("bigint")
    return (df.groupBy(F.col(month_col).alias("ingest_month"))
            .agg(F.count(F.lit(1)).alias("rows"), total.alias("control_sum"))
            .select(F.lit(table).alias("table_name"), "ingest_month", "rows", "control_sum"))


def cluster_orders_by_time(spark: SparkSession, root: str, files: int | None = None,
                           row_group_bytes: int = 8 * 1024 * 1024,
                           target_file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Rewrite current orders sorted by order time and answer monthly revenue by time range.

    The copy has one file per ``target_file_bytes`` of input (at least one per
    core), each a contiguous time range in row groups of ``row_group_bytes``.
    Each month is the half-open ``ordered_at`` range that a range filter selects; all are answered in one scan
    of the sorted copy.
    """
    lake = new_lake(spark, "cluster")
    if files is None:
        size = storage.total_bytes(spark, f"{root.rstrip('/')}/order_feed.parquet")
        files = max(spark.sparkContext.defaultParallelism, -(-size // target_file_bytes))
    orders = current.current_orders(_t(spark, root, "order_feed"))
    storage.write_clustered(orders, lake.clustered("orders"), "ordered_at", files, row_group_bytes)
    return marts.revenue_by_range(spark.read.parquet(lake.clustered("orders")))


# ------------------------------------------------------------------ landing


def daily_drops(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The rows of the four snapshots as a change feed, each stamped with the day it arrives."""
    orders, customers = _t(spark, root, "shop_orders"), _t(spark, root, "shop_customers")
    first_day = customers.agg(F.min(business_day("signup_at"))).scalar()
    return {
        "orders": changelog.versions_arrival(changelog.order_versions(orders)).drop("delay_days")
        .withColumn("promo_code", F.lit(None).cast("string")),
        "order_items": changelog.lines_with_order_time(_t(spark, root, "shop_order_lines"), orders),
        "customers": customers.withColumn("arrival_day", business_day("signup_at")),
        "products": _t(spark, root, "shop_products").withColumn("arrival_day", first_day),
    }


def land_daily_drops(spark: SparkSession, root: str) -> DataFrame:
    """Turn the four snapshots into daily landing drops, each row stamped with its arrival day.

    Each table's drops are written partitioned by ``arrival_day``; the rows are
    read back as table_name, record_id, status, updated_at, arrival_day.
    """
    lake = new_lake(spark, "landing")
    drops = daily_drops(spark, root)
    keys = {"orders": "order_id", "order_items": "order_item_id", "customers": "customer_id",
            "products": "product_id"}
    write_drops(drops, lake)
    out = None
    for table, key in keys.items():
        landed = spark.read.parquet(lake.landing(table))
        status = F.col("status") if table == "orders" else F.lit(None).cast("string")
        updated = F.col("updated_at") if table == "orders" else F.lit(None).cast("timestamp")
        part = landed.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"),
                             status.alias("status"), updated.alias("updated_at"), "arrival_day")
        out = part if out is None else out.unionByName(part)
    return out


def write_drops(drops: dict[str, DataFrame], lake: L.Lake) -> dict[str, int]:
    """Write each table's rows partitioned by ``arrival_day``; returns row counts per table."""
    counts = {}
    for table, df in drops.items():
        obs = Observation(f"landing_{table}")
        laid_out = L.write_layout(df.observe(obs, F.count(F.lit(1)).alias("rows")), "arrival_day")
        storage.overwrite(laid_out, lake.landing(table), ["arrival_day"])
        counts[table] = int(obs.get.get("rows", 0) or 0)
    return counts


def run_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from final-state snapshots: daily drops, bronze, current tables, marts, views, reconciliation.

    One row: the drops' days, the rows in bronze, and how current orders and the published mart compare with the
    snapshot.  A version without an event time never arrives.
    """
    lake = new_lake(spark, "snapshots")
    drops = daily_drops(spark, root)
    drops["orders"] = drops["orders"].where(F.col("updated_at").isNotNull())
    write_drops(drops, lake)
    L.run_days(spark, lake, {table: L.read_landing(spark, lake, table) for table in drops})
    publish_marts(spark, root, lake)
    register_views(spark, lake)
    days = set().union(*(L.bronze_days(spark, lake, table) for table in drops))
    rows = sum(bronze.count() for table in drops if (bronze := L.read_bronze(spark, lake, table)) is not None)
    sales = storage.read_published(spark, lake.gold("daily_sales"))
    checked = reconcile.reconcile_with_source(_t(spark, root, "shop_orders"), _current(spark, lake, ORDERS), sales)
    return checked.select(F.lit(len(days)).cast("bigint").alias("days"), F.lit(rows).cast("bigint").alias("bronze_rows"), "*")


# ------------------------------------------------------------------ ad hoc SQL


def register_views(spark: SparkSession, lake: L.Lake) -> list[str]:
    """Register the lake's current tables as ``silver.*`` and published marts as ``gold.*`` views.

    A view shows every column that its table ever had.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS silver")
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    names = []
    for spec in LAKE_SPECS:
        table = L.read_silver(spark, lake, spec)
        if table is not None:
            path = lake.silver(spec.name) if spec.partitioned else storage.published_path(lake.silver(spec.name))
            names.append(_view(spark, f"silver.{spec.name}", path, table.columns))
    for mart in storage.folders(spark, f"{lake.root}/gold"):
        path = storage.published_path(lake.gold(mart))
        if not mart.endswith("-schema") and storage.exists(spark, path):
            names.append(_view(spark, f"gold.{mart}", path, storage.read_published(spark, lake.gold(mart)).columns))
    return names


def _view(spark: SparkSession, name: str, path: str, columns: list[str]) -> str:
    """A view of the Parquet files at ``path``, whose columns may differ."""
    shown = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {shown} FROM parquet.`{path}` WITH (mergeSchema = true)")
    return name


# A question a user might ask of the layers: earning revenue per month and channel,
# from the published daily mart, beside the current orders behind it.
EXAMPLE_LAYER_SQL = """
SELECT date_format(d.day, 'yyyy-MM') AS month, d.channel,
       sum(d.orders) AS orders, sum(d.revenue_cents) AS revenue_cents,
       max(o.current_orders) AS current_orders
FROM gold.daily_sales d
LEFT JOIN (SELECT order_month, channel, count(*) AS current_orders
           FROM silver.orders GROUP BY ALL) o
  ON o.order_month = date_format(d.day, 'yyyy-MM') AND o.channel <=> d.channel
GROUP BY ALL
"""


def sql_over_layers(spark: SparkSession, root: str, query: str = EXAMPLE_LAYER_SQL) -> DataFrame:
    """Build the lake, register its layers as views and answer ``query`` with Spark SQL."""
    lake = new_lake(spark, "sql")
    write_drops({"products": daily_drops(spark, root)["products"]}, lake)
    L.run_days(spark, lake, _feeds(spark, root) | {"products": L.read_landing(spark, lake, "products")})
    publish_marts(spark, root, lake)
    register_views(spark, lake)
    return spark.sql(query)


# ------------------------------------------------------------------ reference SQL
# The results of the jobs above, stated directly over the landing tables.

MERGE_ORDERS_CURRENT_SQL = CURRENT_ORDERS_SQL
MERGE_LINES_CURRENT_SQL = CURRENT_LINES_SQL
MERGE_CUSTOMERS_CURRENT_SQL = CURRENT_CUSTOMERS_SQL
RUN_LAKEHOUSE_SQL = RECONCILE_WITH_SOURCE_SQL

INGEST_BRONZE_SQL = """
WITH f AS (SELECT 'orders' AS table_name, file_name, arrival_day FROM order_feed
           UNION ALL SELECT 'order_items', file_name, arrival_day FROM line_feed
           UNION ALL SELECT 'customers', file_name, arrival_day FROM customer_feed)
SELECT table_name, file_name, min(arrival_day) AS arrival_day,
       'b' || strftime(min(arrival_day), '%Y%m%d') AS batch_id, count(*)::BIGINT AS rows
FROM f WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger)
GROUP BY table_name, file_name
"""

REBUILD_CURRENT_SQL = f"""
SELECT 'orders' AS table_name, order_month, count(*)::BIGINT AS rows FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
UNION ALL SELECT 'order_items', order_month, count(*)::BIGINT FROM ({CURRENT_LINES_SQL}) GROUP BY ALL
UNION ALL SELECT 'customers', NULL, count(*)::BIGINT FROM ({CURRENT_CUSTOMERS_SQL})
"""

MERGE_INCREMENTS_SQL = f"""
SELECT arrival_day AS batch_day, {business_month_sql('ordered_at')} AS order_month, count(*)::BIGINT AS rows
FROM order_feed
WHERE ordered_at IS NOT NULL AND arrival_day BETWEEN DATE '{INCREMENT_START}' AND DATE '{INCREMENT_END}'
GROUP BY ALL
"""

INCREMENTAL_VS_REBUILD_DIFF_SQL = """
SELECT 'none' AS side, order_id, status, updated_at, total_cents FROM order_feed WHERE false
"""

_SNAPSHOT = ", ".join(ORDER_SNAPSHOT_COLUMNS)
REPLACE_MONTH_PARTITION_SQL = f"""
SELECT {_SNAPSHOT}, order_month FROM ({CURRENT_ORDERS_SQL}) WHERE order_month <> '{RESTATED_MONTH}'
UNION ALL
SELECT {_SNAPSHOT}, order_month
FROM ({CURRENT_ORDERS_SQL.replace("WHERE ordered_at IS NOT NULL",
                                  f"WHERE ordered_at IS NOT NULL AND arrival_day <= DATE '{RESTATED_CUTOFF}'")})
WHERE order_month = '{RESTATED_MONTH}'
"""

ORDER_VERSION_HISTORY_SQL = f"""
SELECT order_id, customer_id, ordered_at, status, channel, subtotal_cents, discount_cents,
       shipping_cents, total_cents, delivered_at, updated_at, promo_code,
       {business_month_sql('ordered_at')} AS order_month
FROM order_feed WHERE ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, status, updated_at ORDER BY landed_at DESC) = 1
"""

COMPACT_BRONZE_SQL = """
SELECT 'orders' AS table_name, strftime(arrival_day, '%Y-%m') AS ingest_month, count(*)::BIGINT AS rows,
       sum(total_cents)::BIGINT AS control_sum FROM order_feed GROUP BY ALL
UNION ALL SELECT 'order_items', strftime(arrival_day, '%Y-%m'), count(*)::BIGINT,
       sum(line_total_cents)::BIGINT FROM line_feed GROUP BY ALL
UNION ALL SELECT 'customers', strftime(arrival_day, '%Y-%m'), count(*)::BIGINT, NULL::BIGINT
FROM customer_feed GROUP BY ALL
"""

CLUSTER_ORDERS_BY_TIME_SQL = f"""
SELECT order_month AS month, count(*)::BIGINT AS orders,
       coalesce(sum(total_cents) FILTER (WHERE status IN ('shipped', 'delivered')), 0)::BIGINT AS revenue_cents
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""
