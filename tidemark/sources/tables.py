"""Reading the shop's source snapshots and landing feeds from a folder of Parquet tables.

Each table is ``<root>/<name>.parquet`` (a file or a folder of part files).  Only
the columns a query selects are read: Spark prunes the scan and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = ("shop_orders", "shop_order_lines", "shop_customers", "shop_products")
FEEDS = ("order_feed", "line_feed", "customer_feed")
LEDGER = "ingest_ledger"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
