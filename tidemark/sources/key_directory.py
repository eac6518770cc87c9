"""A directory of the months that hold a key, kept beside a table that is partitioned by month.

A merge must find the rows of its keys wherever they are stored.  The directory lists (key, month)
pairs in buckets by the key's hash, so a small merge reads the buckets of its keys and no column of
the table itself.  Pairs are added before the table is written and never taken away: a key may be listed under a month
that it has left, and the rows found there decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import storage

KEYS_PER_BUCKET = 2_000_000


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _buckets(spark: SparkSession, path: str) -> int | None:
    found = storage.partition_values(spark, path, "of")
    return int(found[0]) if found else None


def build(table: DataFrame, path: str, column: str, month: str = "order_month", keys_per_bucket: int = KEYS_PER_BUCKET) -> None:
    """Write the directory of ``column`` anew, with as many buckets as ``table`` has keys for."""
    buckets = max(1, -(-table.count() // keys_per_bucket))
    _write(table, path, column, month, buckets, storage.overwrite)


def add(rows: DataFrame, path: str, column: str, month: str = "order_month") -> None:
    """List the keys and months of ``rows`` in the directory at ``path``, if there is one."""
    buckets = _buckets(rows.sparkSession, path)
    if buckets:
        _write(rows, path, column, month, buckets, storage.append)


def _write(rows: DataFrame, path: str, column: str, month: str, buckets: int, write) -> None:
    pairs = rows.select(F.col(column).alias("key"), F.col(month).alias("month")).distinct()
    placed = pairs.withColumns({"of": F.lit(buckets), "bucket": _bucket(F.col("key"), buckets)})
    write(placed.hint("rebalance", "bucket"), path, ["of", "bucket"])


def matching_folders(keys: DataFrame, path: str) -> list[str] | None:
    """The bucket folders that may list ``keys`` (a table of one column); None without a directory."""
    spark = keys.sparkSession
    buckets = _buckets(spark, path)
    if buckets is None:
        return None
    there = set(storage.partition_values(spark, f"{path}/of={buckets}", "bucket"))
    if buckets > 1:
        there &= {str(r[0]) for r in keys.select(_bucket(F.col(keys.columns[0]), buckets)).distinct().collect()}
    return [f"of={buckets}/bucket={b}" for b in sorted(there)]


def months_of(keys: DataFrame, path: str) -> list[str] | None:
    """The months that may hold rows of ``keys``, a table of one column; None without a directory."""
    folders = matching_folders(keys, path)
    if not folders:
        return folders
    listed = keys.sparkSession.read.parquet(*[f"{path}/{f}" for f in folders])
    found = listed.join(keys.toDF("key"), "key", "left_semi").select("month").distinct().collect()
    return sorted(r[0] for r in found if r[0] is not None)
