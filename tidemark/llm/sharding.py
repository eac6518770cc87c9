"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of their key's hash.  A bucket that exceeds the byte limit
splits on its next bit, and only that one does, until every shard fits.  The directory is kept as the
filled cells of the deepest prefix, each pointing to its shard, and documents find their
shard by joining it.  Each shard is written to a folder of its own.

Sizes are UTF-8 bytes of text; null and empty texts have none.  Rows with equal keys (a null key
included) always share a shard: no bit tells them apart, so such a shard alone may exceed the limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents
from tidemark.sources.storage import lake_location

SHARD_BYTES = 64 << 20
SPARE_BITS = 4  # by which the first directory is deeper than even sizes would need
BROADCAST_BITS = 18  # a directory of at most 2**18 cells is sent to the documents; a deeper one is joined by shuffling both


def _prefix(code: Column, bits: int) -> Column:
    return F.shiftrightunsigned(code, 64 - bits) if bits else F.lit(0).cast("long")


def directory(sized: DataFrame, limit: int, total: int) -> tuple[DataFrame, int]:
    """The filled cells (cell, shard, depth, shard_bytes) of rows (code, n_bytes) of ``total`` bytes, and the bits of a cell."""
    bits = min(63, SPARE_BITS + max(0, math.ceil(math.log2(max(total, 1) / limit))))
    while True:
        cells = sized.groupBy(_prefix(F.col("code"), bits).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), (F.min("code") == F.max("code")).alias("single"))
        if bits == 63 or cells.where((F.col("n_bytes") > limit) & ~F.col("single")).isEmpty():
            break
        bits = min(63, bits + SPARE_BITS)
    # every cell adds to the bucket it lies in at each depth; its shard is the first of them that fits
    nested = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    buckets = nested.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"))
    fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("depth") == bits))
    first = nested.join(fitting, ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("depth", "bucket", "shard_bytes")).alias("s"))
    name = F.when(F.col("s.depth") == 0, F.lit("")).otherwise(F.expr("lpad(bin(s.bucket), s.depth, '0')"))
    return first.select("cell", name.alias("shard"), F.col("s.depth").alias("depth"), "s.shard_bytes"), bits


def _assigned(df: DataFrame, key: str, text: str, limit: int) -> tuple[DataFrame, int]:
    """``assign_shards``, and about how many shards there are."""
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sized = df.select(F.xxhash64(F.col(key)).alias("code"), n_bytes.alias("n_bytes"))
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    cells, bits = directory(sized, limit, total)
    cells = F.broadcast(cells) if bits <= BROADCAST_BITS else cells
    docs = df.drop(*[c for c in ("shard", "depth", "shard_bytes") if c != key]).withColumn("n_bytes", n_bytes)
    placed = docs.join(cells, _prefix(F.xxhash64(docs[key]), bits) == cells["cell"]).drop(cells["cell"])
    return placed, math.ceil(total / limit / math.log(2)) or 1  # buckets that split by bits are ln 2 full on average


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """``df`` with ``shard`` (the hash bits that its documents share), ``depth`` (their number), ``n_bytes`` and ``shard_bytes``.

    These four replace columns of the same names; all others stay. An empty table gives no rows.
    """
    return _assigned(df, key, text, limit)[0]


def write_shards(df: DataFrame, path: str, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write ``df`` to ``path`` with a folder for each shard, by about as many tasks as there are shards."""
    placed, shards = _assigned(df, key, text, limit)
    placed.drop("depth", "n_bytes", "shard_bytes").repartition(shards, "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_shards`` wrote from a table of ``schema``, with their ``shard``."""
    fields = [f for f in schema.fields if f.name != "shard"]
    rows = spark.read.schema(T.StructType([*fields, T.StructField("shard", T.StringType())])).parquet(path)
    return rows.withColumn("shard", F.coalesce("shard", F.lit("")))  # a folder cannot have an empty name


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as shards, and list the shard in which each of them is found."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    path = lake_location(spark, "shards")
    write_shards(docs, path)
    found = read_shards(spark, path, docs.schema).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    sizes = found.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return found.join(sizes, "shard").select(
        "doc_id", "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes")
