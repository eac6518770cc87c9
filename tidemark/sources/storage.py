"""Writing and reading the lake's Parquet tables.

All tables are written with zstd and with timestamps as ``TIMESTAMP_MICROS``,
so Parquet keeps min/max statistics on time columns and range filters can skip
row groups.  Upserts use dynamic partition overwrite: only the partitions present
in the written DataFrame are replaced, and the rest of the table keeps its files.

Paths are inspected through the Hadoop file system of the session, so the same
code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .records import read_record, record_names, write_record

# Hidden constant partition of whole-table (published) tables: a dynamic
# overwrite of it replaces the table only when the job commits, so a failed
# build leaves the previous copy readable.
SNAPSHOT_PARTITION = "snapshot"
SNAPSHOT_VALUE = "current"
# Start of the names of columns that a published table carries for its own upkeep.
KEPT = "_kept_"


def lake_location(spark: SparkSession, name: str = "lake") -> str:
    """A fresh folder for one run's lake under the cluster's shared checkpoint folder.

    The folder is ``spark.checkpoint.dir`` (shared storage on a cluster), or the
    checkpoint folder set on the SparkContext, falling back to the session's
    warehouse folder; each call gets a new unique subfolder.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/tidemark-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _write_conf(spark: SparkSession):
    key = "spark.sql.parquet.outputTimestampType"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is not None:
            spark.conf.set(key, old)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table: a visible file or partition folder beside ``_SUCCESS``.

    Only the first entries of the top-level listing are looked at, so the check
    costs a couple of calls however many partitions the table has.
    """
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listStatusIterator(p)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the top-level ``column=value`` folders under ``path`` (folder names only)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    it = fs.listStatusIterator(p)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return out


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order."""
    p, fs = _hadoop_path(spark, path)
    found = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []
    return sorted(n for n in found if not n.startswith(("_", ".")))


def count_data_files(spark: SparkSession, path: str, levels: int = 1) -> int:
    """Number of Parquet data files in a table with up to ``levels`` partition folders.

    One glob per level, so the count costs a few calls however many files there are.
    """
    _, fs = _hadoop_path(spark, path)
    total = 0
    for depth in range(levels + 1):
        pattern = "/".join([path.rstrip("/")] + ["[!_.]*"] * depth + ["[!_.]*.parquet"])
        found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern))
        total += len(found) if found is not None else 0
    return total


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the Parquet data files under ``path`` (recursive), skipping hidden ones."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    root = p.toUri().getPath()
    while it.hasNext():
        st = it.next()
        full = st.getPath().toUri().getPath()
        rel = full[len(root):]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        if full.endswith(".parquet"):
            out.append(full)
    return out


def total_bytes(spark: SparkSession, path: str) -> int:
    p, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def _writer(df: DataFrame, mode: str, partition_by: list[str] | tuple[str, ...] = ()):
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def append(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Append rows to a (partitioned) Parquet table."""
    with _write_conf(df.sparkSession):
        _writer(df, "append", partition_by).parquet(path)


def known_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """All columns that were ever written to a table, in the order they came; None without a record of them."""
    fields: dict[str, T.StructField] = {}
    folder = f"{path.rstrip('/')}-schema"
    for name in record_names(spark, folder):
        for f in T.StructType.fromJson(read_record(spark, folder, name)):
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values())) if fields else None


def widen_schema(df: DataFrame, path: str) -> None:
    """Record the columns of ``df`` as columns of the table at ``path``; nothing is written if all are known."""
    spark = df.sparkSession
    known = known_schema(spark, path)
    if known is None or not set(df.columns) <= set(known.names):
        folder = f"{path.rstrip('/')}-schema"
        write_record(spark, folder, f"{len(record_names(spark, folder)):06d}", json.loads(df.schema.json()))


def read_table(spark: SparkSession, path: str, folders: list[str] | None = None) -> DataFrame:
    """A table, or only the given partition folders of it, with every column it ever had.

    Files differ in their columns once one is added; those that lack it read as NULL.  Without a record
    of the columns, the files' own schemas are merged.
    """
    known = known_schema(spark, path)
    reader = spark.read.option("basePath", path)
    reader = reader.schema(known) if known is not None else reader.option("mergeSchema", True)
    return reader.parquet(*[f"{path}/{f}" for f in folders] if folders else [path])


def overwrite(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace a whole table.  ``df`` must not read ``path`` itself."""
    with _write_conf(df.sparkSession):
        _writer(df, "overwrite", partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    Safe when ``df`` reads the partitions it replaces: the old files are removed
    only when the job commits, after every task has read them.
    """
    with _write_conf(df.sparkSession):
        (_writer(df, "overwrite", partition_by)
         .option("partitionOverwriteMode", "dynamic")
         .parquet(path))


def observed_overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> set:
    """Dynamic overwrite of ``df`` partitioned by one column; returns the partition values written.

    The set of values is gathered by an observation on the same job, so it costs
    no extra pass; it is as small as the list of partitions written.
    """
    obs = Observation("partitions")
    counted = df.observe(obs, F.collect_set(F.col(partition_col)).alias("values"))
    overwrite_partitions(counted, path, [partition_col])
    return set(obs.get.get("values") or [])


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list[str]) -> None:
    """Replace exactly the partitions ``values`` of a table with the rows of ``df``.

    Partitions present in ``df`` are swapped by a dynamic overwrite; a listed
    partition that ``df`` leaves without rows is replaced by an empty file, so
    no stale rows survive in it.
    """
    spark = df.sparkSession
    written = observed_overwrite_partitions(df, path, partition_col)
    for v in values:
        folder = f"{path}/{partition_col}={v}"
        if v not in written and exists(spark, folder):
            overwrite(spark.createDataFrame([], df.drop(partition_col).schema), folder)


def publish(df: DataFrame, path: str) -> int:
    """Replace a whole table so that a failed build leaves the old copy; returns rows written.

    The table lives in one constant partition that a dynamic overwrite swaps at
    job commit.  An empty result still replaces the old copy.
    """
    spark = df.sparkSession
    obs = Observation("publish")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    overwrite_partitions(counted.withColumn(SNAPSHOT_PARTITION, F.lit(SNAPSHOT_VALUE)), path,
                         [SNAPSHOT_PARTITION])
    rows = int(obs.get.get("rows", 0) or 0)
    if rows == 0:
        # A dynamic overwrite with no rows replaces nothing: write an empty copy
        # of the partition, from an empty frame that reads nothing.
        empty = spark.createDataFrame([], df.schema)
        overwrite(empty, f"{path}/{SNAPSHOT_PARTITION}={SNAPSHOT_VALUE}")
    return rows


def published_path(path: str) -> str:
    """Where the rows of a table written by :func:`publish` lie."""
    return f"{path}/{SNAPSHOT_PARTITION}={SNAPSHOT_VALUE}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`publish`, without the columns that its own upkeep needs (``_kept_...``)."""
    whole = spark.read.parquet(f"{path}/{SNAPSHOT_PARTITION}={SNAPSHOT_VALUE}")
    return whole.select(*[c for c in whole.columns if not c.startswith(KEPT)])


def write_clustered(df: DataFrame, path: str, column: str, files: int,
                    row_group_bytes: int = 8 * 1024 * 1024) -> None:
    """Rewrite ``df`` range-partitioned and sorted by ``column`` in bounded row groups.

    Each file holds a contiguous range of ``column`` and each row group carries
    min/max statistics, so a range filter on ``column`` skips files and groups.
    """
    with _write_conf(df.sparkSession):
        (df.repartitionByRange(files, column)
           .sortWithinPartitions(column)
           .write.mode("overwrite")
           .option("compression", "zstd")
           .option("parquet.block.size", str(row_group_bytes))
           .parquet(path))
