"""File-level audits of the landing feeds: checksums, control totals, repeats and re-sent files.

A landed file is the set of feed rows sharing one ``file_name``.  Content
checksums are order-independent sums of 64-bit row hashes, computed as
aggregates, so a file of any size is summarised with map-side partial sums and
never gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import row_fingerprint

# Columns that describe where and when a row landed rather than what it says.
LANDING_METADATA = ("file_name", "landed_at")


def content_columns(df: DataFrame, ignore: tuple[str, ...] = LANDING_METADATA) -> list[str]:
    return [c for c in df.columns if c not in ignore]


def _hash_sum(cols: list[str], seed: int) -> F.Column:
    # Exact decimal sum of signed 64-bit hashes: no overflow, independent of row order.
    return F.sum(row_fingerprint(cols, seed).cast("decimal(38,0)"))


def file_checksums(rows: DataFrame, file_col: str, content: list[str],
                   extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Per file: ``rows`` and ``md5``, the MD5 of an order-independent multiset fingerprint.

    Two files have the same checksum when they hold the same rows with the same
    repeat counts, whatever their order.  ``extra`` maps output names to further
    aggregates computed in the same pass.
    """
    extra = extra or {}
    return (rows.groupBy(file_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 _hash_sum(content, 17).alias("_h1"),
                 _hash_sum(content, 29).alias("_h2"),
                 *[agg.alias(name) for name, agg in extra.items()])
            .select(file_col, "rows", *extra,
                    F.md5(F.concat_ws(":", F.col("rows").cast("string"), F.col("_h1").cast("string"),
                                      F.col("_h2").cast("string"))).alias("md5")))


def control_totals(feeds: dict[str, DataFrame], sums: dict[str, str | None]) -> DataFrame:
    """Per table: row count (repeats included) and control sum of its money column (NULL if none)."""
    out = None
    for table, df in feeds.items():
        col = sums.get(table)
        total = F.sum(col).cast("bigint") if col else F.lit(None).cast("bigint")
        part = df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      total.alias("control_sum"))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_rows_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows ignoring file name and landing time, repeats, and files."""
    out = None
    for table, df in feeds.items():
        content = content_columns(df)
        # One row per distinct content with how often it came and from which file(s).
        distinct = df.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
        part = (distinct.agg(F.sum("n").cast("bigint").alias("rows"),
                             F.count(F.lit(1)).alias("distinct_rows"))
                .select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                        df.agg(F.count_distinct("file_name")).scalar().alias("files")))
        out = part if out is None else out.unionByName(part)
    return out


def suspected_resends(files: DataFrame) -> DataFrame:
    """Files whose checksum and row count another file had before: file_name and the earliest such file as copy_of.

    ``files`` has one row per file: file_name, rows, md5 and landed_at.  The original of equal files is the
    earliest landed, then the one with the smallest name.
    """
    alike = Window.partitionBy("md5", "rows")
    first = F.min(F.struct("landed_at", "file_name")).over(alike)["file_name"]
    return files.select("file_name", first.alias("copy_of")).where(F.col("file_name") != F.col("copy_of"))


def verified_copies(rows: DataFrame, suspected: DataFrame, content: list[str]) -> DataFrame:
    """The ``suspected`` copies that hold the rows of their original, each as often; only their rows are compared.

    Both files have the same number of rows, so they are equal when each row of the copy is in the original
    as often.  A copy is held against its original alone, so no group of equal files is expanded into pairs.
    """
    named = suspected.select("file_name").union(suspected.select("copy_of")).distinct()
    counts = rows.join(named, "file_name", "left_semi").groupBy("file_name", *content).agg(F.count("*").alias("n"))
    row = F.struct(*content, "n")
    copies = counts.select("file_name", row.alias("row")).join(suspected, "file_name")
    originals = counts.select(F.col("file_name").alias("copy_of"), row.alias("row"), F.lit(True).alias("there"))
    return (copies.join(originals, ["copy_of", "row"], "left").groupBy("file_name", "copy_of")
            .agg(F.count_if(F.col("there").isNull()).alias("other")).where("other = 0").select("file_name", "copy_of"))


def resent_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landed files that repeat another file of the same feed under a second name.

    One pass sums up each file; rows are compared only where the sums agree.
    """
    out = []
    for table, df in feeds.items():
        content = content_columns(df)
        suspected = suspected_resends(file_checksums(df, "file_name", content, {"landed_at": F.min("landed_at")}))
        out.append(verified_copies(df, suspected, content).select(F.lit(table).alias("table_name"), "file_name", "copy_of"))
    return reduce(DataFrame.unionByName, out)


def file_ledger(feeds: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """One row per file landed in a feed or listed in the ledger, with its state.

    ``taken`` (landed and listed), ``new`` (landed, not listed) or ``withdrawn``
    (listed, no longer landed).  Rows and table come from the feed when landed.
    """
    landed = None
    for table, df in feeds.items():
        part = df.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "feed_table", F.lit(table))
        landed = part if landed is None else landed.unionByName(part)
    listed = ledger.select("file_name", F.col("table_name").alias("ledger_table"), "md5", "batch_id")
    both = landed.join(listed, "file_name", "full")
    state = (F.when(F.col("rows").isNotNull() & F.col("ledger_table").isNotNull(), "taken")
             .when(F.col("rows").isNotNull(), "new")
             .otherwise("withdrawn"))
    return both.select("file_name",
                       F.coalesce("feed_table", "ledger_table").alias("table_name"),
                       "rows", "md5", "batch_id", state.alias("state"))


def rewrite_check(before: DataFrame, after: DataFrame, control: str | None = None) -> DataFrame:
    """Row count and control sum of a table before and after a copy or rewrite, in one row.

    ``unchanged`` is true when both figures agree; a rewrite that changes either
    is wrong.  The two sides are tagged and stacked, so it is one aggregation.
    """
    def value():
        return F.col(control).cast("decimal(38,0)") if control else F.lit(None).cast("decimal(38,0)")

    both = (before.select(F.lit(0).alias("_side"), value().alias("_v"))
            .unionByName(after.select(F.lit(1).alias("_side"), value().alias("_v"))))
    out = both.agg(F.count_if(F.col("_side") == 0).alias("rows_before"),
                   F.count_if(F.col("_side") == 1).alias("rows_after"),
                   F.sum(F.when(F.col("_side") == 0, F.col("_v"))).cast("bigint").alias("sum_before"),
                   F.sum(F.when(F.col("_side") == 1, F.col("_v"))).cast("bigint").alias("sum_after"))
    return out.withColumn("unchanged", (F.col("rows_before") == F.col("rows_after"))
                          & F.col("sum_before").eqNullSafe(F.col("sum_after")))


def layout_report(table: DataFrame, month: F.Column, target_file_bytes: int) -> DataFrame:
    """Per month of a stored table: data files, rows, bytes, and whether compacting would pay.

    Uses the scan's ``_metadata`` columns, so file sizes come from the file
    listing and only row counts are read.  A month is worth compacting when it
    has more than one file and its files average under ``target_file_bytes``.
    """
    per_file = (table.select(month.alias("month"), F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.file_size").alias("size"))
                .groupBy("month", "file")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("bytes")))
    return (per_file.groupBy("month")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("bytes").cast("bigint").alias("bytes"))
            .withColumn("compact", (F.col("files") > 1) & (F.col("bytes") / F.col("files") < target_file_bytes)))
