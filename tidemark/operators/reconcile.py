"""Reconciliation of the current tables with the source snapshot.

Set differences are computed by tagging each side, stacking them and grouping
on the compared columns: grouping treats NULL as equal to NULL, the map side
collapses duplicates before the shuffle, and one aggregation answers both
directions of the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import ORDER_SNAPSHOT_COLUMNS
from .marts import is_earning

# Columns on which a current order must equal its source row.
RECONCILED_COLUMNS = ("order_id", "status", "total_cents", "delivered_at")


def _sides(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of ``cols`` with flags ``in_left`` and ``in_right``."""
    a = left.select(*cols, F.lit(True).alias("_l"), F.lit(False).alias("_r"))
    b = right.select(*cols, F.lit(False).alias("_l"), F.lit(True).alias("_r"))
    return (a.unionByName(b).groupBy(*cols)
            .agg(F.bool_or("_l").alias("in_left"), F.bool_or("_r").alias("in_right")))


def symmetric_difference(left: DataFrame, right: DataFrame, cols: list[str],
                         left_name: str, right_name: str) -> DataFrame:
    """Distinct rows of ``cols`` present on one side only, labelled in ``side``."""
    side = F.when(~F.col("in_right"), F.lit(left_name)).otherwise(F.lit(right_name))
    return (_sides(left, right, cols)
            .where(F.col("in_left") != F.col("in_right"))
            .select(side.alias("side"), *cols))


def reconcile_rows(source: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct source tuples missing from current, and current tuples not in the source."""
    sides = _sides(source, current, list(RECONCILED_COLUMNS))
    return sides.agg(F.count_if(F.col("in_left") & ~F.col("in_right")).alias("orders_missing_or_different"),
                     F.count_if(F.col("in_right") & ~F.col("in_left")).alias("orders_not_in_source"))


def reconcile_totals(source: DataFrame, current: DataFrame) -> DataFrame:
    """Earning revenue of current orders minus that of the source, to the cent (NULL sums as 0)."""
    src = source.where(is_earning()).select(F.lit(0).alias("cur"), F.col("total_cents").alias("src"))
    cur = current.where(is_earning()).select(F.col("total_cents").alias("cur"), F.lit(0).alias("src"))
    both = src.unionByName(cur)
    revenue = F.coalesce(F.sum("cur"), F.lit(0)).cast("bigint")
    source_revenue = F.coalesce(F.sum("src"), F.lit(0)).cast("bigint")
    return both.agg((revenue - source_revenue).alias("revenue_diff_cents"), revenue.alias("revenue_cents"))


def reconcile_with_source(source: DataFrame, current: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Row-level and revenue reconciliation in one row.

    Rows: distinct four-column tuples on one side only.  Revenue: that of the daily mart ``sales``, or of
    all current earning rows without one, and its difference from the source's.  Every row
    counts, so an order that is stored twice shows as a difference.
    """
    cols = list(RECONCILED_COLUMNS)
    earned = F.when(is_earning(), F.col("total_cents")).cast("bigint")
    nothing = F.lit(None).cast("bigint")

    def side(df: DataFrame, right: bool) -> DataFrame:
        ours = earned if right and sales is None else nothing
        return df.select(*cols, F.lit(not right).alias("l"), F.lit(right).alias("r"), ours.alias("ours"), (nothing if right else earned).alias("theirs"))

    tuples = side(source, False).unionByName(side(current, True)).groupBy(*cols).agg(
        F.bool_or("l").alias("l"), F.bool_or("r").alias("r"), F.sum("ours").alias("ours"), F.sum("theirs").alias("theirs")).drop(*cols)
    if sales is not None:  # the mart's rows bring revenue and no tuples
        tuples = tuples.unionByName(sales.select(F.lit(True).alias("l"), F.lit(True).alias("r"), F.col("revenue_cents").alias("ours"), nothing.alias("theirs")))
    revenue, source_revenue = F.coalesce(F.sum("ours"), F.lit(0)), F.coalesce(F.sum("theirs"), F.lit(0))
    return tuples.agg(
        F.count_if(F.col("l") & ~F.col("r")).alias("orders_missing_or_different"),
        F.count_if(F.col("r") & ~F.col("l")).alias("orders_not_in_source"),
        (revenue - source_revenue).cast("bigint").alias("revenue_diff_cents"),
        revenue.cast("bigint").alias("revenue_cents"))


def table_diff(source: DataFrame, current: DataFrame,
               cols: tuple[str, ...] = ORDER_SNAPSHOT_COLUMNS) -> DataFrame:
    """Rows of the snapshot columns that differ between source and current orders, by side."""
    return symmetric_difference(source, current, list(cols), "source_only", "current_only")


def monthly_difference(mart: DataFrame, source: DataFrame, month: Column) -> DataFrame:
    """Revenue of a mart and of the same figures from the source, per month with a row on either side.

    Every row of the mart counts, so what it holds twice shows as a difference.
    """
    sides = [df.select(month.alias("month"), *[(F.col("revenue_cents") if name == side else F.lit(0)).cast("bigint").alias(f"{name}_cents")
                                               for name in ("mart", "source")]) for df, side in ((mart, "mart"), (source, "source"))]
    sums = sides[0].unionByName(sides[1]).groupBy("month").agg(*[F.coalesce(F.sum(f"{n}_cents"), F.lit(0)).alias(f"{n}_cents") for n in ("mart", "source")])
    return sums.withColumn("diff_cents", F.col("mart_cents") - F.col("source_cents"))
