"""Data-quality audits over the landing feeds and the current tables.

Each audit is one aggregation plan.  Where a question is about pairs of rows
(an order whose versions arrived out of order), it is answered with per-key
aggregates and a window over a key's few distinct versions, never by pairing
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.calendar import business_day, business_month, month_label
from ..spec import ORDER_STATUSES
from .changelog import order_versions


def _version_delay(feed: DataFrame) -> DataFrame:
    day = business_day("updated_at")
    return feed.withColumns({"event_day": day, "delay": F.datediff("arrival_day", day)})


def late_arrival_audit(order_feed: DataFrame) -> DataFrame:
    """Per event month: versions, late versions, their summed and greatest delay in days."""
    rows = _version_delay(order_feed)
    late = F.col("delay") > 0
    return (rows.groupBy(month_label("event_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(late).alias("late_versions"),
                 F.coalesce(F.sum(F.when(late, F.col("delay"))), F.lit(0)).cast("bigint").alias("delay_days"),
                 F.coalesce(F.max(F.when(late, F.col("delay"))), F.lit(0)).cast("int")
                 .alias("max_delay_days")))


def late_by_drop_day(order_feed: DataFrame) -> DataFrame:
    """Per drop day: rows, rows later than their version's business day, and the greatest delay."""
    rows = _version_delay(order_feed)
    late = F.col("delay") > 0
    return (rows.groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.coalesce(F.max(F.when(late, F.col("delay"))), F.lit(0)).cast("int")
                 .alias("max_delay_days")))


def changelog_completeness(snapshot: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Versions implied by final statuses against (order_id, status) pairs received.

    One row: expected, received, received_rows, missing, unexpected.  Both sides
    are tagged and grouped on the pair, so the comparison is one aggregation.
    """
    expected = (order_versions(snapshot.select("order_id", "ordered_at", "status", "delivered_at"))
                .select("order_id", "status", F.lit(1).alias("e"), F.lit(0).alias("r"),
                        F.lit(0).alias("n")))
    received = order_feed.select("order_id", "status", F.lit(0).alias("e"), F.lit(1).alias("r"),
                                 F.lit(1).alias("n"))
    pairs = (expected.unionByName(received)
             .groupBy("order_id", "status")
             .agg(F.max("e").alias("e"), F.max("r").alias("r"), F.sum("n").alias("n")))
    return pairs.agg(F.sum("e").cast("bigint").alias("expected"),
                     F.sum("r").cast("bigint").alias("received"),
                     F.sum("n").cast("bigint").alias("received_rows"),
                     F.count_if((F.col("e") == 1) & (F.col("r") == 0)).alias("missing"),
                     F.count_if((F.col("e") == 0) & (F.col("r") == 1)).alias("unexpected"))


def out_of_order_orders(order_feed: DataFrame) -> DataFrame:
    """Orders with a version that happened earlier but arrived later than another.

    Rows are first reduced to one per (order, arrival day), holding the
    earliest and latest event time that arrived that day.  An order qualifies
    when some day's earliest event precedes the latest event of an earlier
    arrival day.  The window then sees at most one row per arrival day of an
    order, however many rows the order has.
    """
    valid = order_feed.where(F.col("ordered_at").isNotNull())
    last_key = F.struct(F.col("arrival_day"), F.col("landed_at"),
                        (-F.unix_micros("updated_at")).alias("neg_updated"), F.col("status"))
    per_day = (valid.groupBy("order_id", "arrival_day")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min("updated_at").alias("first_event"),
                    F.max("updated_at").alias("last_event"),
                    F.max(last_key).alias("last")))
    earlier = Window.partitionBy("order_id").orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = per_day.withColumn(
        "inverted", F.max("last_event").over(earlier) > F.col("first_event"))
    return (flagged.groupBy("order_id")
            .agg(F.sum("n").cast("bigint").alias("versions"),
                 F.max(F.col("inverted").cast("int")).alias("_inv"),
                 F.max("last").alias("_last"))
            .where(F.col("_inv") == 1)
            .select("order_id", "versions", F.col("_last.status").alias("last_arrived_status")))


def _feed_fault() -> F.Column:
    """The first rule that an order version fails, NULL when it passes."""
    return (F.when(F.col("ordered_at").isNull(), F.lit("ordered_at_null"))
            .when(~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)), F.lit("unknown_status")))


def validate_order_feed(order_feed: DataFrame) -> DataFrame:
    """Order versions that cannot be placed or classified, with the first rule each fails.

    ``ordered_at_null``: no business month to store it in.  ``unknown_status``:
    status not exactly one of the known statuses (case and spaces matter).
    """
    return order_feed.withColumn("reason", _feed_fault()).where(F.col("reason").isNotNull())


def valid_order_versions(order_feed: DataFrame) -> DataFrame:
    """The order versions that :func:`validate_order_feed` lets pass."""
    return order_feed.where(_feed_fault().isNull())


def orphan_lines(lines: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Current lines whose order never arrived with a valid row."""
    known = order_feed.where(F.col("ordered_at").isNotNull()).select("order_id")
    return (lines.join(known, "order_id", "left_anti")
            .select("order_item_id", "order_id", "product_id", "line_total_cents"))


def unknown_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products named by current lines but absent from the catalog, with their volume.

    Lines are summed per product first, so a popular product is one row before
    the anti join with the catalog.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum("quantity").cast("bigint").alias("units"),
                        F.sum("line_total_cents").cast("bigint").alias("revenue_cents")))
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def order_line_consistency(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders whose subtotal differs from the sum of their current lines (or that have none)."""
    per_order = (lines.groupBy("order_id")
                 .agg(F.sum("line_total_cents").cast("bigint").alias("lines_total"),
                      F.count(F.lit(1)).alias("lines")))
    return (orders.select("order_id", "subtotal_cents")
            .join(per_order, "order_id", "left")
            .where(F.col("lines_total").isNull() | (F.col("lines_total") != F.col("subtotal_cents")))
            .select("order_id", "subtotal_cents", "lines_total",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def order_status_timeline(order_feed: DataFrame) -> DataFrame:
    """One row per order: when it first reached each status, and its current status.

    A single aggregation per order: conditional minima pivot the statuses and a
    struct maximum picks the current version.
    """
    valid = order_feed.where(F.col("ordered_at").isNotNull())
    aggs = [F.min(F.when(F.col("status") == s, F.col("updated_at"))).alias(f"{s}_at")
            for s in ORDER_STATUSES]
    aggs.append(F.max(F.struct("updated_at", "landed_at", "status")).alias("_cur"))
    return (valid.groupBy("order_id").agg(*aggs)
            .select("order_id", *[f"{s}_at" for s in ORDER_STATUSES],
                    F.col("_cur.status").alias("current_status")))


def customer_overwrites_audit(customer_feed: DataFrame) -> DataFrame:
    """Customers whose later sends overwrote earlier values (segment or e-mail changed).

    A column changed when its distinct values, NULL included, number more than
    one: its minimum and maximum differ, or it is NULL on some sends only.
    """
    content = [c for c in customer_feed.columns if c not in ("file_name", "landed_at", "arrival_day")]
    sends = customer_feed.select(*content).distinct()

    def changed(c: str):
        non_null = F.count(c)
        return ((F.min(c) != F.max(c)) | ((non_null > 0) & (non_null < F.count(F.lit(1)))))

    return (sends.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.coalesce(changed("segment"), F.lit(False)).alias("segment_changed"),
                 F.coalesce(changed("email"), F.lit(False)).alias("email_changed"))
            .where(F.col("sends") > 1))


def schema_drift_report(order_feed: DataFrame, column: str = "promo_code") -> DataFrame:
    """Per drop month: rows, rows with ``column`` filled, and the first drop day it was filled."""
    filled = F.col(column).isNotNull()
    return (order_feed.groupBy(month_label("arrival_day").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(filled).alias("promo_rows"),
                 F.min(F.when(filled, F.col("arrival_day"))).alias("first_promo_day")))


def daily_run_report(order_feed: DataFrame, line_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Per drop day: files, rows and the month partitions a daily run would rewrite.

    Partitions are distinct (table, business month) pairs of that day's valid
    order and line rows, plus one for the unpartitioned customers table when the
    day has customer rows.
    """
    def part(df: DataFrame, table: str, key):
        return df.select("arrival_day", "file_name", key.alias("partition"))

    orders_key = F.when(F.col("ordered_at").isNotNull(),
                        F.concat(F.lit("orders/"), business_month("ordered_at")))
    rows = (part(order_feed, "orders", orders_key)
            .unionByName(part(line_feed, "order_items",
                              F.concat(F.lit("order_items/"), business_month("ordered_at"))))
            .unionByName(part(customer_feed, "customers", F.lit("customers"))))
    # Pre-aggregate per (day, file, partition) so the distinct counts see few rows.
    per_file = rows.groupBy("arrival_day", "file_name", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("arrival_day")
            .agg(F.count_distinct("file_name").alias("files"),
                 F.sum("n").cast("bigint").alias("rows"),
                 F.count_distinct("partition").alias("partitions_touched")))


def run_summary(report: DataFrame) -> DataFrame:
    """Days, rows, partitions written, and the median and 95th percentile of rows per day.

    The median is the mean of the two middle values for an even count; the 95th
    percentile is the element at 0-based index floor(0.95 * (days - 1)).  The
    per-day table has one row per calendar day, so ranking it is small.
    """
    ranked = report.withColumn("_i", F.row_number().over(Window.orderBy("rows", "arrival_day")) - 1)
    days = report.agg(F.count(F.lit(1))).scalar()
    p95 = ranked.where(F.col("_i") == F.floor(F.lit(0.95) * (days - 1))).agg(F.max("rows")).scalar()
    return report.agg(F.count(F.lit(1)).alias("days"),
                      F.sum("rows").cast("bigint").alias("rows"),
                      F.sum("partitions_touched").cast("bigint").alias("partitions_written"),
                      F.median("rows").cast("double").alias("median_rows")).select(
        "days", "rows", "partitions_written", "median_rows", p95.cast("bigint").alias("p95_rows"))
