"""Table specifications: key, version order and partitioning of each entity.

The merge, rebuild and streaming code is generic over a ``TableSpec``; the shop's
tables are one configuration of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class TableSpec:
    """How one entity is kept current.

    name: table name in bronze and silver (``orders``, ``order_items``, ``customers``).
    feed: name of the landing feed table the rows arrive in.
    key: column that identifies an entity.
    version: columns that order versions; the greatest tuple wins.
    columns: current-state payload columns, in output order (key first).
    partition_time: timestamp column whose business month partitions the table,
        or ``None`` for an unpartitioned (dimension) table.
    control_sum: money column whose sum checks a copy or rewrite, or ``None``.
    required: columns a row must carry to be merged (others are quarantined).
    allowed: columns with the only values that a row may carry to be merged.
    optional: columns of ``columns`` that drops may lack, with their types, as DDL.
    found_by: further columns by which rows are looked up, besides the key.
    fixed_partition: the partition column never changes for a key.  When set,
        a merge skips looking up which months hold the batch's keys, so its cost
        follows the touched months alone; when unset (the safe default), a key
        whose month changed is moved and its old month rewritten.
    """

    name: str
    feed: str
    key: str
    version: tuple[str, ...]
    columns: tuple[str, ...]
    partition_time: str | None = None
    control_sum: str | None = None
    required: tuple[str, ...] = field(default_factory=tuple)
    allowed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: str = ""
    found_by: tuple[str, ...] = ()
    fixed_partition: bool = False

    @property
    def partitioned(self) -> bool:
        return self.partition_time is not None


# Columns of a source order row (the snapshot), in snapshot order.
ORDER_SNAPSHOT_COLUMNS = (
    "order_id", "customer_id", "ordered_at", "status", "channel", "subtotal_cents",
    "discount_cents", "shipping_cents", "total_cents", "delivered_at",
)
# Order statuses, in the order an order passes through them.
ORDER_STATUSES = ("pending", "shipped", "canceled", "delivered", "returned")
# Statuses whose order total counts as revenue.
EARNING_STATUSES = ("shipped", "delivered")

ORDERS = TableSpec(
    name="orders",
    feed="order_feed",
    key="order_id",
    version=("updated_at", "landed_at"),
    columns=ORDER_SNAPSHOT_COLUMNS + ("updated_at", "promo_code"),
    partition_time="ordered_at",
    control_sum="total_cents",
    required=("ordered_at",),
    optional="promo_code string",
)
# Orders of which only known statuses are merged.
CHECKED_ORDERS = replace(ORDERS, allowed=(("status", ORDER_STATUSES),))

ORDER_ITEMS = TableSpec(
    name="order_items",
    feed="line_feed",
    key="order_item_id",
    version=("landed_at",),
    columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price_cents",
             "line_total_cents", "ordered_at"),
    found_by=("order_id",),
    partition_time="ordered_at",
    control_sum="line_total_cents",
)

CUSTOMERS = TableSpec(
    name="customers",
    feed="customer_feed",
    key="customer_id",
    version=("landed_at",),
    columns=("customer_id", "signup_at", "segment", "email", "city"),
)

PRODUCTS = TableSpec(
    name="products",
    feed="product_feed",
    key="product_id",
    version=("landed_at",),
    columns=("product_id", "sku", "product_name", "category", "list_price_cents", "created_at"),
)

# The entities that the shop's feeds keep current, in processing order.
SPECS = (ORDERS, ORDER_ITEMS, CUSTOMERS)
# With the catalog, which comes as drops made from its snapshot.
LAKE_SPECS = (*SPECS, PRODUCTS)
SPEC_BY_NAME = {s.name: s for s in LAKE_SPECS}

# Lineage columns that landing and bronze add to each row.
LANDING_COLUMNS = ("arrival_day", "file_name", "landed_at")
LINEAGE_COLUMNS = ("_source_file", "_batch_id", "_ingested_at")
