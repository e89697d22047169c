"""Derive current orders, deliveries and list prices from ERP change records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    when,
)

from lakeferry.functions.values import to_money, to_quantity
from lakeferry.operators.intervals import validity_ranges, value_as_of
from lakeferry.operators.joins import lookup_join, hint_sort_merge
from lakeferry.plans.marts.master_data import find_nearest_clients
from lakeferry.workspace import materialize

ORDER = "order"
DELIVERY = "delivery"
PRICE = "price"
PRICE_KEY = ("client_id", "product_id")

_ITEM_COLUMNS = (
    "record_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "doc_date",
    "qty",
    "unit_price",
)


def is_doc_type(doc_type: str) -> Column:
    """Return a predicate matching rows from `get_current_items` that have the given document type."""
    return col(f"is_{doc_type}")


def get_current_items(erp_items: DataFrame) -> DataFrame:
    """Return the latest record per item, dropping it if cancelled. An item's document type can change between records.

    Columns are aggregated individually and document types are encoded as boolean flags. This keeps the
    step a hash aggregate over fixed-width values and lets Catalyst prune columns the caller doesn't use.
    """
    type_flags = {
        f"is_{name}": col("doc_type").eqNullSafe(name)
        for name in (ORDER, DELIVERY, PRICE)
    }
    latest_values = (
        max_by(name, "record_id").alias(name)
        for name in (*_ITEM_COLUMNS, *type_flags, "cancelled")
    )
    items = erp_items.withColumns(type_flags).groupBy("item_id").agg(*latest_values)
    return items.filter(~col("cancelled").eqNullSafe(True)).drop("cancelled")


def get_client_deliveries(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the deliveries in `items` with their customer's `client_id`, or null if it has no client."""
    clients = find_nearest_clients(nodes).select("node_id", "client_id")
    return lookup_join(
        items.filter(is_doc_type(DELIVERY)),
        hint_sort_merge(clients),
        {"customer_id": "node_id"},
    )


def get_price_changes(items: DataFrame) -> DataFrame:
    """Return the latest recorded list price for each client, product and `start_date`."""
    prices = items.filter(is_doc_type(PRICE)).withColumnsRenamed(
        {"customer_id": "client_id", "doc_date": "start_date"}
    )
    return (
        prices.dropna(subset=[*PRICE_KEY, "start_date", "unit_price"])
        .groupBy(*PRICE_KEY, "start_date")
        .agg(max_by("unit_price", "record_id").alias("unit_price"))
    )


def build_price_list(items: DataFrame) -> DataFrame:
    """Build price validity ranges without gaps or overlaps. `end_date` is exclusive, and null for the last range."""
    ranges = validity_ranges(
        get_price_changes(items), PRICE_KEY, "start_date", "end_date"
    )
    return ranges.select(*PRICE_KEY, "start_date", "end_date", "unit_price")


def with_list_price(df: DataFrame, items: DataFrame, date_col: str) -> DataFrame:
    """Add the `list_price` for each row's client and product as of the date in `date_col`."""
    prices = get_price_changes(items).withColumnsRenamed(
        {"start_date": date_col, "unit_price": "list_price"}
    )
    return value_as_of(df, prices, PRICE_KEY, date_col, "list_price")


def calculate_delivery_values(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each delivery with its client, the client's list price as of the delivery date, and its list value."""
    deliveries = materialize(
        get_client_deliveries(items, nodes).select(
            "item_id", *PRICE_KEY, "doc_date", "qty"
        )
    )
    return with_list_price(deliveries, items, "doc_date").select(
        "item_id",
        "client_id",
        "list_price",
        to_money(col("qty") * col("list_price")).alias("list_value"),
    )


def calculate_order_fulfilment(items: DataFrame) -> DataFrame:
    """Calculate ordered, delivered (net of returns) and open quantity per order item. Open quantity is floored at 0.

    Orders and their deliveries are combined in a single aggregation, which avoids a self-join and a second scan.
    """
    is_order = is_doc_type(ORDER)
    is_delivery = is_doc_type(DELIVERY)
    order_id = when(is_order, col("item_id")).when(is_delivery, col("order_item_id"))

    def get_order_field(col_name: str) -> Column:
        return F.max(when(is_order, col(col_name)))

    by_order = (
        items.withColumn("item_id", order_id)
        .filter(isnotnull("item_id"))
        .groupBy("item_id")
    )
    orders = by_order.agg(
        bool_or(is_order).alias("ordered"),
        get_order_field("customer_id").alias("customer_id"),
        get_order_field("product_id").alias("product_id"),
        get_order_field("doc_date").alias("order_date"),
        to_quantity(get_order_field("qty")).alias("ordered_qty"),
        count_if(is_delivery).alias("deliveries"),
        to_quantity(F.sum(when(is_delivery, col("qty")))).alias("delivered_qty"),
        F.max(when(is_delivery, col("doc_date"))).alias("last_delivery_date"),
    )
    open_qty = to_quantity(greatest(col("ordered_qty") - col("delivered_qty"), lit(0)))
    return orders.filter("ordered").drop("ordered").withColumn("open_qty", open_qty)
