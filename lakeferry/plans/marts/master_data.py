"""Transformations on the customer and material hierarchies in `master_nodes`."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, trim, when

from lakeferry.functions.text import (
    normalize_business_code,
    regex_full_match,
    strip_newlines,
)
from lakeferry.functions.values import is_active
from lakeferry.operators.hierarchy import descendants, find_roots
from lakeferry.operators.joins import with_match_flag, semi_join
from lakeferry.operators.latest import latest_per_key


def is_node_kind(*node_kinds: str) -> Column:
    """Return a predicate matching nodes of any of the given kinds."""
    return col("node_kind").isin(*node_kinds)


def get_division_customers(nodes: DataFrame, division: str) -> DataFrame:
    """Return a division's active clients and delivery points, deduplicated to the latest node per customer code."""
    in_division = regex_full_match(
        trim("division"), re.escape(division), ignore_case=True
    )
    customers = nodes.filter(
        is_node_kind("client", "shipto") & is_active() & in_division
    ).select(
        normalize_business_code("node_code").alias("customer_code"),
        "node_id",
        "node_kind",
        "parent_id",
        strip_newlines("node_name").alias("customer_name"),
        "last_modified_date",
    )
    valid_customers = customers.filter(isnotnull("customer_code"))
    return latest_per_key(
        valid_customers, ["customer_code"], ["last_modified_date", "node_id"]
    ).drop("last_modified_date")


def get_materials_in_use(
    nodes: DataFrame, baselines: DataFrame, erp_items: DataFrame
) -> DataFrame:
    """Return the active products referenced by an active baseline or any ERP record, with their brand."""
    referenced_ids = (
        baselines.filter(is_active())
        .select("product_id")
        .union(erp_items.select("product_id"))
    )
    products = semi_join(
        nodes.filter(is_node_kind("product") & is_active()),
        referenced_ids,
        {"node_id": "product_id"},
    )
    return with_match_flag(
        products,
        nodes.filter(is_node_kind("brand")),
        {"parent_id": "node_id"},
        "branded",
        unique=True,
    ).select(
        "node_id",
        normalize_business_code("node_code").alias("material_code"),
        strip_newlines("node_name").alias("material_name"),
        when(col("branded"), col("parent_id")).alias("brand_id"),
        "factor",
    )


def find_nearest_clients(nodes: DataFrame) -> DataFrame:
    """Find the nearest active client at or above each node and its distance in `hops`, omitting nodes without one."""
    is_client = coalesce(is_node_kind("client") & is_active(), lit(False))
    client_rooted_edges = nodes.select(
        col("node_id").alias("node"),
        when(~is_client, col("parent_id")).alias("parent"),
        is_client.alias("is_client"),
        when(is_client, col("node_code")).alias("code"),
    )
    nodes_with_client = find_roots(client_rooted_edges).filter("top.is_client")
    return nodes_with_client.select(
        col("node").alias("node_id"),
        col("top.node").alias("client_id"),
        col("top.code").alias("client_code"),
        col("depth").alias("hops"),
    )


def map_delivery_points(nodes: DataFrame) -> DataFrame:
    """Map each delivery point to its nearest client, or to nulls if its ancestor path ends or cycles without one."""
    delivery_points = nodes.filter(is_node_kind("shipto")).select("node_id")
    return delivery_points.join(
        find_nearest_clients(nodes), "node_id", "left"
    ).withColumnRenamed("node_id", "shipto_id")


def find_descendant_products(nodes: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the active products at or below each `product_node_id` in `selections`."""
    subtree_nodes = descendants(
        to_hierarchy_edges(nodes),
        selections.select(col("product_node_id").alias("root")),
    )
    products = semi_join(
        subtree_nodes,
        nodes.filter(is_node_kind("product") & is_active()),
        {"node": "node_id"},
        unique=True,
    )
    return products.select(
        col("root").alias("product_node_id"), col("node").alias("product_id")
    )


def validate_hierarchy(nodes: DataFrame) -> DataFrame:
    """Classify each node as rooted, dangling (missing ancestor) or cyclic, with its topmost ancestor and depth."""
    state = (
        when(isnull("top"), "cyclic")
        .when(isnull("top.parent"), "rooted")
        .otherwise("dangling")
    )
    return find_roots(to_hierarchy_edges(nodes)).select(
        col("node").alias("node_id"),
        state.alias("state"),
        col("top.node").alias("top_id"),
        "depth",
    )


def to_hierarchy_edges(nodes: DataFrame) -> DataFrame:
    """Convert nodes to the (`node`, `parent`) edge list that the hierarchy operators expect."""
    return nodes.select(col("node_id").alias("node"), col("parent_id").alias("parent"))
