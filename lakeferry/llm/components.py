"""Distributed connected components for graphs of any size.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and a
join that Spark can split across tasks, so no task holds all neighbours of a node. The edge count never grows.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from lakeferry.operators.joins import lookup_join
from lakeferry.workspace import materialize_as_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = links.columns
    links = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    links = materialize_as_parquet(
        links.filter(col("node") != col("parent")).distinct(), "links"
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            next(steps)(links)
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        updated_links = materialize_as_parquet(updated_links, "links")
        unchanged_steps = (
            unchanged_steps + 1 if updated_links.filter("moved").isEmpty() else 0
        )
        links = updated_links.drop("moved")
    return links.withColumnRenamed("parent", "root")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to the node's minimum parent."""
    is_relinked = col("parent") != col("least")
    return lookup_join(links, _min_parents(links), ["node"]).select(
        when(is_relinked, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        is_relinked.alias("moved"),
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to its parent's minimum parent, if there is one."""
    return lookup_join(links, _min_parents(links), {"parent": "node"}).select(
        "node",
        coalesce("least", "parent").alias("parent"),
        col("least").isNotNull().alias("moved"),
    )
