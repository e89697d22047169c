"""Operators for parent-child hierarchies of any depth, tolerating missing parents and cycles.

All operators use pointer jumping. Each node's row summarizes `levels_covered` levels and points to
the `next` ancestor beyond them. An iteration follows those pointers a few times and multiplies the levels
covered, so the number of iterations is logarithmic in the depth. The input is `edges`, with one row per
`node` and its `parent`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from lakeferry.functions.values import zero_if_null
from lakeferry.operators.joins import semi_join, lookup_join, hint_sort_merge
from lakeferry.workspace import materialize, materialize_as_parquet

# More hops per pass mean fewer checkpoints but more joins between them.
HOPS_PER_PASS = 5
_HOP_COLUMNS = [f"hop{i}" for i in range(HOPS_PER_PASS)]


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following parent pointers until the parent is null or missing.

    Returns `node`, `top` (the root's full row as a struct) and `depth` (the distance to the root).
    `top` and `depth` are null for nodes in or below a cycle.
    """
    pending = edges.select(
        "node",
        struct("*").alias("top"),
        lit(0).alias("depth"),
        col("parent").alias("next"),
    )
    resolved, levels_covered = pending.limit(0), 1
    while True:
        advanced = materialize(
            _walk(pending, resolved.union(pending)).select(
                "node",
                coalesce(*reversed(_hop_fields("top"))).alias("top"),
                (
                    sum(zero_if_null(depth + 1) for depth in _hop_fields("depth")) - 1
                ).alias("depth"),
                "next",
            )
        )
        levels_covered *= HOPS_PER_PASS
        newly_resolved = advanced.filter(isnull("next"))
        pending = advanced.filter(isnotnull("next"))
        resolved = resolved.union(newly_resolved)
        # Depths are contiguous: if no node resolved at this depth, the pending nodes will never reach a root.
        if newly_resolved.filter(col("depth") == levels_covered - 2).isEmpty():
            return resolved.drop("next").unionByName(
                pending.select("node"), allowMissingColumns=True
            )


def descendants(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the distinct (`root`, `node`) pairs of each existing root in `roots` and the nodes at or below it.

    Pairs are expanded downward from the roots, so only pairs in the result are generated. Longer jumps require a
    traversal of all edges, so they are computed only after an iteration shows that some root has more levels below it.
    """
    matched_roots = semi_join(edges, roots, {"node": "root"})
    pairs = matched_roots.select(
        col("node").alias("root"), "node", lit(0).cast("bigint").alias("depth")
    )
    jumps = edges.select("node", col("parent").alias("next"))
    levels_covered = 1
    while True:
        pairs = materialize_as_parquet(
            _expand_descendants(pairs, jumps, levels_covered), "descendants"
        )
        levels_covered *= HOPS_PER_PASS
        if pairs.filter(col("depth") == levels_covered - 1).isEmpty():
            return pairs.drop("depth")
        jumps = materialize(_walk(jumps, jumps).select("node", "next"))


def subtree_totals(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null `measures` of `edges` over each `node` and all of its descendants.

    Partial totals propagate up the jump pointers, so an iteration shuffles a few rows per node rather than
    one per ancestor. This would count rows in a cycle repeatedly, so each cycle is identified by its minimum
    node id (`least`), and all of its nodes get the total of every node that leads into it.
    """
    sum_exprs = [
        F.sum(name).cast(edges.schema[name].dataType).alias(name) for name in measures
    ]
    state = edges.select(
        "node",
        col("parent").alias("next"),
        col("node").alias("least"),
        lit(0).alias("height"),
        *measures,
    )
    levels_covered = 1
    while True:
        state = materialize(
            _propagate_totals(state, levels_covered, measures, sum_exprs)
        )
        levels_covered *= HOPS_PER_PASS
        # Heights are contiguous: if none is just below the maximum covered, nodes at the maximum are in cycles.
        in_cycle = col("height") == levels_covered - 1
        if state.filter(
            (col("height") == levels_covered - 2) | (in_cycle & col("renamed"))
        ).isEmpty():
            break
    cycle_nodes = state.filter(in_cycle).select("node", col("least").alias("loop"))
    nodes_reaching_cycle = lookup_join(
        state.select("node", "next"), cycle_nodes, {"next": "node"}, "inner"
    )
    cycle_totals = (
        edges.join(nodes_reaching_cycle, "node").groupBy("loop").agg(*sum_exprs)
    )
    acyclic_totals = state.filter(~in_cycle).select("node", *measures)
    return acyclic_totals.unionByName(
        lookup_join(cycle_nodes, cycle_totals, ["loop"]).drop("loop")
    )


def _expand_descendants(
    pairs: DataFrame, jumps: DataFrame, levels_covered: int
) -> DataFrame:
    """Run one iteration of `descendants`: add nodes that reach a known pair in jumps of `levels_covered` levels."""
    frontiers = [pairs]
    for _ in range(HOPS_PER_PASS - 1):
        next_frontier = lookup_join(jumps, frontiers[-1], {"next": "node"}, "inner")
        frontiers.append(
            next_frontier.select(
                "root", "node", (col("depth") + levels_covered).alias("depth")
            )
        )
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("root", "node")
        .agg(F.min("depth").alias("depth"))
    )


def _propagate_totals(
    state: DataFrame,
    levels_covered: int,
    measures: Sequence[str],
    sum_exprs: Sequence[Column],
) -> DataFrame:
    """Run one iteration of `subtree_totals`: totals and `height` come from descendants, `least` from ancestors."""
    min_id = least(*_hop_fields("least"))
    node_state = struct(
        "next", min_id.alias("least"), (min_id != col("hop0.least")).alias("renamed")
    )
    contributions = _explode_paths(
        _walk(state, state.select("node", "next", "least")), levels_covered
    ).select(
        col("stop").alias("node"),
        when(col("distance") == 0, node_state).alias("own"),
        (col("hop0.height") + col("distance")).alias("height"),
        *(f"hop0.{name}" for name in measures),
    )
    aggregated = contributions.groupBy("node").agg(
        F.max("own").alias("own"), F.max("height").alias("height"), *sum_exprs
    )
    return aggregated.select("node", "own.*", "height", *measures)


def _walk(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Follow each row's `next` pointer through `lookup_df`.

    Returns its `node`, the starting row and each row reached as the `_HOP_COLUMNS` structs (null past
    the end of the chain), and the `next` pointer of the last hop.
    """
    paths = df.select("node", "next", struct("*").alias("hop0"))
    for hop in _HOP_COLUMNS[1:]:
        hop_df = hint_sort_merge(lookup_df.select("node", struct("*").alias(hop)))
        paths = lookup_join(
            paths, hop_df, {"next": "node"}, spread_nulls_by="node"
        ).withColumn("next", col(hop)["next"])
    return paths


def _hop_fields(field: str) -> list[Column]:
    return [col(hop)[field] for hop in _HOP_COLUMNS]


def _explode_paths(paths: DataFrame, levels_covered: int) -> DataFrame:
    """Explode each path into one row per visited node (`stop`), with its `distance` in levels."""
    exploded = paths.select(
        "*", posexplode(array(*_hop_fields("node"))).alias("hops", "stop")
    )
    return exploded.filter(isnotnull("stop")).withColumn(
        "distance", col("hops").cast("bigint") * levels_covered
    )
