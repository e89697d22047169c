"""Row numbers and lag/lead values for groups of any size.

A window function processes each group in a single task. Here the rows are range-partitioned into evenly
sized slices, so a large group spans many partitions. Windows run within a partition, and only the first
and last row of each partition are compared to correct the results across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from lakeferry.functions.values import zero_if_null
from lakeferry.workspace import materialize, create_report_df


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_column: str = "place",
    neighbours: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Number the rows of each key from 1 in ascending `order_by` order, which must be unique within the key.

    With `neighbours`, the `previous` and `next` structs hold the lag and lead of those columns, and are null at
    the ends of each group. `slices` is the partition count and defaults to the session's shuffle partitions.
    """
    repartitioned = df.repartitionByRange(
        *([slices] if slices else []), *keys, *order_by
    )
    local_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    with_partition_ids = repartitioned.withColumns(
        {
            "_slice": spark_partition_id(),
            "_group": struct(*keys) if keys else lit(0),
            "_shown": struct(*neighbours) if neighbours else lit(0),
        }
    )
    local_exprs = {row_number_column: row_number().over(local_window).cast("bigint")}
    global_exprs = {
        row_number_column: col(row_number_column) + zero_if_null("_rows_before")
    }
    if neighbours:
        local_exprs |= {
            "previous": lag("_shown").over(local_window),
            "next": lead("_shown").over(local_window),
        }
        global_exprs |= {
            "previous": coalesce("previous", "_before"),
            "next": coalesce("next", "_after"),
        }
    # Range bounds are sampled, so materialize to ensure both uses below see the same partitions.
    numbered = materialize(with_partition_ids.withColumns(local_exprs))
    joined = numbered.join(
        broadcast(_get_slice_boundaries(numbered, row_number_column)),
        ["_slice", "_group"],
        "left",
    )
    return joined.withColumns(global_exprs).select(*df.columns, *global_exprs)


def with_surrogate_ids(df: DataFrame, existing: DataFrame, id_column: str) -> DataFrame:
    """Assign consecutive surrogate ids above the maximum id in `existing`, without shuffling `df`."""
    materialized = materialize(
        df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # Give the existing ids a null partition id, so that the same aggregation also finds their maximum.
    existing_ids = existing.select(lit(None).cast("int"), col(id_column).cast("bigint"))
    partition_stats = (
        materialized.select("_slice", "_row")
        .union(existing_ids)
        .groupBy("_slice")
        .agg(F.min("_row"), F.max("_row"))
    )
    id_ranges = {
        partition_id: (min_id, max_id)
        for partition_id, min_id, max_id in partition_stats.collect()
    }
    _, max_existing_id = id_ranges.pop(None, (None, None))
    # Generated ids are consecutive within a partition, so one offset per partition closes the gaps.
    offsets = []
    last_assigned_id = max_existing_id or 0
    for partition_id, (min_id, max_id) in sorted(id_ranges.items()):
        offsets.append(
            {"_slice": partition_id, "_shift": last_assigned_id + 1 - min_id}
        )
        last_assigned_id += max_id + 1 - min_id
    with_offsets = materialized.join(
        broadcast(
            create_report_df(df.sparkSession, offsets, "_slice int, _shift bigint")
        ),
        "_slice",
    )
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(id_column)
    )


def _get_slice_boundaries(numbered: DataFrame, row_number_column: str) -> DataFrame:
    """Return the row offset and cross-partition lag/lead of each partition's first and last group (at most two rows each)."""
    row_struct = struct("_group", col(row_number_column).alias("place"), "_shown")
    boundary_rows = numbered.groupBy("_slice").agg(
        F.min(row_struct).alias("head"), F.max(row_struct).alias("tail")
    )
    boundary_groups = boundary_rows.withColumn(
        "_group", explode(array_distinct(array("head._group", "tail._group")))
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return boundary_groups.select(
        "_slice",
        "_group",
        F.sum("tail.place")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_rows_before"),
        lag("tail._shown").over(group_window).alias("_before"),
        lead("head._shown").over(group_window).alias("_after"),
    )
