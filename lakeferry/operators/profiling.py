"""Profiling of large tables using fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeferry.functions.values import quoted_col, zero_if_null
from lakeferry.workspace import create_report_df

# Sketch sizes: 0.6% standard error for distinct counts, under 0.1% rank error for quantiles.
_DISTINCT_SKETCH_BITS = 15
_QUANTILE_SKETCH_SIZE = 4096
_PARTITIONS_PER_MERGE = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count in a single scan."""

    def build_partial_agg(name: str) -> Column:
        value = quoted_col(name)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        counts = count("*").alias("rows"), count_if(value.isNull()).alias("nulls")
        return struct(*counts, sketch.alias("sketch")).alias(name)

    def build_final_agg(name: str) -> Column:
        partial_stats = quoted_col(name)
        return struct(
            lit(name).alias("column_name"),
            zero_if_null(F.sum(partial_stats["rows"])).alias("row_count"),
            zero_if_null(F.sum(partial_stats["nulls"])).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(partial_stats["sketch"])).alias(
                "approx_distinct"
            ),
        )

    partial_aggs = _group_adjacent_partitions(df).agg(
        *map(build_partial_agg, df.columns)
    )
    return partial_aggs.agg(
        array(*map(build_final_agg, df.columns)).alias("columns")
    ).select(inline("columns"))


def compute_balanced_id_ranges(
    df: DataFrame, id_column: str, num_ranges: int
) -> DataFrame:
    """Split an integer column into nearly equal ranges `lower_id < id <= upper_id`, each with its exact `row_count`.

    One scan sketches the quantiles, using 64-bit integers so that large ids keep their precision. Another counts rows.
    """
    ids = df.select(quoted_col(id_column).cast("bigint").alias("id")).dropna()
    upper_ids = _approx_quantiles(ids, num_ranges)
    range_no = sum(
        ((col("id") > upper_id).cast("int") for upper_id in upper_ids), lit(1)
    )
    counts = ids.groupBy(range_no.alias("range_no")).agg(count("*").alias("row_count"))
    bounds = [
        {"range_no": i, "lower_id": lower_id, "upper_id": upper_id}
        for i, (lower_id, upper_id) in enumerate(
            zip([None, *upper_ids], upper_ids), start=1
        )
    ]
    bounds_df = create_report_df(
        df.sparkSession, bounds, "range_no int, lower_id bigint, upper_id bigint"
    )
    return bounds_df.join(counts, "range_no", "left").fillna({"row_count": 0})


def _approx_quantiles(ids: DataFrame, num_quantiles: int) -> list[int | None]:
    partial_aggs = _group_adjacent_partitions(ids).agg(
        kll_sketch_agg_bigint("id", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.max("id").alias("id"),
    )
    sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([(k + 1) / num_quantiles for k in range(num_quantiles)])
    )
    split_points, max_id = partial_aggs.agg(
        when(count("*") > 0, quantiles), F.max("id")
    ).first()
    return [*split_points[:-1], max_id] if split_points else [None] * num_quantiles


def _group_adjacent_partitions(df: DataFrame) -> GroupedData:
    """Group partitions for partial aggregation, so that no task merges the sketches of every partition of a huge table."""
    return df.groupBy(
        floor(spark_partition_id() / _PARTITIONS_PER_MERGE).alias("_merge_group")
    )
