"""Tests for many-to-one joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rand, spark_partition_id

from lakeferry.operators.joins import with_match_flag, semi_join, anti_join, lookup_join
from tests.comparing import assert_rows_equal, get_final_plan, collect_row_counts

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(frame):
    df = frame("key int", (1,), (1,), (2,), (None,))
    lookup_df = frame("id bigint", (1,), (1,), (None,), (2**40,))
    assert_rows_equal(semi_join(df, lookup_df, {"key": "id"}), (1,), (1,))
    assert_rows_equal(anti_join(df, lookup_df, {"key": "id"}), (2,), (None,))
    assert_rows_equal(
        with_match_flag(df, lookup_df, {"key": "id"}, "found"),
        (1, True),
        (1, True),
        (2, False),
        (None, False),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure(SMALL_CLUSTER_CONF)
    df = spark.range(90_000, numPartitions=16).select(
        expr("if(id < 30000, 0, id)").alias("key"), rand(1)
    )
    lookup_df = df.filter("id < 80000").groupBy("key").count()
    result_df = (
        lookup_join(df, lookup_df, ["key"], how).groupBy("key").agg(F.max(F.hash("*")))
    )
    assert "skew=true" in get_final_plan(result_df)


def test_null_keys_are_spread_across_partitions_and_stay_unmatched(spark, configure):
    configure(
        SMALL_CLUSTER_CONF
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    df = spark.range(8000).select("id", expr("if(id < 800, id, null)").alias("key"))
    joined_df = lookup_join(
        df, df.withColumnRenamed("id", "match"), ["key"], spread_nulls_by="id"
    )
    assert_rows_equal(
        joined_df.select("id", "match"),
        *((row_id, row_id if row_id < 800 else None) for row_id in range(8000)),
    )
    assert (
        max(collect_row_counts(joined_df.select(spark_partition_id())).values()) < 1200
    )
