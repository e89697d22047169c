"""Tests for surrogate ID generation and row numbering in groups that span multiple partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, lead, row_number, struct

from lakeferry.operators.ordering import with_row_numbers, with_surrogate_ids
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(("keys", "slices"), [(["key"], 1), (["key"], 23), ([], 9)])
def test_with_row_numbers_matches_window_functions(frame, keys, slices):
    rng = random.Random(slices)
    group_keys = ["hot"] * 20 + [None] * 5 + list("abcdexyz")
    rows = [
        (rng.choice(group_keys), step, rng.choice([None, 1, 2]))
        for step in rng.sample(range(999), 300)
    ]
    df = frame("key string, step int, value int", *rows)
    window = Window.partitionBy(*keys).orderBy("step")
    expected_df = df.withColumns(
        {
            "place": row_number().over(window),
            "previous": lag(struct("value")).over(window),
            "next": lead(struct("value")).over(window),
        }
    )
    result_df = with_row_numbers(
        df, keys, ["step"], neighbours=["value"], slices=slices
    )
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


def test_surrogate_ids_are_consecutive_across_partitions(spark, frame):
    df = (
        spark.range(100, numPartitions=7)
        .filter("id NOT BETWEEN 20 AND 59")
        .toDF("value")
    )
    result_df = with_surrogate_ids(df, frame("id bigint", (41,), (None,), (-3,)), "id")
    assert sorted(row.id for row in result_df.collect()) == list(range(42, 102))


def test_surrogate_ids_with_empty_tables(frame):
    assert_rows_equal(
        with_surrogate_ids(frame("value int", (5,)), frame("id bigint"), "id"), (5, 1)
    )
    assert_rows_equal(
        with_surrogate_ids(frame("value int"), frame("id bigint", (1,)), "id")
    )
