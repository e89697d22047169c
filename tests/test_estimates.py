"""Tests for approximate and predictive queries, validated against exact results and holdout data."""

import json
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from math import isfinite

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, struct

from lakeferry.operators.profiling import compute_balanced_id_ranges, profile_columns
from lakeferry.plans.audit.sql import COPY_RESULTS_PARSE
from lakeferry.plans.ingest.queries import column_profile_approx, extract_split_bounds
from lakeferry.plans.planning.queries import promo_response_model
from lakeferry.plans.planning.response import (
    TEST_ERROR_TABLE,
    ResponseModel,
    train_and_score,
)
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.tables import read_table
from tests.comparing import assert_rows_equal, collect_row_counts

EXAMPLE_SCHEMA = "mechanic string, discount_pct decimal(5,2), actual_ratio double"
SKEWED_IDS = [i**3 for i in range(100_000)]


def assert_balanced_ranges(ranges: list, ids: list[int]) -> None:
    ids, ranges, lower_id = sorted(ids), sorted(ranges), None
    for range_no, row in enumerate(ranges, start=1):
        quantile = range_no / len(ranges)
        assert (row.range_no, row.lower_id) == (range_no, lower_id)
        assert row.upper_id in ids
        assert bisect_left(ids, row.upper_id) <= (quantile + 0.005) * len(ids) + 1
        assert bisect_right(ids, row.upper_id) >= (quantile - 0.005) * len(ids) - 1
        assert sum(
            id_range.row_count for id_range in ranges[:range_no]
        ) == bisect_right(ids, row.upper_id)
        lower_id = row.upper_id
    assert lower_id == ids[-1]


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, awkward_dir
):
    table = pq.read_table(f"{awkward_dir}/operation_log.parquet")
    profile = {
        row.column_name: row
        for row in column_profile_approx(spark, awkward_dir).collect()
    }
    assert list(profile) == table.column_names
    for name, row in profile.items():
        assert (row.row_count, row.null_count) == (
            table.num_rows,
            table[name].null_count,
        )
        assert row.approx_distinct == pytest.approx(
            len(table[name].drop_null().unique()), rel=0.05, abs=2
        )


def test_profile_handles_all_null_and_empty_input(frame):
    assert_rows_equal(
        profile_columns(frame("`a.b` string", (None,), (None,))), ("a.b", 2, 2, 0)
    )
    assert_rows_equal(profile_columns(frame("a string")), ("a", 0, 0, 0))


def test_split_bounds_are_balanced(spark, awkward_dir):
    ranges = extract_split_bounds(spark, awkward_dir).collect()
    assert len(ranges) == 16
    assert_balanced_ranges(
        ranges, pq.read_table(f"{awkward_dir}/operation_log.parquet")["id"].to_pylist()
    )


@pytest.mark.parametrize(
    "ids",
    [[7], [2**62 + i for i in range(500)], [*range(100), *[50] * 400], SKEWED_IDS],
)
def test_split_bounds_handle_single_large_duplicate_and_skewed_ids(frame, ids):
    assert_balanced_ranges(
        compute_balanced_id_ranges(frame("id bigint", *zip(ids)), "id", 8).collect(),
        ids,
    )


def test_split_bounds_handle_empty_input(frame):
    assert_rows_equal(
        compute_balanced_id_ranges(frame("id bigint"), "id", 2),
        (1, None, None, 0),
        (2, None, None, 0),
    )


def test_response_model_is_no_worse_than_baseline_on_holdout(spark, awkward_dir):
    offers_df = read_table(spark, awkward_dir, "promos").select(
        "promo_id", struct("mechanic", "discount_pct").cast("string").alias("offer")
    )
    scored_pdf = (
        promo_response_model(spark, awkward_dir).join(offers_df, "promo_id").toPandas()
    )
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    offer_means = test.offer.map(train.groupby("offer").actual_ratio.mean()).fillna(
        train.actual_ratio.mean()
    )
    assert len(train) >= 200 and len(test) >= 100
    assert all(isfinite(ratio) and ratio >= 0 for ratio in scored_pdf.predicted_ratio)
    assert (test.predicted_ratio - test.actual_ratio).abs().mean() <= (
        offer_means - test.actual_ratio
    ).abs().mean()


def test_response_model_has_no_label_leakage_and_reports_test_error(
    spark, store, tables, root
):
    cutoff = date(2024, 5, 1)
    predictions_df = train_and_score(store, cutoff)
    lines_df = tables["promo_lines"].join(
        predictions_df.select("line_id", "split"), "line_id", "left"
    )
    perturbed_df = lines_df.withColumn(
        "actual_qty", expr("if(split = 'test', actual_qty * 9, actual_qty)")
    ).drop("split")
    perturbed_store = SnapshotStore(
        spark,
        f"{root}-other",
        {"promos": tables["promos"], "promo_lines": perturbed_df},
    )
    columns = ("line_id", "predicted_ratio")
    assert collect_row_counts(
        train_and_score(perturbed_store, cutoff), *columns
    ) == collect_row_counts(predictions_df, *columns)
    assert (
        perturbed_store.note(TEST_ERROR_TABLE)["mean_absolute_error"]
        > store.note(TEST_ERROR_TABLE)["mean_absolute_error"]
    )


def test_response_model_falls_back_for_unseen_offers(frame):
    model = ResponseModel.fit(
        frame(
            EXAMPLE_SCHEMA,
            ("a", Decimal(10), 1.0),
            ("a", Decimal(20), 2.0),
            (None, None, 6.0),
        )
    )
    offers = [
        ("a", Decimal(30)),
        ("a", Decimal(-50)),
        ("a", None),
        ("new", Decimal(10)),
        (None, Decimal(5)),
    ]
    offers_df = frame("mechanic string, discount_pct decimal(5,2)", *offers)
    predictions = {
        (row.mechanic, row.discount_pct): row.predicted_ratio
        for row in model.predict(offers_df).collect()
    }
    assert [predictions[offer] for offer in offers] == pytest.approx([3, 0, 1.5, 3, 6])
    assert collect_row_counts(
        ResponseModel.fit(frame(EXAMPLE_SCHEMA)).predict(offers_df), "predicted_ratio"
    ) == {(1.0,): len(offers)}
