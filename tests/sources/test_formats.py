"""Tests for file-based datasets. The edge-case and malformed strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lakeferry.sources.dated import read_date_partitions, overwrite_date_partition
from lakeferry.sources.formats import CSV, DELIMITED, read_dataset, write_dataset
from lakeferry.workspace import scratch_path
from tests.awkward import EDGE_CASE_STRINGS
from tests.comparing import assert_rows_equal

EDGE_CASE_TEXT = st.none() | st.text(
    st.sampled_from('"\\\r\n\x01\x00 ,#N') | st.characters(codec="utf-8"), max_size=6
)


@pytest.mark.parametrize("data_format", [DELIMITED, CSV])
def test_edge_case_strings_round_trip_in_any_column(frame, root, data_format):
    rows = [*product([None, *EDGE_CASE_STRINGS], repeat=2), ("long\n" * 300_000, None)]
    assert_rows_equal(
        write_dataset(
            frame("a string, b string", *rows), f"{root}/#[a] *", data_format
        ),
        *rows,
    )


@given(
    rows=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=40, max_size=80)
)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
def test_arbitrary_strings_round_trip(spark, frame, rows):
    assert_rows_equal(
        write_dataset(
            frame("a string, b string", *rows), scratch_path(spark, "text"), DELIMITED
        ),
        *rows,
    )


def test_single_column_dataset_preserves_nulls(frame, root):
    rows = list(zip([None, *EDGE_CASE_STRINGS, r"\\N", "N", None]))
    assert_rows_equal(write_dataset(frame("a string", *rows), root, DELIMITED), *rows)
    assert_rows_equal(
        write_dataset(frame("n int", (None,), (1,)), root, CSV), (None,), (1,)
    )


def test_typed_values_round_trip_without_precision_loss(frame, root):
    rows = [
        (
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            date(1, 1, 1),
            Decimal("9" * 28 + "." + "9" * 10),
            0.1 + 0.2,
            True,
        ),
        (datetime(1, 1, 1), date(1582, 10, 10), Decimal("0E-10"), float("-inf"), False),
        (None,) * 5,
    ]
    typed_df = frame(
        "t timestamp_ntz, d date, n decimal(38,10), x double, b boolean", *rows
    )
    assert_rows_equal(write_dataset(typed_df, root, DELIMITED), *rows)


def test_binary_values_round_trip(frame, root):
    rows = [(1, b"\x00\xff\n"), (2, b""), (3, None)]
    assert_rows_equal(
        write_dataset(frame("id int, data binary", *rows), root, DELIMITED), *rows
    )


@pytest.mark.parametrize("first", ["\r", "\n", "\r\n"])
def test_newline_in_first_value_is_not_treated_as_line_separator(frame, root, first):
    rows = [(first, "a\r\nb"), ("c", "\r")]
    assert_rows_equal(
        write_dataset(frame("a string, b string", *rows).coalesce(1), root, DELIMITED),
        *rows,
    )


@pytest.mark.parametrize(("one_per_line", "tasks"), [(False, 1), (True, 3)])
def test_reads_external_csv_with_crlf_line_endings(
    spark, configure, tmp_path, one_per_line, tasks
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    Path(tmp_path, "export.csv").write_bytes(b"a,n\r\n" + b'"x,",1\r\n' * 100)
    df = read_dataset(spark, str(tmp_path), CSV, "a string, n int", one_per_line)
    assert_rows_equal(df, *[("x,", 1)] * 100)
    assert df.select(spark_partition_id()).distinct().count() == tasks


def test_read_fails_when_header_does_not_match_schema(spark, frame, root):
    write_dataset(frame("a int, b int", (1, 2)), root, DELIMITED)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_dataset(spark, root, DELIMITED, "b int, a int").collect()


def test_write_refuses_to_overwrite_non_dataset_directory(frame, tmp_path):
    Path(tmp_path, "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_dataset(frame("a int", (1,)), str(tmp_path))
    assert Path(tmp_path, "notes.txt").read_text() == "keep"


def test_overwrite_date_partition_leaves_other_partitions_unchanged(spark, frame, root):
    days = [date(2024, 6, day) for day in (28, 29, 30)]
    for day in days:
        overwrite_date_partition(frame("a int", (1,)), root, day)
    overwrite_date_partition(frame("a int", (2,)), root, days[1])
    overwrite_date_partition(frame("a int"), root, days[2])
    assert_rows_equal(read_date_partitions(spark, root), (1, days[0]), (2, days[1]))
