"""Tests for audit logging and data mart publishing."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true

from lakeferry.plans.audit.error_log import append_errors
from lakeferry.plans.marts.publishing import Publisher, read_table_list
from lakeferry.sources.dated import read_date_partitions
from tests.comparing import assert_rows_equal

EVENING = datetime(2024, 6, 29, 22)


def test_late_errors_are_appended_after_existing_log_lines(frame, store):
    schema_ddl = "event_id bigint, run_id string, event_type string, event_time timestamp_ntz, payload string"
    first_error = (1, "r", "error", EVENING, "first")
    late_error = (2, "r", "error", datetime(2024, 6, 1), None)
    append_errors(store, frame(schema_ddl, first_error))
    log_df = append_errors(store, frame(schema_ddl, first_error, late_error))
    assert_rows_equal(
        log_df.select("line_no", "log_message"), (1, "[ERROR]: first"), (2, "[ERROR]: ")
    )


@pytest.mark.parametrize("dated", [False, True])
def test_failed_write_preserves_previous_mart(spark, frame, root, dated):
    publisher = Publisher(spark, root, EVENING)
    df = spark.range(4, numPartitions=2)
    previous_df = publisher.publish("M", lambda: df, dated)
    with pytest.raises(Exception, match="lost"):
        publisher.publish(
            "M", lambda: df.filter(assert_true(df.id < 3, "lost").isNull()), dated
        )
    assert_rows_equal(previous_df, (0,), (1,), (2,), (3,))


def test_dated_mart_preserves_other_date_partitions(spark, frame, root):
    for day, value in ((29, 1), (30, 2), (30, 3)):
        df = frame("n int", (value,))
        Publisher(spark, root, datetime(2024, 6, day)).publish(
            "M", df.distinct, dated=True
        )
    assert_rows_equal(
        read_date_partitions(spark, f"{root}/M.PARQUET"),
        (1, date(2024, 6, 29)),
        (3, date(2024, 6, 30)),
    )


def test_read_table_list_skips_blank_and_duplicate_lines(spark, tmp_path):
    Path(tmp_path, "tables.txt").write_bytes(b"orders\r\n\n nation \norders")
    assert read_table_list(spark, f"{tmp_path}/tables.txt") == ["orders", "nation"]
