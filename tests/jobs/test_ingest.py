"""Tests for uploads, incremental loads, snapshots and mirrors."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from lakeferry.plans.ingest.lateness import find_missed_versions
from lakeferry.plans.ingest.refresh import Mirror, mirror_datasets
from lakeferry.plans.marts.publishing import overwrite_table
from lakeferry.sources.databases import scratch_database
from lakeferry.sources.formats import CSV, write_dataset
from tests.comparing import assert_rows_equal

JUNE = {day: datetime(2024, 6, day) for day in range(1, 10)}


def stop(written) -> None:
    raise ConnectionError("stopped")


@pytest.fixture(scope="module")
def shop(spark, frame):
    """Create a database whose catalog lists four tables: timestamped, non-timestamped, temporary and missing."""
    database = scratch_database(spark)
    overwrite_table(
        database,
        '"s"."moves"',
        frame("id int, STAMP timestamp_ntz", *JUNE.items(), (0, None)),
    )
    overwrite_table(
        database, '"s"."names"', frame("id int, name string", (1, "a\r\nb"), (2, None))
    )
    columns = [
        ("moves", "id", 1, "integer"),
        ("moves", "STAMP", 2, "timestamp"),
        ("names", "id", 1, "integer"),
    ]
    columns += [
        ("names", "name", 2, "character varying"),
        ("tmp", "id", 1, "integer"),
        ("gone", "id", 1, "integer"),
    ]
    catalog_df = frame(
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
        "is_nullable string, character_maximum_length int, numeric_precision int, numeric_scale int, "
        "datetime_precision int",
        *(("s", *column, "NO", None, None, None, None) for column in columns),
    )
    overwrite_table(database, "INFORMATION_SCHEMA.COLUMNS", catalog_df)
    return database


def test_failed_mirror_keeps_previous_copy_and_does_not_block_others(
    spark, frame, root
):
    healthy = Mirror(f"{root}/x/y/DATA", f"{root}/local", CSV)
    failing = Mirror(f"{root}/x/z/DATA", f"{root}/local")
    for mirror in (healthy, failing):
        write_dataset(
            frame("a string, b string", ("old", "")),
            mirror.source_path,
            mirror.data_format,
        )
    mirror_datasets(spark, [healthy, failing])
    write_dataset(frame("a string, b string", ("007", None)), healthy.source_path, CSV)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        mirror_datasets(
            spark, [replace(failing, source_path=f"{root}/elsewhere/z/DATA"), healthy]
        )
    assert_rows_equal(
        healthy.read(spark).union(failing.read(spark)), ("007", None), ("old", "")
    )
    assert list(Path(root, "local/y/DATA").rglob("*.csv"))
    with pytest.raises(ValueError, match="same place"):
        mirror_datasets(
            spark, [replace(mirror, kept_segments=1) for mirror in (healthy, failing)]
        )


def test_versions_committed_after_midnight_cutoff_are_missed(frame):
    noon = JUNE[1].replace(hour=12)
    just_after_cutoff = JUNE[2].replace(microsecond=1)
    on_time = [
        (1, JUNE[2], noon),
        (2, JUNE[2], JUNE[1]),
        (4, JUNE[5], JUNE[5]),
        (5, JUNE[1], JUNE[1]),
    ]
    missed = [
        (3, just_after_cutoff, noon),
        (3, just_after_cutoff, noon),
        (4, JUNE[4], noon),
        (5, JUNE[2], None),
        (5, JUNE[3], noon),
    ]
    assert_rows_equal(
        find_missed_versions(
            frame(
                "id bigint, committed_at timestamp_ntz, stamp timestamp_ntz",
                *on_time,
                *missed,
            )
        ),
        (3, just_after_cutoff, noon, "late", 1, False),
        (4, JUNE[4], noon, "late", 2, True),
        (5, JUNE[2], None, "no_stamp", None, False),
        (5, JUNE[3], noon, "late", 1, False),
    )
