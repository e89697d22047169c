"""Retention policy for the control files in maintenance folders.

Expiry is a soft delete: entries are marked as expired and published in an expiry list. Physically
deleting the listed entries is left to the storage system's lifecycle tooling.
"""

import json
import time
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    size,
    split,
    transform,
    when,
)

from lakeferry.functions.paths import MAINTENANCE_FOLDER
from lakeferry.functions.values import zero_if_null
from lakeferry.operators.joins import semi_join, anti_join
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.storage import Folder
from lakeferry.workspace import materialize

_EXPIRY_LIST_PREFIX = "EXPIRED_"


def evaluate_retention(listing: DataFrame, today: date, keep_days: int) -> DataFrame:
    """Return the age, `expired` flag and reclaimable storage for each direct child of a maintenance folder.

    Expiry depends on the entry's own modification date and cascades to all descendants, regardless of their age.
    """
    is_file = ~col("is_dir")
    entry_modified_date = when(
        col("file_path") == col("entry"), col("modified_at").cast("date")
    )
    entries = (
        _explode_maintenance_entries(listing)
        .groupBy("entry")
        .agg(
            datediff(lit(today), F.max(entry_modified_date)).alias("age_days"),
            count_if(is_file).alias("files"),
            F.sum(when(is_file, col("size_bytes"))).alias("bytes"),
        )
    )
    is_expired = col("age_days") > keep_days
    return entries.filter(isnotnull("age_days")).select(
        col("entry").alias("file_path"),
        "age_days",
        is_expired.alias("expired"),
        zero_if_null(when(is_expired, col("files"))).alias("freed_files"),
        zero_if_null(when(is_expired, col("bytes"))).alias("freed_bytes"),
    )


def expire_maintenance_entries(
    listing: DataFrame, store: SnapshotStore, today: date, keep_days: int
) -> DataFrame:
    """Commit `expired_entries` and `remaining_listing` for the whole lake, and return the retention report."""
    listing = listing.drop("body")
    report = materialize(evaluate_retention(listing, today, keep_days))
    expired_entries = report.filter("expired")
    expired_paths = semi_join(
        _explode_maintenance_entries(listing),
        expired_entries,
        {"entry": "file_path"},
        unique=True,
    )
    store.commit(
        {
            "expired_entries": expired_entries,
            "remaining_listing": anti_join(listing, expired_paths, ["file_path"]),
        }
    )
    return report


def expire_children(folder: Folder, today: date, keep_days: int) -> list[str]:
    """Write the newly expired children of a job's maintenance folder to an expiry list there, and return their names."""
    expired_names = sorted(
        name
        for name, mtime in _get_unexpired_modified_times(folder).items()
        if (today - mtime.date()).days > keep_days
    )
    if expired_names:
        folder.create_text(
            f"{_EXPIRY_LIST_PREFIX}{time.time_ns()}.json", json.dumps(expired_names)
        )
    return expired_names


def list_unexpired_children(folder: Folder) -> list[str]:
    """Return the children that are not in any expiry list or were modified after they expired."""
    return sorted(_get_unexpired_modified_times(folder))


def _get_unexpired_modified_times(folder: Folder) -> dict[str, datetime]:
    mtimes = folder.modification_times()
    expiry_files = sorted(
        name for name in mtimes if name.startswith(_EXPIRY_LIST_PREFIX)
    )
    expired_at = {
        name: mtimes[expiry_file]
        for expiry_file in expiry_files
        for name in (expiry_file, *json.loads(folder.read_text(expiry_file)))
    }
    return {
        name: mtime
        for name, mtime in mtimes.items()
        if name not in expired_at or mtime > expired_at[name]
    }


def _explode_maintenance_entries(listing: DataFrame) -> DataFrame:
    """Return one row per path and maintenance `entry` at or above it, since maintenance folders can be nested."""
    segments = col("segments")
    entry_paths = transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda segment, index: when(
            segment == MAINTENANCE_FOLDER,
            array_join(F.slice(segments, 1, index + 2), "/"),
        ),
    )
    return (
        listing.filter(col("file_path").contains(f"{MAINTENANCE_FOLDER}/"))
        .withColumn("segments", split("file_path", "/"))
        .withColumn("entry", explode(array_compact(entry_paths)))
    )
