"""Streaming jobs for the operation log's row versions. A version is identified by `id` and `committed_at`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
)

from lakeferry.functions.text import strip_newlines
from lakeferry.functions.values import zero_if_null, seconds_between, timestamp
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.streaming.batches import BUCKETS, KeyedTable
from lakeferry.streaming.job import StreamJob

VERSION_SCHEMA = "id bigint, committed_at timestamp_ntz, stamp timestamp_ntz, removedate timestamp_ntz"
LATENESS_THRESHOLD = timedelta(hours=1)

_VERSION_KEY = ["id", "committed_at"]
_STATE_COLUMNS = (
    "committed_at",
    "stamp",
    "enterpriseid",
    "stat_id",
    "ext_status",
    "removedate",
)
_COUNT_COLUMNS = ("received_rows", "versions", "deletions", "late_versions")


class CurrentOperations(StreamJob):
    """Maintains the latest version and the version count of each operation.

    Deletions are stored as tombstones so that a late-arriving older version can't restore the row.
    """

    input_columns = (
        f"{VERSION_SCHEMA}, enterpriseid bigint, stat_id int, ext_status string"
    )

    def __init__(self, store: SnapshotStore, buckets: int = BUCKETS):
        super().__init__(
            KeyedTable(
                store, "current_operations", _get_latest_versions, ["id"], buckets
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions_df = stream_df.select("id", *_STATE_COLUMNS).dropDuplicates(
            _VERSION_KEY
        )
        return versions_df.withColumns(
            {"ext_status": strip_newlines("ext_status"), "versions": lit(1)}
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(isnull("removedate")).drop("removedate")


class HourlyControlCounts(StreamJob):
    """Counts received rows, versions, deletions and late versions per clock hour of `stamp`.

    Each batch increments the stored counts, so a late row updates its hour no matter how old it is.
    """

    input_columns = VERSION_SCHEMA

    def __init__(self, store: SnapshotStore, buckets: int = BUCKETS):
        super().__init__(
            KeyedTable(
                store, "hourly_counts", _sum_hourly_counts, ["hour_start"], buckets
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.filter(isnotnull("stamp")).select(
            "id", "committed_at", "stamp", "removedate"
        )
        received_df = df.select("stamp", lit(1).alias("received_rows"))
        versions_df = df.dropDuplicates(_VERSION_KEY).select(
            "stamp",
            lit(1).alias("versions"),
            isnotnull("removedate").cast("int").alias("deletions"),
            (col("committed_at") > col("stamp") + lit(LATENESS_THRESHOLD))
            .cast("int")
            .alias("late_versions"),
        )
        # Avoid date_trunc, which would convert through the session time zone.
        origin = timestamp(datetime.min)
        hour_start = origin + make_dt_interval(
            hours=floor(seconds_between(origin, "stamp") / 3600).cast("int")
        )
        return received_df.unionByName(versions_df, allowMissingColumns=True).select(
            hour_start.alias("hour_start"), *_COUNT_COLUMNS
        )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    latest = max_by(struct(*_STATE_COLUMNS), "committed_at").alias("latest")
    return (
        rows.groupBy("id")
        .agg(latest, F.sum("versions").alias("versions"))
        .select("id", "latest.*", "versions")
    )


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )
