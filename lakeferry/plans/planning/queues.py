"""The planning application's work queues: inbound files, copy tasks, change incidents and locks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from lakeferry.functions.values import is_active, zero_if_null, timestamp
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.merge import insert_new, update_where
from lakeferry.operators.ordering import with_row_numbers
from lakeferry.plans.audit.events import EVENT_ORDER, distinct_events, is_event
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import materialize

FILE = "file"
COPY_TASK = "copy_task"
INCIDENT = "incident"
LOCK = "lock"

AUDIT_DATE_COLUMNS = ("create_date", "process_date", "deleted_date")


def in_queue(*queue_names: str) -> Column:
    """Return a predicate matching entries in any of the given queues."""
    return col("queue_name").isin(*queue_names)


def is_open(queue_name: str) -> Column:
    """Return a predicate matching unprocessed entries in the queue, regardless of their `disabled` flag."""
    return in_queue(queue_name) & isnull("process_date")


def is_pending_file() -> Column:
    """Return a predicate matching inbound file entries that are not marked as successfully applied."""
    return in_queue(FILE) & ~col("success").eqNullSafe(1)


def rank_active_entries(entries: DataFrame) -> DataFrame:
    """Rank active entries within each queue as `place`, oldest first, and drop the audit date columns."""
    ranked = with_row_numbers(
        entries.filter(is_active()), ["queue_name"], ["create_date", "entry_id"]
    )
    return ranked.drop("disabled", *AUDIT_DATE_COLUMNS).withColumn(
        "is_first", col("place") == 1
    )


def find_pending_files(
    entries: DataFrame, events: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return files not marked as applied in either the queue or the audit log, with failed attempt and line counts."""
    attempts = (
        distinct_events(events, "queue_result", "entry_id", "success")
        .groupBy(col("entry_id").alias("file_id"))
        .agg(
            bool_or("success").alias("applied"),
            count_if(~col("success")).alias("failed_attempts"),
        )
    )
    line_counts = feed.groupBy("file_id").agg(
        count_distinct("line_no").alias("line_count")
    )
    files = entries.filter(is_pending_file()).select(
        col("entry_id").alias("file_id"),
        col("item_name").alias("file_name"),
        "create_date",
    )
    return (
        files.join(attempts, "file_id", "left")
        .filter(~col("applied").eqNullSafe(True))
        .join(line_counts, "file_id", "left")
        .select(
            *files.columns,
            *(
                zero_if_null(name).alias(name)
                for name in ("failed_attempts", "line_count")
            )
        )
    )


def record_outcomes(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update file and copy task entries from their outcome's `success` and `event_time`, flagging them as `marked`."""
    results = outcomes.select(
        "entry_id", struct("success", "event_time").alias("outcome")
    )
    should_update = in_queue(FILE, COPY_TASK) & isnotnull("outcome")
    joined = entries.join(results, "entry_id", "left").withColumn(
        "marked", should_update
    )
    assignments = {
        "success": col("outcome.success"),
        "process_date": col("outcome.event_time"),
    }
    return update_where(joined, should_update, assignments).drop("outcome")


def close_entries(
    entries: DataFrame, condition: Column, processed_at: datetime
) -> DataFrame:
    """Set `process_date` on the entries matching `condition`."""
    return update_where(entries, condition, {"process_date": timestamp(processed_at)})


def append_new_entries(store: SnapshotStore, entries: DataFrame) -> None:
    """Insert the application's new entries into the stored queues, preserving the outcomes of existing entries."""
    if "queue_entries" in store:
        store.commit(
            {"queue_entries": insert_new(store["queue_entries"], entries, ["entry_id"])}
        )


def mark_processed(
    store: SnapshotStore, events: DataFrame, run_succeeded: bool, end_time: datetime
) -> DataFrame:
    """Record each entry's latest outcome from the audit log, and close open incidents only if the run succeeded.

    Returns all stored entries, with a `marked` flag on those that were updated.
    """
    result_events = events.filter(is_event("queue_result") & isnotnull("success"))
    outcomes = latest_per_key(
        result_events.select("entry_id", "success", *EVENT_ORDER),
        ["entry_id"],
        EVENT_ORDER,
    )
    should_close = is_open(INCIDENT) & lit(run_succeeded)
    updated = record_outcomes(store["queue_entries"], outcomes).withColumn(
        "marked", col("marked") | should_close
    )
    entries = materialize(close_entries(updated, should_close, end_time))
    store.commit({"queue_entries": entries.drop("marked")})
    return entries
