"""Maintain the live status of every run from the audit event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from lakeferry.functions.values import zero_if_null
from lakeferry.plans.audit.events import EVENT_ORDER, is_event, status_from_end_event
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.streaming.batches import KeyedTable
from lakeferry.streaming.job import StreamJob
from lakeferry.workspace import materialize

STALLED = "STALLED"
EXTRACT_TIMEOUT = timedelta(minutes=240)


class RunStatusBoard(StreamJob):
    """Track each run's time range, table count, error count and status.

    A run with no end event is STALLED once it has been inactive for longer than `timeout`, measured against
    the latest event across all runs. Only errors and table names are counted, so only they need
    deduplication state.
    """

    input_columns = (
        "event_id bigint, run_id string, event_type string, event_time timestamp_ntz, "
        "schema_name string, entity_name string, success boolean"
    )

    def __init__(self, store: SnapshotStore, timeout: timedelta = EXTRACT_TIMEOUT):
        super().__init__(KeyedTable(store, "run_status", self._with_status))
        self._timeout = timeout

    def transform(self, stream: DataFrame) -> DataFrame:
        activity_df = stream.select(
            "run_id",
            col("event_time").alias("first_event_time"),
            col("event_time").alias("last_event_time"),
            when(is_event("run_end"), struct(*EVENT_ORDER, "success")).alias("end"),
        )
        is_error = is_event("error")
        is_entity = (
            is_event("entity_start")
            & isnotnull("schema_name")
            & isnotnull("entity_name")
        )
        errors_and_entities_df = stream.filter(is_error | is_entity).select(
            "run_id",
            when(is_error, col("event_id")).alias("error"),
            when(is_entity, struct("schema_name", "entity_name")).alias("entity"),
        )
        counts_df = errors_and_entities_df.dropDuplicates().select(
            "run_id",
            isnotnull("entity").cast("int").alias("entities"),
            isnotnull("error").cast("int").alias("errors"),
        )
        return activity_df.unionByName(counts_df, allowMissingColumns=True)

    def result(self) -> DataFrame:
        return self.table.read().drop("end")

    def _with_status(self, df: DataFrame) -> DataFrame:
        runs_df = materialize(_aggregate_by_run(df))
        max_event_time = runs_df.agg(F.max("last_event_time")).scalar()
        is_stalled = isnull("end") & (
            col("last_event_time") + lit(self._timeout) < max_event_time
        )
        return runs_df.withColumn(
            "status", when(is_stalled, STALLED).otherwise(status_from_end_event("end"))
        )


def _aggregate_by_run(df: DataFrame) -> DataFrame:
    return df.groupBy("run_id").agg(
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        zero_if_null(F.sum("entities")).alias("entities"),
        zero_if_null(F.sum("errors")).alias("errors"),
        F.max("end").alias("end"),
    )
