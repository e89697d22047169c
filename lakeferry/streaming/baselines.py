"""Streaming upserts from the inbound feed into the baseline table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.planning.feed import (
    ARRIVAL_ORDER_COLUMNS,
    BASELINE_KEY,
    FEED_SCHEMA,
    current_baselines,
    get_rejected_lines,
    valid_lines,
)
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.streaming.batches import BUCKETS, BatchTable, KeyedTable
from lakeferry.streaming.job import StreamJob
from lakeferry.workspace import create_report_df


class BaselineUpsert(StreamJob):
    """Upserts valid feed lines into the baseline table and quarantines invalid ones.

    Each stored row keeps the ordering columns of its source line, so the latest line wins regardless of
    processing order. Duplicate and out-of-order lines are therefore safe, and the query can be stateless.
    """

    input_columns = FEED_SCHEMA

    def __init__(self, store: SnapshotStore, buckets: int = BUCKETS):
        super().__init__(
            KeyedTable(
                store, "current_baselines", _get_latest_lines, BASELINE_KEY, buckets
            )
        )
        self.quarantine = BatchTable(store, "quarantine", lambda rows: rows.distinct())

    def seed(self, baselines_df: DataFrame) -> None:
        """Seed the table with the latest active row per key, unless it exists. Any feed line overrides a seeded row."""
        store = self.table.store
        if self.table.name not in store:
            empty_df = _to_baseline_rows(create_report_df(store.spark, [], FEED_SCHEMA))
            initial_df = current_baselines(
                baselines_df, "input_qty", "need_processing"
            ).drop("baseline_id")
            self.table.add(
                empty_df.unionByName(initial_df, allowMissingColumns=True), batch_id=-1
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(get_rejected_lines(batch_df), batch_id)
        self.table.add(_to_baseline_rows(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


def _to_baseline_rows(feed_df: DataFrame) -> DataFrame:
    return valid_lines(feed_df).select(
        *BASELINE_KEY,
        col("qty").alias("input_qty"),
        lit(1).alias("need_processing"),
        *ARRIVAL_ORDER_COLUMNS
    )


def _get_latest_lines(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, BASELINE_KEY, ARRIVAL_ORDER_COLUMNS)
