"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeferry.streaming.batches import BatchTable, KeyedTable

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Updates `table` from streams with the DDL schema `input_columns`, with exactly-once semantics across restarts.

    Late rows are never dropped. Streaming state holds only the keys needed to deduplicate redelivered rows.
    """

    input_columns: str

    def __init__(self, table: BatchTable | KeyedTable):
        self.table = table

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. After a failure, it is retried with the same rows and batch ID."""
        self.table.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.table.read()

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint. Without a `trigger_interval`, it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.table.store.root}/_progress/{self.table.name}",
            )
            .trigger(**trigger)
            .foreachBatch(self.store_batch)
        )
        with _use_state_store_conf(self.table.store.spark):
            return writer.start()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the off-heap RocksDB state store, without overriding existing session settings.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    defaults = dict(_STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
