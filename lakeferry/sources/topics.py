"""Message topics backed by Kafka, or by a folder when there is no broker. Both return the same schema."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    monotonically_increasing_id,
)

from lakeferry.functions.values import timestamp
from lakeferry.sources.formats import write_dataset
from lakeferry.sources.storage import Folder, escape_glob
from lakeferry.workspace import create_report_df

MESSAGE_SCHEMA = "topic string, partition_no int, msg_offset bigint, sent_at timestamp_ntz, msg_key string, msg_value string"


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages_df: DataFrame, sent_at: datetime) -> None:
        """Publish `msg_key` and `msg_value` rows at least once. The broker sets the timestamp; `sent_at` is unused."""
        records_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records_df.write.format("kafka").options(
            topic=self.name, **self._options
        ).save()

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all retained messages, or only those sent at or after `since`."""
        reader = self.spark.read.format("kafka").options(
            subscribe=self.name, **self._options
        )
        if since:
            since_ms = int(since.replace(tzinfo=UTC).timestamp() * 1000)
            reader = reader.options(
                startingTimestamp=since_ms, startingOffsetsByTimestampStrategy="latest"
            )
        return parse_kafka_records(reader.load())

    def stream(self, batch_limit: int) -> DataFrame:
        """Stream from the earliest offset, with at most `batch_limit` messages per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name, **self._options
        )
        return parse_kafka_records(
            reader.options(
                startingOffsets="earliest", maxOffsetsPerTrigger=batch_limit
            ).load()
        )


class FolderTopic:
    """A topic stored as Parquet files. Each `publish` call atomically adds a new partition."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, path)
        self._publications = f"{escape_glob(self._folder.path)}/[0-9]*"

    def publish(self, messages_df: DataFrame, sent_at: datetime) -> None:
        """Publish `msg_key` and `msg_value` rows as a new partition."""
        partition_no = self._published()
        records_df = messages_df.select(
            lit(self.name).alias("topic"),
            lit(partition_no).alias("partition_no"),
            monotonically_increasing_id().alias("msg_offset"),
            timestamp(sent_at).alias("sent_at"),
            "msg_key",
            "msg_value",
        )
        with self._folder.draft() as temp_name:
            write_dataset(records_df, self._folder / temp_name)
            self._folder.rename(temp_name, f"{partition_no:09d}")

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all messages, or only those sent at or after `since`."""
        if not self._published():
            return create_report_df(self.spark, [], MESSAGE_SCHEMA)
        messages_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._publications)
        return (
            messages_df.filter(col("sent_at") >= timestamp(since))
            if since
            else messages_df
        )

    def stream(self, batch_limit: int) -> DataFrame:
        """Stream from the beginning, with at most `batch_limit` files per micro-batch."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFilesPerTrigger", batch_limit
        )
        return reader.parquet(self._publications)

    def _published(self) -> int:
        return sum(name.isdigit() for name in self._folder.names())


Topic = KafkaTopic | FolderTopic


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to `MESSAGE_SCHEMA`, with timestamps in UTC."""
    local_timestamp = col("timestamp").cast("timestamp_ntz")
    return records_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        convert_timezone(None, lit("UTC"), local_timestamp).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
