"""Exchange jobs that run on the `lake_files` and `topic_messages` tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.plans.exchange.export import export_outboxes
from lakeferry.plans.exchange.manifests import (
    MANIFEST_FIELDS,
    OUTGOING_TOPIC,
    check_deliveries,
    decode_messages,
)
from lakeferry.sources.tables import read_table
from lakeferry.sources.topics import FolderTopic
from lakeferry.workspace import scratch_path


def export_and_announce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outbox export for 30 June 2024 and return the decoded published messages with each file's size."""
    root = scratch_path(spark, "exchange")
    topic = FolderTopic(spark, f"{root}/topic", OUTGOING_TOPIC)
    exported = export_outboxes(
        read_table(spark, data_dir, "lake_files"), root, topic, datetime(2024, 6, 30)
    )
    return (
        decode_messages(topic.read())
        .join(exported.drop("msg_key"), "msg_value")
        .select(
            "site",
            "msg_key",
            "msg_value",
            *MANIFEST_FIELDS,
            col("stored_chars").alias("exported_chars"),
        )
    )


def manifest_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery status per announced file, showing resends, missing replies and missing source files."""
    return check_deliveries(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "lake_files"),
    )
