"""Tests for single-file sources and message topics."""

import os
from datetime import UTC, datetime
from lakeferry.sources.topics import FolderTopic, parse_kafka_records
from tests.comparing import assert_rows_equal, collect_row_counts

NOON = datetime(2024, 6, 30, 12)


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, frame, root):
    topic = FolderTopic(spark, root, "t")
    messages_df = frame("msg_key string, msg_value string", ("0", "1"), ("1", None))
    assert_rows_equal(topic.read())
    topic.publish(messages_df, NOON)
    topic.publish(messages_df, NOON)
    assert collect_row_counts(topic.read(), "msg_key", "msg_value") == {
        ("0", "1"): 2,
        ("1", None): 2,
    }
    assert len(collect_row_counts(topic.read(), "partition_no", "msg_offset")) == 4


def test_kafka_records_are_parsed_with_utc_timestamps(frame, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = frame(
        schema, (b"0", "é".encode(), "t", 2, 7, NOON.replace(tzinfo=UTC))
    )
    assert_rows_equal(parse_kafka_records(records_df), ("t", 2, 7, NOON, "0", "é"))
