"""Tests for streaming jobs: failure recovery, state growth and late data."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeferry.plans.exchange.manifests import INCOMING_TOPIC, OUTGOING_TOPIC
from lakeferry.sources.topics import MESSAGE_SCHEMA, FolderTopic
from lakeferry.streaming.batches import BatchTable, KeyedTable
from lakeferry.streaming.manifests import (
    REPLY_WINDOW,
    ManifestConsumer,
    ReplyMatcher,
    build_sent_at_filter,
)
from lakeferry.streaming.operations import HourlyControlCounts
from lakeferry.streaming.replay import replay
from tests.comparing import assert_rows_equal


@pytest.fixture
def topic(spark, root):
    return FolderTopic(spark, f"{root}/topic", "t")


@pytest.fixture
def send(frame, topic):
    """Return a function that publishes one message with a numeric key on the given day of June 2024."""
    return lambda key, day: topic.publish(
        frame("msg_key string, msg_value string", (str(key), "{")),
        datetime(2024, 6, day),
    )


def test_batch_retried_after_write_is_stored_exactly_once(store, topic, send):
    handled = []
    failures = iter([None, OSError("partner down")])

    def handler(messages, batch_id):
        if failure := next(failures, None):
            raise failure
        handled.extend((batch_id, row.key_index) for row in messages.collect())

    for key in range(3):
        send(key, 1)
    job = ManifestConsumer(store, handler)
    with pytest.raises(StreamingQueryException, match="partner down"):
        job.start(topic.stream(batch_limit=1)).awaitTermination()
    job.start(topic.stream(batch_limit=1)).awaitTermination()
    assert handled == [(0, 0), (1, 1), (2, 2)]
    assert_rows_equal(
        job.result().select("key_index", "state"),
        (0, "other"),
        (1, "other"),
        (2, "other"),
    )


def test_late_messages_are_kept_and_state_holds_only_keys(spark, store, topic, send):
    job = ManifestConsumer(store)
    for key, day in enumerate([20, 21, 1]):
        send(key, day)
    job.start(topic.stream(batch_limit=1)).awaitTermination()
    assert_rows_equal(job.result().select("key_index"), (0,), (1,), (2,))
    state_df = spark.read.format("statestore").load(f"{store.root}/_progress/messages")
    assert state_df.schema["key"].dataType.names == [
        "topic",
        "partition_no",
        "msg_offset",
    ]


def test_keyed_table_has_one_row_per_key_and_rewrites_only_affected_buckets(
    frame, store
):
    table = KeyedTable(
        store,
        "totals",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        ["key"],
    )
    table.add(frame("key int, n bigint", *((key, 1) for key in range(40))), 0)
    folders_before = store.folders_in_use()
    for _ in range(2):
        table.add(frame("key int, n bigint", (0, 10), (0, 100)), 1)
    assert_rows_equal(store["totals"], (0, 111), *((key, 1) for key in range(1, 40)))
    assert len(folders_before - store.folders_in_use()) == 1 < len(folders_before)


def test_compaction_does_not_double_count_replayed_batches(frame, store):
    table = BatchTable(
        store, "total", lambda df: df.agg(F.sum("n").alias("n")), fan_in=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.add(frame("n bigint", (10**batch_id,)), batch_id)
    assert_rows_equal(table.read(), (11111,))
    assert len(store.parts("total")) == 2


def test_replay_handles_empty_input(frame, store):
    assert_rows_equal(
        replay(
            HourlyControlCounts(store),
            frame(HourlyControlCounts.input_columns),
            batches_per_start=(1,),
        )
    )


def test_replies_are_matched_once_regardless_of_arrival_order(
    spark, frame, store, root
):
    noon = datetime(2024, 6, 20, 12)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    job = ReplyMatcher(store)

    def publish_and_process(*messages: tuple) -> None:
        rows = [
            (topic_name, 0, offset, noon + delay, None, f'{{"Filename":"{name}"}}')
            for topic_name, offset, delay, name in messages
        ]
        frame(MESSAGE_SCHEMA, *rows).coalesce(1).write.parquet(
            f"{root}-messages", mode="append"
        )
        streams = [
            spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{root}-messages")
            for _ in range(2)
        ]
        job.start(*streams).awaitTermination()

    publish_and_process(
        (INCOMING_TOPIC, 1, 6 * hour, "a"),
        (INCOMING_TOPIC, 2, 6 * hour + microsecond, "a"),
        (OUTGOING_TOPIC, 1, -400 * hour, "b"),
    )
    publish_and_process(
        (OUTGOING_TOPIC, 2, 0 * hour, "a"),
        (INCOMING_TOPIC, 3, -microsecond, "a"),
        (INCOMING_TOPIC, 4, -399 * hour, "b"),
    )
    publish_and_process(
        (INCOMING_TOPIC, 1, 6 * hour, "a"),
        (INCOMING_TOPIC, 5, 0 * hour, "a"),
        (INCOMING_TOPIC, 6, hour, "A"),
    )
    assert_rows_equal(
        job.result().select("filename", "out_offset", "in_offset"),
        ("a", 2, 1),
        ("a", 2, 5),
        ("b", 1, 4),
    )


@pytest.mark.parametrize(
    ("arrived", "read"), [([2, 29, 30, None], [2, 29, 30]), ([None], []), ([], [])]
)
def test_late_message_does_not_widen_history_scan(frame, arrived, read):
    def make_sent_at_df(days):
        return frame(
            "sent_at timestamp_ntz",
            *((day and datetime(2024, 6, day),) for day in days),
        )

    filtered_df = make_sent_at_df(range(1, 31)).filter(
        build_sent_at_filter(make_sent_at_df(arrived), REPLY_WINDOW)
    )
    assert_rows_equal(filtered_df.select(F.day("sent_at")), *zip(read))
