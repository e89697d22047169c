"""Streaming jobs for manifest messages from `KafkaTopic.stream` or `FolderTopic.stream`."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2

from lakeferry.functions.values import seconds_between, timestamp
from lakeferry.plans.exchange.manifests import (
    INCOMING_TOPIC,
    MESSAGE_ID_COLUMNS,
    OUTGOING_TOPIC,
    decode_messages,
    extract_manifests,
    join_replies,
)
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.topics import MESSAGE_SCHEMA
from lakeferry.streaming.batches import BatchTable
from lakeferry.streaming.job import StreamJob

REPLY_WINDOW = timedelta(hours=6)


class ManifestConsumer(StreamJob):
    """Deduplicates, decodes and stores messages, then passes each batch of new ones to `handler`.

    After a failure, the handler may receive a batch again with the same batch ID.
    """

    input_columns = MESSAGE_SCHEMA

    def __init__(
        self,
        store: SnapshotStore,
        handler: Callable[[DataFrame, int], object] | None = None,
    ):
        super().__init__(BatchTable(store, "messages"))
        self._handler = handler

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_messages(stream_df.dropDuplicates(list(MESSAGE_ID_COLUMNS))).drop(
            "msg_key", "msg_value"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.table.add(batch_df, batch_id)
        if self._handler:
            self._handler(stored_df, batch_id)


class ReplyMatcher(StreamJob):
    """Joins outgoing manifests to the replies that follow within `reply_window`, regardless of arrival order.

    A stream-stream join would have to either drop late messages or scan unbounded state, and would send
    all messages with the same file name to one task. Instead, past manifests are kept in a stored table,
    and each batch reads only the time ranges it needs.
    """

    input_columns = MESSAGE_SCHEMA

    def __init__(self, store: SnapshotStore, reply_window: timedelta = REPLY_WINDOW):
        super().__init__(BatchTable(store, "reply_pairs"))
        self._manifests = BatchTable(store, "manifests")
        self._within = reply_window

    def transform(self, outgoing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        manifests_df = extract_manifests(outgoing_df, OUTGOING_TOPIC).union(
            extract_manifests(incoming_df, INCOMING_TOPIC)
        )
        return manifests_df.drop("src_path").dropDuplicates(list(MESSAGE_ID_COLUMNS))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's manifests and matches. Each pair is written by the batch that completes it."""
        new_df = self._manifests.add(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        candidates_df = self._manifests.read().filter(
            build_sent_at_filter(new_df, self._within)
        )
        is_outgoing = col("topic") == OUTGOING_TOPIC
        is_incoming = col("topic") == INCOMING_TOPIC
        previous_df = candidates_df.filter(col("batch_id") < batch_id)
        new_manifest_pairs_df = join_replies(
            new_df.filter(is_outgoing), candidates_df.filter(is_incoming), self._within
        )
        new_reply_pairs_df = join_replies(
            previous_df.filter(is_outgoing), new_df.filter(is_incoming), self._within
        )
        self.table.add(new_manifest_pairs_df.union(new_reply_pairs_df), batch_id)


def build_sent_at_filter(messages_df: DataFrame, window: timedelta) -> Column:
    """Build a pushdown predicate that covers every `sent_at` within `window` of any given message.

    Messages are bucketed by log2 of their age, which yields at most a few dozen time ranges. A late message
    therefore adds only the range around it, rather than everything sent since.
    """
    sent_at_df = messages_df.select("sent_at").dropna()
    max_sent_at = sent_at_df.agg(F.max("sent_at")).scalar()
    age_df = sent_at_df.withColumn(
        "age", seconds_between("sent_at", max_sent_at) / window.total_seconds()
    )
    time_ranges = (
        age_df.groupBy(floor(log2(col("age") + 1)))
        .agg(F.min("sent_at"), F.max("sent_at"))
        .collect()
    )
    margin = lit(window)
    predicates = (
        col("sent_at").between(timestamp(start) - margin, timestamp(end) + margin)
        for _, start, end in time_ranges
    )
    return reduce(or_, predicates, lit(False))
