"""Run the streaming jobs on a table folder, replaying each input in three batches with a stop and a restart."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeferry.plans.exchange.manifests import INCOMING_TOPIC, OUTGOING_TOPIC
from lakeferry.sources.snapshots import scratch_store
from lakeferry.sources.tables import read_table
from lakeferry.streaming.baselines import BaselineUpsert
from lakeferry.streaming.manifests import ManifestConsumer, ReplyMatcher
from lakeferry.streaming.operations import CurrentOperations, HourlyControlCounts
from lakeferry.streaming.replay import replay
from lakeferry.streaming.runs import RunStatusBoard

_log = logging.getLogger(__name__)


def manifest_stream_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, decoded messages, logging the size of each batch."""

    def log_batch(messages_df: DataFrame, batch_id: int) -> None:
        _log.info("batch %d brought %d new messages", batch_id, messages_df.count())

    return replay(
        ManifestConsumer(scratch_store(spark), log_batch),
        read_table(spark, data_dir, "topic_messages"),
    )


def stream_manifest_reply_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outgoing manifests joined to the replies that followed within six hours."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    topic_dfs = (
        messages_df.filter(messages_df.topic == topic)
        for topic in (OUTGOING_TOPIC, INCOMING_TOPIC)
    )
    return replay(ReplyMatcher(scratch_store(spark)), *topic_dfs)


def stream_baseline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baselines after upserting the entire inbound feed."""
    job = BaselineUpsert(scratch_store(spark))
    job.seed(read_table(spark, data_dir, "baselines"))
    return replay(job, read_table(spark, data_dir, "baseline_feed"))


def stream_operation_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each non-deleted operation."""
    return replay(
        CurrentOperations(scratch_store(spark)),
        read_table(spark, data_dir, "operation_log"),
    )


def stream_hourly_control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly control counts for the operation log."""
    return replay(
        HourlyControlCounts(scratch_store(spark)),
        read_table(spark, data_dir, "operation_log"),
    )


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run status board after processing all audit events."""
    return replay(
        RunStatusBoard(scratch_store(spark)), read_table(spark, data_dir, "run_events")
    )
