"""Encode, decode and match manifest messages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from lakeferry.functions.parsing import (
    with_pushdown_barrier,
    json_object,
    json_string,
    parse_unsigned_int,
)
from lakeferry.functions.values import zero_if_null, seconds_between, timestamp
from lakeferry.operators.joins import with_match_flag, lookup_join
from lakeferry.operators.latest import first_by
from lakeferry.workspace import materialize

OUTGOING_TOPIC = "manifest_out"
INCOMING_TOPIC = "manifest_in"
MESSAGE_ID_COLUMNS = ("topic", "partition_no", "msg_offset")
# Maps each decoded manifest column to its JSON field name.
MANIFEST_FIELDS = {"filename": "Filename", "src_path": "SrcPath", "dst_path": "DstPath"}


def encode_manifest() -> Column:
    """Serialize `filename`, `src_path` and `dst_path` as a JSON message value."""
    return to_json(
        struct(
            *(
                col(column).alias(json_key)
                for column, json_key in MANIFEST_FIELDS.items()
            )
        )
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `key_index`, `state` (manifest, tombstone or other) and the manifest fields. Never fails on bad input."""
    parsed = messages.withColumn(
        "_value",
        with_pushdown_barrier(json_object("msg_value", list(MANIFEST_FIELDS.values()))),
    )
    fields = {
        column: json_string(col("_value")[json_key])
        for column, json_key in MANIFEST_FIELDS.items()
    }
    is_manifest = isnotnull("filename")
    return parsed.withColumns(fields).select(
        *messages.columns,
        parse_unsigned_int("msg_key", max_digits=9).cast("int").alias("key_index"),
        when(isnull("msg_value"), "tombstone")
        .when(is_manifest, "manifest")
        .otherwise("other")
        .alias("state"),
        *(when(is_manifest, col(column)).alias(column) for column in MANIFEST_FIELDS),
    )


def extract_manifests(messages: DataFrame, topic: str) -> DataFrame:
    """Return a topic's manifests with their IDs, `sent_at`, `filename` and `src_path`, including redeliveries."""
    decoded = decode_messages(messages.filter(col("topic") == topic))
    return decoded.filter(isnotnull("filename")).select(
        *MESSAGE_ID_COLUMNS, "sent_at", "filename", "src_path"
    )


def check_deliveries(messages: DataFrame, listing: DataFrame) -> DataFrame:
    """Report each announced file's manifest count, whether it exists in the lake, and replies since it was first sent."""
    outgoing_stats = materialize(
        extract_manifests(messages, OUTGOING_TOPIC)
        .distinct()
        .groupBy("filename")
        .agg(
            count("*").alias("announcements"),
            F.min("sent_at").alias("first_sent_at"),
            first_by("src_path", ["sent_at", "partition_no", "msg_offset"]).alias(
                "src_path"
            ),
        )
    )
    incoming = extract_manifests(messages, INCOMING_TOPIC).drop("src_path").distinct()
    reply_stats = (
        lookup_join(
            incoming,
            outgoing_stats.select("filename", "first_sent_at"),
            ["filename"],
            "inner",
        )
        .filter(col("sent_at") >= col("first_sent_at"))
        .groupBy("filename")
        .agg(count("*").alias("replies"), F.min("sent_at").alias("first_reply_at"))
    )
    delivery_stats = outgoing_stats.join(reply_stats, "filename", "left")
    files = listing.filter(~col("is_dir"))
    return with_match_flag(
        delivery_stats, files, {"src_path": "file_path"}, "source_exists", unique=True
    ).select(
        *outgoing_stats.columns,
        "source_exists",
        zero_if_null("replies").alias("replies"),
        "first_reply_at",
    )


def join_replies(
    outgoing: DataFrame, incoming: DataFrame, within: timedelta
) -> DataFrame:
    """Join each outgoing manifest to every reply for the same file sent up to `within` after it.

    This is a bucketed range join: timestamps are grouped into buckets of length `within`, and a manifest is only
    compared with replies in its own bucket and the next. This avoids a join explosion on frequently reused file names.
    """
    time_bucket = floor(
        seconds_between(timestamp(datetime.min), "sent_at") / within.total_seconds()
    )
    sent = outgoing.select(
        col("partition_no").alias("out_partition"),
        col("msg_offset").alias("out_offset"),
        "filename",
        "sent_at",
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    replies = incoming.select(
        col("partition_no").alias("in_partition"),
        col("msg_offset").alias("in_offset"),
        "filename",
        col("sent_at").alias("replied_at"),
        time_bucket.alias("slot"),
    )
    return (
        lookup_join(sent, replies, ["filename", "slot"], "inner")
        .filter(col("replied_at").between(col("sent_at"), col("sent_at") + lit(within)))
        .select(
            "out_partition",
            "out_offset",
            "in_partition",
            "in_offset",
            "filename",
            "sent_at",
            "replied_at",
        )
    )
