"""Export site outbox files to the exchange store and notify the partner."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from lakeferry.functions.paths import LAKE_ROOT, file_name, parent_dir
from lakeferry.operators.joins import anti_join
from lakeferry.operators.ordering import with_row_numbers
from lakeferry.plans.exchange.manifests import encode_manifest
from lakeferry.plans.lake.layout import list_site_files
from lakeferry.sources.files import content_column, store_files
from lakeferry.sources.topics import Topic

PARTNER_INBOX = "exchange/in"


def export_outboxes(
    listing: DataFrame,
    store_root: str,
    topic: Topic,
    run_time: datetime,
    lake_root: str = LAKE_ROOT,
) -> DataFrame:
    """Copy each outbox file to `exchange/in/<site>/<yyyyMMdd>_<name>`, then publish its manifest.

    Files are copied byte for byte. The message key is the file's zero-based index within its site, ordered by name.
    The message value holds the stored file name; a file whose new name would be too long is flagged as `renamed`.
    Messages already published to the topic that day are skipped. Returns each file's `site`, `msg_key`,
    `msg_value`, `stored_path`, `renamed` and `stored_chars`.
    """
    content = content_column(listing)
    outbox_files = list_site_files(listing, "outbox", lake_root).select(
        "site",
        concat(lit(f"{run_time:%Y%m%d}_"), "file_name").alias("dated_name"),
        col("file_path").alias("src_path"),
        content,
    )
    stored_files = store_files(
        outbox_files, f"{store_root}/{PARTNER_INBOX}", ["site", "dated_name"], content
    ).withColumns(
        {
            "filename": file_name("stored_path"),
            "dst_path": concat(
                lit(f"{PARTNER_INBOX}/"), parent_dir("stored_path"), lit("/")
            ),
        }
    )
    messages = with_row_numbers(stored_files, ["site"], ["dated_name"]).select(
        "site",
        (col("place") - 1).cast("string").alias("msg_key"),
        encode_manifest().alias("msg_value"),
        "stored_path",
        "renamed",
        "stored_chars",
    )
    already_published = topic.read(since=datetime.combine(run_time.date(), time()))
    topic.publish(anti_join(messages, already_published, ["msg_value"]), run_time)
    return messages
