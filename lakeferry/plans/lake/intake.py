"""Collect the files that partners deliver to the landing folders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, replace

from lakeferry.functions.paths import LAKE_ROOT, file_stem
from lakeferry.functions.values import timestamp
from lakeferry.operators.joins import anti_join
from lakeferry.plans.lake.layout import CSV_EXTENSION, is_csv, list_site_files
from lakeferry.sources.files import content_column, store_files
from lakeferry.sources.snapshots import SnapshotStore

LEDGER_TABLE = "file_ledger"
LANDED_FILE_SUFFIX = ".dat"


def collect_inbound_files(
    listing: DataFrame,
    store: SnapshotStore,
    run_time: datetime,
    handler_id: str,
    lake_root: str = LAKE_ROOT,
) -> DataFrame:
    """Copy and register inbound CSV files that are not yet in the ledger, and return the full ledger.

    Each file is copied to `landed/<site>/<original name>/<timestamped name>` under the store root, so files with
    the same timestamped name do not collide. A file is registered only after it has been copied. A known name with
    a different modification time counts as a new delivery. The ledger's `stored_path` points to the copy, even if
    the name was too long and the file was `renamed`; `success` stays null until a job has loaded the file.
    """
    inbound = list_site_files(listing, "landing", lake_root).filter(is_csv())
    if LEDGER_TABLE in store:
        inbound = anti_join(
            inbound, store[LEDGER_TABLE], ["site", "file_name", "modified_at"]
        )
    new_files = inbound.select(
        "site",
        "file_name",
        concat(
            file_stem("file_name"),
            lit(f"_{run_time:%Y%m%d_%H%M%S}{LANDED_FILE_SUFFIX}"),
        ).alias("landed_name"),
        replace("file_name", lit(CSV_EXTENSION), lit(LANDED_FILE_SUFFIX)).alias(
            "ledger_name"
        ),
        timestamp(run_time).alias("process_date"),
        lit(handler_id).alias("handler_id"),
        "modified_at",
        lit(None).cast("int").alias("success"),
        content_column(listing),
    )
    landed = store_files(
        new_files,
        get_landing_root(store),
        ["site", "file_name", "landed_name"],
        content_column(listing),
    )
    store.commit(
        append={LEDGER_TABLE: landed.withColumnRenamed("stored_chars", "landed_chars")}
    )
    return store[LEDGER_TABLE]


def get_landing_root(store: SnapshotStore) -> str:
    """Return the base directory for the ledger's relative `stored_path` values."""
    return f"{store.root}/landed"
