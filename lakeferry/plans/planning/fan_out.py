"""Copy task processing: export a full snapshot of the promotion tables for each requesting client."""

import logging
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, split_part, when

from lakeferry.functions.values import is_active, timestamp
from lakeferry.operators.merge import update_where
from lakeferry.plans.planning.queues import COPY_TASK, in_queue, record_outcomes
from lakeferry.sources.formats import write_dataset
from lakeferry.sources.snapshots import SnapshotStore, Tables
from lakeferry.sources.storage import Folder, escape_glob
from lakeferry.workspace import run_concurrently

COPIED_TABLES = ("promos", "promo_lines")
_CLIENTS_AT_ONCE = 64

_log = logging.getLogger(__name__)


def process_copy_tasks(
    store: SnapshotStore, root: str, run_time: datetime
) -> DataFrame:
    """Copy the tables to `root/<client>_<run time>` for each active task, and record the outcomes.

    The source is extracted once and the copies are written in parallel from that extract. Each client's
    folder is published atomically, and one failure does not affect other clients. Only failed tasks stay
    active. Returns each task's `task_id`, `success` and `folder`.
    """
    spark = store.spark
    entries = store["queue_entries"]
    tasks = entries.filter(in_queue(COPY_TASK) & is_active()).select(
        "entry_id",
        concat(col("node_id").cast("string"), lit(f"_{run_time:%Y%m%d%H%M%S}")).alias(
            "folder"
        ),
    )
    requested_folders = tasks.select("folder").dropna().distinct()
    failed_folders = []
    if not requested_folders.isEmpty():
        store.commit({f"extract/{name}": store[name] for name in COPIED_TABLES})
        extract = {name: store[f"extract/{name}"] for name in COPIED_TABLES}
        target = Folder(spark, root)
        folder_names = (row.folder for row in requested_folders.toLocalIterator())
        while batch := list(islice(folder_names, _CLIENTS_AT_ONCE)):
            results = run_concurrently(
                spark, lambda name: _write_client_copy(extract, target, name), batch
            )
            failed_folders += [
                name for name, success in zip(batch, results) if not success
            ]
    success = isnotnull("folder") & ~col("folder").isin(failed_folders)
    if not tasks.isEmpty():
        outcomes = tasks.withColumns(
            {"success": success, "event_time": timestamp(run_time)}
        )
        is_completed = col("marked") & (col("success") == 1)
        updated_entries = update_where(
            record_outcomes(entries, outcomes), is_completed, {"disabled": lit(1)}
        )
        store.commit({"queue_entries": updated_entries.drop("marked")})
    return tasks.select(
        col("entry_id").alias("task_id"),
        success.cast("int").alias("success"),
        when(success, col("folder")).alias("folder"),
    )


def read_client_copies(store: SnapshotStore, root: str, table: str) -> DataFrame:
    """Read all client copies of `table`, adding a `folder` column with each row's source folder name."""
    if not Folder(store.spark, root).names():
        return store[table].limit(0).withColumn("folder", lit(""))
    copies = store.spark.read.schema(store[table].schema).parquet(
        f"{escape_glob(root)}/[!_]*/{table}"
    )
    return copies.withColumn(
        "folder", split_part("_metadata.file_path", lit("/"), lit(-3))
    )


def _write_client_copy(tables: Tables, target: Folder, name: str) -> bool:
    if name in target:
        return True
    try:
        with target.draft() as staging_dir:
            for table, df in tables.items():
                write_dataset(df, target / f"{staging_dir}/{table}")
            target.rename(staging_dir, name)
    except Exception:
        _log.exception("the copy %s failed", name)
        return False
    return True
