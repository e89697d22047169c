"""Load a table incrementally in successive time windows, each committed atomically."""

from datetime import datetime

from pyspark.sql import DataFrame

from lakeferry.functions.values import timestamp
from lakeferry.plans.audit.trail import AuditedRun
from lakeferry.plans.ingest.extract import Extraction
from lakeferry.plans.ingest.marks import last_window, next_window
from lakeferry.plans.ingest.refresh import verify_extracts
from lakeferry.plans.ingest.upload import KEEP_DAYS
from lakeferry.sources.snapshots import TablesValidator, SnapshotStore


def load_increment(
    table: DataFrame,
    extraction: Extraction,
    store: SnapshotStore,
    run_time: datetime,
    initial_watermark: datetime,
    check: TablesValidator = verify_extracts,
) -> None:
    """Append rows changed since the stored watermark to the entity's history, with `run_time` and `from_mark`.

    The rows and the new watermark are committed atomically once `check` passes. A failed run therefore exposes
    no rows and the next run covers its window, while a rerun overwrites only its own rows.
    """
    entity_name = extraction.entity.name
    previous_window = last_window(store, initial_watermark)
    window = next_window(
        previous_window, run_time, replaces_last=previous_window.end == run_time
    )
    with AuditedRun(store.spark, store.root, entity_name, run_time, KEEP_DAYS):
        source_rows, row_count = extraction.locate(table, window)
        increment = extraction.apply(source_rows, window, row_count).select(
            timestamp(window.end).alias("run_time"),
            timestamp(window.start).alias("from_mark"),
            "*",
        )
        store.commit(
            append={entity_name: increment},
            part=f"{run_time:%Y/%m/%d/%H%M%S}",
            notes=window.as_notes(),
            check=check,
        )
