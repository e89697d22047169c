"""Inbound interface that loads partner baseline files from the landing folders into a table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    regexp_replace,
    size,
    split,
    when,
)

from lakeferry.functions.parsing import with_pushdown_barrier
from lakeferry.functions.text import null_if_empty
from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.lake.intake import (
    LEDGER_TABLE,
    collect_inbound_files,
    get_landing_root,
)
from lakeferry.plans.planning.feed import VALID, validate_lines
from lakeferry.sources.files import read_lines, source_at
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import materialize_as_parquet

BASELINES_TABLE = "site_baselines"
QUARANTINE_TABLE = "site_baseline_quarantine"
EXPECTED_HEADER = "client;product;week;qty"

_KEY_COLUMNS = ("site", "client_code", "product_code", "week_start")
_ORDER_COLUMNS = ("modified_at", "file_name", "line_no")
_FIELD_NAMES = ("client_id", "product_id", "week_text", "qty_text")


def run_interface(
    listing: DataFrame,
    store: SnapshotStore,
    run_time: datetime,
    handler_id: str,
    lake_root: str,
) -> None:
    """Collect inbound files and load each pending file in the ledger from its landed copy.

    A file without the exact expected header is marked as failed and skipped. For other files, invalid lines are
    quarantined and valid lines are upserted, keeping the latest per key by file modification time, file name and
    line number. The table, quarantine and `success` flags are committed atomically, so no file is loaded twice.
    """
    ledger = collect_inbound_files(listing, store, run_time, handler_id, lake_root)
    pending = ledger.filter(isnull("success"))
    if BASELINES_TABLE in store and pending.isEmpty():
        return
    line_text = regexp_replace("line", r"\r?\n\z", "")
    pending = pending.withColumn(
        "source", source_at(store.spark, get_landing_root(store), "stored_path")
    )
    has_header = (col("line_no") == 1) & (line_text == EXPECTED_HEADER)
    checked_files = read_lines(pending, first_only=True).withColumn(
        "success", has_header.cast("int")
    )
    checked_files = materialize_as_parquet(
        checked_files.drop("line_no", "line"), "inbound"
    )

    lines = read_lines(
        checked_files.filter("success = 1").select(
            "site", "file_name", "modified_at", "source"
        )
    )
    lines = (
        lines.withColumn("line", line_text)
        .filter("line_no > 1 AND line <> ''")
        .drop("source")
    )
    lines = materialize_as_parquet(_validate_lines(lines), "inbound")
    valid = lines.filter(col("verdict") == VALID).select(
        *_KEY_COLUMNS, col("qty").alias("input_qty"), *_ORDER_COLUMNS
    )
    combined = (
        valid.unionByName(store[BASELINES_TABLE]) if BASELINES_TABLE in store else valid
    )
    store.commit(
        replace={
            BASELINES_TABLE: latest_per_key(combined, _KEY_COLUMNS, _ORDER_COLUMNS),
            LEDGER_TABLE: ledger.filter(isnotnull("success")).unionByName(
                checked_files.drop("source")
            ),
        },
        append={
            QUARANTINE_TABLE: lines.filter(col("verdict") != VALID).select(
                "site", *_ORDER_COLUMNS, "line", "verdict"
            )
        },
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields and add a `verdict`, applying the baseline feed rules to codes instead of IDs."""
    split_lines = lines.withColumn("fields", with_pushdown_barrier(split("line", ";")))
    fields = {
        name: null_if_empty(get("fields", index))
        for index, name in enumerate(_FIELD_NAMES)
    }
    verdict = (
        when(~is_valid_utf8("line"), "bad_encoding")
        .when(size("fields") != len(_FIELD_NAMES), "bad_fields")
        .otherwise(col("verdict"))
    )
    validated = (
        validate_lines(split_lines.withColumns(fields))
        .withColumn("verdict", verdict)
        .drop("fields")
    )
    return validated.withColumnsRenamed(
        {"client_id": "client_code", "product_id": "product_code"}
    )
