"""Data lake jobs that run on the `lake_files` listing in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lakeferry.functions.parsing import parse_quantity
from lakeferry.functions.paths import LAKE_ROOT
from lakeferry.functions.values import timestamp
from lakeferry.operators.joins import lookup_join
from lakeferry.plans.lake.intake import LEDGER_TABLE, collect_inbound_files
from lakeferry.plans.lake.interface import BASELINES_TABLE, run_interface
from lakeferry.plans.lake.layout import (
    DELTA,
    FULL,
    list_entity_files,
    list_extract_files,
    get_last_csv_per_folder,
)
from lakeferry.plans.lake.lineage import append_with_lineage
from lakeferry.plans.lake.quality import check_extracts
from lakeferry.plans.lake.retention import expire_maintenance_entries
from lakeferry.sources.formats import write_dataset
from lakeferry.sources.snapshots import scratch_store
from lakeferry.sources.tables import read_table
from lakeferry.sources.warehouse import scratch_warehouse
from lakeferry.workspace import scratch_path

COLLECTION_TIME = datetime(2024, 6, 30, 22, 30)
STOCK_MOVE_FIELDS = {
    "ITEM": col,
    "QTY": parse_quantity,
    "NOTE": col,
    "BATCH": col,
}


def raw_qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed extract against its control count and the column catalog, and write the report."""
    report = check_extracts(
        _read_listing(spark, data_dir), read_table(spark, data_dir, "column_catalog")
    )
    return write_dataset(report, scratch_path(spark, "quality"))


def warehouse_lineage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attribute extracts into a new warehouse table in two half-month batches, and return the table."""
    files = _list_attribute_files(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    mid_month = datetime(2024, 6, 16)
    month_end = datetime(2024, 7, 1)
    is_first_batch = col("modified_at") < timestamp(mid_month)
    for batch_filter, ingestion_time in (
        (is_first_batch, mid_month),
        (~is_first_batch, month_end),
    ):
        append_with_lineage(
            files.filter(batch_filter),
            {"NAME": "string"},
            warehouse,
            "attribute",
            ingestion_time,
        )
    return warehouse.read("attribute")


def inbound_file_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and register the inbound files as of the evening of 30 June 2024, and return the ledger."""
    ledger = collect_inbound_files(
        _read_listing(spark, data_dir),
        scratch_store(spark),
        COLLECTION_TIME,
        "collect-0630",
    )
    return ledger.drop("modified_at", "success", "stored_path", "renamed")


def inbound_interface_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and load inbound baseline files, and return the table with loaded and failed file counts per site."""
    store = scratch_store(spark)
    run_interface(
        _read_listing(spark, data_dir),
        store,
        COLLECTION_TIME,
        "collect-0630",
        LAKE_ROOT,
    )
    is_loaded = col("success") == 1
    by_site = store[LEDGER_TABLE].groupBy("site")
    file_counts = by_site.agg(
        count_if(is_loaded).alias("loaded_files"),
        count_if(~is_loaded).alias("failed_files"),
    )
    return lookup_join(
        store[BASELINES_TABLE].drop("modified_at"), file_counts, ["site"]
    )


def maintenance_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire maintenance entries more than two days old on 1 July 2024, and report the reclaimable storage."""
    return expire_maintenance_entries(
        _read_listing(spark, data_dir),
        scratch_store(spark),
        date(2024, 7, 1),
        keep_days=2,
    )


def latest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last CSV file in each folder, ordered by file name."""
    return get_last_csv_per_folder(_read_listing(spark, data_dir))


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_files")


def _list_stock_move_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_entity_files(_read_listing(spark, data_dir), "dbo", "STOCK_MOVE", DELTA)


def _list_attribute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_entity_files(_read_listing(spark, data_dir), "dbo", "ATTRIBUTE", FULL)
