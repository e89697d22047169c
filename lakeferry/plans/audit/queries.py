"""Audit reports over the `run_events` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.latest import earliest_per_key
from lakeferry.plans.audit.error_log import append_errors
from lakeferry.plans.audit.events import EVENT_ORDER, parse_copy_results, is_event
from lakeferry.sources.formats import write_dataset
from lakeferry.sources.snapshots import scratch_store
from lakeferry.sources.tables import read_table
from lakeferry.workspace import scratch_path


def copy_results_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the copy task results into typed rows, keeping malformed records."""
    return parse_copy_results(_read_events(spark, data_dir)).drop("event_time")


def error_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the error log with each run's first error, append the remaining errors, and return the log."""
    errors = _read_events(spark, data_dir).filter(is_event("error"))
    store = scratch_store(spark)
    append_errors(store, earliest_per_key(errors, ["run_id"], EVENT_ORDER))
    return append_errors(store, errors).drop("event_id")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")
