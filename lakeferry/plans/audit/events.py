"""The audit event schema, and parsing of the copy results in event payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, struct, when

from lakeferry.functions.parsing import (
    with_pushdown_barrier,
    json_boolean,
    json_object,
    json_string,
    parse_unsigned_int,
)
from lakeferry.functions.text import split_non_empty
from lakeferry.operators.latest import first_by, last_by, latest_per_key

PROCESS = "PROCESS"
COMPLETE = "COMPLETE"
FAILURE = "FAILURE"

EVENT_SCHEMA = (
    "event_id bigint, run_id string, parent_run_id string, system_name string, event_type string, "
    "event_time timestamp_ntz, logical_time timestamp_ntz, schema_name string, entity_name string, "
    "load_method string, entry_id bigint, success boolean, payload string"
)
EVENT_ORDER = ("event_time", "event_id")
ENTITY_KEY = ("run_id", "schema_name", "entity_name")


def is_event(*event_types: str) -> Column:
    """Return a predicate that matches events of any of the given types."""
    return col("event_type").isin(*event_types)


def first_event(event_type: str, *columns: Column | str) -> Column:
    """Aggregate to a struct of `event_time` and `columns` from the first event of the given type, or null."""
    return first_by(struct("event_time", *columns), EVENT_ORDER, is_event(event_type))


def last_end(event_type: str) -> Column:
    """Aggregate to a struct of `event_time`, `event_id` and `success` from the last event of the given type, or null."""
    return last_by(struct(*EVENT_ORDER, "success"), EVENT_ORDER, is_event(event_type))


def status_from_end_event(end_column: str) -> Column:
    """Derive the status from a `last_end` column. Only an explicit success maps to COMPLETE."""
    return (
        when(col(end_column).isNull(), PROCESS)
        .when(col(end_column)["success"], COMPLETE)
        .otherwise(FAILURE)
    )


def distinct_events(events: DataFrame, event_type: str, *columns: str) -> DataFrame:
    """Return the events of the given type, deduplicating repeated deliveries."""
    return (
        events.filter(is_event(event_type))
        .select("run_id", *EVENT_ORDER, *columns)
        .distinct()
    )


def parse_copy_results(events: DataFrame) -> DataFrame:
    """Parse each `|`-delimited copy result into a typed row. Malformed records are kept with `valid` set to false."""
    return _parse_results(distinct_events(events, "copy_result", "payload"))


def get_latest_results(events: DataFrame) -> DataFrame:
    """Return the latest valid result per run and table, so retries supersede failures and duplicates have no effect."""
    order_by = [*EVENT_ORDER, "piece_no"]
    valid_results = (
        _parse_results(events.filter(is_event("copy_result")))
        .filter("valid")
        .drop("valid")
    )
    return latest_per_key(valid_results, ENTITY_KEY, order_by).drop(*order_by)


def _parse_results(events: DataFrame) -> DataFrame:
    raw_records = events.select(
        "run_id",
        *EVENT_ORDER,
        posexplode(split_non_empty("payload", r"\|")).alias("index", "piece"),
    )
    parsed_records = raw_records.withColumn(
        "record",
        with_pushdown_barrier(
            json_object("piece", ["Schema", "EntityName", "Result", "Duration"])
        ),
    )
    fields = {
        "schema_name": json_string("record.Schema"),
        "entity_name": json_string("record.EntityName"),
        "result": json_boolean("record.Result"),
        "duration": parse_unsigned_int(json_string("record.Duration"), max_digits=9),
    }
    is_valid = isnotnull("schema_name") & isnotnull("entity_name") & isnotnull("result")
    return parsed_records.withColumns(fields).select(
        "event_id",
        (col("index") + 1).alias("piece_no"),
        "run_id",
        "event_time",
        is_valid.alias("valid"),
        *(when(is_valid, col(name)).alias(name) for name in fields),
    )
