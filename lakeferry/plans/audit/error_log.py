"""The error log shown to users of the planning application, with one numbered line per error in a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from lakeferry.functions.values import zero_if_null
from lakeferry.operators.joins import anti_join, lookup_join
from lakeferry.operators.ordering import with_row_numbers
from lakeferry.plans.audit.events import EVENT_ORDER, distinct_events
from lakeferry.sources.snapshots import SnapshotStore

ERROR_LOG = "error_log"
ERROR_PREFIX = "[ERROR]: "


def append_errors(store: SnapshotStore, events: DataFrame) -> DataFrame:
    """Append the error events not yet logged, creating the log if needed, and return the full log.

    Existing lines are never rewritten or renumbered; each run's numbering continues from its last line.
    """
    errors = distinct_events(events, "error", "payload").withColumn("logged", lit(0))
    if ERROR_LOG in store:
        existing_log = store[ERROR_LOG]
        max_line_numbers = existing_log.groupBy("run_id").agg(
            F.max("line_no").alias("logged")
        )
        errors = lookup_join(
            anti_join(errors.drop("logged"), existing_log, ["event_id"], unique=True),
            max_line_numbers,
            ["run_id"],
        )
    new_lines = with_row_numbers(errors, ["run_id"], EVENT_ORDER).select(
        "run_id",
        (zero_if_null("logged") + col("place")).cast("int").alias("line_no"),
        concat_ws("", lit(ERROR_PREFIX), "payload").alias("log_message"),
        "event_id",
    )
    store.commit(append={ERROR_LOG: new_lines})
    return store[ERROR_LOG]
