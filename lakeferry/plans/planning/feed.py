"""Parsing, validation and change detection for the lines of inbound baseline files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, replace, when

from lakeferry.functions.parsing import parse_date, parse_quantity
from lakeferry.functions.values import is_active
from lakeferry.operators.joins import with_match_flag, lookup_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.ordering import with_row_numbers
from lakeferry.plans.marts.master_data import is_node_kind
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import materialize

FEED_SCHEMA = (
    "file_id bigint, line_no int, received_at timestamp_ntz, client_id bigint, product_id bigint, "
    "week_text string, qty_text string"
)
BASELINE_KEY = ("client_id", "product_id", "week_start")
ARRIVAL_ORDER_COLUMNS = ("received_at", "file_id", "line_no")
VALID = "valid"


def validate_lines(feed: DataFrame) -> DataFrame:
    """Add parsed `week_start` and `qty` columns and a `verdict`. Decimal commas are the only format error tolerated."""
    qty = parse_quantity(replace("qty_text", lit(","), lit(".")), signed=False)
    validation_status = (
        when(isnull("client_id") | isnull("product_id"), "missing_id")
        .when(isnull("week_start"), "bad_week")
        .when(isnull("qty"), "bad_qty")
        .otherwise(VALID)
    )
    return feed.withColumns(
        {"week_start": parse_date("week_text"), "qty": qty}
    ).withColumn("verdict", validation_status)


def valid_lines(feed: DataFrame) -> DataFrame:
    """Return the lines that pass validation, with parsed values."""
    return (
        validate_lines(feed)
        .filter(col("verdict") == VALID)
        .select(*BASELINE_KEY, "qty", *ARRIVAL_ORDER_COLUMNS)
    )


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid lines with their raw columns and `verdict`."""
    return (
        validate_lines(feed)
        .filter(col("verdict") != VALID)
        .select(*feed.columns, "verdict")
        .distinct()
    )


def current_baselines(baselines: DataFrame, *columns: str) -> DataFrame:
    """Return the key, `baseline_id` and `columns` of the latest active row per key, skipping keys that contain nulls."""
    active_baselines = baselines.filter(is_active()).dropna(subset=list(BASELINE_KEY))
    latest_values = (
        max_by(column, "baseline_id").alias(column)
        for column in ("baseline_id", *columns)
    )
    return active_baselines.groupBy(*BASELINE_KEY).agg(*latest_values)


def validate_feed(store: SnapshotStore) -> DataFrame:
    """Write the `valid_lines` and `quarantine` tables, and return the validation result for each distinct line.

    `known_ids` is false if the client or product is missing from the master data; this does not reject the line.
    """
    nodes = store["master_nodes"]
    lines = validate_lines(store["baseline_feed"].distinct())
    for kind in ("client", "product"):
        lines = with_match_flag(
            lines,
            nodes.filter(is_node_kind(kind)),
            {f"{kind}_id": "node_id"},
            f"known_{kind}",
            unique=True,
        )
    validated = materialize(
        lines.withColumn("known_ids", col("known_client") & col("known_product"))
    )
    is_valid = col("verdict") == VALID
    accepted = validated.filter(is_valid).drop("week_text", "qty_text")
    rejected = validated.filter(~is_valid)
    store.commit({"valid_lines": accepted, "quarantine": rejected})
    return validated.select(
        "file_id", "line_no", "week_start", "qty", "verdict", "known_ids"
    )


def split_incoming(store: SnapshotStore) -> DataFrame:
    """Classify each file's lines against the baselines, independently per file; write `changed_rows` and `new_rows`."""
    lines = valid_lines(store["baseline_feed"]).select(
        "file_id", *BASELINE_KEY, "line_no", "qty"
    )
    incoming = latest_per_key(lines, ["file_id", *BASELINE_KEY], ["line_no"])
    joined = lookup_join(
        incoming, current_baselines(store["baselines"], "input_qty"), BASELINE_KEY
    )
    change_type = when(isnull("baseline_id"), "new").when(
        col("input_qty") == col("qty"), "unchanged"
    )
    classified = materialize(
        joined.select(
            "file_id",
            *BASELINE_KEY,
            "baseline_id",
            col("input_qty").alias("old_qty"),
            col("qty").alias("new_qty"),
            change_type.otherwise("changed").alias("label"),
        )
    )
    store.commit(
        {
            f"{label}_rows": classified.filter(col("label") == label)
            for label in ("changed", "new")
        }
    )
    return classified


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per baseline key. Lines that repeat the previous quantity do not create a version."""
    lines = with_row_numbers(
        valid_lines(feed).distinct(),
        BASELINE_KEY,
        ARRIVAL_ORDER_COLUMNS,
        neighbours=["qty"],
    )
    revisions = lines.filter(~col("qty").eqNullSafe(col("previous.qty"))).drop(
        "place", "previous", "next"
    )
    return with_row_numbers(
        revisions, BASELINE_KEY, ARRIVAL_ORDER_COLUMNS, neighbours=["received_at"]
    ).select(
        *BASELINE_KEY,
        col("place").cast("int").alias("version"),
        "qty",
        "file_id",
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
    )
