"""Keeping the baselines, the weekly volumes expected without promotion, up to date."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lakeferry.functions.values import is_active, timestamp
from lakeferry.operators.joins import semi_join, anti_join, lookup_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.merge import apply_updates, update_where
from lakeferry.operators.ordering import with_surrogate_ids
from lakeferry.plans.planning.feed import (
    ARRIVAL_ORDER_COLUMNS,
    BASELINE_KEY,
    get_rejected_lines,
    valid_lines,
)
from lakeferry.plans.planning.queues import is_pending_file
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import materialize_as_parquet

INCOMING_TABLE = "baseline_incoming"
UPDATES_TABLE = "baseline_updates"
INSERTS_TABLE = "baseline_inserts"
QUARANTINE_TABLE = "baseline_quarantine"


def apply_pending_files(
    store: SnapshotStore, run_time: datetime, recalculate: bool = False
) -> None:
    """Merge all pending inbound files into the baselines in one pass; per key, the last line wins.

    The update set and the new rows are staged first. The merged table, the quarantined lines and the
    closed ledger entries then become current together, so that no restart applies a file twice.
    With `recalculate`, the same write also does the work of `recalculate_flagged`.
    """
    entries = store["queue_entries"]
    baselines = store["baselines"]
    pending = entries.filter(is_pending_file())
    feed = semi_join(
        store["baseline_feed"], pending, {"file_id": "entry_id"}, unique=True
    )
    # Stored, their size is known, so a small night's lines are broadcast and the baselines not shuffled.
    store.commit(
        {
            INCOMING_TABLE: latest_per_key(
                valid_lines(feed), BASELINE_KEY, ARRIVAL_ORDER_COLUMNS
            )
        }
    )
    store.commit(
        _build_updates_and_inserts(
            store[INCOMING_TABLE].drop(*ARRIVAL_ORDER_COLUMNS), baselines, run_time
        )
    )
    if pending.isEmpty():
        return
    updated = apply_updates(baselines, store[UPDATES_TABLE], ["baseline_id"]).drop(
        "updated"
    )
    merged = updated.unionByName(store[INSERTS_TABLE], allowMissingColumns=True)
    applied = {"success": lit(1), "process_date": timestamp(run_time)}
    store.commit(
        replace={
            "baselines": (
                _recalculate_baselines(merged, store["master_nodes"])
                if recalculate
                else merged
            ),
            "queue_entries": update_where(entries, is_pending_file(), applied),
        },
        append={QUARANTINE_TABLE: get_rejected_lines(feed)},
    )


def needs_recalculation() -> Column:
    """Whether a baseline row waits for recalculation."""
    return col("need_processing").eqNullSafe(1)


def recalculate_flagged(store: SnapshotStore) -> int:
    """Derive sell-in and then sell-out quantities of the flagged rows, and return how many there were.

    Only flagged rows are joined to the factors. Without any, nothing is written.
    """
    baselines = store["baselines"]
    pending_count = baselines.filter(needs_recalculation()).count()
    if pending_count:
        store.commit(
            {"baselines": _recalculate_baselines(baselines, store["master_nodes"])}
        )
    return pending_count


def _recalculate_baselines(baselines: DataFrame, nodes: DataFrame) -> DataFrame:
    done = _with_sell_quantities(
        baselines.filter(needs_recalculation()), nodes
    ).withColumn("need_processing", lit(0))
    return baselines.filter(~needs_recalculation()).unionByName(done)


def _build_updates_and_inserts(
    winners: DataFrame, baselines: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    """What the winning lines change in active rows, and the rows that they add for keys without one.

    One join with the baselines serves both, so all that follows it is as small as the files are.
    """
    active = baselines.filter(is_active()).select(
        "baseline_id", *BASELINE_KEY, "input_qty"
    )
    matched = materialize_as_parquet(
        lookup_join(active, winners, BASELINE_KEY, "inner"), "matched"
    )
    touched = [
        col("qty").alias("input_qty"),
        lit(1).alias("need_processing"),
        timestamp(run_time).alias("last_modified_date"),
    ]
    changed = matched.filter(~col("input_qty").eqNullSafe(col("qty")))
    new = with_surrogate_ids(
        anti_join(winners, matched, BASELINE_KEY), baselines, "baseline_id"
    )
    return {
        UPDATES_TABLE: changed.select("baseline_id", *touched),
        INSERTS_TABLE: new.select(
            "baseline_id", *BASELINE_KEY, *touched, lit(0).alias("disabled")
        ),
    }


def _with_sell_quantities(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sell-in is the input times the product's factor, and sell-out that times the client's."""
    factors = nodes.select("node_id", "factor")

    def scaled(name: str) -> Column:
        return F.round(col(name) * coalesce("factor", lit(1)), 3).cast("decimal(18,3)")

    sold_in = lookup_join(rows, factors, {"product_id": "node_id"}).withColumn(
        "sell_in_qty", scaled("input_qty")
    )
    sold_out = lookup_join(sold_in.drop("factor"), factors, {"client_id": "node_id"})
    return sold_out.withColumn("sell_out_qty", scaled("sell_in_qty")).drop("factor")
