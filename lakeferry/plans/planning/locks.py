"""Locks that prevent users and other runs from modifying promotions while a handler recalculates them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, when

from lakeferry.functions.values import timestamp
from lakeferry.operators.joins import with_match_flag, anti_join, lookup_join
from lakeferry.operators.ordering import with_surrogate_ids
from lakeferry.plans.planning.family import PRODUCT, filter_active_lines, is_live
from lakeferry.plans.planning.queues import (
    INCIDENT,
    LOCK,
    close_entries,
    in_queue,
    is_open,
)
from lakeferry.sources.snapshots import SnapshotStore

SELECTED_PROMOS_TABLE = "selected_promos"
LOCKED = "locked"
HELD_BY_OTHER = "held"


def is_own_lock(handler_id: str) -> Column:
    """Return a predicate matching open locks held by the given handler."""
    return is_open(LOCK) & col("handler_id").eqNullSafe(handler_id)


def find_affected_promotions(
    entries: DataFrame, promos: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the live promotions that an open incident references directly, by client or by product.

    Incidents are deduplicated per join key first, so multiple incidents for one client don't cause join fan-out.
    """

    def get_first_incidents(key_column: str, alias: str) -> DataFrame:
        return (
            entries.filter(is_open(INCIDENT))
            .groupBy(key_column)
            .agg(F.min("entry_id").alias(alias))
        )

    product_incidents = lookup_join(
        filter_active_lines(lines, PRODUCT),
        get_first_incidents("node_id", "on_product"),
        {"product_id": "node_id"},
        "inner",
    )
    candidates = (
        promos.filter(is_live())
        .select("promo_id", "client_id")
        .join(get_first_incidents("promo_id", "on_promo"), "promo_id", "left")
        .join(
            product_incidents.groupBy("promo_id").agg(
                F.min("on_product").alias("on_product")
            ),
            "promo_id",
            "left",
        )
    )
    return (
        lookup_join(
            candidates,
            get_first_incidents("node_id", "on_client"),
            {"client_id": "node_id"},
        )
        .select(
            "promo_id",
            "client_id",
            least("on_promo", "on_product", "on_client").alias("first_incident_id"),
        )
        .filter(isnotnull("first_incident_id"))
    )


def select_and_lock(
    store: SnapshotStore, handler_id: str, run_time: datetime
) -> DataFrame:
    """Store the affected promotions, lock those not held by another handler, and return all with `lock_state`."""
    entries = store["queue_entries"]
    affected_promos = find_affected_promotions(
        entries, store["promos"], store["promo_lines"]
    )
    other_locks = entries.filter(is_open(LOCK) & ~is_own_lock(handler_id))
    lock_state = when(col("taken"), HELD_BY_OTHER).otherwise(LOCKED).alias("lock_state")
    selected_promos = with_match_flag(
        affected_promos, other_locks, ["promo_id"], "taken"
    ).select(*affected_promos.columns, lock_state)
    store.commit({SELECTED_PROMOS_TABLE: selected_promos})
    promos_to_lock = anti_join(
        read_locked_promotions(store),
        entries.filter(is_own_lock(handler_id)),
        ["promo_id"],
    )
    new_locks = with_surrogate_ids(promos_to_lock, entries, "entry_id").withColumns(
        {
            "queue_name": lit(LOCK),
            "handler_id": lit(handler_id),
            "create_date": timestamp(run_time),
            "disabled": lit(0),
        }
    )
    store.commit(append={"queue_entries": new_locks})
    return store[SELECTED_PROMOS_TABLE]


def read_locked_promotions(store: SnapshotStore) -> DataFrame:
    """Return the `promo_id` of each promotion locked by the latest `select_and_lock` call."""
    return (
        store[SELECTED_PROMOS_TABLE]
        .filter(col("lock_state") == LOCKED)
        .select("promo_id")
    )


def release_locks(
    store: SnapshotStore, handler_id: str, released_at: datetime
) -> DataFrame:
    """Release the handler's open locks, and return all locks with `released` and `still_blocked` flags."""
    previous_entries = store["queue_entries"]
    store.commit(
        {
            "queue_entries": close_entries(
                previous_entries, is_own_lock(handler_id), released_at
            )
        }
    )
    locks = store["queue_entries"].filter(in_queue(LOCK))
    lock_details = locks.select("entry_id", "promo_id", "handler_id", "process_date")
    flagged_locks = with_match_flag(
        lock_details,
        previous_entries.filter(is_own_lock(handler_id)),
        ["entry_id"],
        "released",
        unique=True,
    )
    return with_match_flag(
        flagged_locks, locks.filter(is_open(LOCK)), ["promo_id"], "still_blocked"
    )
