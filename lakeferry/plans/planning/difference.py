"""The daily report of how planned quantities have moved since the day before."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeferry.functions.values import or_zero, quantity
from lakeferry.operators.joins import having_match
from lakeferry.operators.merge import differences
from lakeferry.plans.planning.family import (
    PREVIOUS,
    PRODUCT,
    active_lines,
    is_line,
    is_live,
)
from lakeferry.sources.snapshots import SnapshotStore

CURRENT_VALUES = "current_day_values"
PREVIOUS_VALUES = "previous_day_values"
DIFFERENCES = "daily_differences"

_KEY = ["promo_id", "product_id"]


def store_differences(store: SnapshotStore) -> DataFrame:
    """Store today's quantity per live promotion and product, and store and return how it differs.

    Until `roll_forward` has run once, the lines of kind previous are the previous-day values.
    """
    lines = store["promo_lines"]
    live = store["promos"].filter(is_live())
    live_lines = having_match(
        active_lines(lines, PRODUCT), live, ["promo_id"], unique=True
    )
    store.commit({CURRENT_VALUES: _planned(live_lines)})
    previous = (
        store[PREVIOUS_VALUES]
        if PREVIOUS_VALUES in store
        else _planned(lines.filter(is_line(PREVIOUS)))
    )
    changes = differences(previous, store[CURRENT_VALUES], _KEY, ["plan_qty"]).select(
        *_KEY,
        "change",
        col("old.plan_qty").alias("previous_qty"),
        col("new.plan_qty").alias("current_qty"),
        quantity(or_zero("new.plan_qty") - or_zero("old.plan_qty")).alias("difference"),
    )
    store.commit({DIFFERENCES: changes})
    return store[DIFFERENCES]


def roll_forward(store: SnapshotStore) -> None:
    """Make today's stored values the previous-day values of the next run."""
    store.copy({CURRENT_VALUES: PREVIOUS_VALUES})


def _planned(lines: DataFrame) -> DataFrame:
    return (
        lines.dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(quantity(F.sum("plan_qty")).alias("plan_qty"))
    )
