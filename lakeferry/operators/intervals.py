"""As-of lookups and date range totals without range joins.

Both inputs are first aggregated into one timeline with at most one row per key and day. Every window
partition is therefore bounded by the number of calendar days, however skewed the keys are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    last,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from lakeferry.functions.values import zero_if_null
from lakeferry.operators.joins import (
    semi_join,
    lookup_join,
    hint_sort_merge,
    hint_sort_merge_if_large,
)
from lakeferry.workspace import materialize_as_parquet


def validity_ranges(
    changes: DataFrame, keys: Sequence[str], start_column: str, end_column: str
) -> DataFrame:
    """Add the exclusive end date as `end_column`. `changes` must have one row per key and start date."""
    return changes.withColumn(
        end_column,
        lead(start_column).over(Window.partitionBy(*keys).orderBy(start_column)),
    )


def value_as_of(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value_column: str,
) -> DataFrame:
    """Add `value_column` from the key's latest change on or before each row's date, or null if there is none.

    `changes` must have one row per key and date.
    """
    join_keys = [*keys, date_column]
    combined = changes.select(*join_keys, value_column).unionByName(
        df.select(*join_keys), allowMissingColumns=True
    )
    timeline = (
        combined.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_column).alias(value_column))
    )
    forward_filled = timeline.withColumn(
        value_column,
        last(value_column, ignorenulls=True).over(
            _cumulative_window(keys, date_column)
        ),
    )
    return lookup_join(df, forward_filled, join_keys)


def range_totals(
    ranges: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    date_column: str,
    measures: Sequence[str],
    span_days: int = 1,
) -> DataFrame:
    """Add to each range the totals of its key's facts from `start_date` to `end_date`, inclusive.

    A fact lasts `span_days` from its `date_column` and counts once for each of those days in the range.
    Null keys, null dates and reversed ranges yield 0. Each total is the difference of two cumulative sums,
    so the cost is independent of range length. Facts whose key is not in `ranges` are filtered out first.
    `ranges` is read several times, so it should be materialized.
    """
    with_bounds = ranges.withColumns(
        {
            "_opens": when(
                col("start_date") <= col("end_date"), unix_date("start_date")
            ),
            "_closes": unix_date("end_date") + 1,
        }
    )
    boundary_days = with_bounds.select(
        *keys, explode(array("_opens", "_closes")).alias("_day")
    )
    facts = semi_join(facts, hint_sort_merge_if_large(ranges), keys)
    cumulative = materialize_as_parquet(
        _accrued(
            _rate_changes(facts, keys, date_column, measures, span_days),
            boundary_days,
            keys,
            measures,
        ),
        "accrued",
    )
    for bound in ("_opens", "_closes"):
        totals_at_bound = cumulative.withColumnsRenamed(
            {"_day": bound, "_accrued": f"_at{bound}"}
        )
        with_bounds = lookup_join(
            with_bounds, hint_sort_merge(totals_at_bound), [*keys, bound]
        )
    totals = [
        zero_if_null(col("_at_closes")[name] - col("_at_opens")[name]).alias(name)
        for name in measures
    ]
    return with_bounds.select(*ranges.columns, *totals)


def _rate_changes(
    facts: DataFrame,
    keys: Sequence[str],
    date_column: str,
    measures: Sequence[str],
    span_days: int,
) -> DataFrame:
    """Convert each fact to two daily rate deltas: an increase on its first day and a decrease after its last."""
    signed = facts.withColumn("_sign", explode(lit([1, -1])))
    return signed.select(
        *keys,
        (unix_date(date_column) + when(col("_sign") < 0, span_days).otherwise(0)).alias(
            "_day"
        ),
        *((col(name) * col("_sign").cast("tinyint")).alias(name) for name in measures),
    )


def _accrued(
    deltas: DataFrame,
    boundary_days: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the cumulative totals before each boundary day: the sum of earlier rate deltas times days elapsed."""
    combined = deltas.unionByName(
        boundary_days.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    timeline = (
        combined.dropna(subset=[*keys, "_day"])
        .groupBy(*keys, "_day")
        .agg(
            bool_or("_asked").alias("_asked"),
            *(zero_if_null(F.sum(name)).alias(name) for name in measures),
        )
    )
    window = _cumulative_window(keys, "_day")
    day = col("_day")
    cumulative_exprs = [
        (day * F.sum(name).over(window) - F.sum(day * col(name)).over(window)).alias(
            name
        )
        for name in measures
    ]
    boundary_totals = timeline.withColumn("_accrued", struct(*cumulative_exprs)).filter(
        "_asked"
    )
    return boundary_totals.select(*keys, "_day", "_accrued")


def _cumulative_window(keys: Sequence[str], date_column: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(date_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
