"""Deduplication to one row per key by aggregation, which reduces hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, when


def last_by(
    value: Column | str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the `value` of the last row by `order_by` that meets `condition`. Nulls sort first."""
    return max_by(value, _ordering_key(order_by, condition))


def first_by(
    value: Column | str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the `value` of the first row by `order_by` that meets `condition`. Nulls sort first."""
    return min_by(value, _ordering_key(order_by, condition))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_one_per_key(df, keys, last_by(_non_key_struct(df, keys), order_by))


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_one_per_key(df, keys, first_by(_non_key_struct(df, keys), order_by))


def _ordering_key(order_by: Sequence[str], condition: Column | None) -> Column:
    return (
        struct(*order_by) if condition is None else when(condition, struct(*order_by))
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(agg_expr.alias("_winner"))
    return deduplicated.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )
