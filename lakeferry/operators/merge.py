"""Keyed table maintenance and comparison. Each operator returns a new frame; storing it is a job's task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from lakeferry.operators.joins import lacking_match, lookup
from lakeferry.operators.latest import latest_per_key


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of one or more frames, with columns matched by name."""
    return reduce(DataFrame.unionByName, frames)


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns on the rows that meet `condition`, keeping their types. All see the old values."""
    return rows.withColumns(
        {
            name: when(condition, value.cast(rows.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
    )


def apply_updates(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Matched rows take every other column of `staged`, nulls included; `updated` marks them.

    `staged` has one row per key. Nothing is inserted.
    """
    columns = [name for name in staged.columns if name not in keys]
    joined = lookup(
        target, staged.select(*keys, struct(*columns).alias("_staged")), keys
    )
    matched = col("_staged").isNotNull()
    updated = update_where(
        joined, matched, {name: col("_staged")[name] for name in columns}
    )
    return updated.select(*target.columns, matched.alias("updated"))


def insert_new(target: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the staged rows whose key the target lacks. Columns that aren't staged are null."""
    return target.unionByName(
        lacking_match(staged, target, keys), allowMissingColumns=True
    )


def upsert(
    target: DataFrame, staged: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Update or insert the last staged row in `order` of every key without nulls."""
    winners = latest_per_key(staged.dropna(subset=list(keys)), keys, order)
    winners = winners.select(
        *(name for name in staged.columns if name in target.columns)
    )
    return insert_new(
        apply_updates(target, winners, keys).drop("updated"), winners, keys
    )


def differences(
    previous: DataFrame, current: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compare two tables that have one row per non-null key.

    Returns the keys that differ, with `change` (added, removed or changed) and the structs `old`
    and `new` of their `values`, null on a missing side. Two nulls are equal.
    """
    old, new = col("old"), col("new")
    before = previous.select(*keys, struct(*values).alias("old"))
    after = current.select(*keys, struct(*values).alias("new"))
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.join(after, list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change)
    )


def successive_differences(
    snapshots: DataFrame,
    series: Sequence[str],
    day: str,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """The `differences` of every dated snapshot of a series from the one before, in one pass.

    Rows carry the later `day` and the `previous_date`. The first snapshot of a series gives none.
    """
    days = snapshots.groupBy(*series).agg(sort_array(collect_set(day)).alias("_days"))
    steps = transform(
        "_days",
        lambda later, index: struct(
            later.alias(day), get("_days", index - 1).alias("previous_date")
        ),
    )
    calendar = days.select(*series, inline(steps)).dropna(subset=["previous_date"])
    current = lookup(snapshots, calendar, [*series, day], "inner")
    previous = lookup(
        snapshots.withColumnRenamed(day, "previous_date"),
        calendar,
        [*series, "previous_date"],
        "inner",
    )
    return differences(
        previous, current, [*series, day, "previous_date", *keys], values
    )
