"""Equi-joins that stay eligible for skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only if both inputs come directly from a shuffle and no downstream
operator relies on the join's partitioning. Joining to an aggregate on the same key, or grouping by that
key afterwards, silently disables this. These joins also match on the hash of the join keys, which leaves
the result unchanged but keeps the join from sharing its partitioning with an aggregate. They add no hints,
so Spark may broadcast a side it estimates to be small unless the caller applies `hint_sort_merge`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

JoinKeys = Sequence[str] | Mapping[str, str]

# A hash table with this many keys stays within Spark's default broadcast threshold of 10 MB.
BROADCAST_MAX_ROWS = 50_000


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint that the next join on `df` should be a sort-merge join, which can spill and broadcasts neither side.

    Spark estimates a side's size from its compressed source files or file listing. Millions of rows can be
    estimated at a few MB that way, and would then be held entirely in the memory of every process.
    """
    return df.hint("merge")


def hint_sort_merge_if_large(df: DataFrame) -> DataFrame:
    """Apply `hint_sort_merge` above `BROADCAST_MAX_ROWS` rows. This counts `df`, so it should be materialized."""
    return df if df.count() <= BROADCAST_MAX_ROWS else hint_sort_merge(df)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `left` to the non-key columns of all matching rows in `right`. Null keys never match.

    `on` lists the join keys, or maps their names in `left` to those in `right`. Rows with a null key would
    all be shuffled to one partition; `spread_nulls_by` names a column of `left` to salt them with instead.
    """
    key_mapping = _to_key_mapping(on)
    right_aliases = {name: f"_lookup_{name}" for name in key_mapping.values()}
    conditions = [
        col(left_key) == col(right_aliases[right_key])
        for left_key, right_key in key_mapping.items()
    ]
    left_hash = F.hash(*key_mapping)
    if spread_nulls_by:
        left_hash = when(
            reduce(or_, map(isnull, key_mapping)), F.hash(spread_nulls_by)
        ).otherwise(left_hash)
    conditions.append(
        left_hash == F.hash(*_cast_join_keys(left, key_mapping, right_aliases))
    )
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, unique: bool = False
) -> DataFrame:
    """Return the rows of `left` with a match in `right`. If the keys of `right` are unique, `unique` saves a shuffle."""
    return lookup_join(left, _distinct_keys(right, on, unique), on, "left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, unique: bool = False
) -> DataFrame:
    """Return the rows of `left` with no match in `right`, including those with a null key."""
    return lookup_join(left, _distinct_keys(right, on, unique), on, "left_anti")


def with_match_flag(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    flag_column: str,
    unique: bool = False,
) -> DataFrame:
    """Add the boolean `flag_column`, indicating whether each row of `left` has a match in `right`."""
    joined = lookup_join(
        left, _distinct_keys(right, on, unique).withColumn(flag_column, lit(True)), on
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def _to_key_mapping(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _distinct_keys(right: DataFrame, on: JoinKeys, unique: bool) -> DataFrame:
    keys_df = right.select(*_to_key_mapping(on).values())
    return keys_df if unique else keys_df.distinct()


def _cast_join_keys(
    left: DataFrame, key_mapping: Mapping[str, str], right_aliases: Mapping[str, str]
) -> list[Column]:
    """Cast the right join keys to the left key types, since equal numbers of different types hash differently."""
    return [
        col(right_aliases[right_key]).try_cast(left.schema[left_key].dataType)
        for left_key, right_key in key_mapping.items()
    ]
