"""SQL literals, and range predicates that split a database table into partitions of roughly equal size."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise


def quoted(identifier: str) -> str:
    """Quote an identifier with standard SQL double quotes."""
    return '"' + identifier.replace('"', '""') + '"'


def to_sql_literal(value: object, text_prefix: str = "") -> str:
    """Render a value as an escaped SQL literal. SQL Server needs `text_prefix="N"` to preserve Unicode strings."""
    if value is None:
        return "NULL"
    if isinstance(value, int | float | Decimal):
        return f"({value})"
    if isinstance(value, str | date):
        return (
            text_prefix * isinstance(value, str)
            + "'"
            + str(value).replace("'", "''")
            + "'"
        )
    raise TypeError(f"a {type(value).__name__} cannot be a query parameter")


def build_range_predicates(
    columns: Sequence[str],
    sample: Sequence[tuple],
    num_ranges: int,
    text_prefix: str = "",
) -> list[str]:
    """Build range predicates such that every row matches exactly one.

    `sample` holds values of `columns` in the database's sort order, nulls first. A split point includes an
    additional column only when it falls inside a run of equal values. This spreads a skewed value, or null,
    across several ranges while keeping the other predicates simple enough to use an index.
    """
    split_indices = sorted(
        {len(sample) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    split_points = []
    for index in split_indices:
        split_point = _get_split_point(sample[index - 1], sample[index])
        if not split_points or split_points[-1][: len(split_point)] != split_point:
            split_points.append(split_point)

    def build_bound(split_point: tuple, is_upper: bool) -> str:
        predicate = None
        for column, value in reversed(list(zip(columns, split_point))):
            less, equal, greater = _build_comparison_predicates(
                column, value, text_prefix
            )
            if predicate:
                predicate = (
                    f"({less if is_upper else greater} OR {equal} AND {predicate})"
                )
            else:
                predicate = f"({less})" if is_upper else f"({greater} OR {equal})"
        return predicate

    if not split_points:
        return ["1 = 1"]
    inner_predicates = [
        f"{build_bound(lower, is_upper=False)} AND {build_bound(upper, is_upper=True)}"
        for lower, upper in pairwise(split_points)
    ]
    return [
        build_bound(split_points[0], is_upper=True),
        *inner_predicates,
        build_bound(split_points[-1], is_upper=False),
    ]


def _get_split_point(previous_row: tuple, current_row: tuple) -> tuple:
    """Return the prefix of `current_row` up to and including the first value that differs from `previous_row`.

    Timestamps are truncated to whole seconds because not all database types accept fractional seconds.
    """
    split_point = []
    for previous_value, value in zip(previous_row, current_row):
        split_point.append(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )
        if not previous_value == value == split_point[-1]:
            break
    return tuple(split_point)


def _build_comparison_predicates(
    column: str, value: object, text_prefix: str
) -> tuple[str, str, str]:
    if value is None:
        return "1 = 0", f"{column} IS NULL", f"{column} IS NOT NULL"
    bound = to_sql_literal(value, text_prefix)
    return (
        f"{column} < {bound} OR {column} IS NULL",
        f"{column} = {bound}",
        f"{column} > {bound}",
    )
