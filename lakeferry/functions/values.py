"""Column expressions for literals, flags and exact decimal arithmetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

QUANTITY_TYPE = "decimal(38,3)"
MONEY_TYPE = "decimal(38,2)"


def as_column(value: Column | str) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions accept both."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def timestamp(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal that is independent of the session and Python time zones."""
    return lit(dt.isoformat(" ")).cast("timestamp_ntz")


def is_active() -> Column:
    """Check whether a row is active. Rows with a null `disabled` flag do not count as active."""
    return col("disabled") == 0


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_quantity(value: Column | str) -> Column:
    """Cast to a quantity with three decimal places, treating null as 0."""
    return zero_if_null(value).cast(QUANTITY_TYPE)


def to_money(value: Column | str) -> Column:
    """Round to the nearest cent, with ties away from zero (HALF_UP). Nulls are preserved."""
    return F.round(value, 2).cast(MONEY_TYPE)


def percent_of(amount: Column | str, percent: Column | str) -> Column:
    """Return a percentage of `amount` as money. Multiplies by 0.01 because division would lose precision."""
    return to_money(as_column(amount) * zero_if_null(percent) * lit(Decimal("0.01")))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds between two `timestamp_ntz` values, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")
