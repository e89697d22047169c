"""Row count reconciliation: each extract stores its source row count so that missing rows can be detected."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakeferry.functions.values import quoted_col

CONTROL_COLUMN = "#QCCount"


class ControlCountError(RuntimeError):
    """Raised when the stored row count does not match the count reported by the source."""


def with_control_count(df: DataFrame, source_count: int | None = None) -> DataFrame:
    """Append the control column, set to `source_count` if given and to the row count of `df` otherwise.

    The count is a scalar subquery, so it reads only the columns used in the filters on `df` and
    does not shuffle the rows.
    """
    count = df.agg(F.count("*")).scalar() if source_count is None else lit(source_count)
    return df.withColumn(CONTROL_COLUMN, count.cast("bigint"))


def verify_control_count(landed_df: DataFrame, *measures: Column) -> Row:
    """Raise `ControlCountError` if an extract's row count does not match its control count.

    Returns `landed_rows`, `qc_count` (null for an empty extract) and any additional aggregate `measures`.
    """
    metrics = landed_df.agg(
        F.count("*").alias("landed_rows"),
        F.max(quoted_col(CONTROL_COLUMN)).alias("qc_count"),
        *measures,
    ).first()
    verify_row_count(metrics.landed_rows, metrics.qc_count or 0)
    return metrics


def verify_row_count(stored: int, expected: int) -> None:
    """Raise `ControlCountError` if the stored and expected row counts differ."""
    if stored != expected:
        raise ControlCountError(
            f"{stored} rows were stored, but the source has {expected}"
        )
