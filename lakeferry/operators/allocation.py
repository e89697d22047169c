"""Pro rata allocation of monetary amounts, with shares that sum exactly to the total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, pmod, when

from lakeferry.operators.joins import lookup_join
from lakeferry.operators.ordering import with_row_numbers
from lakeferry.workspace import materialize

_INTEGRAL_TYPE = "decimal(38,0)"


def allocate_by_weight(
    df: DataFrame, group_col: str, amount_col: str, weight_col: str, tie_break: str
) -> DataFrame:
    """Replace the group total in `amount_col`, repeated on each row, with the row's allocated share.

    Shares are proportional to the non-negative integers in `weight_col`; if a group's weights are all 0,
    each is set to 1. Uses the largest remainder method: shares are truncated toward zero to whole cents,
    and leftover cents go to the rows with the largest remainders, with ties going to the smallest
    `tie_break`. Groups may be of any size.
    """
    materialized = materialize(df)
    group_totals = materialized.groupBy(group_col).agg(
        F.sum(weight_col).alias("_total"), count("*").alias("_size")
    )
    is_unweighted = col("_total") == 0
    weighted = lookup_join(materialized, group_totals, [group_col]).withColumns(
        {
            weight_col: when(is_unweighted, 1).otherwise(col(weight_col)),
            "_total": when(is_unweighted, col("_size")).otherwise(col("_total")),
        }
    )
    weighted_cents = (F.abs(amount_col) * 100 * col(weight_col)).cast(_INTEGRAL_TYPE)
    truncated = weighted.withColumns(
        {
            "_cents": call_function("div", weighted_cents, col("_total")),
            "_gain": -pmod(weighted_cents, col("_total")),
        }
    )
    ranked = with_row_numbers(truncated, [group_col], ["_gain", tie_break], "_place")
    residuals = ranked.groupBy(group_col).agg(
        (F.abs(F.max(amount_col)) * 100 - F.sum("_cents")).alias("_spare")
    )
    cents = col("_cents") + (col("_place") <= col("_spare")).cast("int")
    share = (
        when(col(amount_col) < 0, -cents).otherwise(cents).cast("decimal(20,0)") / 100
    )
    allocated = lookup_join(ranked, residuals, [group_col]).withColumn(
        amount_col, share.cast(df.schema[amount_col].dataType)
    )
    return allocated.select(*df.columns)
