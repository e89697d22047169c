"""Volume aggregations by time period and customer hierarchy. All take `items`, the output of `get_current_items`."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
    year,
)

from lakeferry.functions.values import is_active, zero_if_null, to_quantity
from lakeferry.operators.hierarchy import subtree_totals
from lakeferry.plans.marts.erp import DELIVERY, ORDER, is_doc_type
from lakeferry.workspace import materialize

DAYS_PER_WEEK = 7


def calculate_rolling_volumes(
    items: DataFrame, start: date, window_weeks: int = 4
) -> DataFrame:
    """Return weekly ordered and delivered quantities per product from `start`, with `window_weeks` rolling sums."""
    movements = items.filter(
        (is_doc_type(ORDER) | is_doc_type(DELIVERY)) & isnotnull("product_id")
    )
    weekly_volumes = (
        movements.filter(col("doc_date") >= start)
        .groupBy("product_id", _week_number(start).alias("week"))
        .agg(
            to_quantity(F.sum(when(is_doc_type(ORDER), col("qty")))).alias(
                "ordered_qty"
            ),
            to_quantity(F.sum(when(is_doc_type(DELIVERY), col("qty")))).alias(
                "delivered_qty"
            ),
        )
    )
    # After aggregation, each window partition has at most one row per week, regardless of the product's item count.
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy("week")
        .rangeBetween(1 - window_weeks, 0)
    )
    return weekly_volumes.select(
        "product_id",
        date_add(lit(start), col("week") * DAYS_PER_WEEK).alias("week_start"),
        "ordered_qty",
        "delivered_qty",
        F.sum("ordered_qty").over(rolling_window).alias("rolling_ordered"),
        F.sum("delivered_qty").over(rolling_window).alias("rolling_delivered"),
    )


def estimate_year_end_volumes(
    items: DataFrame, baselines: DataFrame, cutoff: date
) -> DataFrame:
    """Estimate volume per product and year as deliveries through `cutoff` plus the baselines of later weeks."""
    actuals = items.filter(is_doc_type(DELIVERY) & (col("doc_date") <= cutoff)).select(
        "product_id",
        year("doc_date").alias("estimate_year"),
        col("qty").alias("actual_qty"),
    )
    forecast = baselines.filter(is_active() & (col("week_start") > cutoff)).select(
        "product_id",
        year("week_start").alias("estimate_year"),
        col("input_qty").alias("forecast_qty"),
    )
    return (
        actuals.unionByName(forecast, allowMissingColumns=True)
        .filter(isnotnull("product_id"))
        .groupBy("product_id", "estimate_year")
        .agg(
            *(
                to_quantity(F.sum(column)).alias(column)
                for column in ("actual_qty", "forecast_qty")
            )
        )
        .withColumn(
            "estimate_qty", to_quantity(col("actual_qty") + col("forecast_qty"))
        )
    )


def forecast_volume_trend(
    items: DataFrame, start: date, history_weeks: int, last_week: int
) -> DataFrame:
    """Fit a linear trend to each product's weekly deliveries and sum its positive forecasts through `last_week`.

    Weeks are numbered from 0 at `start`. Weeks without deliveries have zero volume, so all products share
    the same week numbers and the least-squares fit reduces to two exact sums per product.
    """
    in_history = datediff("doc_date", lit(start)).between(
        0, history_weeks * DAYS_PER_WEEK - 1
    )
    weekly_volumes = (
        items.filter(is_doc_type(DELIVERY) & isnotnull("product_id") & in_history)
        .groupBy("product_id", _week_number(start).alias("week"))
        .agg(zero_if_null(F.sum("qty")).alias("volume"))
    )
    mean_week = (history_weeks - 1) / 2
    sum_of_squares = history_weeks * (history_weeks**2 - 1) / 12
    total_volume = F.sum("volume").cast("double")
    slope = (
        F.sum(col("volume") * (col("week") - lit(Decimal(mean_week)))).cast("double")
        / sum_of_squares
    )
    coefficients = weekly_volumes.groupBy("product_id").agg(
        count("*").cast("int").alias("active_weeks"),
        (total_volume / history_weeks - slope * mean_week).alias("intercept"),
        slope.alias("slope"),
    )
    forecast_qty = aggregate(
        sequence(lit(history_weeks), lit(last_week)),
        lit(0.0),
        lambda acc, week: acc
        + greatest(col("intercept") + col("slope") * week, lit(0.0)),
    )
    return coefficients.withColumn("forecast_qty", forecast_qty)


def roll_up_volumes(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's subtree delivery totals and its own quantity, omitting subtrees without deliveries."""
    customer_deliveries = (
        items.filter(is_doc_type(DELIVERY))
        .groupBy(col("customer_id").alias("node_id"))
        .agg(count("*").alias("deliveries"), F.sum("qty").alias("qty"))
    )
    node_volumes = materialize(
        nodes.join(customer_deliveries, "node_id", "left").select(
            col("node_id").alias("node"),
            col("parent_id").alias("parent"),
            "node_kind",
            zero_if_null("deliveries").alias("deliveries"),
            to_quantity("qty").alias("delivered_qty"),
        )
    )
    totals = subtree_totals(node_volumes, ["deliveries", "delivered_qty"]).filter(
        col("deliveries") > 0
    )
    enriched = totals.join(
        node_volumes.select("node", "node_kind", col("delivered_qty").alias("own_qty")),
        "node",
    )
    return enriched.select(
        col("node").alias("node_id"),
        "node_kind",
        "deliveries",
        "delivered_qty",
        "own_qty",
    )


def _week_number(start: date) -> Column:
    return floor(datediff("doc_date", lit(start)) / DAYS_PER_WEEK).cast("int")
