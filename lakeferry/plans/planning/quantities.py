"""Calculate planned promotion quantities from baselines and actual quantities from deliveries."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by

from lakeferry.functions.values import is_active, zero_if_null, to_quantity
from lakeferry.operators.intervals import range_totals
from lakeferry.operators.joins import lookup_join, hint_sort_merge
from lakeferry.plans.marts.volumes import DAYS_PER_WEEK
from lakeferry.plans.planning.family import CORRECTION, PRODUCT, filter_active_lines
from lakeferry.workspace import materialize_as_parquet

_CLIENT_PRODUCT_KEY = ("client_id", "product_id")
_PROMO_PERIOD_COLUMNS = ("promo_id", "client_id", "start_date", "end_date")


def plan_from_baselines(
    promos: DataFrame, lines: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Calculate the planned quantity of each active product line: the promotion period's baseline plus uplift.

    Weekly sell-in quantities are prorated evenly by day. The line's latest correction overrides
    the promotion's uplift.
    """
    products = filter_active_lines(lines, PRODUCT).select(
        "line_id", "promo_id", "product_id"
    )
    promo_products = _join_promotion_terms(
        products, promos.select(*_PROMO_PERIOD_COLUMNS, "uplift_pct")
    )
    active_baselines = baselines.filter(is_active())
    totals = range_totals(
        promo_products,
        active_baselines,
        _CLIENT_PRODUCT_KEY,
        "week_start",
        ["sell_in_qty"],
        span_days=DAYS_PER_WEEK,
    )
    corrections = (
        filter_active_lines(lines, CORRECTION)
        .filter(isnotnull("uplift_pct"))
        .groupBy("parent_line_id")
        .agg(max_by("uplift_pct", "line_id").alias("corrected_pct"))
        .withColumnRenamed("parent_line_id", "line_id")
    )
    # Keep the combined precision under 38 digits so Spark doesn't reduce the scale of the multiplication below.
    baseline = F.round(col("sell_in_qty") / DAYS_PER_WEEK, 3).cast("decimal(26,3)")
    uplift = zero_if_null(coalesce("corrected_pct", "uplift_pct")).cast("decimal(5,2)")
    return totals.join(hint_sort_merge(corrections), "line_id", "left").select(
        "line_id",
        "promo_id",
        "product_id",
        to_quantity(baseline).alias("baseline_qty"),
        uplift.alias("uplift_pct"),
        to_quantity(F.round(baseline * (uplift * lit(Decimal("0.01")) + 1), 3)).alias(
            "plan_qty"
        ),
    )


def calculate_actuals_from_deliveries(
    promos: DataFrame, lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Aggregate deliveries to the client during the promotion period, per promotion and product.

    `deliveries` is the output of `get_client_deliveries`. If promotions overlap, a delivery counts toward each.
    """
    products = (
        filter_active_lines(lines, PRODUCT)
        .select("promo_id", "product_id")
        .dropna()
        .distinct()
    )
    promo_products = _join_promotion_terms(
        products, promos.select(*_PROMO_PERIOD_COLUMNS)
    )
    facts = deliveries.withColumn("deliveries", lit(1).cast("bigint"))
    return range_totals(
        promo_products, facts, _CLIENT_PRODUCT_KEY, "doc_date", ["deliveries", "qty"]
    ).select(
        "promo_id",
        "product_id",
        "deliveries",
        to_quantity("qty").alias("delivered_qty"),
    )


def _join_promotion_terms(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Join products to their promotion's terms and materialize the result.

    Materializing gives Spark size statistics, so on small runs the keys are broadcast and prune facts at the scan.
    """
    return materialize_as_parquet(
        lookup_join(products, hint_sort_merge(terms), ["promo_id"], "inner"), "promoted"
    )
