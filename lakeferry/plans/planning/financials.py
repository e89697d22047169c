"""Promotion financials: gross sales, investments, cost of goods, margin and return on investment."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from lakeferry.functions.values import (
    is_active,
    to_money,
    zero_if_null,
    percent_of,
    to_quantity,
)
from lakeferry.operators.joins import lookup_join, hint_sort_merge
from lakeferry.operators.latest import last_by
from lakeferry.plans.marts.erp import get_client_deliveries, with_list_price
from lakeferry.plans.planning.family import SUPPORT, filter_active_lines
from lakeferry.plans.planning.promotions import BASES
from lakeferry.plans.planning.quantities import (
    calculate_actuals_from_deliveries,
    plan_from_baselines,
)
from lakeferry.workspace import run_concurrently, materialize

_KEY_COLUMNS = ["promo_id", "product_id"]
_METRIC_COLUMNS = (
    "baseline_qty",
    "qty",
    "gross_sales",
    "trade_investment",
    "shopper_investment",
    "net_sales",
    "cost_of_goods",
    "support_cost",
    "margin",
    "incremental_margin",
)


@dataclass(frozen=True)
class CostRates:
    """Cost rates as percentages of gross sales.

    `goods_pct` and `trade_pct` are defaults, used when the effective-dated table `dated` has no active `cogs` rate for
    the product or `trade` rate for the client on the promotion's start date. If rates overlap, the latest `valid_from`
    takes precedence, with ties broken by the highest `rate_id`. Dated rates outside 0 to 100 are ignored as invalid.
    """

    goods_pct: Decimal
    trade_pct: Decimal
    dated: DataFrame | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the applicable `goods_pct` and `trade_pct` to each row."""
        with_rates = df = materialize(df)
        for rate_column, default_rate, rate_kind, key_column in (
            ("goods_pct", self.goods_pct, "cogs", "product_id"),
            ("trade_pct", self.trade_pct, "trade", "client_id"),
        ):
            rate = lit(default_rate)
            if self.dated is not None:
                effective_rates = self._in_force(
                    df.select(key_column, "start_date").distinct(),
                    rate_kind,
                    key_column,
                )
                with_rates = lookup_join(
                    with_rates, effective_rates, [key_column, "start_date"]
                )
                rate = coalesce("rate_pct", rate)
            with_rates = with_rates.withColumn(
                rate_column, rate.cast("decimal(5,2)")
            ).drop("rate_pct")
        return with_rates

    def _in_force(
        self, node_dates: DataFrame, rate_kind: str, key_column: str
    ) -> DataFrame:
        """Return the effective rate per node and date. `node_dates` is unique on both, which bounds join fan-out."""
        rates = self.dated.filter(
            is_active()
            & (col("rate_kind") == rate_kind)
            & col("rate_pct").between(0, 100)
        )
        is_effective = col("start_date").between(
            col("valid_from"), coalesce("valid_to", "start_date")
        )
        by_date = (
            lookup_join(
                node_dates, hint_sort_merge(rates), {key_column: "node_id"}, "inner"
            )
            .filter(is_effective)
            .groupBy(key_column, "start_date")
        )
        return by_date.agg(
            last_by("rate_pct", ["valid_from", "rate_id"]).alias("rate_pct")
        )


def calculate_promoted_volumes(
    promos: DataFrame,
    lines: DataFrame,
    baselines: DataFrame,
    items: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Return `baseline_qty`, `plan_qty`, `actual_qty` and the unit `price` per promotion and product.

    The plan is the baseline with the uplift from the product's latest line or, without a baseline, the sum of the
    quantities entered on its lines. Actuals come from deliveries. The price is the client's list price on the start
    date, falling back to the latest entered price. If neither exists, it is 0 and `price_missing` is true.
    """

    def build_plans() -> DataFrame:
        entered_values = lines.select(
            "line_id", col("plan_qty").alias("entered_qty"), "unit_price"
        )
        line_plans = (
            plan_from_baselines(promos, lines, baselines)
            .join(hint_sort_merge(entered_values), "line_id")
            .dropna(subset=_KEY_COLUMNS)
        )
        product_plans = line_plans.groupBy(*_KEY_COLUMNS).agg(
            *(
                max_by(column, "line_id").alias(column)
                for column in ("baseline_qty", "plan_qty")
            ),
            F.sum("entered_qty").alias("entered_qty"),
            max_by("unit_price", when(isnotnull("unit_price"), col("line_id"))).alias(
                "unit_price"
            ),
        )
        promo_terms = promos.select(
            "promo_id", "client_id", "start_date", "discount_pct"
        )
        return lookup_join(product_plans, hint_sort_merge(promo_terms), ["promo_id"])

    def build_actuals() -> DataFrame:
        return calculate_actuals_from_deliveries(
            promos, lines, get_client_deliveries(items, nodes)
        )

    plans, actuals = run_concurrently(
        promos.sparkSession,
        lambda build: materialize(build()),
        [build_plans, build_actuals],
    )
    plan_qty = when(col("baseline_qty") != 0, col("plan_qty")).otherwise(
        to_quantity("entered_qty")
    )
    priced_plans = with_list_price(plans, items, "start_date")
    return priced_plans.join(actuals, _KEY_COLUMNS).select(
        *_KEY_COLUMNS,
        "client_id",
        "start_date",
        "discount_pct",
        "baseline_qty",
        plan_qty.alias("plan_qty"),
        col("delivered_qty").alias("actual_qty"),
        zero_if_null(coalesce("list_price", "unit_price")).alias("price"),
        coalesce("list_price", "unit_price").isNull().alias("price_missing"),
    )


def calculate_product_financials(volumes: DataFrame, rates: CostRates) -> DataFrame:
    """Return financials per promotion, product and `basis` (plan, actual) from `calculate_promoted_volumes` output.

    Trade investment uses the client's standing trade terms and shopper investment uses the promotion's
    discount; both apply to all units sold. Incremental margin is the margin in excess of what the baseline
    volume would have earned without a discount.
    """
    basis_structs = [
        struct(lit(basis).alias("basis"), col(f"{basis}_qty").alias("qty"))
        for basis in BASES
    ]
    unpivoted = rates.attach(volumes).select("*", inline(array(*basis_structs)))
    gross_sales = to_money(col("qty") * col("price"))
    baseline_sales = to_money(col("baseline_qty") * col("price"))
    trade_spend, shopper_spend, cogs = (
        percent_of(gross_sales, rate)
        for rate in ("trade_pct", "discount_pct", "goods_pct")
    )
    margin = gross_sales - trade_spend - shopper_spend - cogs
    baseline_margin = (
        baseline_sales
        - percent_of(baseline_sales, "trade_pct")
        - percent_of(baseline_sales, "goods_pct")
    )
    metrics = {
        "gross_sales": gross_sales,
        "trade_investment": trade_spend,
        "shopper_investment": shopper_spend,
        "net_sales": gross_sales - trade_spend - shopper_spend,
        "cost_of_goods": cogs,
        "support_cost": to_money(lit(0)),
        "margin": margin,
        "incremental_margin": margin - baseline_margin,
    }
    return unpivoted.withColumns(metrics).select(
        *_KEY_COLUMNS, "basis", *_METRIC_COLUMNS, "price_missing"
    )


def with_promotion_totals(
    product_financials: DataFrame, promos: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append a total row per promotion and basis, including support costs, to `calculate_product_financials` output.

    `level` distinguishes product rows from totals. `return_pct` is the incremental margin as a percentage of shopper
    investment plus support cost; it is null on product rows because support is not allocated to products.
    A promotion's `price_missing` is true if it is true for any of its products.
    """
    product_financials = materialize(product_financials)
    totals = (
        product_financials.unionByName(
            _calculate_support_costs(promos, lines), allowMissingColumns=True
        )
        .groupBy("promo_id", "basis")
        .agg(
            *(zero_if_null(F.sum(column)).alias(column) for column in _METRIC_COLUMNS),
            (count_if("price_missing") > 0).alias("price_missing"),
        )
    )
    investment = col("shopper_investment") + col("support_cost")
    return_pct = when(
        investment > 0, col("incremental_margin").cast("double") * 100 / investment
    )
    return product_financials.unionByName(
        totals.withColumn("return_pct", return_pct), allowMissingColumns=True
    ).select(
        when(isnull("product_id"), "promotion").otherwise("product").alias("level"), "*"
    )


def _calculate_support_costs(promos: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the support cost and the corresponding margin deductions for every promotion and basis."""
    by_promotion = filter_active_lines(lines, SUPPORT).groupBy("promo_id")
    promo_costs = by_promotion.agg(
        *(F.sum(f"{basis}_cost").alias(basis) for basis in BASES)
    )
    support_cost = to_money(zero_if_null("support_cost"))
    return (
        promos.select("promo_id")
        .join(hint_sort_merge(promo_costs), "promo_id", "left")
        .unpivot("promo_id", list(BASES), "basis", "support_cost")
        .withColumns(
            {
                "support_cost": support_cost,
                "margin": -support_cost,
                "incremental_margin": -support_cost,
            }
        )
    )
