"""Maintain promotions and their lines, and aggregate line metrics to promotion level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit

from lakeferry.functions.values import (
    is_active,
    to_money,
    zero_if_null,
    percent_of,
    to_quantity,
)
from lakeferry.operators.allocation import allocate_by_weight
from lakeferry.operators.joins import semi_join, anti_join, lookup_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.merge import apply_updates
from lakeferry.operators.ordering import with_surrogate_ids
from lakeferry.plans.marts.master_data import find_descendant_products
from lakeferry.plans.planning.family import (
    BUDGET,
    PRODUCT,
    SUPPORT,
    filter_active_lines,
)
from lakeferry.sources.snapshots import SnapshotStore

NEW_LINES_TABLE = "new_product_lines"
PRODUCT_RESULTS_TABLE = "product_results"
SUPPORT_RESULTS_TABLE = "support_results"
PROMO_RESULTS_TABLE = "promo_results"
RESULT_TABLES = (PRODUCT_RESULTS_TABLE, SUPPORT_RESULTS_TABLE, PROMO_RESULTS_TABLE)

EDITABLE_COLUMNS = (
    "promo_name",
    "mechanic",
    "discount_pct",
    "uplift_pct",
    "start_date",
    "end_date",
)
BASES = ("plan", "actual")


def update_from_staged(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Update promotion terms from the latest staged row per `promo_number`, flagging matched rows as `updated`."""
    order_by = ["last_modified_date", "promo_id"]
    latest = latest_per_key(
        staged.select("promo_number", *EDITABLE_COLUMNS, *order_by),
        ["promo_number"],
        order_by,
    )
    return apply_updates(target, latest.drop(*order_by), ["promo_number"])


def find_missing_product_lines(
    promos: DataFrame, lines: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return a new, empty line for each product under a promotion's hierarchy node that has no active line in it."""
    join_keys = ["promo_id", "product_id"]
    expected = lookup_join(
        promos, find_descendant_products(nodes, promos), ["product_node_id"], "inner"
    ).select(*join_keys)
    existing = semi_join(
        filter_active_lines(lines, PRODUCT), promos, ["promo_id"], unique=True
    )
    # Reserve referenced parent ids too: reusing one would attach an orphaned correction to the new line.
    used_ids = lines.select(greatest("line_id", "parent_line_id").alias("line_id"))
    missing = with_surrogate_ids(
        anti_join(expected, existing, join_keys), used_ids, "line_id"
    )
    return missing.withColumns({"line_kind": lit(PRODUCT), "disabled": lit(0)})


def add_missing_products(store: SnapshotStore, promos: DataFrame) -> None:
    """Stage the missing product lines for `promos` and append them to `promo_lines`."""
    store.commit(
        {
            NEW_LINES_TABLE: find_missing_product_lines(
                promos, store["promo_lines"], store["master_nodes"]
            )
        }
    )
    store.commit(append={"promo_lines": store[NEW_LINES_TABLE]})


def calculate_parameters(store: SnapshotStore, promos: DataFrame) -> DataFrame:
    """Calculate and store plan and actual metrics for `promos` per product line, support line and promotion.

    Stored results for other promotions are preserved. Returns the promotion-level results table.
    """
    lines = store["promo_lines"]
    products = semi_join(
        filter_active_lines(lines, PRODUCT), promos, ["promo_id"], unique=True
    ).select(
        "line_id",
        "promo_id",
        "product_id",
        *(to_quantity(f"{basis}_qty").alias(f"{basis}_qty") for basis in BASES),
        *(
            to_money(zero_if_null(col(f"{basis}_qty") * col("unit_price"))).alias(
                f"{basis}_value"
            )
            for basis in BASES
        ),
    )
    supports = semi_join(
        filter_active_lines(lines, SUPPORT), promos, ["promo_id"], unique=True
    ).select(
        "line_id",
        "promo_id",
        *(
            to_money(zero_if_null(f"{basis}_cost")).alias(f"{basis}_support")
            for basis in BASES
        ),
    )
    line_results = {PRODUCT_RESULTS_TABLE: products, SUPPORT_RESULTS_TABLE: supports}
    store.commit(
        {
            name: merge_with_stored_results(store, name, df, promos)
            for name, df in line_results.items()
        }
    )
    totals = _calculate_promotion_totals(
        promos, store[PRODUCT_RESULTS_TABLE], store[SUPPORT_RESULTS_TABLE]
    )
    store.commit(
        {
            PROMO_RESULTS_TABLE: merge_with_stored_results(
                store, PROMO_RESULTS_TABLE, totals, promos
            )
        }
    )
    return store[PROMO_RESULTS_TABLE]


def merge_with_stored_results(
    store: SnapshotStore, table_name: str, results: DataFrame, promos: DataFrame
) -> DataFrame:
    """Union the new `results` for `promos` with the rows stored in `table_name` for all other promotions."""
    if table_name not in store:
        return results
    return results.unionByName(
        anti_join(store[table_name], promos, ["promo_id"], unique=True)
    )


def allocate_budgets(promos: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each shared budget across its support lines, weighted by promotion duration in days."""
    duration_days = greatest(datediff("end_date", "start_date") + 1, lit(0))
    weights = promos.filter(is_active()).select(
        "promo_id", duration_days.alias("weight")
    )
    budgets = (
        filter_active_lines(lines, BUDGET)
        .select("line_id", col("plan_cost").alias("allocated_cost"))
        .dropna()
    )
    supports = filter_active_lines(lines, SUPPORT).select(
        "line_id", col("parent_line_id").alias("budget_id"), "promo_id"
    )
    weighted = lookup_join(
        lookup_join(supports, weights, ["promo_id"], "inner"),
        budgets,
        {"budget_id": "line_id"},
        "inner",
    )
    return allocate_by_weight(
        weighted, "budget_id", "allocated_cost", "weight", tie_break="line_id"
    )


def _calculate_promotion_totals(
    promos: DataFrame, products: DataFrame, supports: DataFrame
) -> DataFrame:
    """Aggregate line metrics per promotion. Spend is the discount on product value plus support costs."""
    quantity_cols = [f"{basis}_qty" for basis in BASES]
    amount_cols = [
        f"{basis}_{metric}" for metric in ("value", "support") for basis in BASES
    ]
    totals = (
        products.withColumn("product_lines", lit(1))
        .unionByName(supports, allowMissingColumns=True)
        .groupBy("promo_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("product_lines", *quantity_cols, *amount_cols)
            )
        )
    )
    spend_exprs = {
        f"{basis}_spend": percent_of(zero_if_null(f"{basis}_value"), "discount_pct")
        + zero_if_null(f"{basis}_support")
        for basis in BASES
    }
    return promos.join(totals, "promo_id", "left").select(
        "promo_id",
        zero_if_null("product_lines").alias("product_lines"),
        *(to_quantity(name).alias(name) for name in quantity_cols),
        *(to_money(zero_if_null(name)).alias(name) for name in amount_cols),
        *(to_money(expr).alias(name) for name, expr in spend_exprs.items()),
    )
