"""Planning jobs for the nightly run of 30 June 2024, each using its own scratch copy of the input tables."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from lakeferry.functions.values import is_active, zero_if_null
from lakeferry.operators.joins import with_match_flag, lookup_join
from lakeferry.operators.merge import union_all
from lakeferry.plans.marts.erp import get_client_deliveries, get_current_items
from lakeferry.plans.planning import (
    baselines,
    difference,
    fan_out,
    feed,
    financials,
    locks,
    promotions,
    quantities,
    queues,
    scenarios,
)
from lakeferry.plans.planning.family import (
    LIVE_SCENARIO,
    PRODUCT,
    PROMO,
    find_orphans,
    is_line,
    is_live,
)
from lakeferry.plans.planning.night import NightlyRun
from lakeferry.plans.planning.response import train_and_score
from lakeferry.sources.snapshots import scratch_store
from lakeferry.sources.tables import TableFolder, read_table

HANDLER_ID = "night-0630"
RUN_TIME = datetime(2024, 6, 30, 22, 30)
END_TIME = datetime(2024, 6, 30, 23, 30)
BUDGET_SCOPE = scenarios.ImportScope(2024, ("budget_a", "budget_b"))
# Assumed default rates for products and clients that have no specific rate.
STANDARD_RATES = financials.CostRates(goods_pct=Decimal(55), trade_pct=Decimal(12))


def nightly_recalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly pipeline and return the day-over-day changes in planned quantities."""
    return NightlyRun(
        TableFolder(spark, data_dir), scratch_store(spark), RUN_TIME, HANDLER_ID
    ).run()


def baseline_feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate every inbound baseline line."""
    return feed.validate_feed(scratch_store(spark, data_dir))


def baseline_split_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the rows of each inbound file as new, changed or unchanged."""
    return feed.split_incoming(scratch_store(spark, data_dir))


def baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each baseline value across files."""
    return feed.build_revision_history(read_table(spark, data_dir, "baseline_feed"))


def baseline_file_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending files and return all baselines, labelled as updated, inserted or kept."""
    store = scratch_store(spark, data_dir)
    baselines.apply_pending_files(store, RUN_TIME)
    changes = union_all(
        store[name].select("baseline_id", lit(change_type).alias("change"))
        for name, change_type in (
            (baselines.UPDATES_TABLE, "updated"),
            (baselines.INSERTS_TABLE, "inserted"),
        )
    )
    labelled = (
        store["baselines"]
        .join(changes, "baseline_id", "left")
        .fillna({"change": "kept"})
    )
    old_id = when(col("change") != "inserted", col("baseline_id")).alias("old_id")
    return labelled.select(
        old_id, *feed.BASELINE_KEY, "input_qty", "need_processing", "disabled", "change"
    )


def baseline_recalculate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate the flagged baselines and return the resulting quantities for all rows."""
    store = scratch_store(spark, data_dir)
    pending = store["baselines"].filter(baselines.needs_recalculation())
    pending_count = baselines.recalculate_flagged(store)
    after = store["baselines"].select(
        "baseline_id", "sell_in_qty", "sell_out_qty", "need_processing"
    )
    result = with_match_flag(
        after, pending, ["baseline_id"], "recalculated", unique=True
    )
    return result.withColumn("pending_count", lit(pending_count).cast("bigint"))


def promo_select_and_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and lock the live promotions affected by open incidents."""
    return locks.select_and_lock(scratch_store(spark, data_dir), HANDLER_ID, RUN_TIME)


def promo_locks_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the nightly handler's locks and return all locks, flagging those whose promotion is still blocked."""
    return locks.release_locks(scratch_store(spark, data_dir), HANDLER_ID, END_TIME)


def promo_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live plan's promotion terms from matching promotions in scenario budget_a and store the result."""
    store = scratch_store(spark, data_dir)
    promos = store["promos"]
    scenario = col("scenario_name")
    staged = promos.filter((scenario == "budget_a") & is_active())
    store.commit(
        {
            "live_promos": promotions.update_from_staged(
                promos.filter(scenario == LIVE_SCENARIO), staged
            )
        }
    )
    return store["live_promos"].select(
        "promo_id", "promo_number", *promotions.EDITABLE_COLUMNS, "updated"
    )


def promo_products_add_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing product lines to live promotions and return all product lines."""
    store = scratch_store(spark, data_dir)
    promotions.add_missing_products(store, store["promos"].filter(is_live()))
    products = store["promo_lines"].filter(is_line(PRODUCT))
    lines = with_match_flag(
        products,
        store[promotions.NEW_LINES_TABLE],
        ["line_id"],
        "inserted",
        unique=True,
    )
    old_id = when(~col("inserted"), col("line_id")).alias("old_id")
    return lines.select(old_id, "promo_id", "product_id", "disabled", "inserted")


def promo_plan_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the planned quantity of each live product line from the baselines."""
    tables = TableFolder(spark, data_dir)
    return quantities.plan_from_baselines(
        tables["promos"].filter(is_live()), tables["promo_lines"], tables["baselines"]
    )


def promo_actuals_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the quantity of each product delivered during its live promotion."""
    tables = TableFolder(spark, data_dir)
    deliveries = get_client_deliveries(
        get_current_items(tables["erp_items"]), tables["master_nodes"]
    )
    return quantities.calculate_actuals_from_deliveries(
        tables["promos"].filter(is_live()), tables["promo_lines"], deliveries
    )


def promo_parameters_calc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each live promotion's plan and actual totals."""
    store = scratch_store(spark, data_dir)
    return promotions.calculate_parameters(store, store["promos"].filter(is_live()))


def promo_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate plan and actual financials for live promotions and their products using effective-dated cost rates."""
    tables = TableFolder(spark, data_dir)
    live_promos = tables["promos"].filter(is_live())
    lines = tables["promo_lines"]
    items = get_current_items(tables["erp_items"])
    volumes = financials.calculate_promoted_volumes(
        live_promos, lines, tables["baselines"], items, tables["master_nodes"]
    )
    rates = replace(STANDARD_RATES, dated=tables.get("cost_rates"))
    return financials.with_promotion_totals(
        financials.calculate_product_financials(volumes, rates), live_promos, lines
    )


def promo_daily_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the daily differences in planned quantity, then roll the values forward."""
    store = scratch_store(spark, data_dir)
    changes = difference.store_differences(store)
    difference.roll_forward(store)
    return changes


def promo_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product line's actual-to-plan volume ratio, training on promotions started before May 2024."""
    return train_and_score(scratch_store(spark, data_dir), test_from=date(2024, 5, 1))


def support_cost_allocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each budget across its support lines, exact to the cent."""
    tables = TableFolder(spark, data_dir)
    return promotions.allocate_budgets(tables["promos"], tables["promo_lines"])


def family_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion lines with a missing parent at any level of the hierarchy."""
    tables = TableFolder(spark, data_dir)
    return find_orphans(tables["promos"], tables["promo_lines"])


def scenario_main_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each scenario would make to the live plan."""
    tables = TableFolder(spark, data_dir)
    return scenarios.compare_with_live(tables["promos"], tables["promo_lines"])


def scenario_merge_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the budget scenarios for import and return the old-to-new id mapping of the copied rows."""

    def build_id_mapping(entity: str, copies: DataFrame) -> DataFrame:
        foreign_keys = (
            [lit(None)] * 2
            if entity == PROMO
            else [col("promo_id"), col("parent_line_id")]
        )
        return copies.select(
            lit(entity).alias("entity"),
            (scenarios.get_id_column(entity) - BUDGET_SCOPE.id_shift).alias("old_id"),
            scenarios.get_id_column(entity).alias("new_id"),
            *(
                key.cast("bigint").alias(name)
                for key, name in zip(foreign_keys, ("new_promo_id", "new_parent_id"))
            ),
            "collides",
        )

    staged = scenarios.stage_copies(scratch_store(spark, data_dir), BUDGET_SCOPE)
    return union_all(
        build_id_mapping(entity, copies) for entity, copies in staged.items()
    )


def scenario_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the budget scenarios and return all promotions and lines, labelled as inserted, disabled or kept."""
    store = scratch_store(spark, data_dir)
    promos_before = store["promos"]
    lines_before = store["promo_lines"]
    scenarios.promote(store, BUDGET_SCOPE, RUN_TIME)

    def label_changes(before: DataFrame, after: DataFrame, id_column: str) -> DataFrame:
        previous = before.select(id_column, struct("disabled").alias("earlier"))
        is_unchanged = col("disabled").eqNullSafe(col("earlier.disabled"))
        change_type = (
            when(isnull("earlier"), "inserted")
            .when(is_unchanged, "kept")
            .otherwise("disabled")
        )
        return after.join(previous, id_column, "left").withColumns(
            {"row_id": col(id_column), "change": change_type}
        )

    promos = label_changes(promos_before, store["promos"], "promo_id").withColumn(
        "entity", lit(PROMO)
    )
    lines = label_changes(lines_before, store["promo_lines"], "line_id")
    lines = lines.withColumnsRenamed(
        {"line_kind": "entity", "promo_id": "line_promo_id"}
    )
    return promos.unionByName(lines, allowMissingColumns=True).select(
        "entity",
        "row_id",
        "line_promo_id",
        "parent_line_id",
        "scenario_name",
        "deleted_date",
        "disabled",
        "change",
    )


def client_snapshot_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the copy tasks and return the row count and id range in the client's folder per task and table."""
    store = scratch_store(spark, data_dir)
    clients_root = f"{store.root}/clients"
    tasks = fan_out.process_copy_tasks(store, clients_root, RUN_TIME)

    def summarize_copies(table: str) -> DataFrame:
        copies = fan_out.read_client_copies(store, clients_root, table)
        folder_stats = copies.groupBy("folder").agg(
            count("*").alias("rows"),
            F.min(copies[0]).alias("min_id"),
            F.max(copies[0]).alias("max_id"),
        )
        row_count = when(col("success") == 1, zero_if_null("rows")).alias("row_count")
        return lookup_join(tasks, folder_stats, ["folder"]).select(
            "task_id",
            lit(table).alias("entity_name"),
            "success",
            "folder",
            row_count,
            "min_id",
            "max_id",
        )

    return union_all(map(summarize_copies, fan_out.COPIED_TABLES))


def active_queue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active entries of each work queue, ranked in processing order."""
    return queues.rank_active_entries(read_table(spark, data_dir, "queue_entries"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbound files that have not been applied yet."""
    tables = TableFolder(spark, data_dir)
    return queues.find_pending_files(
        tables["queue_entries"], tables["run_events"], tables["baseline_feed"]
    )


def queue_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and store the queue entries with outcomes from the audit log after a successful nightly run."""
    store = scratch_store(spark, data_dir)
    entries = queues.mark_processed(
        store, store["run_events"], run_succeeded=True, end_time=END_TIME
    )
    return entries.select("entry_id", "queue_name", "success", "process_date", "marked")
