"""Tests that tables which grow with data volume are not broadcast, even when their files are small."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lakeferry.plans.planning import queries
from tests.comparing import get_planned_broadcast_joins, collect_row_counts

NUM_PROMOTIONS = 60_000


@pytest.fixture(scope="module")
def compressed_dir(spark, tmp_path_factory) -> str:
    """Write tables that compress to well below Spark's broadcast threshold. Each promotion has one product."""
    data_dir = tmp_path_factory.mktemp("compressed")
    count = NUM_PROMOTIONS
    tables = {
        "promos": f"""
            SELECT id promo_id, if(id < {count}, 'main', 'budget_a') scenario_name, 2024 budget_year, id client_id,
                date'2024-01-01' start_date, date'2024-01-07' end_date, 10.00 discount_pct, 50.00 uplift_pct, 0 disabled
            FROM range({count + 10})""",
        "promo_lines": f"""
            SELECT if(id = 0, {count + 1_000_000}, id) line_id, 'product' line_kind, id promo_id, id product_id,
                bigint(null) parent_line_id, 1.000 plan_qty, 2.00 unit_price, 0.00 uplift_pct, 0.00 plan_cost,
                0.00 actual_cost, 0 disabled
            FROM range({count + 10})""",
        "master_nodes": f"""
            SELECT id node_id, if(id < {count}, 'client', 'shipto') node_kind, id - {count} parent_id,
                string(id) node_code, 0 disabled
            FROM range({2 * count})""",
        "erp_items": f"""
            SELECT id record_id, 'delivery' doc_type, id item_id, id order_item_id, id + {count} customer_id,
                id product_id, date'2024-01-03' doc_date, 5.000 qty, 2.00 unit_price, false cancelled
            FROM range({count})""",
        "baselines": f"""
            SELECT id client_id, id product_id, date'2024-01-01' week_start, 10.000 sell_in_qty, 0 disabled
            FROM range({count})""",
        "cost_rates": f"""
            SELECT id rate_id, 'cogs' rate_kind, id node_id, date'2024-01-01' valid_from, date(null) valid_to,
                40.00 rate_pct, 0 disabled
            FROM range({count})""",
    }
    for name, sql in tables.items():
        spark.sql(sql).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def broadcasts(monkeypatch) -> list[str]:
    """Record the planned broadcast joins of every DataFrame that is written or checkpointed."""
    joins = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def record_joins(df: DataFrame) -> DataFrame:
        joins.extend(get_planned_broadcast_joins(df))
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(record_joins(df)))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(record_joins(df))
    )
    return joins


def test_scenario_staging_does_not_broadcast_ids(spark, compressed_dir, broadcasts):
    copy_counts = collect_row_counts(
        queries.scenario_merge_prepare(spark, compressed_dir), "entity", "collides"
    )
    assert copy_counts == {
        ("promo", False): 10,
        ("product", False): 9,
        ("product", True): 1,
    }
    assert not broadcasts


def test_actuals_do_not_broadcast_hierarchy_promotions_or_running_totals(
    spark, compressed_dir, broadcasts
):
    actuals_df = queries.promo_actuals_from_deliveries(spark, compressed_dir)
    assert collect_row_counts(actuals_df, "deliveries", "delivered_qty") == {
        (1, 5): NUM_PROMOTIONS
    }
    assert not broadcasts + get_planned_broadcast_joins(actuals_df)


def test_financials_do_not_broadcast_lines_promotions_or_rates(
    spark, compressed_dir, broadcasts
):
    financials_df = queries.promo_financials(spark, compressed_dir)
    metrics = [("plan", 15, 30, 12), ("actual", 5, 10, 4)]
    expected = {
        (level, *row): NUM_PROMOTIONS
        for level in ("product", "promotion")
        for row in metrics
    }
    assert (
        collect_row_counts(
            financials_df, "level", "basis", "qty", "gross_sales", "cost_of_goods"
        )
        == expected
    )
    assert not broadcasts + get_planned_broadcast_joins(financials_df)
