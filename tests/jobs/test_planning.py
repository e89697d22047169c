"""Tests for the persisted output and idempotency of the planning jobs."""

from collections import ChainMap
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_if, isnull, lit

from lakeferry.plans.audit.error_log import ERROR_LOG
from lakeferry.plans.marts.publishing import overwrite_table
from lakeferry.plans.planning import (
    baselines,
    difference,
    fan_out,
    feed,
    locks,
    queues,
    scenarios,
)
from lakeferry.plans.planning.carry import merge_source_changes
from lakeferry.plans.planning.financials import CostRates, calculate_product_financials
from lakeferry.plans.planning.night import (
    STATEFUL_TABLES,
    NightlyRun,
    recalculate_promotions,
)
from lakeferry.plans.planning.queries import (
    BUDGET_SCOPE,
    END_TIME,
    HANDLER_ID,
    RUN_TIME,
)
from lakeferry.plans.planning.sql import NIGHTLY_RECALCULATION
from lakeferry.plans.planning.target import (
    LOAD_ORDER,
    ScenarioPublisher,
    get_target_table_name,
)
from lakeferry.sources.databases import scratch_database
from lakeferry.sources.dated import read_date_partitions
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.tables import TableFolder
from lakeferry.sources.warehouse import scratch_warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_row_counts


def assert_unique(df, id_column: str) -> None:
    assert set(collect_row_counts(df.dropna(subset=id_column), id_column).values()) == {
        1
    }
    assert df.filter(isnull(id_column)).isEmpty()


def test_apply_pending_files_closes_queue_entries_and_is_idempotent(store):
    baselines.apply_pending_files(store, RUN_TIME)
    applied = collect_row_counts(store["baselines"])
    quarantined = store[baselines.QUARANTINE_TABLE].count()
    assert (
        quarantined
        and store[baselines.UPDATES_TABLE].count()
        and store[baselines.INSERTS_TABLE].count()
    )
    assert store["queue_entries"].filter(queues.is_pending_file()).isEmpty()
    assert_unique(store["baselines"], "baseline_id")
    baselines.apply_pending_files(store, END_TIME)
    assert (
        collect_row_counts(store["baselines"]),
        store[baselines.QUARANTINE_TABLE].count(),
    ) == (applied, quarantined)


def test_recalculation_writes_nothing_without_flagged_rows(store):
    assert baselines.recalculate_flagged(store) > 0
    folders = store.folders_in_use()
    assert baselines.recalculate_flagged(store) == 0
    assert store.folders_in_use() == folders


def test_validation_splits_lines_into_valid_and_quarantine(store):
    verdicts_df = feed.validate_feed(store)
    assert (
        store["valid_lines"].count() + store["quarantine"].count()
        == verdicts_df.count()
    )
    assert collect_row_counts(store["quarantine"], "verdict") == collect_row_counts(
        verdicts_df.filter("verdict <> 'valid'"), "verdict"
    )


def test_locking_adds_only_missing_locks(store, tables):
    selection = collect_row_counts(locks.select_and_lock(store, HANDLER_ID, RUN_TIME))
    entries = collect_row_counts(store["queue_entries"])
    own_locks = collect_row_counts(
        store["queue_entries"].filter(locks.is_own_lock(HANDLER_ID)), "promo_id"
    )
    assert (
        collect_row_counts(tables["queue_entries"]) < entries
        and collect_row_counts(locks.read_locked_promotions(store)) <= own_locks
    )
    assert_unique(store["queue_entries"], "entry_id")
    assert (
        collect_row_counts(locks.select_and_lock(store, HANDLER_ID, END_TIME))
        == selection
    )
    assert collect_row_counts(store["queue_entries"]) == entries


def test_failed_run_leaves_incidents_open(store):
    open_before = store["queue_entries"].filter(queues.is_open(queues.INCIDENT)).count()
    queues.mark_processed(
        store, store["run_events"], run_succeeded=False, end_time=END_TIME
    )
    assert (
        store["queue_entries"].filter(queues.is_open(queues.INCIDENT)).count()
        == open_before
        > 0
    )


def test_no_differences_after_roll_forward(store):
    assert difference.store_differences(store).count() > 0
    difference.roll_forward(store)
    assert difference.store_differences(store).count() == 0


def test_nightly_run_resumes_to_same_result_after_failure(
    spark, tables, small_dir, root
):
    def calculate_then_fail(store, promos):
        recalculate_promotions(store, promos)
        raise RuntimeError("lost the cluster")

    def count_open_incidents_and_locks() -> tuple[int, int]:
        conditions = queues.is_open(queues.INCIDENT), locks.is_own_lock(HANDLER_ID)
        return tuple(store["queue_entries"].agg(*map(count_if, conditions)).first())

    store = SnapshotStore(spark, root)
    job = NightlyRun(
        tables, store, RUN_TIME, HANDLER_ID, database=scratch_warehouse(spark)
    )
    with pytest.raises(RuntimeError):
        replace(job, calculate=calculate_then_fail).run()
    assert min(count_open_incidents_and_locks()) > 0
    assert (
        read_date_partitions(spark, f"{root}/archive/raw/Promo").count()
        == tables["promos"].count()
    )

    assert_matches_sql(job.run(), NIGHTLY_RECALCULATION, small_dir)
    assert count_open_incidents_and_locks() == (0, 0)
    assert_unique(store["promo_lines"], "line_id")
    assert_rows_equal(
        store[ERROR_LOG].select("log_message"), ("[ERROR]: lost the cluster",)
    )
    assert (
        job.database.count("TEMP_PROMO_RESULTS")
        == locks.read_locked_promotions(store).count()
    )
    num_added_lines = store["promo_lines"].count() - tables["promo_lines"].count()
    assert num_added_lines > 0
    assert (
        job.database.read("TEMP_PROMO_LINES")
        .join(tables["promo_lines"], "line_id", "anti")
        .count()
        == num_added_lines
    )
    assert_matches_sql(job.run(), NIGHTLY_RECALCULATION, small_dir)

    assert (
        job.database.read("TEMP_QUEUE_ENTRIES")
        .filter("queue_name = 'file' AND success = 1")
        .count()
        > 0
    )

    persisted_state = {
        name: collect_row_counts(store[name])
        for name in (*STATEFUL_TABLES, baselines.QUARANTINE_TABLE, "promo_results")
    }
    assert_rows_equal(
        NightlyRun(tables, store, RUN_TIME + timedelta(1), "night-0701").run()
    )
    assert {
        name: collect_row_counts(store[name]) for name in persisted_state
    } == persisted_state
    assert (
        len(
            collect_row_counts(
                read_date_partitions(spark, f"{root}/archive/output/PromoProduct"),
                "run_date",
            )
        )
        == 2
    )


def test_merge_applies_source_changes_and_reassigns_colliding_local_ids(frame):
    schema = "id bigint, name string, qty int"
    previous_source_df = frame(
        schema, (1, "same", 0), (2, "edited", 0), (3, "removed", 0)
    )
    local_df = frame(
        schema,
        (1, "same", 1),
        (2, "edited", 1),
        (3, "removed", 1),
        (4, "added", 1),
        (5, "handed back", 1),
    )
    current_source_df = frame(
        schema, (1, "same", 0), (2, "edited", 2), (4, "new", 2), (5, "handed back", 2)
    )
    merged_df = merge_source_changes(
        local_df, previous_source_df, current_source_df, "id", ["name"]
    )
    assert_rows_equal(
        merged_df,
        (1, "same", 1),
        (2, "edited", 2),
        (4, "new", 2),
        (5, "handed back", 2),
        (6, "added", 1),
    )
    assert (
        merge_source_changes(
            local_df, previous_source_df, previous_source_df, "id", ["name"]
        )
        is None
    )


def test_publishing_to_database_is_idempotent_on_retry(spark, store, monkeypatch):
    def read_entity(entity: str):
        return (
            store["promos"]
            if entity == "promo"
            else store["promo_lines"].filter(col("line_kind") == entity)
        )

    database = scratch_database(spark)
    for entity in LOAD_ORDER:
        overwrite_table(database, get_target_table_name(entity), read_entity(entity))
    original_insert = database.insert_accepted
    publisher = ScenarioPublisher(store, BUDGET_SCOPE, RUN_TIME, database)

    def insert_then_fail(*args):
        original_insert(*args)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(database, "insert_accepted", insert_then_fail)
        publisher.run()
    publisher.run()
    for entity in LOAD_ORDER:
        assert collect_row_counts(
            database.read(get_target_table_name(entity), ranges=1)
        ) == collect_row_counts(read_entity(entity))


def test_promote_reports_rejections_and_is_idempotent(spark, awkward_dir, root):
    store = SnapshotStore(spark, root, TableFolder(spark, awkward_dir))
    scenarios.promote(store, BUDGET_SCOPE, RUN_TIME)
    folders = store.folders_in_use()
    reasons = {
        reason
        for (reason,) in collect_row_counts(
            store[scenarios.REJECTED_COPIES_TABLE], "reason"
        )
    }
    assert reasons == {"id_taken", "promo_not_inserted", "parent_not_inserted"}
    assert_unique(store["promos"], "promo_id")
    assert_unique(store["promo_lines"], "line_id")
    scenarios.promote(store, BUDGET_SCOPE, RUN_TIME)
    assert store.folders_in_use() == folders


def test_import_scope_filters_by_client(frame):
    promos_df = frame(
        "client_id int, scenario_name string, budget_year int, disabled int",
        (1, "a", 9, 0),
        (2, "a", 9, 0),
    )
    assert collect_row_counts(
        promos_df.filter(scenarios.ImportScope(9, ["a"], clients=[2]).contains()),
        "client_id",
    ) == {(2,): 1}


def test_failed_copy_is_cleaned_up_and_does_not_affect_other_clients(
    spark, frame, tables, root, monkeypatch
):
    schema = "entry_id int, queue_name string, node_id int, disabled int, success int, process_date timestamp_ntz"
    tasks_df = frame(
        schema,
        *((entry_id, "copy_task", entry_id, 0, None, None) for entry_id in (1, 2)),
    )
    store = SnapshotStore(spark, root, ChainMap({"queue_entries": tasks_df}, tables))
    original_write = fan_out.write_dataset
    failures = iter([OSError("disk full")])

    def fail_once(df, path):
        if path.endswith("promo_lines") and (failure := next(failures, None)):
            raise failure
        return original_write(df, path)

    monkeypatch.setattr(fan_out, "write_dataset", fail_once)
    results_df = fan_out.process_copy_tasks(store, f"{root}/clients", RUN_TIME)
    assert collect_row_counts(results_df, "success") == {(0,): 1, (1,): 1}
    assert collect_row_counts(
        store["queue_entries"], "entry_id", "success"
    ) == collect_row_counts(results_df, "task_id", "success")
    assert collect_row_counts(store["queue_entries"], "success", "disabled") == {
        (0, 0): 1,
        (1, 1): 1,
    }
    assert [path.name for path in Path(root, "clients").iterdir()] == [
        results_df.dropna().first().folder
    ]


def test_nothing_is_written_without_copy_tasks(spark, tables, root):
    store = SnapshotStore(
        spark,
        root,
        {"queue_entries": tables["queue_entries"].filter("queue_name = 'lock'")},
    )
    assert_rows_equal(fan_out.process_copy_tasks(store, f"{root}/clients", RUN_TIME))
    assert not Path(root).exists()


def test_financials_match_worked_example(frame):
    schema = "promo_id int, product_id int, client_id int, discount_pct int, baseline_qty int, plan_qty int"
    volumes_df = frame(
        f"{schema}, actual_qty int, price decimal(10,2)",
        (1, 2, 3, 20, 100, 300, 150, Decimal(2)),
    )
    volumes_df = volumes_df.withColumns(
        {"start_date": lit(date(2024, 6, 5)), "price_missing": lit(False)}
    )
    rates = [
        (1, 1, None, 40),
        (2, 2, date(2024, 6, 5), 50),
        (3, 3, date(2024, 6, 4), 60),
        (4, 4, None, 101),
    ]
    dated_rates_df = frame(
        "rate_kind string, node_id int, disabled int, rate_id int, valid_from date, valid_to date, rate_pct int",
        *(
            ("cogs", 2, 0, rate_id, date(2024, 6, day), valid_to, rate)
            for rate_id, day, valid_to, rate in rates
        ),
    )
    rates = CostRates(Decimal(99), Decimal(10), dated_rates_df)
    assert_rows_equal(
        calculate_product_financials(volumes_df, rates).drop(
            "promo_id", "product_id", "baseline_qty", "support_cost"
        ),
        ("plan", 300, 600, 60, 120, 420, 300, 120, 40, False),
        ("actual", 150, 300, 30, 60, 210, 150, 60, -20, False),
    )


def test_compare_with_live_prioritizes_terms_over_volume(frame):
    live = [
        (1, "main", 1, "x", 0),
        (2, "main", 2, "x", 0),
        (3, "main", 3, None, 0),
        (4, "main", 4, "x", 1),
    ]
    drafts = [
        (11, "b", 1, "X", 0),
        (12, "b", 2, "x", 0),
        (13, "b", 3, None, 0),
        (14, "b", 4, "x", 0),
    ]
    ignored = [
        (10, "b", 3, "older", 0),
        (15, "b", 3, "x", None),
        (16, "b", None, "x", 0),
    ]
    schema = "promo_id bigint, scenario_name string, promo_number bigint, mechanic string, disabled int"
    same_terms = {
        name: lit("1") for name in scenarios.COMPARED_COLUMNS if name != "mechanic"
    }
    included_lines = [
        (1, "product", 5, 0),
        (2, "product", 5, 0),
        (12, "product", 5, 0),
        (12, "product", 1, 0),
    ]
    excluded_lines = [
        (13, "product", None, 0),
        (13, "product", 9, 1),
        (13, "support", 9, 0),
    ]
    lines_df = frame(
        "promo_id bigint, line_kind string, plan_qty int, disabled int",
        *included_lines,
        *excluded_lines,
    )
    assert_rows_equal(
        scenarios.compare_with_live(
            frame(schema, *live, *drafts, *ignored).withColumns(same_terms), lines_df
        ),
        ("b", 1, 11, 1, 0, 5, "terms"),
        ("b", 2, 12, 2, 6, 5, "volume"),
        ("b", 3, 13, 3, 0, 0, "same"),
        ("b", 4, 14, None, 0, None, "new"),
    )
