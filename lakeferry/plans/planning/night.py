"""The nightly run: ingest new baselines, recalculate affected promotions, and report the differences."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeferry.functions.values import timestamp
from lakeferry.operators.joins import semi_join
from lakeferry.operators.merge import apply_updates
from lakeferry.plans.audit.error_log import append_errors
from lakeferry.plans.audit.trail import AuditedRun
from lakeferry.plans.marts.publishing import overwrite_table
from lakeferry.plans.planning.archive import archive_day
from lakeferry.plans.planning.baselines import apply_pending_files, recalculate_flagged
from lakeferry.plans.planning.carry import merge_source_changes
from lakeferry.plans.planning.difference import (
    DIFFERENCES_TABLE,
    roll_forward,
    store_differences,
)
from lakeferry.plans.planning.locks import (
    read_locked_promotions,
    release_locks,
    select_and_lock,
)
from lakeferry.plans.planning.promotions import (
    RESULT_TABLES,
    add_missing_products,
    calculate_parameters,
    merge_with_stored_results,
)
from lakeferry.plans.planning.quantities import plan_from_baselines
from lakeferry.plans.planning.queues import INCIDENT, close_entries, is_open
from lakeferry.sources.databases import Database
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.tables import Tables
from lakeferry.workspace import run_concurrently, materialize

INPUT_TABLES = (
    "queue_entries",
    "baseline_feed",
    "baselines",
    "master_nodes",
    "promos",
    "promo_lines",
)
# Tables modified by the nightly run, mapped to their id column and the natural key used to detect id collisions.
STATEFUL_TABLES = {
    "queue_entries": ("entry_id", ("queue_name", "create_date")),
    "baselines": ("baseline_id", ("client_id", "product_id", "week_start")),
    "promo_lines": ("line_id", ("line_kind", "promo_id", "product_id")),
}
CALCULATIONS_TABLE = "last_calculations"
RETENTION_DAYS = 14
# Calculated plan quantities can overflow the decimal type used for entered quantities.
_PLANNED_QUANTITY_TYPE = "decimal(24,3)"


def recalculate_promotions(store: SnapshotStore, promos: DataFrame) -> None:
    """Add missing product lines to `promos`, derive planned quantities from baselines, and publish lines and totals."""
    add_missing_products(store, promos)
    lines = store["promo_lines"]
    planned_quantities = plan_from_baselines(promos, lines, store["baselines"]).select(
        "line_id", "plan_qty"
    )
    store.commit(
        {
            "promo_lines": apply_updates(lines, planned_quantities, ["line_id"]).drop(
                "updated"
            )
        }
    )
    calculate_parameters(store, promos)


@dataclass(frozen=True)
class NightlyRun:
    """A single nightly run, operating on the store's copies of the `inputs`.

    Each run starts from the queues, baselines, lines and results stored by the previous run and merges in only
    the input changes made since then, so no file or incident is processed twice.

    `calculate` receives the store and the locked promotions, and must be idempotent. If `database` is set,
    the run's changes are also loaded into its `TEMP_<table>` staging tables: baselines, lines and results
    while the locks are held, and the outcomes of files, locks and incidents at the end.
    """

    inputs: Tables
    store: SnapshotStore
    run_time: datetime
    handler_id: str
    calculate: Callable[[SnapshotStore, DataFrame], object] = recalculate_promotions
    database: Database | None = None
    parent_run_id: str | None = None

    def run(self) -> DataFrame:
        """Execute this run's remaining steps and return the day-over-day differences in planned quantity.

        On failure the error is logged, incidents stay open and locks stay held; a rerun resumes
        at the failed step. Inputs and outputs are archived on both success and failure.
        """
        spark, root = self.store.spark, self.store.root
        audit = AuditedRun(
            spark,
            root,
            self.handler_id,
            self.run_time,
            RETENTION_DAYS,
            self.parent_run_id,
        )
        run_id = f"{self.handler_id}_{self.run_time:%Y%m%dT%H%M%S}"
        try:
            with audit:
                try:
                    self._resume(run_id)
                finally:
                    self._archive(run_id)
        except Exception:
            append_errors(self.store, audit.events())
            raise
        return self.store[DIFFERENCES_TABLE]

    def _resume(self, run_id: str) -> None:
        """Run the remaining steps. Each is idempotent on immediate retry, so checkpointing after it is sufficient."""
        store = self.store
        steps = {
            "snapshot inputs": self._snapshot_inputs,
            "apply baseline files": lambda: apply_pending_files(
                store, self.run_time, recalculate=True
            ),
            "recalculate baselines": lambda: recalculate_flagged(store),
            "snapshot updated inputs": lambda: self._keep_as("updated"),
            "select and lock": lambda: select_and_lock(
                store, self.handler_id, self.run_time
            ),
            "calculate and publish": self._calculate,
            "load staging tables": self._load_staging_tables,
            "release locks": lambda: release_locks(
                store, self.handler_id, self.run_time
            ),
            "store differences": lambda: store_differences(store),
            "roll values forward": lambda: roll_forward(store),
            "close incidents": self._close_incidents,
            "publish queue outcomes": lambda: self._load_changes("queue_entries"),
        }
        for name, step in steps.items():
            completed_steps = self._steps_done(run_id)
            if name not in completed_steps:
                step()
                store.commit(notes={"night": {run_id: [*completed_steps, name]}})

    def _steps_done(self, run_id: str) -> list[str]:
        return self.store.note("night", {}).get(run_id, [])

    def _snapshot_inputs(self) -> None:
        tables = dict(
            run_concurrently(
                self.store.spark, lambda name: (name, self.inputs[name]), INPUT_TABLES
            )
        )
        lines = tables["promo_lines"].withColumn(
            "plan_qty", col("plan_qty").cast(_PLANNED_QUANTITY_TYPE)
        )
        store, tables = self.store, tables | {"promo_lines": lines}
        store.commit({f"incoming/{name}": df for name, df in tables.items()})
        tables_to_merge = [name for name in STATEFUL_TABLES if f"given/{name}" in store]

        def merge_table(name: str) -> DataFrame | None:
            versions = store[name], store[f"given/{name}"], store[f"incoming/{name}"]
            return merge_source_changes(*versions, *STATEFUL_TABLES[name])

        merge_results = zip(
            tables_to_merge, run_concurrently(store.spark, merge_table, tables_to_merge)
        )
        store.commit({name: df for name, df in merge_results if df is not None})
        store.copy(
            {
                f"incoming/{name}": name
                for name in INPUT_TABLES
                if name not in tables_to_merge
            }
        )
        store.copy({f"incoming/{name}": f"given/{name}" for name in INPUT_TABLES})
        self._keep_as("received")

    def _keep_as(self, snapshot_name: str) -> None:
        self.store.copy({name: f"{snapshot_name}/{name}" for name in INPUT_TABLES})

    def _calculate(self) -> None:
        store = self.store
        locked_promos = semi_join(
            store["promos"], read_locked_promotions(store), ["promo_id"], unique=True
        )
        store.commit({"locked_promos": locked_promos})
        locked_promos = store["locked_promos"]
        self.calculate(store, locked_promos)
        calculation_times = locked_promos.select(
            "promo_id", timestamp(self.run_time).alias("calculated_at")
        )
        store.commit(
            {
                CALCULATIONS_TABLE: merge_with_stored_results(
                    store, CALCULATIONS_TABLE, calculation_times, locked_promos
                )
            }
        )

    def _load_staging_tables(self) -> None:
        store = self.store
        self._load_changes("baselines", "promo_lines")
        for name in RESULT_TABLES:
            if self.database and name in store:
                results = semi_join(
                    store[name], store["locked_promos"], ["promo_id"], unique=True
                )
                overwrite_table(
                    self.database, f"TEMP_{name.upper()}", materialize(results)
                )

    def _load_changes(self, *table_names: str) -> None:
        """Stage the rows that differ from the run's initial snapshot, so changes from all attempts are included."""
        for name in table_names if self.database else ():
            changes = self.store[name].subtract(self.store[f"received/{name}"])
            overwrite_table(self.database, f"TEMP_{name.upper()}", materialize(changes))

    def _close_incidents(self) -> None:
        entries = close_entries(
            self.store["queue_entries"], is_open(INCIDENT), self.run_time
        )
        self.store.commit({"queue_entries": entries})

    def _archive(self, run_id: str) -> None:
        store = self.store
        if self._steps_done(run_id):
            inputs = store["received/promos"], store["received/promo_lines"]
            outputs = store["promos"], store["promo_lines"]
            archive_day(inputs, outputs, f"{store.root}/archive", self.run_time.date())
