"""Publish a promoted scenario to the planning application's tables via staging tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql.functions import col, isnull

from lakeferry.operators.joins import with_match_flag
from lakeferry.plans.marts.publishing import overwrite_table
from lakeferry.plans.planning.family import PROMO
from lakeferry.plans.planning.scenarios import (
    LINE_LOAD_ORDER,
    RETIRED_PROMOS_TABLE,
    ImportScope,
    get_id_column_name,
    promote,
    retire,
)
from lakeferry.sources.databases import Database
from lakeferry.sources.jdbc import JdbcDatabase
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import run_concurrently

LOAD_ORDER = (PROMO, *LINE_LOAD_ORDER)


def get_target_table_name(entity: str) -> str:
    """Return the name of the application table for an entity."""
    return entity.upper()


def get_staging_table_name(entity: str) -> str:
    """Return the name of the staging table used to load an entity's copied rows."""
    return f"TEMP_SCENARIO_{entity.upper()}"


@dataclass(frozen=True)
class ScenarioPublisher:
    """Promotes `scope` in the store and publishes the result to the existing `target` tables, one per entity.

    `after_step` is called with each step's name once the step has completed and been checkpointed.
    """

    store: SnapshotStore
    scope: ImportScope
    run_time: datetime
    target: Database
    after_step: Callable[[str], object] = lambda step_name: None

    def run(self) -> None:
        """Run the pending steps: stage rows, soft-delete superseded promotions, then insert, parents first.

        The rows to soft-delete or reject are determined once, before the target is modified, and every step is
        idempotent. An interrupted run can therefore resume from any point, and rerunning a completed one is a no-op.
        """
        promote(self.store, self.scope, self.run_time)
        steps = {
            "stage": lambda: run_concurrently(
                self.store.spark, self._stage, LOAD_ORDER
            ),
            "prepare retirement": self._prepare_retirement,
            "retire": self._retire,
            **{
                f"insert {entity}": partial(self._insert, entity)
                for entity in LOAD_ORDER
            },
        }
        checkpoint_key = f"published {self.scope.label(self.run_time)}"
        for step_name, step in steps.items():
            if step_name not in (
                completed_steps := self.store.note(checkpoint_key, [])
            ):
                step()
                self.store.commit(notes={checkpoint_key: [*completed_steps, step_name]})
                self.after_step(step_name)

    def _stage(self, entity: str) -> None:
        validated_df = self.store[f"judged/{entity}"]
        overwrite_table(
            self.target,
            get_staging_table_name(entity),
            validated_df.withColumn("accepted", isnull("reason").cast("int")),
        )

    def _prepare_retirement(self) -> None:
        """Stage the soft delete. Warehouse tables can only be overwritten, so save the new rows first for recovery."""
        if isinstance(self.target, JdbcDatabase):
            overwrite_table(
                self.target,
                get_staging_table_name(RETIRED_PROMOS_TABLE),
                self.store[RETIRED_PROMOS_TABLE],
            )
        else:
            promos_df = with_match_flag(
                self.target.read(get_target_table_name(PROMO)),
                self.store[RETIRED_PROMOS_TABLE],
                ["promo_id"],
                "retired",
            )
            self.store.commit(
                {
                    "target/promos": retire(
                        promos_df, col("retired"), self.run_time
                    ).drop("retired")
                }
            )

    def _retire(self) -> None:
        if isinstance(self.target, JdbcDatabase):
            updates = {"disabled": 1, "deleted_date": self.run_time}
            self.target.update_listed(
                get_target_table_name(PROMO),
                get_staging_table_name(RETIRED_PROMOS_TABLE),
                "promo_id",
                updates,
            )
        else:
            self.target.replace_rows(
                get_target_table_name(PROMO), self.store["target/promos"]
            )

    def _insert(self, entity: str) -> None:
        columns = self.store[f"judged/{entity}"].drop("reason").columns
        self.target.insert_accepted(
            get_target_table_name(entity),
            get_staging_table_name(entity),
            get_id_column_name(entity),
            columns,
        )
