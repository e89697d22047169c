"""Compare planning scenarios with the live plan and promote them into it."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from lakeferry.functions.values import is_active, to_quantity, timestamp
from lakeferry.operators.joins import (
    JoinKeys,
    with_match_flag,
    semi_join,
    lookup_join,
    hint_sort_merge,
)
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.merge import union_all, update_where
from lakeferry.plans.planning.family import (
    BUDGET,
    CORRECTION,
    LIVE_SCENARIO,
    PRODUCT,
    PROMO,
    SUPPORT,
    filter_active_lines,
    is_live,
)
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.tables import Tables
from lakeferry.workspace import materialize

REJECTED_COPIES_TABLE = "rejected_copies"
RETIRED_PROMOS_TABLE = "retired_promos"
ID_OFFSET = 1_000_000
LINE_LOAD_ORDER = (BUDGET, PRODUCT, SUPPORT, CORRECTION)
COMPARED_COLUMNS = ("client_id", "mechanic", "discount_pct", "start_date", "end_date")


@dataclass(frozen=True)
class ImportScope:
    """Filter selecting the active promotions to import by budget year, scenario and, optionally, client."""

    budget_year: int
    scenarios: Sequence[str]
    clients: Sequence[int] | None = None
    id_shift: int = ID_OFFSET

    def contains(self) -> Column:
        """Return a predicate matching the promotions in scope."""
        in_year = col("budget_year") == self.budget_year
        condition = (
            is_active() & in_year & col("scenario_name").isin(list(self.scenarios))
        )
        return (
            condition
            if self.clients is None
            else condition & col("client_id").isin(list(self.clients))
        )

    def label(self, run_time: datetime) -> str:
        """Return a label that uniquely identifies a `promote` run by its run time and scope."""
        return f"at {run_time.isoformat()}: {json.dumps(asdict(self))}"


def compare_with_live(promos: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff each scenario against the live plan by promotion number; `change` is new, terms, volume or same."""
    active_promos = promos.filter(is_active() & isnotnull("promo_number")).select(
        "scenario_name",
        "promo_number",
        "promo_id",
        struct(*COMPARED_COLUMNS).alias("terms"),
    )
    volumes = (
        filter_active_lines(lines, PRODUCT)
        .groupBy("promo_id")
        .agg(F.sum("plan_qty").alias("qty"))
    )
    latest = latest_per_key(
        active_promos, ["scenario_name", "promo_number"], ["promo_id"]
    )
    with_volumes = latest.join(volumes, "promo_id", "left").withColumn(
        "qty", to_quantity("qty")
    )
    in_live_plan = col("scenario_name") == LIVE_SCENARIO
    live = with_volumes.filter(in_live_plan).select(
        "promo_number", struct("promo_id", "terms", "qty").alias("live")
    )
    change_type = (
        when(isnull("live"), "new")
        .when(col("terms") != col("live.terms"), "terms")
        .when(col("qty") != col("live.qty"), "volume")
        .otherwise("same")
    )
    return lookup_join(
        with_volumes.filter(~in_live_plan), live, ["promo_number"]
    ).select(
        "scenario_name",
        "promo_number",
        "promo_id",
        col("live.promo_id").alias("main_promo_id"),
        col("qty").alias("scenario_qty"),
        col("live.qty").alias("main_qty"),
        change_type.alias("change"),
    )


def stage_copies(store: SnapshotStore, scope: ImportScope) -> Tables:
    """Stage the rows in scope as one import dataset per entity, with primary and foreign keys offset by `id_shift`.

    Each row has all columns of its source table, plus a `collides` flag set if its new id already exists there.
    No id list is broadcast, because each grows with the tables and the datasets are written concurrently.
    """
    promos = store["promos"]
    lines = store["promo_lines"]
    scoped_promos = promos.filter(scope.contains())

    def related_lines(
        kind: str, related: DataFrame, on: JoinKeys, unique: bool = True
    ) -> DataFrame:
        return semi_join(
            filter_active_lines(lines, kind), hint_sort_merge(related), on, unique
        )

    products = related_lines(PRODUCT, scoped_promos, ["promo_id"])
    supports = related_lines(SUPPORT, scoped_promos, ["promo_id"])
    lines_by_kind = {
        BUDGET: related_lines(
            BUDGET, supports, {"line_id": "parent_line_id"}, unique=False
        ),
        PRODUCT: products,
        SUPPORT: supports,
        CORRECTION: related_lines(CORRECTION, products, {"parent_line_id": "line_id"}),
    }

    def shift_ids(
        df: DataFrame, target: DataFrame, primary_key: str, *foreign_keys: str
    ) -> DataFrame:
        shifted = df.withColumns(
            {name: col(name) + scope.id_shift for name in (primary_key, *foreign_keys)}
        )
        return with_match_flag(
            shifted, hint_sort_merge(target), [primary_key], "collides", unique=True
        )

    copies = {PROMO: shift_ids(scoped_promos, promos, "promo_id")}
    copies |= {
        kind: shift_ids(df, lines, "line_id", "promo_id", "parent_line_id")
        for kind, df in lines_by_kind.items()
    }
    store.commit({f"import/{entity}": df for entity, df in copies.items()})
    return {entity: store[f"import/{entity}"] for entity in copies}


def get_id_column_name(entity: str) -> str:
    """Return the name of an entity's id column."""
    return "promo_id" if entity == PROMO else "line_id"


def get_id_column(entity: str) -> Column:
    """Return the id column of a staged entity."""
    return col(get_id_column_name(entity))


def promote(store: SnapshotStore, scope: ImportScope, run_time: datetime) -> None:
    """Soft-delete the live promotions for the scope's clients and budget year, and insert the staged copies.

    Copies that fail validation go to `rejected_copies` with a reason. Promotions and lines are updated in one
    atomic commit that also records a completion marker, so restarts are idempotent.
    To promote the same scenarios again later, use a different `id_shift`, or all copied ids will collide.
    The results are stored in `retired_promos` and `judged/<entity>` for `ScenarioPublisher` to consume.
    """
    completion_key = f"promoted {scope.label(run_time)}"
    if store.note(completion_key):
        return
    store.snapshot_inputs(["promos", "promo_lines"])
    copies = stage_copies(store, scope)
    validated = _validate_copies(copies)
    validated[PROMO] = validated[PROMO].withColumn("scenario_name", lit(LIVE_SCENARIO))
    validated = {
        entity: df.select(
            *store["promos" if entity == PROMO else "promo_lines"].columns, "reason"
        )
        for entity, df in validated.items()
    }
    accepted = {
        entity: df.filter(isnull("reason")).drop("reason")
        for entity, df in validated.items()
    }
    existing = with_match_flag(
        store["promos"], copies[PROMO], ["client_id"], "replanned"
    )
    should_retire = (
        col("replanned") & is_live() & (col("budget_year") == scope.budget_year)
    )
    rejected = union_all(
        df.filter(isnotnull("reason")).select(
            lit(entity).alias("entity"), get_id_column(entity).alias("new_id"), "reason"
        )
        for entity, df in validated.items()
    )
    store.commit(
        replace={
            "promos": retire(existing, should_retire, run_time)
            .drop("replanned")
            .unionByName(accepted[PROMO]),
            RETIRED_PROMOS_TABLE: existing.filter(should_retire).select("promo_id"),
            REJECTED_COPIES_TABLE: rejected,
            **{f"judged/{entity}": df for entity, df in validated.items()},
        },
        append={"promo_lines": union_all(accepted[kind] for kind in LINE_LOAD_ORDER)},
        notes={completion_key: True},
    )


def retire(promos: DataFrame, condition: Column, deleted_at: datetime) -> DataFrame:
    """Soft-delete the promotions matching `condition` as of `deleted_at`."""
    return update_where(
        promos, condition, {"disabled": lit(1), "deleted_date": timestamp(deleted_at)}
    )


def _validate_copies(copies: Tables) -> dict[str, DataFrame]:
    """Add a rejection `reason` to each copy, null if valid. Foreign keys must reference previously accepted copies."""
    collision_reason = when(col("collides"), "id_taken")
    missing_promo = isnotnull("promo_id") & ~col("has_promo")
    missing_parent = isnotnull("parent_line_id") & ~col("has_parent")
    line_reason = collision_reason.when(missing_promo, "promo_not_inserted").when(
        missing_parent, "parent_not_inserted"
    )
    validated = {PROMO: copies[PROMO].withColumn("reason", collision_reason)}
    valid_promos = validated[PROMO].filter(isnull("reason"))
    valid_line_ids = copies[BUDGET].select("line_id").limit(0)
    for kind in LINE_LOAD_ORDER:
        lines = with_match_flag(
            copies[kind], valid_promos, ["promo_id"], "has_promo", unique=True
        )
        lines = with_match_flag(
            lines,
            valid_line_ids,
            {"parent_line_id": "line_id"},
            "has_parent",
            unique=True,
        )
        validated[kind] = materialize(lines.withColumn("reason", line_reason))
        valid_line_ids = valid_line_ids.union(
            validated[kind].filter(isnull("reason")).select("line_id")
        )
    return validated
