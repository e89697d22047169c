"""Line kinds, filters and referential integrity checks for the `promos` and `promo_lines` tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from lakeferry.functions.values import is_active
from lakeferry.operators.joins import with_match_flag, lookup_join

LIVE_SCENARIO = "main"

PROMO = "promo"
PRODUCT = "product"
CORRECTION = "correction"
BUDGET = "budget"
SUPPORT = "support"
PREVIOUS = "previous"


def is_live() -> Column:
    """Return a predicate matching active promotions in the live scenario."""
    return (col("scenario_name") == LIVE_SCENARIO) & is_active()


def is_line(*line_kinds: str) -> Column:
    """Return a predicate matching lines of any of the given kinds."""
    return col("line_kind").isin(*line_kinds)


def filter_active_lines(lines: DataFrame, *line_kinds: str) -> DataFrame:
    """Return the active lines of the given kinds."""
    return lines.filter(is_line(*line_kinds) & is_active())


def find_orphans(promos: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the child lines that fail referential integrity checks, each with the first matching `reason`.

    `no_promo`: the line's promotion is missing. `no_parent`: a support line has no budget line, or a
    correction has no product line. `orphan_parent`: a correction's product line has no promotion.
    """
    columns = ["line_id", "line_kind", "promo_id", "parent_line_id"]
    flagged_lines = with_match_flag(
        lines.select(*columns), promos, ["promo_id"], "has_promo", unique=True
    )
    parents = flagged_lines.filter(is_line(BUDGET, PRODUCT)).select(
        "line_id",
        col("line_kind").alias("parent_kind"),
        col("has_promo").alias("parent_has_promo"),
    )
    children = lookup_join(
        flagged_lines.filter(is_line(PRODUCT, SUPPORT, CORRECTION)),
        parents,
        {"parent_line_id": "line_id"},
    )
    parent_kind = col("parent_kind")
    reason = (
        when(~col("has_promo"), "no_promo")
        .when(is_line(SUPPORT) & ~parent_kind.eqNullSafe(BUDGET), "no_parent")
        .when(is_line(CORRECTION) & ~parent_kind.eqNullSafe(PRODUCT), "no_parent")
        .when(is_line(CORRECTION) & ~col("parent_has_promo"), "orphan_parent")
    )
    return children.select(*columns, reason.alias("reason")).filter(isnotnull("reason"))
