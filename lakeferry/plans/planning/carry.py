"""Three-way merge for tables that persist across nightly runs and are modified by both the job and the application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeferry.operators.joins import semi_join, anti_join
from lakeferry.operators.ordering import with_surrogate_ids
from lakeferry.workspace import materialize_as_parquet


def merge_source_changes(
    target: DataFrame,
    previous_source: DataFrame,
    current_source: DataFrame,
    id_column: str,
    natural_key: Sequence[str],
) -> DataFrame | None:
    """Merge the application's inserts, updates and deletes into the job's `target`; return None if there are none.

    Source values take precedence for updated rows. Both sides generate ids, so a row inserted by the job may collide
    with a different source row. Collisions are detected by comparing `natural_key`, and the job's row gets a new id.
    """
    join_key = [id_column]
    upserts = materialize_as_parquet(current_source.subtract(previous_source), "edited")
    deletes = materialize_as_parquet(
        anti_join(
            previous_source.select(id_column), current_source, join_key, unique=True
        ),
        "removed",
    )
    if upserts.isEmpty() and deletes.isEmpty():
        return None
    overlapping_inserts = anti_join(
        semi_join(target, upserts, join_key, unique=True),
        previous_source,
        join_key,
        unique=True,
    )
    id_collisions = anti_join(
        overlapping_inserts, upserts, [id_column, *natural_key], unique=True
    )
    merged = anti_join(
        target, upserts.select(id_column).union(deletes), join_key, unique=True
    ).unionByName(upserts)
    return merged.unionByName(
        with_surrogate_ids(id_collisions.drop(id_column), merged, id_column)
    )
