"""Detect late-arriving rows that watermark-based loads miss because they commit after their window has closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, expr, lit, when

from lakeferry.operators.joins import lookup_join


def find_missed_versions(versions: DataFrame) -> DataFrame:
    """Return the row versions (`id`, `committed_at`, `stamp`) that a daily midnight load never picks up.

    A version must be committed by the first midnight after its `stamp` to be loaded. `lookback_days` is the extra
    lookback a window would need to capture it; `superseded` is true if a later version was loaded.
    """
    stamp = col("stamp")
    committed_at = col("committed_at")
    cutoff_date = date_add(stamp.cast("date"), 1)
    first_visible_date = date_add(
        (committed_at - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    is_missed = stamp.isNull() | (first_visible_date > cutoff_date)
    missed = versions.filter(is_missed).select("id", "committed_at", "stamp").distinct()
    latest_loaded = (
        versions.filter(~is_missed)
        .groupBy("id")
        .agg(F.max(committed_at).alias("last_loaded"))
    )
    return lookup_join(missed, latest_loaded, ["id"]).select(
        *missed.columns,
        when(stamp.isNull(), "no_stamp").otherwise("late").alias("reason"),
        datediff(first_visible_date, cutoff_date).alias("lookback_days"),
        coalesce(col("last_loaded") > committed_at, lit(False)).alias("superseded"),
    )
