"""Date-partitioned archives of the nightly run's inputs and outputs, kept for auditing and lineage."""

from datetime import date

from pyspark.sql import DataFrame

from lakeferry.functions.values import is_active
from lakeferry.plans.planning.family import PRODUCT, SUPPORT, is_line
from lakeferry.sources.dated import overwrite_date_partition
from lakeferry.workspace import run_concurrently

ZONES = ("raw", "output")
DATASETS = ("Promo", "PromoProduct", "PromoSupportPromo")

PromosAndLines = tuple[DataFrame, DataFrame]


def archive_day(
    inputs: PromosAndLines, outputs: PromosAndLines, root: str, day: date
) -> None:
    """Archive promotions and lines under `root/<zone>/<dataset>`, overwriting only the partition for `day`.

    The raw zone receives both active and inactive `inputs` rows; the output zone only active `outputs` rows.
    """
    zone_tables = (inputs, [df.filter(is_active()) for df in outputs])
    datasets = {
        f"{root}/{zone}/{name}": df
        for zone, (promos, lines) in zip(ZONES, zone_tables)
        for name, df in zip(
            DATASETS,
            (promos, lines.filter(is_line(PRODUCT)), lines.filter(is_line(SUPPORT))),
        )
    }
    run_concurrently(
        inputs[0].sparkSession,
        lambda path: overwrite_date_partition(datasets[path], path, day),
        datasets,
    )
