"""Load staged text files into a warehouse table with row-level lineage."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeferry.functions.values import timestamp
from lakeferry.plans.lake.extracts import sound_lines
from lakeferry.sources.warehouse import Warehouse


def append_with_lineage(
    files: DataFrame,
    field_types: Mapping[str, str],
    warehouse: Warehouse,
    table: str,
    ingestion_time: datetime,
) -> None:
    """Append the files' well-formed lines to `table`, creating it if it does not exist.

    `field_types` maps the header names to load, after the ID, to their data types. Each row also gets the
    lineage columns `src_file` and `ingestion_ts`. Existing rows are left unchanged.
    """
    records = sound_lines(files, {name.lower(): name for name in field_types}).select(
        "id",
        *(
            col(name.lower()).try_cast(data_type).alias(name.lower())
            for name, data_type in field_types.items()
        ),
        col("file_path").alias("src_file"),
        timestamp(ingestion_time).alias("ingestion_ts"),
    )
    warehouse.create_table(table, records.schema)
    warehouse.append(table, records)
