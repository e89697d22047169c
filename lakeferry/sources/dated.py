"""Date-partitioned Parquet datasets for marts and archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.sources.formats import read_dataset, write_dataset

PARTITION_COLUMN = "run_date"


def overwrite_date_partition(df: DataFrame, path: str, run_date: date) -> DataFrame:
    """Overwrite only the `run_date` partition, even if `df` is empty, and return the written data."""
    return write_dataset(df, f"{path}/{PARTITION_COLUMN}={run_date.isoformat()}")


def read_date_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read all date partitions of a dataset. Filtering on `run_date` enables partition pruning."""
    return read_dataset(spark, path).withColumn(
        PARTITION_COLUMN, col(PARTITION_COLUMN).cast("date")
    )
