"""Tables in the session catalog, which is backed by the Hive metastore if one is configured."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.functions.values import quoted_col
from lakeferry.workspace import scratch_path


class Warehouse:
    """A single catalog schema, usable as a drop-in replacement for `JdbcDatabase`."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema

    def table_name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"`{self.schema}`.`{table}`"

    def count(self, table: str) -> int:
        """Return the table's row count."""
        return self.read(table).count()

    def read(
        self, table: str, split_column: str | None = None, ranges: int | None = None
    ) -> DataFrame:
        """Read the table. `split_column` and `ranges` are ignored because Spark splits the files automatically."""
        return self.spark.table(self.table_name(table))

    def query(
        self,
        sql: str,
        parameters: Mapping[str, object] | None = None,
        split_column: str | None = None,
    ) -> DataFrame:
        """Run a Spark SQL query with `:name` parameter markers. `split_column` is ignored."""
        return self.spark.sql(sql, dict(parameters or {}))

    def create_table(
        self, table: str, schema: StructType, index: str | None = None
    ) -> None:
        """Create an empty Parquet table if it doesn't exist. `index` is ignored, as Parquet tables have none."""
        columns = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(table)} ({columns}) USING parquet"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by position. `df` may read from the target table."""
        df.write.insertInto(self.table_name(table))

    def insert_accepted(
        self, table: str, staging_table: str, key: str, columns: Sequence[str]
    ) -> None:
        """Insert staging rows with `accepted = 1` whose `key` isn't in the table. Unlisted columns are set to null."""
        target_df = self.read(table)
        new_df = (
            self.read(staging_table)
            .filter("accepted = 1")
            .select(*columns)
            .join(target_df, key, "left_anti")
        )
        self.append(table, new_df.to(target_df.schema))

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Overwrite all rows, matching columns by name and preserving the table definition."""
        aligned_df = df.select(*map(quoted_col, self.read(table).columns))
        aligned_df.write.insertInto(self.table_name(table), overwrite=True)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty schema located in the shared scratch folder."""
    schema = f"lakeferry_{uuid.uuid4().hex}"
    location = scratch_path(spark, "warehouse").replace("'", r"\'")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{location}'")
    return Warehouse(spark, schema)
