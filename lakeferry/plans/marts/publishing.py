"""Write job output to the lake and load it into a database, with audit logging."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.functions.values import quoted_col
from lakeferry.plans.audit.trail import AuditedRun
from lakeferry.sources.databases import Database
from lakeferry.sources.dated import overwrite_date_partition
from lakeferry.sources.formats import DELIMITED, read_dataset, write_dataset
from lakeferry.sources.storage import Folder
from lakeferry.sources.tables import Tables
from lakeferry.workspace import run_concurrently, materialize

RETENTION_DAYS = 14


@dataclass(frozen=True)
class Publisher:
    """Publishes a run's marts to the lake under `root` and, optionally, to `database`."""

    spark: SparkSession
    root: str
    run_time: datetime
    database: Database | None = None
    parent_run_id: str | None = None

    def publish(
        self, name: str, build_fn: Callable[[], DataFrame], dated: bool = False
    ) -> DataFrame:
        """Build a mart, write it to the lake, load table `name` from that copy, and return the published rows.

        A `dated` mart is written as Parquet partitioned by run date; others are overwritten as delimited text.
        An output audit row is written even if a step fails, and a failed build leaves the previous copy unchanged.
        """
        dataset = f"{name}.PARQUET" if dated else f"{name}.CSV"
        path = f"{self.root}/{dataset}"
        run = AuditedRun(
            self.spark,
            self.root,
            name,
            self.run_time,
            RETENTION_DAYS,
            self.parent_run_id,
        )
        with run, run.output(dataset, path):
            df = build_fn()
            stored_df = (
                overwrite_date_partition(df, path, self.run_time.date())
                if dated
                else write_dataset(df, path, DELIMITED)
            )
            if self.database is None:
                return stored_df
            overwrite_table(self.database, name, stored_df)
        # Cast back to the stored schema, since not every database supports Spark's widest types.
        return self.database.read(name).select(
            *(quoted_col(field.name).cast(field.dataType) for field in stored_df.schema)
        )

    def publish_from_list(
        self,
        name: str,
        list_file: str,
        read_fn: Callable[[str], DataFrame],
        transform: Callable[[Tables], DataFrame],
    ) -> DataFrame:
        """Land the tables in `list_file` (one per line), apply `transform` to the landed copies and publish the result."""

        def land_table(table: str) -> DataFrame:
            return write_dataset(
                read_fn(table), f"{self.root}/landed/{table}.csv", DELIMITED
            )

        def build_mart() -> DataFrame:
            table_names = read_table_list(self.spark, list_file)
            return transform(
                dict(
                    zip(
                        table_names,
                        run_concurrently(self.spark, land_table, table_names),
                    )
                )
            )

        return self.publish(name, build_mart)


@dataclass(frozen=True)
class StagingLoad:
    """A folder of delimited files with headers and its existing target table. `schema` defaults to the table's."""

    folder: str
    table: str
    schema: StructType | None = None


def publish_staging(database: Database, loads: Sequence[StagingLoad]) -> None:
    """Overwrite each target table with the rows from its staging folder.

    Each folder is fully materialized before its table is emptied, so a read failure leaves that table
    unchanged. The other tables are still loaded before the error is raised.
    """

    def load_table(load: StagingLoad) -> None:
        schema = load.schema or database.read(load.table, ranges=1).schema
        database.replace_rows(
            load.table,
            materialize(read_dataset(database.spark, load.folder, DELIMITED, schema)),
        )

    run_concurrently(database.spark, load_table, loads)


def overwrite_table(database: Database, table: str, df: DataFrame) -> None:
    """Replace a table's rows, creating the table only if it does not exist."""
    database.create_table(table, df.schema)
    database.replace_rows(table, df)


def read_table_list(spark: SparkSession, path: str) -> list[str]:
    """Read the distinct table names from a text file with one name per line."""
    folder, _, file_name = path.rpartition("/")
    lines = Folder(spark, folder or ".").read_text(file_name).splitlines()
    return list(dict.fromkeys(line.strip() for line in lines if line.strip()))
