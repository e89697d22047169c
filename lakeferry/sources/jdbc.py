"""JDBC database access: range-partitioned parallel reads, custom queries and truncate-and-load writes."""

import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from itertools import chain, islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakeferry.operators.control import verify_row_count
from lakeferry.sources.entities import ChangeWindow, Entity
from lakeferry.sources.ranges import to_sql_literal, quoted, build_range_predicates
from lakeferry.workspace import create_report_df

MAX_CONNECTIONS = 8
_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
_SAMPLE_ROWS_PER_RANGE = 256
_MAX_SPLIT_COLUMNS = 3
_MAX_LOAD_ATTEMPTS = 3
# COUNT(*) returns a 32-bit integer in SQL Server and can overflow.
_ROW_COUNT_SQL = "SUM(CAST(1 AS BIGINT)) AS n"
# Matches a `:name` placeholder, or a token whose colons must be skipped: literal, quoted identifier, comment or cast.
_PARAMETER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|::|:([A-Za-z_]\w*)""", re.DOTALL
)


class JdbcDatabase:
    """A JDBC database client. `options` (user, password, etc.) are passed to Spark and never logged or persisted.

    `max_connections` limits concurrent connections for writes, and for reads that do not specify `ranges`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = MAX_CONNECTIONS,
        max_precision: int = 38,
    ):
        self.spark = spark
        self.max_connections = max_connections
        self._url = url
        self._options = {**_DEFAULT_OPTIONS, **(options or {})}
        self._max_precision = max_precision

    def table_name(self, table: str) -> str:
        """Return the identifier used to reference the table in a query."""
        return table

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(
            self._select(f"SELECT {_ROW_COUNT_SQL} FROM {table}").first()[0] or 0
        )

    def read(
        self,
        table: str,
        split_column: str | Sequence[str] | None = None,
        ranges: int | None = None,
    ) -> DataFrame:
        """Read a table in `ranges` partitions of roughly equal size (default: `max_connections`).

        Partitions on `split_column`, which may be one or more columns. Defaults to the first integer column,
        falling back to a decimal, date/timestamp or string column. Additional columns of those types
        subdivide skewed values and nulls.
        """
        unpartitioned_df = self.spark.read.jdbc(
            self._url, table, properties=self._options
        )
        ranges = ranges or self.max_connections
        requested_columns = (
            [split_column]
            if isinstance(split_column, str)
            else list(split_column or ())
        )
        if ranges == 1 or not (
            columns := self._split_columns(
                table, unpartitioned_df.schema, requested_columns
            )
        ):
            return unpartitioned_df
        predicates = self._even_ranges(table, columns, ranges)
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def query(
        self,
        sql: str,
        parameters: Mapping[str, object] | None = None,
        split_column: str | None = None,
    ) -> DataFrame:
        """Run a query in the database's SQL dialect, substituting `parameters` for `:name` placeholders.

        If `split_column` is set, the query runs once per partition, so it must be deterministic.
        """
        subquery = f"({bind_parameters(sql, parameters or {})}) result"
        return self.read(subquery, split_column, ranges=None if split_column else 1)

    def read_entity(
        self, entity: Entity, change_window: ChangeWindow | None = None
    ) -> DataFrame:
        """Read a catalog table, casting offset timestamps to strings in the database to preserve their offsets.

        The `change_window` filter is pushed down ahead of the cast so it can use an index, and only the
        matching rows are partitioned.
        """
        select_exprs = (
            (
                f"CAST(CAST({quoted(name)} AS {source_type}(7)) AS VARCHAR(34)) AS {quoted(name)}"
                if source_type in entity.dialect.offset_types
                else quoted(name)
            )
            for name, source_type, *_ in entity.columns
        )
        subquery = f"(SELECT {', '.join(select_exprs)} FROM {_changed_rows_sql(entity, change_window)}) entity"
        return self.read(subquery, entity.split_columns)

    def count_entity(
        self, entity: Entity, change_window: ChangeWindow | None = None
    ) -> int:
        """Count, in the database, the rows that `read_entity` would return."""
        return self.count(_changed_rows_sql(entity, change_window))

    def create_table(
        self, table: str, schema: StructType, index_column: str | None = None
    ) -> None:
        """Create an empty table if it does not exist. Pass `index_column` only for a new table."""
        decimal_overrides = [
            f"`{field.name}` DECIMAL({self._max_precision},{field.dataType.scale})"
            for field in schema
            if isinstance(field.dataType, DecimalType)
            and field.dataType.precision > self._max_precision
        ]
        writer = create_report_df(self.spark, [], schema.toNullable().toDDL()).write
        if decimal_overrides:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(decimal_overrides)
            )
        writer.jdbc(self._url, table, "ignore", self._options)
        if index_column:
            self.execute(
                f"CREATE INDEX {quoted(f'{table}_{index_column}')} ON {table} ({quoted(index_column)})"
            )

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Truncate a table, preserving its definition, and load `df`, which should already be materialized.

        Each task commits independently, so a task that fails just after committing inserts duplicates on retry.
        A row count check detects this and restarts the load.
        """
        expected_count = df.count()
        writer = df.write.options(truncate=True, numPartitions=self.max_connections)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self._url, table, "overwrite", self._options)
            loaded_count = self.count(table)
            if loaded_count == expected_count:
                break
        verify_row_count(loaded_count, expected_count)

    def insert_accepted(
        self, table: str, staging_table: str, key: str, columns: Sequence[str]
    ) -> None:
        """Insert staged rows with `accepted` = 1 whose `key` is not already in `table`, in a single transaction."""
        column_list = ", ".join(map(quoted, columns))
        key = quoted(key)
        self.execute(
            f'INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table} staged WHERE "accepted" = 1 '
            f"AND NOT EXISTS (SELECT 1 FROM {table} present WHERE present.{key} = staged.{key})"
        )

    def update_listed(
        self, table: str, keys_table: str, key: str, values: Mapping[str, object]
    ) -> None:
        """Set `values` on the rows whose `key` appears in `keys_table`, in a single transaction."""
        set_clause = ", ".join(
            f"{quoted(name)} = {to_sql_literal(value)}"
            for name, value in values.items()
        )
        self.execute(
            f"UPDATE {table} SET {set_clause} WHERE {quoted(key)} IN (SELECT {quoted(key)} FROM {keys_table})"
        )

    def execute(self, statement: str) -> None:
        """Execute a statement that returns no rows, such as a stored procedure call."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def _select(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, f"({sql}) summary", properties=self._options
        )

    def _split_columns(
        self, table: str, schema: StructType, requested_columns: list[str]
    ) -> list[str]:
        def get_columns_by_type(*data_types: type) -> list[str]:
            return [
                field.name
                for field in schema
                if isinstance(field.dataType, data_types)
                and field.name not in requested_columns
            ]

        string_columns = (
            name
            for name in get_columns_by_type(StringType)
            if self._can_compare(table, quoted(name))
        )
        candidates = chain(
            requested_columns,
            get_columns_by_type(IntegralType),
            get_columns_by_type(DecimalType, DateType, TimestampNTZType),
            string_columns,
        )
        return [
            quoted(name)
            for name in islice(
                candidates, max(_MAX_SPLIT_COLUMNS, len(requested_columns))
            )
        ]

    def _can_compare(self, table: str, column: str) -> bool:
        """Check whether the database can sort a column. Spark reads unsortable types like LOBs and XML as strings."""
        try:
            self._select(f"SELECT 1 AS n FROM {table} WHERE {column} < {column}").schema
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def _even_ranges(self, table: str, columns: list[str], ranges: int) -> list[str]:
        """Build balanced partition predicates from a small sample, sorted in the database so its collation applies.

        Spark's built-in JDBC partitioning uses equal-width ranges, which puts most rows in one partition
        when the data is skewed.
        """
        is_sql_server = self._url.startswith("jdbc:sqlserver:")
        random_expr = "RAND(CHECKSUM(NEWID()))" if is_sql_server else "RANDOM()"
        sample_fraction = ranges * _SAMPLE_ROWS_PER_RANGE / max(self.count(table), 1)
        sample_sql = f"SELECT {', '.join(columns)} FROM {table} WHERE {random_expr} < {sample_fraction:.6E}"
        order_by = ", ".join(
            f"CASE WHEN {column} IS NULL THEN 0 ELSE 1 END, {column}"
            for column in columns
        )
        if self._url.startswith("jdbc:derby:"):
            ranked_sql = f"SELECT drawn.*, ROW_NUMBER() OVER () AS sample_place FROM ({sample_sql} ORDER BY {order_by}) drawn"
        else:
            ranked_sql = f"SELECT drawn.*, ROW_NUMBER() OVER (ORDER BY {order_by}) AS sample_place FROM ({sample_sql}) drawn"
        sample = [
            row[:-1]
            for row in sorted(
                self._select(ranked_sql).collect(), key=lambda row: row[-1]
            )
        ]
        return build_range_predicates(
            columns, sample, ranges, "N" if is_sql_server else ""
        )


def bind_parameters(sql: str, parameters: Mapping[str, object]) -> str:
    """Replace `:name` placeholders with escaped literals, since Spark's JDBC source has no bind parameters."""
    return _PARAMETER_PATTERN.sub(
        lambda match: to_sql_literal(parameters[match[1]]) if match[1] else match[0],
        sql,
    )


def _changed_rows_sql(entity: Entity, change_window: ChangeWindow | None) -> str:
    table = f"{quoted(entity.schema)}.{quoted(entity.name)}"
    if not change_window:
        return table
    return f"{table} WHERE {quoted(change_window.column)} BETWEEN {to_sql_literal(change_window.start)} AND {to_sql_literal(change_window.end)}"
