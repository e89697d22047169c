"""Ingest individual tables and query results from a database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeferry.operators.control import verify_row_count, with_control_count
from lakeferry.sources.databases import Database
from lakeferry.sources.formats import DELIMITED, PARQUET, write_dataset


def land_query(
    database: Database,
    sql: str,
    parameters: Mapping[str, object],
    path: str,
    split_column: str | None = None,
) -> DataFrame:
    """Run a query in the database, overwrite `path` with the result as delimited text, and read it back."""
    return write_dataset(database.query(sql, parameters, split_column), path, DELIMITED)


def ingest_table_in_ranges(
    database: Database,
    table: str,
    split_column: str,
    concurrent_reads: int,
    path: str,
    data_format: str = PARQUET,
) -> DataFrame:
    """Ingest a large table in at most `concurrent_reads` range partitions of `split_column`, and read it back.

    Each range is read in its own transaction. The control count comes from the database, so lost or duplicated
    rows (for example, rows that move between ranges during the read) raise `ControlCountError` and leave any
    previous extract in place.
    """
    source_count = database.count(table)
    extract = with_control_count(
        database.read(table, split_column, concurrent_reads), source_count
    )
    return write_dataset(
        extract,
        path,
        data_format,
        lambda written: verify_row_count(written.count(), source_count),
    )
