"""Catalog metadata for source tables, and protocols for reading them."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dialect:
    """Settings specific to a source database engine."""

    name: str
    ignores_case: bool
    system_schemas: tuple[str, ...]
    single_line_types: tuple[str, ...]
    offset_types: tuple[str, ...] = ()
    wide_number_types: tuple[str, ...] = ()


MSSQL = Dialect(
    "mssql",
    ignores_case=True,
    system_schemas=("sys",),
    single_line_types=("nvarchar",),
    offset_types=("datetimeoffset",),
    wide_number_types=("numeric",),
)
POSTGRES = Dialect(
    "postgres",
    ignores_case=False,
    system_schemas=("pg_catalog", "information_schema"),
    single_line_types=("nvarchar", "character varying"),
)
DIALECTS = {dialect.name: dialect for dialect in (MSSQL, POSTGRES)}


class SourceColumn(NamedTuple):
    """A column's name, type, size and NOT NULL constraint in the source database."""

    name: str
    source_type: str
    size: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Entity:
    """A source table with its ordered columns and optional split columns that override default read partitioning."""

    dialect: Dialect
    schema: str
    name: str
    columns: tuple[SourceColumn, ...]
    split_columns: tuple[str, ...] = ()

    def spelling_in(self, source_names: Collection[str], name: str) -> str:
        """Resolve a catalog name against `source_names`, respecting the dialect's case sensitivity."""
        if name in source_names:
            return name
        if self.dialect.ignores_case:
            for candidate in source_names:
                if candidate.lower() == name.lower():
                    return candidate
        raise LookupError(
            f"{self.schema}.{self.name}: the source has nothing named {name}"
        )


class ChangeWindow(NamedTuple):
    """An incremental extraction window: rows with `column` between `start` and `end`, inclusive."""

    column: str
    start: datetime
    end: datetime


class Source(Protocol):
    """A data source from which catalog tables can be extracted."""

    spark: SparkSession

    def read_entity(
        self, entity: Entity, change_window: ChangeWindow | None = None
    ) -> DataFrame:
        """Read a table, with offset timestamps as strings. Rows outside `change_window` may be omitted."""


@runtime_checkable
class CountingSource(Source, Protocol):
    """A source that applies the change window exactly and can count rows without transferring them."""

    def count_entity(
        self, entity: Entity, change_window: ChangeWindow | None = None
    ) -> int:
        """Count the rows that `read_entity` would return."""
