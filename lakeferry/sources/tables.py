"""Read tables from a folder that stores each one as `<name>.parquet`."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.entities import ChangeWindow, Entity
from lakeferry.sources.formats import read_dataset
from lakeferry.sources.storage import Folder

_SUFFIX = ".parquet"

Tables = Mapping[str, DataFrame]


class TableFolder(Tables):
    """A read-only mapping of tables by name: `tables["promos"]`. A table's files are listed once, on first access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"{self._folder.path} has no table {name}")
            self._opened[name] = read_dataset(
                self.spark, self._folder / f"{name}{_SUFFIX}"
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return f"{name}{_SUFFIX}" in self._folder

    def __iter__(self) -> Iterator[str]:
        return (
            name.removesuffix(_SUFFIX)
            for name in self._folder.names()
            if name.endswith(_SUFFIX)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def read_entity(
        self, entity: Entity, changed: ChangeWindow | None = None
    ) -> DataFrame:
        """Read the table matching the entity's name, regardless of its schema.

        `changed` is unused because Spark applies predicate pushdown automatically.
        """
        return self[entity.spelling_in(self, entity.name)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from a table folder."""
    return TableFolder(spark, folder)[name]
