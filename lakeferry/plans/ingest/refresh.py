"""Maintain current lake snapshots of source tables and of datasets from other stores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.operators.control import verify_control_count
from lakeferry.plans.ingest.extract import Extraction
from lakeferry.sources.entities import Entity, Source
from lakeferry.sources.formats import PARQUET, read_dataset
from lakeferry.sources.snapshots import TablesValidator, SnapshotStore
from lakeferry.sources.tables import Tables
from lakeferry.workspace import run_concurrently

_MIRROR_TABLE = "copy"


def verify_extracts(written: Tables) -> None:
    """Raise if any written extract's row count differs from its control count."""
    for extract in written.values():
        verify_control_count(extract)


def refresh_snapshots(
    source: Source,
    entities: Sequence[Entity],
    store: SnapshotStore,
    check: TablesValidator = verify_extracts,
) -> None:
    """Replace the snapshots of all entities with full, cleaned extracts in one atomic commit."""
    extracts = {
        entity.name: Extraction(entity).apply(source.read_entity(entity))
        for entity in entities
    }
    if len(extracts) < len(entities):
        raise ValueError("tables of the same name in two schemas need a store each")
    store.commit(extracts, check=check)


@dataclass(frozen=True)
class Mirror:
    """A dataset on any Hadoop-compatible file system, and the root of its local copy.

    The copy keeps the source format and the last `kept_segments` path segments. Text without a `schema` is left
    untyped. Set `one_per_line` if each record is a single line, so that large files can be split across tasks.
    """

    source_path: str
    target_root: str
    data_format: str = PARQUET
    schema: StructType | None = None
    kept_segments: int = 2
    one_per_line: bool = False

    @property
    def tail(self) -> str:
        """The copy's path relative to the target root."""
        segments = self.source_path.rstrip("/").split("/")
        return "/".join(segments[len(segments) - self.kept_segments :])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current local copy."""
        return self._store(spark)[_MIRROR_TABLE]

    def refresh(self, spark: SparkSession) -> None:
        """Replace the local copy atomically. The old copy stays readable until the new one is committed."""
        dataset = read_dataset(
            spark, self.source_path, self.data_format, self.schema, self.one_per_line
        )
        self._store(spark).commit(
            {_MIRROR_TABLE: dataset}, data_format=self.data_format
        )

    def _store(self, spark: SparkSession) -> SnapshotStore:
        return SnapshotStore(spark, f"{self.target_root}/{self.tail}")


def mirror_datasets(spark: SparkSession, mirrors: Sequence[Mirror]) -> None:
    """Refresh the mirrors concurrently. Each commits independently, so one failure does not affect the others."""
    if len({(mirror.target_root, mirror.tail) for mirror in mirrors}) < len(mirrors):
        raise ValueError("two datasets would be mirrored to the same place")
    run_concurrently(spark, lambda mirror: mirror.refresh(spark), mirrors)
