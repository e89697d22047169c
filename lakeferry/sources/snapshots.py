"""Table snapshots with atomic commits: write the data first, then update a pointer.

Plain files have no transactions, and overwriting a folder empties it before the new rows exist.
Every write therefore goes to a new folder, and a single small pointer file then records the current
folders of all tables. A job that fails midway leaves no changes visible to readers. Superseded
folders are retained because running readers may still use them.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakeferry.functions.values import quoted_col
from lakeferry.sources.formats import PARQUET, read_dataset, write_dataset
from lakeferry.sources.storage import Folder
from lakeferry.sources.tables import TableFolder, Tables
from lakeferry.workspace import run_concurrently, create_report_df, scratch_path

TablesValidator = Callable[[Tables], object]


class _TableMetadata(TypedDict):
    """A table's entry in the pointer file. `parts` maps each part name to its folder, relative to the root."""

    format: str
    schema: dict
    parts: dict[str, str]


class _SnapshotPointer(NamedTuple):
    """The state of the store as of one commit."""

    version: int
    tables: dict[str, _TableMetadata]
    notes: dict[str, Any]


class SnapshotStore:
    """A single-writer store of tables under one root path.

    Tables that have never been stored are read from `inputs`, which are never modified.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: Tables | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._inputs = {} if inputs is None else inputs
        self._pointers = Folder(spark, f"{self.root}/_current")
        versions = [name.removesuffix(".json") for name in self._pointers.names()]
        self._last_seen = self._read_pointer(
            max((int(name) for name in versions if name.isdigit()), default=0)
        )

    def __contains__(self, name: str) -> bool:
        """Return whether the table has been committed to the store, ignoring the inputs."""
        return name in self._current().tables

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's current snapshot. Later commits don't affect the returned DataFrame."""
        metadata = self._current().tables.get(name)
        return (
            self._read(metadata, metadata["parts"]) if metadata else self._inputs[name]
        )

    def parts(self, name: str) -> list[str]:
        """Return the table's part names, or an empty list if it has never been stored."""
        metadata = self._current().tables.get(name)
        return list(metadata["parts"]) if metadata else []

    def read_parts(self, name: str, parts: Collection[str]) -> DataFrame:
        """Read the given parts of a stored table."""
        return self._read(self._current().tables[name], parts)

    def folders_in_use(self) -> set[str]:
        """Return the paths of all current parts. Cleanup must keep these, but may delete their siblings."""
        tables = self._current().tables.values()
        return {
            f"{self.root}/{folder}"
            for table in tables
            for folder in table["parts"].values()
        }

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value recorded by an earlier commit."""
        return self._current().notes.get(key, default)

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        *,
        notes: Mapping[str, Any] | None = None,
        part: str | None = None,
        instead_of: Collection[str] = (),
        data_format: str = PARQUET,
        check: TablesValidator | None = None,
    ) -> Tables:
        """Overwrite tables, append to tables and record metadata in one atomic commit.

        Args:
            replace: Tables to overwrite in full, stored in `data_format`.
            append: Rows to append without rewriting their tables. Missing columns are filled with null.
            notes: JSON-serializable metadata to store with this commit, such as a job's progress.
            part: Name of the part to write. Replaces any rows previously appended under the same name.
            instead_of: Additional parts that the appended rows replace.
            check: Validates the written rows before they become visible. Raising aborts the commit.

        Returns:
            The rows written for each table, read back from storage.
        """
        replace, append = replace or {}, append or {}
        self.snapshot_inputs(append)
        base = self._current()
        incoming = {**replace, **append}
        part = part or f"v{base.version + 1:06d}"

        def write_table(name: str) -> _TableMetadata:
            folder = f"{name}/{part}-{uuid.uuid4().hex[:8]}"
            df = incoming[name]
            table_format = data_format
            retained_parts = {}
            if name in append and (metadata := base.tables.get(name)):
                df = _align_to_schema(df, StructType.fromJson(metadata["schema"]))
                table_format = metadata["format"]
                retained_parts = {
                    key: path
                    for key, path in metadata["parts"].items()
                    if key not in instead_of
                }
            write_dataset(df, f"{self.root}/{folder}", table_format)
            return {
                "format": table_format,
                "schema": df.schema.jsonValue(),
                "parts": {**retained_parts, part: folder},
            }

        tables = dict(
            zip(incoming, run_concurrently(self.spark, write_table, incoming))
        )
        written_dfs = {
            name: self._read(metadata, [part]) for name, metadata in tables.items()
        }
        if check:
            check(written_dfs)
        self._switch(base, tables, notes or {})
        return written_dfs

    def replace_parts(
        self, name: str, df: DataFrame, part: Column, notes: Mapping[str, Any]
    ) -> None:
        """Write Parquet partitioned by the numeric expression `part`, replacing only the table's matching parts."""
        base = self._current()
        folder = f"{name}/{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("part", part).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{self.root}/{folder}")
        subdirs = [
            child
            for child in Folder(self.spark, f"{self.root}/{folder}").names()
            if child.startswith("part=")
        ]
        parts = base.tables[name]["parts"] if name in base.tables else {}
        parts = parts | {
            child.removeprefix("part="): f"{folder}/{child}" for child in subdirs
        }
        self._switch(
            base,
            {
                name: {
                    "format": PARQUET,
                    "schema": df.schema.jsonValue(),
                    "parts": parts,
                }
            },
            notes,
        )

    def copy(self, names: Mapping[str, str]) -> None:
        """Shallow-clone each source table to its target name, without copying any data."""
        base = self._current()
        self._switch(
            base, {target: base.tables[source] for source, target in names.items()}, {}
        )

    def snapshot_inputs(self, names: Collection[str]) -> None:
        """Commit an unchanged copy of each named table that is still read from the inputs."""
        input_dfs = {
            name: self._inputs[name]
            for name in names
            if name not in self and name in self._inputs
        }
        if input_dfs:
            self.commit(input_dfs)

    def _read(self, metadata: _TableMetadata, parts: Collection[str]) -> DataFrame:
        paths = [f"{self.root}/{metadata['parts'][part]}" for part in parts]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return create_report_df(self.spark, [], schema.toNullable().toDDL())
        return read_dataset(self.spark, paths, metadata["format"], schema)

    def _current(self) -> _SnapshotPointer:
        version = self._last_seen.version
        while _pointer_file_name(version + 1) in self._pointers:
            version += 1
        if version != self._last_seen.version:
            self._last_seen = self._read_pointer(version)
        return self._last_seen

    def _read_pointer(self, version: int) -> _SnapshotPointer:
        if version == 0:
            return _SnapshotPointer(0, {}, {})
        return _SnapshotPointer(
            **json.loads(self._pointers.read_text(_pointer_file_name(version)))
        )

    def _switch(
        self,
        base: _SnapshotPointer,
        tables: Mapping[str, _TableMetadata],
        notes: Mapping[str, Any],
    ) -> None:
        """Write the pointer for the version after `base`. Fails if another writer already committed that version."""
        pointer = _SnapshotPointer(
            base.version + 1, {**base.tables, **tables}, {**base.notes, **notes}
        )
        self._pointers.create_text(
            _pointer_file_name(pointer.version), json.dumps(pointer._asdict())
        )
        self._last_seen = pointer


def scratch_store(spark: SparkSession, data_dir: str | None = None) -> SnapshotStore:
    """Create a store in the shared scratch folder, using the tables in `data_dir` as inputs if given."""
    return SnapshotStore(
        spark,
        scratch_path(spark, "store"),
        TableFolder(spark, data_dir) if data_dir else None,
    )


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, filling missing ones with null, followed by any new columns."""
    aligned_columns = (
        (quoted_col(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    return df.select(
        *aligned_columns,
        *(quoted_col(name) for name in df.columns if name not in schema.names),
    )


def _pointer_file_name(version: int) -> str:
    return f"{version:09d}.json"
