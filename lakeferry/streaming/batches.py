"""Sink tables for streaming micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.workspace import materialize

BUCKETS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-write table in which readers see one row per key after every batch.

    `merge` reduces any mix of stored and new rows to one row per key. The table is hash-partitioned on `keys` into
    `buckets`, and a batch rewrites only the affected buckets. The first batch fixes the bucket count. Without
    `keys`, for example when a row depends on other rows, every batch rewrites the whole table.
    """

    store: SnapshotStore
    name: str
    merge: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    buckets: int = BUCKETS

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store[self.name]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, recording its ID in the same commit so that replays are idempotent."""
        store = self.store
        last_commit = store.note(self.name, {"batch_id": None, "buckets": self.buckets})
        if last_commit["batch_id"] == batch_id:
            return
        bucket = (
            pmod(xxhash64(*self.keys), lit(last_commit["buckets"]))
            if self.keys
            else lit(0)
        )
        df = materialize(self.merge(df))
        if existing_buckets := set(store.parts(self.name)):
            affected_buckets = {
                str(bucket_id)
                for (bucket_id,) in df.select(bucket).distinct().collect()
            }
            df = self.merge(
                store.read_parts(
                    self.name, existing_buckets & affected_buckets
                ).unionByName(df)
            )
        store.replace_parts(
            self.name, df, bucket, {self.name: last_commit | {"batch_id": batch_id}}
        )


@dataclass(frozen=True)
class BatchTable:
    """A table that appends one part per batch, so the write cost depends only on the batch size.

    `merge` reduces the rows of any parts to one row per key, regardless of arrival order. Without it, the
    table is append-only. Every `fan_in` parts of one generation are compacted into one part of the next.
    This keeps the part count low, and each row is rewritten only a logarithmic number of times.
    """

    store: SnapshotStore
    name: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 32

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(self.store[self.name])

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows as stored. A replayed batch overwrites its own part."""
        part = _part_name(0, batch_id)
        # Compact only when a new batch starts, because until then the previous batch could still be replayed.
        if part not in self.store.parts(self.name):
            self._fold_parts(batch_id)
        return self.store.commit(append={self.name: self._merged(df)}, part=part)[
            self.name
        ]

    def _fold_parts(self, batch_id: int) -> None:
        for generation in count():
            parts = [
                part
                for part in self.store.parts(self.name)
                if part.startswith(_part_name(generation))
            ]
            if len(parts) < self.fan_in:
                return
            merged_df = self._merged(self.store.read_parts(self.name, parts))
            self.store.commit(
                append={self.name: merged_df},
                part=_part_name(generation + 1, batch_id),
                instead_of=parts,
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df


def _part_name(generation: int, batch_id: int | str = "") -> str:
    return f"gen{generation}-batch{batch_id}"
