"""Replay static tables through a streaming job to backfill its output table or to test it."""

from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import StructType

from lakeferry.sources.formats import write_dataset
from lakeferry.sources.storage import Folder, escape_glob
from lakeferry.streaming.job import StreamJob
from lakeferry.workspace import scratch_path

_BATCH_ASSIGNMENT_SEED = 1


def replay(
    job: StreamJob, *tables: DataFrame, batches_per_start: tuple[int, ...] = (1, 2)
) -> DataFrame:
    """Stream all rows of the tables through a new `job`, one stream per table, and return its result.

    Rows are randomly assigned to micro-batches to simulate late data, out-of-order data and duplicates
    across batches. The job is started once per entry of `batches_per_start` and stops after that many batches.
    """
    schema = StructType.fromDDL(job.input_columns)
    sources = [
        _ReplaySource(table.to(schema), sum(batches_per_start)) for table in tables
    ]
    for start, stop in pairwise(accumulate(batches_per_start, initial=0)):
        job.start(
            *(source.deliver(range(start, stop)) for source in sources)
        ).awaitTermination()
    return job.result()


class _ReplaySource:
    """A file source that stages a table as numbered batches, each hidden from the stream until delivered."""

    def __init__(self, rows: DataFrame, num_batches: int):
        self._rows = rows
        self._spark = rows.sparkSession
        self._folder = Folder(self._spark, scratch_path(self._spark, "replay"))
        batched_df = rows.withColumn(
            "waiting", floor(rand(_BATCH_ASSIGNMENT_SEED) * num_batches)
        )
        batched_df.write.partitionBy("waiting").parquet(self._folder.path)

    def deliver(self, batch_ids: range) -> DataFrame:
        """Deliver the given batches and return a stream over all batches delivered so far."""
        files_per_batch = max(map(self._deliver_one, batch_ids))
        reader = self._spark.readStream.schema(self._rows.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{escape_glob(self._folder.path)}/delivered-*")

    def _deliver_one(self, batch_id: int) -> int:
        staged_dir = f"waiting={batch_id}"
        delivered_dir = f"delivered-{batch_id}"
        if staged_dir not in self._folder:
            write_dataset(self._rows.limit(0), self._folder / staged_dir)
        self._folder.rename(staged_dir, delivered_dir)
        return sum(
            name.startswith("part-")
            for name in Folder(self._spark, self._folder / delivered_dir).names()
        )
