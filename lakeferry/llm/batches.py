"""Helpers for running vectorized kernels on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from lakeferry.llm.arrays import chunk_by_size, run_start_mask

MAX_CHUNK_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Normalize operator input by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    kernel: Callable[..., pa.Array | list],
    result_type: str,
    text: Column | str,
    *extra_cols: Column,
    portion_bytes: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply `kernel(texts, *extra_cols)` as an Arrow UDF that returns one value per text.

    The kernel receives complete, non-null texts, up to `portion_bytes` per call unless a single text is larger.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_by_size(
                pc.binary_length(columns[0]).to_numpy(), portion_bytes
            ):
                values = kernel(*(column[chunk] for column in columns))
                yield (
                    pa.array(values, arrow_type)
                    if isinstance(values, list)
                    else values.cast(arrow_type)
                )

    # Mark the UDF nondeterministic, or Spark inlines and re-evaluates it in every filter that uses its result.
    return arrow_udf(apply, result_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def map_vectors(kernel: Callable[[np.ndarray], np.ndarray], vectors: Column) -> Column:
    """Apply `kernel` as an Arrow UDF that maps a matrix with one vector per row to one number per vector."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(
            kernel(batch.flatten().to_numpy().reshape(len(batch), -1)), pa.float64()
        )

    return arrow_udf(apply, "double")(vectors)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Group rows by `keys` and call `kernel(table, group_sizes)` on batches of complete groups.

    Batching avoids the overhead of one Python call per small group. The caller must bound the group size.
    The kernel must return a table matching the DDL string `output_schema`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_groups(
        table: pa.Table, group_offsets: np.ndarray
    ) -> list[pa.RecordBatch]:
        return (
            kernel(table, np.diff(group_offsets)).cast(arrow_schema).to_batches()
            if len(table)
            else []
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group = []
        for batch in batches:
            table = pa.Table.from_batches([*last_group, batch])
            group_starts = np.flatnonzero(
                np.any([run_start_mask(table[key].to_numpy()) for key in keys], axis=0)
            )
            yield from process_groups(table[: group_starts[-1]], group_starts)
            last_group = table[group_starts[-1] :].to_batches()
        if last_group:
            table = pa.Table.from_batches(last_group)
            yield from process_groups(table, np.array([0, len(table)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply, output_schema)
    )
