"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is computed from
the length histogram alone, so its size depends on the sequence capacity and not on the corpus size.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    struct,
    substring,
    when,
)

from lakeferry.llm.byte_bpe import ID_BYTES, ByteBpe
from lakeferry.llm.documents import unique_column_name
from lakeferry.operators.ordering import with_row_numbers
from lakeferry.workspace import create_report_df, materialize_as_parquet

MAX_SEQUENCE_LENGTH = 2048
_SLOT_SCHEMA = "length long, times long, packs long, first_rank long, first_sequence long, first_offset long"


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences of `tokens` tokens each. `contents` holds (chunk length, count) pairs."""

    tokens: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> "Pattern":
        """Return a pattern for `num_packs` of these packs with one more chunk of the given length."""
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + 1
        return Pattern(self.tokens + length, tuple(contents.items()), num_packs)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: ByteBpe,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split only documents longer than `capacity` into multiple chunks.

    Returns doc_id, start, length, doc_tokens and `ids`, encoded as little-endian uint32 values. A null or empty
    text yields only the EOS token. Duplicate rows and rows with a null id are processed like any other.
    """
    ids = concat(tokenizer.token_ids("text"), lit(eos_id.to_bytes(ID_BYTES, "little")))
    tokenized = docs.select("doc_id", ids.alias("ids"))
    tokenized = tokenized.withColumn(
        "doc_tokens", (F.length("ids") / ID_BYTES).cast("bigint")
    )
    start = col("start")
    starts = sequence(lit(0).cast("bigint"), col("doc_tokens") - 1, lit(capacity))
    return tokenized.withColumn("start", explode_outer(starts)).select(
        "doc_id",
        start,
        least(col("doc_tokens") - start, lit(capacity)).alias("length"),
        "doc_tokens",
        substring("ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES).alias(
            "ids"
        ),
    )


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` in that sequence. Other columns pass through.

    Chunks of the same length fill that length's slots in order of doc_id (nulls first), then start.
    Ranks are computed over evenly sized partitions, so a skewed length distribution is not a problem.
    """
    row_id_col = unique_column_name(chunks, "piece")
    chunks = materialize_as_parquet(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = create_report_df(
        chunks.sparkSession, _build_slots(plan_packs(histogram, capacity)), _SLOT_SCHEMA
    )

    order_cols = ["doc_id", "start", row_id_col]
    ranked = with_row_numbers(
        chunks.select("length", *order_cols), ["length"], order_cols, "rank"
    )
    # Safe to broadcast: each length adds at most two patterns, each with fewer than sqrt(2 * capacity) lengths.
    assignments = ranked.join(broadcast(slots), "length").withColumn(
        "nth", col("rank") - col("first_rank")
    )
    assignments = assignments.filter(
        col("nth").between(0, col("packs") * col("times") - 1)
    ).select(
        row_id_col,
        expr("first_sequence + nth div times").alias("sequence_id"),
        expr("first_offset + nth % times * length").alias("offset"),
    )
    return chunks.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its `ids` padded to `capacity`, and its chunks' `doc_ids` and `lengths`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        rpad(
            concatenated_ids,
            capacity * ID_BYTES,
            lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs, creating new packs only when none has room."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
        while remaining:
            # No existing pack has room, so fill each new pack with as many chunks of this length as fit.
            chunks_per_pack = min(remaining, capacity // length)
            num_packs, remaining = divmod(remaining, chunks_per_pack)
            heapq.heappush(
                patterns,
                Pattern(
                    chunks_per_pack * length, ((length, chunks_per_pack),), num_packs
                ),
            )
    return sorted(patterns, reverse=True)


def _build_slots(patterns: list[Pattern]) -> list[dict]:
    """Build one row per pattern and length, mapping a range of chunk ranks to sequence ids and offsets."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, chunks_per_pack in pattern.contents:
            starts = {
                "first_rank": assigned_counts[length] + 1,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            slots.append(
                {
                    "length": length,
                    "times": chunks_per_pack,
                    "packs": pattern.packs,
                    **starts,
                }
            )
            assigned_counts[length] += chunks_per_pack * pattern.packs
            offset += chunks_per_pack * length
        sequence_id += pattern.packs
    return slots
