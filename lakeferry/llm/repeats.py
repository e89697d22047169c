"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum length. Suffix-sorting the whole corpus would need one full shuffle per
byte of window length, so windows are first partitioned into groups that can be sorted independently:

1. A window's *anchor* is its minimizer (the minimum hash of its n-grams), so equal windows have equal anchors.
   Adjacent windows whose anchor comes from the same n-gram form a *segment*.
2. A segment with a unique anchor cannot contain duplicates, so its content is never extracted.
3. Byte-identical segments are deduplicated, keeping only the earliest occurrence.
4. All segments with the same anchor go to one task, which builds a BWT per shard, merges the BWTs, and finds
   repeated windows as intervals of the merged suffix order with long common prefixes.
5. Segments of skewed anchors are reprocessed with longer n-grams. The final pass hashes whole windows, which
   leaves one distinct segment per anchor.

Hashes are used only for partitioning; nothing is removed without a byte-for-byte comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from lakeferry.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    sizes_to_offsets,
    chunk_by_size,
    run_start_mask,
)
from lakeferry.llm.batches import map_groups, map_texts, sanitize_text
from lakeferry.llm.bwt import SENTINEL, MAX_STRIDE, merge, transform
from lakeferry.operators.joins import semi_join, anti_join, lookup_join
from lakeferry.workspace import override_conf, materialize_as_parquet

MIN_LENGTH = 100
ANCHOR_LIMIT = 2048

_WINDOWS_PER_PASSAGE = 1 << 14
_HASH_CHUNK_BYTES = 1 << 15
_BUCKET_CHUNK_BYTES = 1 << 21
_SHARD_BYTES = 1 << 14
_MERGE_CHUNK_BYTES = 1 << 16
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each step materializes its result, so its shuffle files can be deleted to free disk space.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DOCUMENT_KEY = ["doc", "variant"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start"]
# Spans are encoded as a single integer, start * _SPAN_BASE + end, because billions of them are shuffled.
_SPAN_BASE = 1 << 32
# There is one segment every few dozen bytes, so segments are shuffled as packed records, many per row.
_SEGMENT_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i4"),
        ("start", "i4"),
        ("span", "i8"),
        ("anchor", "i8"),
        ("shared", "?"),
    ]
)
_SEGMENTS_PER_BUCKET = 1 << 18


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, anchor_limit: int = ANCHOR_LIMIT
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that also occurs earlier.

    "Earlier" means a smaller doc_id, or a smaller offset in the same text; occurrences may overlap. For each row,
    returns doc_id, n_bytes, the maximal removed `spans` (start and end byte offsets) and the remaining bytes as
    `kept`. Span boundaries may split a multi-byte character. Null ids sort last. Duplicate rows are treated as one
    document and get the same result; different texts with the same id are ordered by hash. `anchor_limit` caps
    the size of each merge and does not affect the result.
    """
    texts = _with_document_key(docs)
    document_spans = _find_document_spans(texts, min_length, anchor_limit)
    result_type = "struct<n_bytes:bigint, spans:array<struct<start:bigint, end:bigint>>, kept:binary>"
    result = map_texts(_remove_spans, result_type, "text", col("found"))
    return (
        lookup_join(texts, document_spans, _DOCUMENT_KEY)
        .select("doc_id", result.alias("result"))
        .select("doc_id", "result.*")
    )


def drop_repeated_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace `text` with the content kept by `remove_repeats`, preserving all rows and other columns.

    Characters split by a span boundary are dropped entirely, so the result is valid UTF-8. Null texts stay null.
    """
    texts = _with_document_key(
        docs, struct("*").withField("text", lit("")).alias("row")
    )
    joined = lookup_join(
        texts, _find_document_spans(texts, min_length, ANCHOR_LIMIT), _DOCUMENT_KEY
    )
    remaining_text = when(
        isnotnull("text"),
        map_texts(_decode_remaining_texts, "string", "text", col("found")),
    )
    return joined.select(
        col("row").withField("text", remaining_text).alias("row")
    ).select("row.*")


def _with_document_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select doc_id, text and the `_DOCUMENT_KEY` columns that identify and order documents."""
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return docs.select(
        "doc_id",
        sort_id.alias("doc"),
        F.hash("text").alias("variant"),
        "text",
        *extra_columns,
    )


def _find_document_spans(
    texts: DataFrame, min_length: int, anchor_limit: int
) -> DataFrame:
    """Collect the spans covering each document's repeated windows into an unordered array column, `found`."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    with override_conf(texts.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        spans = reduce(
            DataFrame.unionByName,
            _find_repeated_spans(
                _split_into_passages(texts, min_length), min_length, anchor_limit
            ),
        )
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        flatten(collect_list("spans")).alias("found")
    )


def _split_into_passages(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping passages of bounded size, so that each window is in exactly one passage."""
    binary_texts = texts.select(
        *_DOCUMENT_KEY, sanitize_text("text").cast("binary").alias("content")
    )
    starts = sequence(
        lit(0),
        greatest(F.length("content") - length, lit(0)),
        lit(_WINDOWS_PER_PASSAGE),
    )
    passages = binary_texts.withColumn("start", explode_outer(starts))
    return passages.withColumn(
        "content",
        substring("content", col("start") + 1, _WINDOWS_PER_PASSAGE + length - 1),
    )


def _find_repeated_spans(
    passages: DataFrame, length: int, anchor_limit: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of document keys and `spans` that together cover exactly the repeated windows."""
    for gram in sorted({(length * thirds + 2) // 3 for thirds in (1, 2, 3)}):
        shared_segments = materialize_as_parquet(
            _find_shared_segments(passages, length, gram), "anchors"
        )
        distinct_segments = materialize_as_parquet(
            _deduplicate_segments(passages, shared_segments), "segments"
        )
        skewed_anchors = (
            distinct_segments.groupBy("anchor")
            .count()
            .filter((col("count") > anchor_limit) & lit(gram < length))
        )
        skewed_anchors = materialize_as_parquet(skewed_anchors, "anchors")

        original_spans = distinct_segments.groupBy(*_PASSAGE_KEY).agg(
            collect_list("span").alias("originals")
        )
        duplicate_spans = array_except("spans", coalesce("originals", array())).alias(
            "spans"
        )
        merged = map_groups(
            anti_join(
                distinct_segments.drop("start"), skewed_anchors, ["anchor"], unique=True
            ),
            ["anchor"],
            partial(_merge_segments, length=length),
            "doc bigint, variant int, span bigint",
        )
        merged = merged.select(*_DOCUMENT_KEY, array("span").alias("spans"))
        yield materialize_as_parquet(
            merged.union(
                shared_segments.join(original_spans, _PASSAGE_KEY, "left").select(
                    *_DOCUMENT_KEY, duplicate_spans
                )
            ),
            "repeats",
        )
        if skewed_anchors.isEmpty():
            return
        passages = semi_join(distinct_segments, skewed_anchors, ["anchor"], unique=True)
        passages = materialize_as_parquet(
            passages.select(*_DOCUMENT_KEY, _span_start(), "content").repartition(
                *_PASSAGE_KEY
            ),
            "segments",
        )


def _span_start() -> Column:
    return expr(f"span div {_SPAN_BASE}").cast("int").alias("start")


def _find_shared_segments(passages: DataFrame, length: int, gram: int) -> DataFrame:
    """Return, per passage, the `spans` and `anchors` of segments whose anchor occurs more than once."""
    total_bytes = passages.agg(F.sum(F.length("content"))).first()[0] or 0
    estimated_segments = 2 * total_bytes // (length - gram + 2)
    num_buckets = estimated_segments // _SEGMENTS_PER_BUCKET + 2 * int(
        passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def filter_shared_segments(rows: pa.Table, _: np.ndarray) -> pa.Table:
        segments = _unpack_buckets(rows)
        segments = segments.compress(
            segments["shared"] | _duplicate_masks(segments["anchor"])[0]
        )
        return _pack_buckets(
            segments,
            segments["doc"] + segments["variant"] + segments["start"],
            num_buckets,
        )

    bucket_schema = "bundle bigint, segments binary"
    anchor_buckets = passages.mapInArrow(
        partial(
            _bucket_batches_by_anchor, length=length, gram=gram, bundles=num_buckets
        ),
        bucket_schema,
    )
    passage_buckets = map_groups(
        anchor_buckets, ["bundle"], filter_shared_segments, bucket_schema
    )
    output_schema = (
        "doc bigint, variant int, start int, spans array<bigint>, anchors array<bigint>"
    )
    return map_groups(passage_buckets, ["bundle"], _group_by_passage, output_schema)


def _deduplicate_segments(passages: DataFrame, shared_segments: DataFrame) -> DataFrame:
    """Extract shared segments from their passages and deduplicate by content, keeping the earliest."""
    span_and_anchor = inline(arrays_zip("spans", "anchors")).alias("span", "anchor")
    segments = passages.join(shared_segments, _PASSAGE_KEY).select(
        *_PASSAGE_KEY, "content", span_and_anchor
    )
    span_length = (col("span") % _SPAN_BASE).cast("int") - _span_start()
    segments = segments.withColumn(
        "content", substring("content", _span_start() - col("start") + 1, span_length)
    )
    first_occurrences = segments.groupBy("anchor", "content").agg(
        F.min(struct(*_PASSAGE_KEY, "span")).alias("first")
    )
    return first_occurrences.select("anchor", "first.*", "content")


def _bucket_batches_by_anchor(
    batches: Iterator[pa.RecordBatch], length: int, gram: int, bundles: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments and hash-partition them by anchor into `bundles` buckets.

    An anchor that occurs more than once in a batch is marked `shared` immediately. Only its first segment needs
    to be co-located with those from other batches; the rest are salted to spread hot anchors across all buckets.
    """
    # Cap the segments per batch, even for a text of a single repeated byte, which yields one segment per window.
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(_byte_lengths(batch["content"]), _BUCKET_CHUNK_BYTES)
    )
    for batch in sub_batches:
        passage_keys, row_indices = np.unique(
            [batch[name].to_numpy() for name in _PASSAGE_KEY], axis=1, return_index=True
        )
        content = batch["content"].take(row_indices)
        segment_buffers = []
        for chunk in chunk_by_size(_byte_lengths(content), _HASH_CHUNK_BYTES):
            passage_indices, offsets, window_counts, anchors = _compute_segments(
                content[chunk], length, gram
            )
            records = np.empty(len(passage_indices), _SEGMENT_DTYPE)
            records["doc"], records["variant"], records["start"] = passage_keys[
                :, passage_indices + chunk.start
            ]
            starts = records["start"] + offsets
            records["span"], records["anchor"] = (
                starts * _SPAN_BASE + starts + window_counts + length - 1,
                anchors,
            )
            segment_buffers.append(records.view(np.uint8))
        segments = np.concatenate(segment_buffers).view(_SEGMENT_DTYPE)
        segments["shared"], seen_before = _duplicate_masks(segments["anchor"])
        yield from _pack_buckets(
            segments,
            segments["anchor"] + np.arange(len(segments)) * seen_before,
            bundles,
        ).to_batches()


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all occurrences except the first."""
    codes = (
        pa.array(np.ascontiguousarray(values)).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(codes)[codes] > 1, ~run_start_mask(np.maximum.accumulate(codes))


def _pack_buckets(segments: np.ndarray, keys: np.ndarray, bundles: int) -> pa.Table:
    """Hash-partition segments by `keys` and pack each non-empty bucket into one row."""
    bucket_ids = (_mix_hash(keys.view(np.uint64)) % bundles).astype(
        np.min_scalar_type(bundles)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    packed = from_byte_buffers(
        segments.take(order).view(np.uint8),
        np.append(starts, len(order)) * _SEGMENT_DTYPE.itemsize,
    )
    return pa.table(
        {
            "bundle": bucket_ids[order[starts]].astype(np.int64),
            "segments": packed.cast(pa.binary()),
        }
    )


def _unpack_buckets(rows: pa.Table) -> np.ndarray:
    return to_byte_buffers(rows["segments"].combine_chunks())[0].view(_SEGMENT_DTYPE)


def _group_by_passage(rows: pa.Table, _: np.ndarray) -> pa.Table:
    """Return one row per passage with its distinct segments, even if the input had duplicate passages."""
    segments = _unpack_buckets(rows)
    segments = segments.take(
        np.lexsort([segments[name] for name in ("span", "variant", "doc")])
    )
    is_passage_start = np.any(
        [run_start_mask(segments[name]) for name in _PASSAGE_KEY], axis=0
    )
    is_distinct = is_passage_start | run_start_mask(segments["span"])
    offsets = np.flatnonzero(np.append(is_passage_start[is_distinct], True))
    list_columns = {
        f"{name}s": pa.ListArray.from_arrays(offsets, segments[name][is_distinct])
        for name in ("span", "anchor")
    }
    return pa.table(
        {name: segments[name][is_passage_start] for name in _PASSAGE_KEY} | list_columns
    )


def _compute_segments(
    passages: pa.Array, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's passage index, offset within the passage, window count and anchor."""
    data, offsets = to_byte_buffers(passages)
    hashes = _mix_hash(
        _sliding_reduce(
            np.pad(data, (0, length)).astype(np.uint64),
            gram,
            lambda a, b: _mix_hash(a) + b,
        )
    )
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(keys, length - gram + 1, np.minimum)
    # Windows that extend past the end of their passage are split into separate segments and dropped.
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_segment_start = run_start_mask(minimizers)
    is_segment_start[offsets] = is_segment_start[window_ends] = True
    bounds = np.flatnonzero(is_segment_start)
    passage_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < window_ends[passage_indices]
    passage_indices = passage_indices[in_bounds]
    starts = bounds[:-1][in_bounds]
    anchors = hashes[minimizers[starts] & ((1 << _POSITION_BITS) - 1)].view(np.int64)
    return (
        passage_indices,
        starts - offsets[passage_indices],
        np.diff(bounds)[in_bounds],
        anchors,
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> 29


def _merge_segments(
    segments: pa.Table, anchor_sizes: np.ndarray, length: int
) -> pa.Table:
    """Return the spans of repeated windows in deduplicated segments grouped by anchor."""
    # Skip anchors with only one segment left after deduplication, since there is nothing to compare it with.
    segments = segments.filter(np.repeat(anchor_sizes > 1, anchor_sizes))
    bounds = sizes_to_offsets(anchor_sizes[anchor_sizes > 1])
    anchor_bytes = np.diff(sizes_to_offsets(_byte_lengths(segments["content"]))[bounds])
    span_tables = [_build_span_table(segments, *np.empty((3, 0), np.int64))]
    for chunk in chunk_by_size(anchor_bytes, _MERGE_CHUNK_BYTES):
        chunk_segments = segments[bounds[chunk.start] : bounds[chunk.stop]]
        chunk_segments = chunk_segments.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "span")]
        )
        span_tables.append(
            _build_span_table(
                chunk_segments,
                *_find_repeated_runs(
                    chunk_segments["content"].combine_chunks(), length
                ),
            )
        )
    return pa.concat_tables(span_tables)


def _build_span_table(
    segments: pa.Table,
    segment_indices: np.ndarray,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
) -> pa.Table:
    segment_starts = segments["span"].to_numpy()[segment_indices] // _SPAN_BASE
    spans = pa.array(
        (segment_starts + run_starts) * _SPAN_BASE + segment_starts + run_ends
    )
    return (
        segments.select(_DOCUMENT_KEY)
        .take(segment_indices)
        .append_column("span", spans)
    )


def _find_repeated_runs(
    strings: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index and start and end offsets of each run of windows that also occur earlier."""
    data, offsets = to_byte_buffers(strings)
    # UTF-8 never contains byte 255, so every byte can be incremented to make room for the sentinel.
    symbols = np.insert(data + 1, offsets[1:], SENTINEL)
    offsets = offsets + np.arange(len(offsets))
    shard_bounds = [
        offsets[[chunk.start, chunk.stop]]
        for chunk in chunk_by_size(np.diff(offsets), _SHARD_BYTES)
    ]
    shards = [transform(symbols[start:end]) for start, end in shard_bounds]
    stride = max(stride for stride in range(1, MAX_STRIDE + 1) if length % stride == 0)
    merged = merge([shard.bwt for shard in shards], length, stride)

    positions = np.concatenate(
        [shard.suffixes + start for shard, (start, _) in zip(shards, shard_bounds)]
    )[merged.interleave]
    is_repeated = np.ones(len(symbols), bool)
    is_repeated[
        np.minimum.reduceat(positions, np.flatnonzero(merged.common_prefixes < length))
    ] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_indices = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        string_indices,
        run_starts - offsets[string_indices],
        run_ends - offsets[string_indices] + length - 1,
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data, offsets = to_byte_buffers(texts)
    text_indices = pc.list_parent_indices(found).to_numpy()
    starts, ends = (
        np.divmod(found.flatten().to_numpy(), _SPAN_BASE) + offsets[text_indices]
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = run_start_mask(text_indices) | (starts > np.roll(ends, 1))
    text_indices = text_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(offsets)),
            pa.ListArray.from_arrays(span_offsets, spans),
            from_byte_buffers(
                remaining_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        ],
        ["n_bytes", "spans", "kept"],
    )


def _decode_remaining_texts(texts: pa.Array, found: pa.Array) -> list[str]:
    """Decode the remaining byte ranges separately, so two partial characters cannot combine into a new one."""

    def decode_remaining(data: bytes, spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(data)]
        return "".join(
            data[start:end].decode(errors="ignore") for start, end in zip(starts, ends)
        )

    return list(
        map(
            decode_remaining,
            texts.cast(pa.binary()).to_pylist(),
            _remove_spans(texts, found).field("spans").to_pylist(),
        )
    )
