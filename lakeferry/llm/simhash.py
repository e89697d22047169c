"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Two fingerprints within Hamming distance r match on at least one of any r + 1 disjoint bit blocks, so only
fingerprints that share a bucket are compared (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
Oversized buckets are split the same way on their unmasked bits. No matches are missed and no bucket exceeds the
size limit, regardless of the size of the corpus or of any duplicate cluster.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, map_from_arrays

from lakeferry.llm.batches import map_groups, map_texts
from lakeferry.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from lakeferry.llm.components import connected_components
from lakeferry.llm.documents import document_key, filter_documents_by_keys
from lakeferry.operators.joins import semi_join, anti_join, lookup_join
from lakeferry.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 8192
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEY = ["mask", "masked"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _compute_simhash_bits(text.lower().split(), shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_texts(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    For each row, returns doc_id, the document `key`, `fingerprint`, `component_id` (the group's smallest id) and
    `kept` (whether it is the group's representative). Texts with no words are grouped like any others. Rows with
    a null id are linked normally, but represent a group only if all its ids are null, in which case component_id
    is null. `bucket_limit` caps the work per comparison step and does not affect the result.
    """
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_as_parquet(fingerprints, "fingerprints")
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "fingerprints",
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, bucket_limit)
    )

    def with_root(df: DataFrame) -> DataFrame:
        return lookup_join(df, roots, {"fingerprint": "node"}).withColumn(
            "root", coalesce("root", "fingerprint")
        )

    representatives = (
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    return lookup_join(with_root(fingerprints), representatives, ["root"]).select(
        "key.doc_id",
        "key",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, even if that row has exact duplicates."""
    return filter_documents_by_keys(
        docs,
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("kept")
        .select("key"),
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Build edges that give the same connected components as linking all pairs within `max_distance`.

    The `fingerprint` column must be unique. Each bucket emits fewer edges than it has fingerprints, however many
    pairs match.
    """
    if not 0 <= max_distance < BITS or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and bucket_limit at least 2 to that power"
        )
    kernel = partial(_build_spanning_edges, radius=max_distance)
    return map_groups(
        _assign_buckets(distinct_fingerprints, max_distance, bucket_limit),
        _BUCKET_KEY,
        kernel,
        "one bigint, other bigint",
    )


def _compute_simhash_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most `bucket_limit` rows, so any two within `radius` share a bucket."""
    pending, masks, completed = (
        distinct_fingerprints.select(
            "fingerprint", lit(0).cast("bigint").alias("mask")
        ),
        [0],
        [],
    )
    while True:
        extended_masks = map_from_arrays(
            _bigint_array(masks),
            array(*(_bigint_array(_extend_mask(mask, radius + 1)) for mask in masks)),
        )
        entries = pending.select(
            "fingerprint", explode(extended_masks[col("mask")]).alias("mask")
        )
        # Deduplicate, because different masks can extend to the same mask.
        entries = (
            materialize_as_parquet(entries.distinct(), "buckets")
            if completed
            else entries
        )
        entries = entries.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_buckets = materialize_as_parquet(
            entries.groupBy(*_BUCKET_KEY).count().filter(col("count") > bucket_limit),
            "buckets",
        )
        # Safe to collect: the possible masks depend only on the radius, so there are few of them.
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(
            anti_join(entries, oversized_buckets, _BUCKET_KEY, unique=True)
        )
        pending = semi_join(entries, oversized_buckets, _BUCKET_KEY, unique=True)


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into disjoint blocks and return the mask combined with each block."""
    bits = np.int64(1) << np.arange(BITS)
    return [
        mask | int(np.bitwise_or.reduce(block))
        for block in np.array_split(bits[bits & mask == 0], num_blocks)
    ]


def _build_spanning_edges(
    buckets: pa.Table, sizes: np.ndarray, radius: int
) -> pa.Table:
    """Link each fingerprint to the first member of its connected component within the bucket, using union-find."""
    fingerprints = buckets["fingerprint"].to_numpy()
    parent = np.arange(len(fingerprints))
    for left, right in find_hamming_pairs(fingerprints.view(np.uint64), sizes, radius):
        while (roots_differ := parent[left] != parent[right]).any():
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
    is_non_root = parent != np.arange(len(fingerprints))
    return pa.table(
        {"one": fingerprints[is_non_root], "other": fingerprints[parent[is_non_root]]}
    )
