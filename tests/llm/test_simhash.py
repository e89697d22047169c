"""Test SimHash fingerprints, bit-sliced Hamming distances and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lakeferry.llm.bit_slices import find_hamming_pairs
from lakeferry.llm.components import connected_components
from lakeferry.llm.queries import near_duplicates
from lakeferry.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.comparing import assert_rows_equal, collect_row_counts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_hashes(
    num_clusters: int, cluster_size: int, max_bit_flips: int
) -> list[int]:
    """Generate distinct 64-bit hashes clustered around random centres."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(cluster_size * num_clusters)
    )
    return list(
        dict.fromkeys(
            centres[i % num_clusters] ^ mask for i, mask in enumerate(noise_masks)
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_hamming_pairs_match_brute_force_within_each_group(radius):
    group_sizes = [1, 2, 61, 64, 1, 150, 21]
    hashes = generate_clustered_hashes(2, 200, 5)[:100] * 3
    group_ids = np.repeat(range(len(group_sizes)), group_sizes)
    actual = [
        pair
        for batch in find_hamming_pairs(
            np.array(hashes, np.uint64), np.array(group_sizes), radius
        )
        for pair in zip(*batch)
    ]
    assert actual == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if group_ids[i] == group_ids[j]
        and (hashes[i] ^ hashes[j]).bit_count() <= radius
    ]


def test_splitting_large_buckets_preserves_connectivity(frame):
    fingerprints = (
        np.array(generate_clustered_hashes(3, 120, 5), np.uint64)
        .view(np.int64)
        .tolist()
    )
    close_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 3
    ]
    edges = collect_row_counts(
        build_fingerprint_edges(
            frame("fingerprint bigint", *zip(fingerprints)), 3, bucket_limit=30
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_connected_components_handles_chains_stars_and_cycles(frame):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(frame("one bigint, other bigint", *edges))
    assert_rows_equal(
        components_df,
        *((node, root) for node, root in expected.items() if node != root),
    )


def test_near_duplicate_groups_match_all_pairs_comparison(
    spark, small_dir, documents, root
):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    rows += [
        (doc_id - 1000 * suffix_count, text + " and more" * suffix_count)
        for doc_id, text in rows
        for suffix_count in (1, 2)
    ]
    documents(rows).write.parquet(f"{root}/documents.parquet")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    close_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    assert any(fingerprints[left] != fingerprints[right] for left, right in close_pairs)
    components = reference_connected_components(fingerprints, close_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]
    assert_rows_equal(near_duplicates(spark, root), *expected)


def test_edge_case_rows_are_assigned_expected_groups(odd_docs):
    actual = collect_row_counts(
        near_duplicate_groups(odd_docs), "doc_id", "fingerprint", "component_id"
    ).elements()
    expected_components = [1, 1, 1, 4, 5, 5, 5, 7, 7, 7, None, 1, -8, 2**40]
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ) == Counter(
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(EDGE_CASE_ROWS, expected_components)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    text = generate_text(3000, 1)
    other_text = generate_text(50, 2)
    docs_df = documents(
        [
            (9, text),
            (4, text + " more"),
            (4, text + " more"),
            (None, other_text),
            (None, other_text),
            (None, text),
        ]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        (4, text + " more", *CONFLICTING_COLUMN_NAMES),
        (None, other_text, *CONFLICTING_COLUMN_NAMES),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
