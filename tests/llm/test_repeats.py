"""Test Burrows-Wheeler transforms (BWT), BWT merging and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.bwt import merge, transform
from lakeferry.llm.queries import repeated_passages
from lakeferry.llm.repeats import drop_repeated_passages, remove_repeats
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
)

STRINGS = st.lists(st.text("ab", max_size=30), min_size=1, max_size=4)


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Return the byte size, removed spans and retained bytes of each text, processed in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained,
            )
        )
    return results


def assert_matches_reference(result_df, rows: list[tuple], length: int) -> None:
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    expected = dict(
        zip(
            distinct_rows,
            reference_remove_repeats([text for _, text in distinct_rows], length),
        )
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], *expected[row]) for row in rows), key=repr
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(STRINGS, min_size=1, max_size=5), st.integers(1, 35), st.integers(1, 5))
def test_merged_bwt_matches_suffix_order_and_common_prefix_lengths(
    collections, num_strides, stride
):
    depth = num_strides * stride
    texts = ["".join(string + "\0" for string in strings) for strings in collections]
    shards = [transform(np.frombuffer(text.encode(), np.uint8)) for text in texts]
    truncated_suffixes = []
    for text, shard in zip(texts, shards):
        suffixes = [text[start:].split("\0")[0] for start in range(len(text))]
        assert shard.suffixes.tolist() == sorted(
            range(len(text)), key=suffixes.__getitem__
        )
        truncated_suffixes += [suffixes[start][:depth] for start in shard.suffixes]

    merged = merge([shard.bwt for shard in shards], depth, stride)
    sorted_suffixes = sorted(truncated_suffixes)
    assert merged.interleave.tolist() == sorted(
        range(len(truncated_suffixes)), key=truncated_suffixes.__getitem__
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(["", *sorted_suffixes], sorted_suffixes)
    ]
    assert merged.common_prefixes.tolist() == [
        lcp // stride * stride for lcp in lcp_lengths
    ]


def test_repeated_passages_match_reference_on_sample_documents(spark, medium_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in zip(
            doc_ids, reference_remove_repeats(texts, 100)
        )
    ]
    assert_rows_equal(repeated_passages(spark, medium_dir), *expected)


def test_handles_edge_cases_overlaps_and_length_boundary(documents):
    passage = "".join(f"{number:04}" for number in range(25))
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{passage}>"),
        (21, f"[{passage[:99]}]"),
        (22, passage),
        (23, passage[:50]),
        (24, passage[50:]),
        (25, "a" * 40_000),
        (26, "é" * 51),
        (27, long_text[15_000:40_000]),
    ]
    assert_matches_reference(remove_repeats(documents(rows)), rows, 100)


@pytest.mark.parametrize("length", [1, 24])
def test_splitting_skewed_anchors_finds_all_repeats(documents, length):
    rng = random.Random(length)
    rows = [
        (
            doc_id,
            "".join(rng.choices(["ab", "aab", "bbbbbbb", generate_text(5, 1)], k=25)),
        )
        for doc_id in range(60)
    ]
    assert_matches_reference(
        remove_repeats(documents(rows), length, anchor_limit=3), rows, length
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).isEmpty()


def test_drop_repeated_passages_preserves_columns_and_utf8_boundaries(documents):
    # In UTF-8, "ā" and "Ł" share their last byte, and "é" and "è" their first.
    rows = [
        (1, "aā repeated éb"),
        (2, "xŁ repeated èy"),
        (2, "xŁ repeated èy"),
        (3, None),
        (None, " repeated "),
    ]
    expected = [rows[0], (2, "xy"), (2, "xy"), (3, None), (None, "")]
    assert_rows_equal(
        drop_repeated_passages(documents(rows), 8),
        *((*row, *CONFLICTING_COLUMN_NAMES) for row in expected),
    )
