"""Tests for exact deduplication within and across batches."""

import re

import pyarrow.parquet as pq
import pytest

from lakeferry.llm import sql
from lakeferry.llm.digest_index import DigestIndex
from lakeferry.llm.queries import exact_duplicates
from tests.comparing import assert_matches_sql, assert_rows_equal, get_final_plan
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir), sql.EXACT_DUPLICATES, medium_dir
    )


def test_later_batches_are_deduplicated_against_index(spark, documents, tmp_path):
    path = str(tmp_path / "an index's home")
    DigestIndex(spark, path, buckets=3).add(documents([(1, "a"), (2, "a"), (3, "b")]))
    second_batch_df = documents([(7, "a"), (8, "c"), (9, "c"), (0, "b"), (4, "A")])
    expected = [
        (7, 2, 1, False),
        (8, 9, 2, False),
        (9, 9, 2, True),
        (0, 3, 1, False),
        (4, 4, 1, True),
    ]
    for _ in range(2):
        index = DigestIndex(spark, path)
        assert_rows_equal(
            index.add(second_batch_df).select(
                "doc_id", "keep_id", "group_size", "kept"
            ),
            *expected
        )
    assert_rows_equal(
        index.compacted(str(tmp_path / "copy"), 1).entries().select("keep_id"),
        (2,),
        (3,),
        (4,),
        (9,),
    )

    (part_file,) = (tmp_path / "copy").rglob("part-*.parquet")
    digests = pq.read_table(part_file)["digest"].to_pylist()
    assert digests == sorted(digests)
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_sort_merge_join_does_not_shuffle_index(spark, documents, frame, root):
    index = DigestIndex(spark, root, buckets=3)
    index.add(documents([(1, "a"), (2, "b")]))
    plan = get_final_plan(index._merged(frame("digest binary", (b"new",)), "left_anti"))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_deduplicate_keeps_one_row_per_edge_case_text(spark, odd_docs, root):
    expected = [EDGE_CASE_ROWS[i] for i in (1, 2, 3, 6, 7, 8, 10, 12, 13)]
    assert_rows_equal(
        DigestIndex(spark, root).deduplicate(odd_docs.union(odd_docs)),
        *((*row, *CONFLICTING_COLUMN_NAMES) for row in expected)
    )


def test_empty_input_leaves_index_empty(spark, no_docs, root):
    index = DigestIndex(spark, root)
    assert index.deduplicate(no_docs).isEmpty() and index.entries().isEmpty()
