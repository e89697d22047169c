"""Tests for atomic snapshot commits, which write data before publishing it."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.storage import Folder
from tests.comparing import assert_rows_equal


def test_failed_commit_leaves_all_tables_unchanged(spark, frame, store):
    store.commit({"a": frame("n int", (1,)), "b": frame("n int", (2,))})
    failing_df = frame("n int", (4,)).select(
        raise_error(lit("lost the source")).cast("int").alias("n")
    )
    with pytest.raises(Exception, match="lost the source"):
        store.commit({"a": frame("n int", (3,)), "b": failing_df}, notes={"done": True})
    reopened_store = SnapshotStore(spark, store.root)
    assert_rows_equal(reopened_store["a"].union(reopened_store["b"]), (1,), (2,))
    assert reopened_store.note("done") is None


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(frame, store):
    store.commit({"a": frame("n int", (1,))})
    previous_df = store["a"]
    store.commit({"a": previous_df.select((col("n") + 1).alias("n"))})
    assert_rows_equal(store["a"], (2,))
    assert_rows_equal(previous_df, (1,))
    assert (
        len(store.folders_in_use()) == 1
        and len(list(Path(store.root, "a").iterdir())) == 2
    )


def test_append_extends_initial_table_and_overwrites_part_with_same_name(
    spark, frame, root
):
    store = SnapshotStore(spark, root, {"a": frame("n int, note string", (1, "given"))})
    store.commit(append={"a": frame("n int", (2,))}, part="monday")
    store.commit(append={"a": frame("n int", (3,))}, part="monday")
    store.commit(append={"a": frame("n int", (4,))})
    assert_rows_equal(store["a"], (1, "given"), (3, None), (4, None))


def test_appended_rows_are_cast_to_table_schema(frame, store):
    store.commit({"a": frame("n int", (1,))})
    store.commit(append={"a": frame("n string", ("2",))})
    assert_rows_equal(store["a"], (1,), (2,))
    assert store["a"].dtypes == [("n", "int")]


def test_concurrent_commit_conflict_rejects_later_writer(spark, frame, store):
    concurrent_store = SnapshotStore(spark, store.root)
    with pytest.raises(FileExistsError):
        store.commit(
            {"a": frame("n int", (1,))},
            check=lambda _: concurrent_store.commit({"a": frame("n int", (2,))}),
        )
    assert_rows_equal(store["a"], (2,))


def test_draft_is_cleaned_up_on_failure(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Folder(
        spark, str(tmp_path)
    ).draft() as draft_path:
        Path(tmp_path, draft_path).write_text("half")
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []
