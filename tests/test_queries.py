"""Tests that compare built-in queries with their reference SQL."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparing import assert_matches_sql

PACKAGES = (
    "plans.planning",
    "streaming",
    "plans.ingest",
    "plans.marts",
    "plans.lake",
    "plans.audit",
    "plans.exchange",
)
# Matches joins without equi-join keys, row-at-a-time Python UDFs, limits, and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|CollectLimit"
    r"|windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


def discover_queries_with_sql() -> dict[str, tuple]:
    """Return a mapping of name to (query, reference SQL) for each query with a matching SQL constant."""
    queries_by_name = {}
    for package in PACKAGES:
        queries_module, sql_module = (
            importlib.import_module(f"lakeferry.{package}.{name}")
            for name in ("queries", "sql")
        )
        for name, query in vars(queries_module).items():
            if (
                callable(query)
                and not name.startswith("_")
                and hasattr(sql_module, name.upper())
            ):
                queries_by_name[name] = query, getattr(sql_module, name.upper())
    return queries_by_name


QUERIES = discover_queries_with_sql()


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Assert that the physical plan has no unscalable operators and return the DataFrame unchanged."""
    match = UNSCALABLE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        not match
    ), f"unscalable step: {match.string[match.start() :].splitlines()[0]}"
    return df


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every write and checkpoint, since the final plan only shows the scan of their output."""
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: original_write(assert_scalable_plan(df))),
        )
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, checked_writes):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def check_query(query, sql: str) -> None:
        result_df = query(spark.newSession(), awkward_dir)
        assert_matches_sql(result_df, sql, awkward_dir)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(
            result_df._jdf.queryExecution().executedPlan().toString()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check_query, *QUERIES[name]) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
