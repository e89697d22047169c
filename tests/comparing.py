"""Helpers for comparing Spark results with expected rows and DuckDB reference results."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_rows_equal(df: DataFrame, *expected: tuple) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring order."""
    assert collect_row_counts(df) == Counter(
        expected
    ), f"found {sorted(collect_row_counts(df).elements(), key=repr)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_planned_broadcast_joins(df: DataFrame) -> list[str]:
    """Return the broadcast joins in the initial physical plan, before runtime statistics are available."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return re.findall(r"Broadcast\w+Join .*", plan)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB result's schema and rows, ignoring row order, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _to_tuples(table.drop_columns(float_cols)) for table in (actual, expected)
    )
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"surplus: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
    for name in float_cols:
        expected_by_row = dict(zip(expected_rows, expected[name].to_pylist()))
        for row, value in zip(actual_rows, actual[name].to_pylist()):
            assert value == expected_by_row[row] or math.isclose(
                value, expected_by_row[row], abs_tol=1e-6
            ), (name, row)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
