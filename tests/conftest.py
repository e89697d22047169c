"""Shared fixtures for the Spark session, sample tables and test helpers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.session import build_session
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.tables import TableFolder
from lakeferry.workspace import create_report_df
from tests.awkward import write_edge_case_tables


def sample_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01."
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("lakeferry-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory containing the medium sample dataset with nulls, duplicates and edge cases added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_data_dir("sf0.01"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def tables(spark, small_dir) -> TableFolder:
    return TableFolder(spark, small_dir)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "root")


@pytest.fixture
def store(spark, root, tables) -> SnapshotStore:
    """Return an empty snapshot store backed by the smallest sample dataset."""
    return SnapshotStore(spark, root, tables)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and row tuples."""

    def create_df(schema_ddl: str, *rows: tuple) -> DataFrame:
        column_names = StructType.fromDDL(schema_ddl).names
        return create_report_df(
            spark,
            [dict(zip(column_names, row, strict=True)) for row in rows],
            schema_ddl,
        )

    return create_df


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config values, and restore them on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
