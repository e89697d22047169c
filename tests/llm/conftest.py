"""Shared document fixtures."""

from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from (id, text) pairs, adding columns with conflicting names."""
    return lambda rows: frame(
        COLUMNS, *((*row, *CONFLICTING_COLUMN_NAMES) for row in rows)
    ).coalesce(2)


@pytest.fixture(scope="session")
def odd_docs(documents) -> DataFrame:
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(documents) -> DataFrame:
    return documents([])


@pytest.fixture(scope="session")
def medium_dir(small_dir) -> str:
    """Return the path to the sample dataset with 1,000 documents."""
    return str(Path(small_dir).with_name("sf0.01"))
