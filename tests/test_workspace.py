"""Tests for intermediate result storage in local and cluster mode."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lakeferry.sources.databases import scratch_database
from lakeferry.sources.warehouse import Warehouse
from lakeferry.workspace import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    materialize,
    scratch_path,
    get_shared_dir,
)


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))
    assert Path(scratch_path(session, "step")).parent == tmp_path


def test_shared_dir_is_optional_only_in_local_mode():
    local_session = mock_session_without_shared_dir("local[4]")
    get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_session_without_shared_dir("yarn"))


def test_cluster_uses_warehouse_instead_of_embedded_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert isinstance(scratch_database(spark), Warehouse)


def test_run_concurrently_processes_all_items_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(20 // divisor), range(21)
        )
    assert len(results) == 20
