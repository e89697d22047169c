"""End-to-end CLI tests, from argument parsing to persisted output."""

import json
from pathlib import Path

import pytest

from lakeferry.cli import COMMANDS, main
from lakeferry.plans.ingest.refresh import Mirror
from lakeferry.sources.databases import configured_database
from lakeferry.sources.formats import read_dataset, write_dataset
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.topics import FolderTopic
from tests.comparing import assert_rows_equal, collect_row_counts


@pytest.fixture
def run(spark, root):
    """Return a helper that runs a command with the test root and a fixed run time, and returns its exit code."""
    return lambda command, *flags: main(
        [command, "--root", root, "--run-time", "2024-06-29T22:00", *flags]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: lakeferry {command}" in capsys.readouterr().out


def test_exit_code_reports_whether_all_tables_loaded(run, small_dir, root, capsys):
    system_args = ("--system", "erp", "--dialect", "postgres")
    assert (
        run("upload", *system_args, "--source", small_dir, "--allow", "erp.retired%")
        == 1
    )
    assert run("inspect", *system_args) == 1
    assert (
        run("upload", *system_args, "--source", small_dir, "--allow", "erp.master%")
        == 0
    )
    assert run("inspect", *system_args) == 0
    capsys.readouterr()
    assert main(["status", "--root", root]) == 0
    assert "COMPLETE" in capsys.readouterr().out


def test_refresh_writes_selected_tables(spark, run, small_dir, root, tables):
    system_args = ("--system", "core", "--dialect", "mssql")
    assert (
        run("refresh", *system_args, "--source", small_dir, "--allow", "core.promos")
        == 0
    )
    assert SnapshotStore(spark, root)["Promos"].count() == tables["promos"].count()


def test_collect_and_export_copy_exact_bytes_to_reported_paths(
    spark, run, root, tmp_path
):
    contents = {
        "binary.csv": bytes(range(256)) * 5000,
        "n" * 246 + ".csv": "Привет".encode("cp1251"),
    }
    for folder in ("landing", "outbox"):
        Path(tmp_path, "lake/a", folder).mkdir(parents=True)
        for name, content in contents.items():
            Path(tmp_path, "lake/a", folder, name).write_bytes(content)
    lake_args = ("--lake", f"{tmp_path}/lake")
    topic_args = ("--broker", f"{tmp_path}/topics", "--topic", "t")
    assert (
        run("collect", *lake_args, "--handler", "h")
        == run("export", *lake_args, *topic_args)
        == 0
    )
    ledger_rows = SnapshotStore(spark, root)["file_ledger"].collect()
    assert {
        row.file_name: Path(root, "landed", row.stored_path).read_bytes()
        for row in ledger_rows
    } == contents
    assert {len(row.file_name) for row in ledger_rows if row.renamed} == {250}
    messages = [
        json.loads(row.msg_value)
        for row in FolderTopic(spark, f"{tmp_path}/topics/t", "t").read().collect()
    ]
    exported = {
        Path(msg["SrcPath"])
        .name: Path(root, msg["DstPath"], msg["Filename"])
        .read_bytes()
        for msg in messages
    }
    assert exported == contents


def test_polling_processes_only_new_copy_tasks(spark, run, tables, tmp_path):
    data_dir = f"{tmp_path}/data"
    report_path = f"{tmp_path}/report"
    for name in ("promos", "promo_lines"):
        write_dataset(tables[name], f"{data_dir}/{name}.parquet")
    tasks_df = tables["queue_entries"].filter(
        "queue_name = 'copy_task' AND disabled = 0 AND node_id IS NOT NULL"
    )
    for (latest_id,) in sorted(collect_row_counts(tasks_df, "entry_id"))[:2]:
        write_dataset(
            tasks_df.filter(tasks_df.entry_id <= latest_id),
            f"{data_dir}/queue_entries.parquet",
        )
        assert run("copy-tasks", "--data", data_dir, "--report", report_path) == 0
        assert_rows_equal(
            read_dataset(spark, report_path).select("task_id", "success"),
            (latest_id, 1),
        )


def test_mirror_copies_dataset_under_trailing_path_segments(
    spark, root, small_dir, tables
):
    assert (
        main(["mirror", "--root", root, "--datasets", f"{small_dir}/promos.parquet"])
        == 0
    )
    assert collect_row_counts(
        Mirror(f"{small_dir}/promos.parquet", root).read(spark)
    ) == collect_row_counts(tables["promos"])


def test_land_query_and_publish_copy_rows_between_tables(spark, configure, root):
    with pytest.raises(SystemExit, match="needs a database"):
        main(["publish", "--loads", f"B={root}"])
    configure({"spark.lakeferry.jdbc.url": "jdbc:derby:memory:commands;create=true"})
    database = configured_database(spark)
    for table in "AB":
        database.execute(f"CREATE TABLE {table} (ID INT, N INT)")
        database.execute(f"INSERT INTO {table} VALUES (1, 10), (2, NULL)")
    sql = "SELECT * FROM A WHERE ID > CAST(:least AS INT)"
    assert (
        main(["land-query", "--sql", sql, "--parameters", "least=1", "--target", root])
        == 0
    )
    assert (
        main(
            [
                "publish",
                "--loads",
                f"B={root}",
                "--then",
                "INSERT INTO A SELECT * FROM B",
            ]
        )
        == 0
    )
    assert_rows_equal(database.read("B"), (2, None))
    assert database.count("A") == 3


def test_upsert_merges_staged_rows_into_snapshot(spark, frame, root, tmp_path):
    write_dataset(frame("id int, n int", (1, 1), (2, 2)), f"{tmp_path}/data/t.parquet")
    write_dataset(
        frame("id int, n int", (2, 20), (2, 21), (3, 3)), f"{tmp_path}/staged"
    )
    path_args = [
        "--root",
        root,
        "--data",
        f"{tmp_path}/data",
        "--staged",
        f"{tmp_path}/staged",
    ]
    assert (
        main(["upsert", *path_args, "--table", "t", "--keys", "id", "--order", "n"])
        == 0
    )
    assert_rows_equal(SnapshotStore(spark, root)["t"], (1, 1), (2, 21), (3, 3))


def test_mart_and_query_write_reports(spark, run, small_dir, tmp_path):
    assert (
        run(
            "mart",
            "--data",
            small_dir,
            "--mart",
            "CUSTOMERS",
            "--report",
            f"{tmp_path}/mart",
        )
        == 0
    )
    query_args = [
        "query",
        "--data",
        small_dir,
        "--name",
        "marts.customer_master_publish",
        "--report",
        f"{tmp_path}/query",
    ]
    assert main(query_args) == 0
    assert (
        read_dataset(spark, f"{tmp_path}/mart").count()
        == read_dataset(spark, f"{tmp_path}/query").count()
        > 0
    )
