"""Tests for the stored outputs of the lake and exchange jobs. All file contents are synthetic."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from lakeferry.functions.parsing import parse_quantity
from lakeferry.plans.exchange.export import export_outboxes
from lakeferry.plans.lake.intake import LEDGER_TABLE, collect_inbound_files
from lakeferry.plans.lake.interface import (
    BASELINES_TABLE,
    EXPECTED_HEADER,
    QUARANTINE_TABLE,
    run_interface,
)
from lakeferry.plans.lake.quality import check_extracts
from lakeferry.plans.lake.retention import (
    expire_children,
    expire_maintenance_entries,
    list_unexpired_children,
)
from lakeferry.sources.storage import Folder
from lakeferry.sources.topics import FolderTopic
from tests.comparing import assert_rows_equal

NOON = datetime(2024, 6, 30, 12)
MOVE_PATH_TEMPLATE = "/lake/a/raw/2024/06/{:02}/dbo/MOVE/DELTA/MOVE.csv"


@pytest.fixture
def listing(frame):
    """Return a factory that creates a file listing DataFrame from a mapping of paths to file contents."""

    def create_listing(bodies: dict[str, str | None], modified_at: datetime = NOON):
        schema_ddl = "file_path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz, body string"
        return frame(
            schema_ddl,
            *((path, False, 1, modified_at, body) for path, body in bodies.items()),
        )

    return create_listing


def test_inbound_files_get_distinct_paths_and_register_once_per_delivery(
    listing, store
):
    bodies = {
        "/lake/a/landing/x.csv.1": "one",
        "/lake/a/landing/x.csv.2": "two",
        "/lake/a/landing/x.CSV": "no",
    }
    for _ in range(2):
        assert collect_inbound_files(listing(bodies), store, NOON, "h").count() == 2
    assert sorted(
        path.read_text() for path in Path(store.root).rglob("x.csv_20240630_120000.dat")
    ) == ["one", "two"]
    next_day = datetime(2024, 7, 1)
    assert (
        collect_inbound_files(listing(bodies, next_day), store, next_day, "h").count()
        == 4
    )


def test_interface_loads_valid_files_once_and_marks_invalid_files_failed(
    listing, store
):
    bodies = {
        "/lake/a/landing/1.csv": f"{EXPECTED_HEADER}\r\nc;p;2024-06-03;1\r\n\r\nc;p;2024-06-31;2\nc;q;2024-06-03;2,5",
        "/lake/a/landing/2.csv": f"{EXPECTED_HEADER}\nc;p;2024-06-03;3\nc;p;2024-06-03;4;\nc;p;2024-06-03;5\r",
        "/lake/a/landing/3.csv": f"\n{EXPECTED_HEADER}\nc;p;2024-06-03;6\n",
        "/lake/a/landing/4.csv": None,
    }
    for _ in range(2):
        run_interface(listing(bodies), store, NOON, "h", "/lake")
    assert_rows_equal(
        store[BASELINES_TABLE].select("product_code", "input_qty", "line_no"),
        ("p", 3, 2),
        ("q", 2.5, 5),
    )
    assert_rows_equal(
        store[QUARANTINE_TABLE].select("line_no", "verdict"),
        (4, "bad_week"),
        (3, "bad_fields"),
        (4, "bad_qty"),
    )
    assert_rows_equal(
        store[LEDGER_TABLE].select("file_name", "success"),
        ("1.csv", 1),
        ("2.csv", 1),
        ("3.csv", 0),
        ("4.csv", 0),
    )


def test_check_extracts_reports_expected_quality_metrics(listing, frame):
    catalog_df = frame(
        "column_name string, ordinal_position int, is_nullable string", ("ID", 1, "NO")
    ).selectExpr(
        "*",
        "DATE'2024-06-01' AS scan_date",
        "'dbo' AS table_schema",
        "'MOVE' AS table_name",
    )
    csv_texts = [
        "ID,#QCCount\n1,2\n2,2\n",
        "ID,#QCCount\n,3\n2\n",
        "id,#QCCount\n1,1",
        "",
    ]
    bodies = {
        MOVE_PATH_TEMPLATE.format(day): text.replace(",", "\x01")
        for day, text in enumerate(csv_texts, 1)
    }
    assert_rows_equal(
        check_extracts(listing(bodies), catalog_df),
        (MOVE_PATH_TEMPLATE.format(1), True, 2, 0, 2, 0, True),
        (MOVE_PATH_TEMPLATE.format(2), True, 1, 1, 3, 1, False),
        (MOVE_PATH_TEMPLATE.format(3), False, 1, 0, 1, None, False),
        (MOVE_PATH_TEMPLATE.format(4), False, 0, 0, None, None, False),
    )


def test_check_extracts_scans_body_column_once(tables):
    report_df = check_extracts(tables["lake_files"], tables["column_catalog"])
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum("FileScan" in line and "body#" in line for line in plan.splitlines()) == 1
    )


def test_export_publishes_message_once_and_only_after_successful_write(
    spark, listing, tmp_path
):
    outbox_df = listing({"/lake/a/outbox/x.csv": "text"})
    topic = FolderTopic(spark, f"{tmp_path}/topic", "t")
    Path(tmp_path, "blocked").touch()
    with pytest.raises(Exception, match="blocked"):
        export_outboxes(outbox_df, f"{tmp_path}/blocked", topic, NOON)
    assert topic.read().count() == 0
    for _ in range(2):
        export_outboxes(outbox_df, str(tmp_path), topic, NOON)
    assert topic.read().count() == 1
    assert Path(tmp_path, "exchange/in/a/20240630_x.csv").read_text() == "text"


def test_retention_keeps_unexpired_entries_in_listing(listing, store):
    old_df = listing(
        dict.fromkeys(["/r/#MAINTENANCE/old", "/r/#MAINTENANCE_KEEP/old"]),
        datetime(2024, 6, 27),
    )
    new_df = listing(
        dict.fromkeys(["/r/#MAINTENANCE/old/new", "/r/#MAINTENANCE/older"]),
        datetime(2024, 6, 28),
    )
    expire_maintenance_entries(old_df.union(new_df), store, NOON.date(), keep_days=2)
    assert_rows_equal(store["expired_entries"], ("/r/#MAINTENANCE/old", 3, True, 2, 2))
    remaining_df = store["remaining_listing"].select("file_path")
    assert_rows_equal(
        remaining_df, ("/r/#MAINTENANCE_KEEP/old",), ("/r/#MAINTENANCE/older",)
    )


def test_expired_children_are_soft_deleted(spark, tmp_path):
    for day in (27, 28, 29):
        Path(tmp_path, f"day{day}").touch()
        os.utime(
            tmp_path / f"day{day}",
            (0, datetime(2024, 6, day, 23, tzinfo=UTC).timestamp()),
        )
    folder = Folder(spark, str(tmp_path))
    assert expire_children(folder, NOON.date(), keep_days=2) == ["day27"]
    assert list_unexpired_children(folder) == ["day28", "day29"]
    assert "day27" in folder

    assert expire_children(folder, NOON.date(), keep_days=2) == []
    assert expire_children(folder, NOON.date(), keep_days=1) == ["day28"]
    assert list_unexpired_children(folder) == ["day29"]
    os.utime(tmp_path / "day27", (0, datetime.now(UTC).timestamp() + 1))
    assert list_unexpired_children(folder) == ["day27", "day29"]
