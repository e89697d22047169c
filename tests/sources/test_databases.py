"""Tests for JDBC access using embedded Derby, and for the warehouse backend that can replace it."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from lakeferry.operators.control import ControlCountError
from lakeferry.plans.ingest.database import ingest_table_in_ranges, land_query
from lakeferry.plans.marts.publishing import (
    StagingLoad,
    overwrite_table,
    publish_staging,
)
from lakeferry.sources.databases import configured_database, scratch_database
from lakeferry.sources.entities import MSSQL, ChangeWindow, Entity, SourceColumn
from lakeferry.sources.formats import DELIMITED, read_dataset, write_dataset
from lakeferry.sources.jdbc import bind_parameters
from lakeferry.sources.warehouse import scratch_warehouse
from tests.comparing import assert_rows_equal, collect_row_counts


@pytest.fixture(params=[scratch_database, scratch_warehouse])
def database(spark, request):
    return request.param(spark)


@pytest.fixture
def derby(spark):
    return scratch_database(spark)


def test_overwrite_replaces_all_rows_and_preserves_values(frame, database):
    schema = "id bigint, text string, amount decimal(38,3), at timestamp_ntz"
    rows = [
        (1, "", Decimal("0.001"), datetime(2024, 6, 1, 0, 0, 0, 1)),
        (2, " 😀\n" * 20_000, None, None),
        (None,) * 4,
    ]
    overwrite_table(database, "T", frame(schema, (9, "old", None, None)))
    overwrite_table(database, "T", frame(schema, *rows))
    assert_rows_equal(database.read("T"), *rows)


def test_overwrite_preserves_table_definition(frame, derby):
    derby.execute("""CREATE TABLE T ("id" INT, "origin" VARCHAR(9) DEFAULT 'lake')""")
    overwrite_table(derby, "T", frame("id int", (1,)))
    assert_rows_equal(derby.read("T"), (1, "lake"))


def test_overwrite_retries_when_rows_are_duplicated(frame, derby, monkeypatch):
    df = frame("id int", (1,))
    row_counts = iter([2, 1, 2, 2, 2])
    monkeypatch.setattr(derby, "count", lambda table: next(row_counts))
    overwrite_table(derby, "T", df)
    with pytest.raises(ControlCountError):
        overwrite_table(derby, "T", df)


def test_unreadable_source_leaves_its_table_unchanged_while_others_load(
    frame, database, root
):
    old_df = frame("id int, n int", (1, 1))
    new_df = frame("id int, n int", (2, 2))
    write_dataset(new_df, f"{root}/SOUND", DELIMITED)
    write_dataset(
        frame("id int, n string", (2, "2"), (3, "three")), f"{root}/BROKEN", DELIMITED
    )
    loads = [
        StagingLoad(f"{root}/{name}", name, old_df.schema)
        for name in ("BROKEN", "MISSING", "SOUND")
    ]
    for load in loads:
        overwrite_table(database, load.table, old_df)
    with pytest.raises(Exception, match="BROKEN"):
        publish_staging(database, loads)
    assert [collect_row_counts(database.read(load.table)) for load in loads] == [
        collect_row_counts(old_df),
        collect_row_counts(old_df),
        collect_row_counts(new_df),
    ]


def test_land_query_binds_parameters_as_escaped_literals(frame, database, root):
    overwrite_table(
        database, "T", frame("ID int, NAME string", (1, "o'x"), (2, "y"), (-5, "o'x"))
    )
    sql = f"SELECT ID, NAME FROM {database.table_name('T')} WHERE NAME LIKE :name AND ID > 0-:least"
    assert_rows_equal(
        land_query(database, sql, {"name": "o'x", "least": 2}, root, "ID"), (1, "o'x")
    )
    assert_rows_equal(
        land_query(database, sql, {"name": "y' OR 1 = 1 --", "least": -1}, root)
    )


def test_bind_parameters_ignores_colons_in_literals_comments_and_casts():
    sql = """SELECT ':a', ":a", x::a, :a /* :b */ -- :b"""
    assert bind_parameters(sql, {"a": date(2024, 6, 1)}) == sql.replace(
        ", :a ", ", '2024-06-01' "
    )


def test_range_partitions_are_balanced_and_contain_each_row_once(frame, derby):
    keys = [None] * 5 + [i**3 for i in range(-10, 385)]
    overwrite_table(derby, "T", frame("key bigint", *zip(keys)))
    df = derby.read("T", "key", ranges=4)
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert_rows_equal(df, *zip(keys))
    assert len(partition_sizes) == 4 and max(partition_sizes) < 115


@pytest.mark.parametrize(
    ("definition", "columns", "row"),
    [
        ('"a" INT, "b" INT', "a int, b int", lambda n: ([7, None, n][n % 3], n)),
        (
            '"a" CLOB, "b" VARCHAR(9)',
            "a string, b string",
            lambda n: ("large", f"{'aZé'[n % 3]}'{n}"),
        ),
        (
            '"a" DATE, "b" TIMESTAMP',
            "a date, b timestamp_ntz",
            lambda n: (date(2024, 6, 1), datetime(1000 + n, 1, 1)),
        ),
    ],
    ids=["frequent key and nulls", "text", "times"],
)
def test_read_splits_table_into_requested_number_of_equal_partitions(
    frame, derby, definition, columns, row
):
    rows = [row(i) for i in range(900, 1220)]
    derby.execute(f"CREATE TABLE T ({definition})")
    overwrite_table(derby, "T", frame(columns, *rows))
    df = derby.read("T", ranges=32)
    assert_rows_equal(df, *rows)
    assert [size for _, size in df.groupBy(spark_partition_id()).count().collect()] == [
        10
    ] * 32


def test_source_count_mismatch_fails_and_preserves_previous_extract(
    frame, derby, root, monkeypatch
):
    overwrite_table(derby, "T", frame("key int", (1,), (2,)))
    ingest_table_in_ranges(derby, "T", "key", 2, root)
    monkeypatch.setattr(derby, "count", lambda table: 3)
    with pytest.raises(ControlCountError):
        ingest_table_in_ranges(derby, "T", "key", 2, root)
    assert_rows_equal(read_dataset(derby.spark, root), (1, 2), (2, 2))


def test_read_entity_pushes_down_change_filter_and_casts_datetimeoffset_to_string(
    derby, monkeypatch
):
    monkeypatch.setattr(derby, "read", lambda table, split_columns: table)
    entity = Entity(
        MSSQL,
        "dbo",
        'a"b',
        (SourceColumn("ID", "int"), SourceColumn("STAMP", "datetimeoffset")),
    )
    assert derby.read_entity(
        entity, ChangeWindow("STAMP", datetime(2024, 6, 1), datetime(2024, 6, 2))
    ) == (
        '(SELECT "ID", CAST(CAST("STAMP" AS datetimeoffset(7)) AS VARCHAR(34)) AS "STAMP" FROM "dbo"."a""b" '
        """WHERE "STAMP" BETWEEN '2024-06-01 00:00:00' AND '2024-06-02 00:00:00') entity"""
    )


def test_configured_database_uses_session_conf(spark, frame, derby, configure):
    assert configured_database(spark) is None
    configure(
        {
            "spark.lakeferry.jdbc.url": "jdbc:derby:memory:named;create=true",
            "spark.lakeferry.jdbc.user": "PLAN",
        }
    )
    overwrite_table(configured_database(spark), "T", frame("id int", (1,)))
    assert configured_database(spark).count("PLAN.T") == 1
