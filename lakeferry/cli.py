"""Command-line interface with one subcommand per job, for use by a scheduler. Failed jobs exit with code 1."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.operators.merge import upsert
from lakeferry.plans.audit import reports
from lakeferry.plans.audit.events import FAILURE
from lakeferry.plans.audit.trail import read_audit_events
from lakeferry.plans.exchange.export import export_outboxes
from lakeferry.plans.ingest.catalog import list_columns, run_catalog
from lakeferry.plans.ingest.cycle import upload_and_check
from lakeferry.plans.ingest.database import land_query
from lakeferry.plans.ingest.inspection import inspect_upload
from lakeferry.plans.ingest.refresh import Mirror, mirror_datasets, refresh_snapshots
from lakeferry.plans.ingest.upload import KEEP_DAYS, SourceSystem, upload
from lakeferry.plans.lake.changes import fold_deltas
from lakeferry.plans.lake.compaction import compact
from lakeferry.plans.lake.intake import LEDGER_TABLE, collect_inbound_files
from lakeferry.plans.lake.interface import run_interface
from lakeferry.plans.lake.layout import DELTA, list_entity_files, list_extract_files
from lakeferry.plans.lake.retention import expire_maintenance_entries
from lakeferry.plans.marts.chain import SUNDAY, RollingMartPipeline
from lakeferry.plans.marts.definitions import MARTS
from lakeferry.plans.marts.publishing import Publisher, StagingLoad, publish_staging
from lakeferry.plans.planning.fan_out import process_copy_tasks
from lakeferry.plans.planning.night import NightlyRun
from lakeferry.plans.planning.queues import append_new_entries
from lakeferry.plans.planning.scenarios import (
    ID_OFFSET,
    REJECTED_COPIES_TABLE,
    ImportScope,
    promote,
)
from lakeferry.plans.planning.target import ScenarioPublisher
from lakeferry.session import build_session
from lakeferry.sources.databases import (
    JDBC_CONFIG_PREFIX,
    Database,
    configured_database,
)
from lakeferry.sources.entities import DIALECTS, Source
from lakeferry.sources.files import list_files
from lakeferry.sources.formats import FORMATS, PARQUET, read_dataset, write_dataset
from lakeferry.sources.jdbc import JdbcDatabase
from lakeferry.sources.snapshots import SnapshotStore
from lakeferry.sources.tables import TableFolder
from lakeferry.sources.topics import FolderTopic, KafkaTopic, Topic
from lakeferry.sources.warehouse import Warehouse
from lakeferry.streaming.manifests import ManifestConsumer

Options = argparse.Namespace
_SITE_FILE_DEPTH = 3


def parse_key_value(text: str) -> tuple[str, str]:
    """Parse `name=value` into a (name, value) tuple."""
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "--data": {
        "required": True,
        "help": "the folder that holds each input table as <name>.parquet",
    },
    "--root": {
        "required": True,
        "help": "the folder that the job keeps its output, state and audit trail in",
    },
    "--lake": {
        "required": True,
        "type": lambda path: path.rstrip("/"),
        "help": "the folder that holds all sites",
    },
    "--run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the run's logical time, in UTC",
    },
    "--handler": {
        "required": True,
        "help": "the id that the run's locks and ledger rows carry",
    },
    "--run-id": {"required": True, "help": "the id that the run is audited under"},
    "--parent-run-id": {"help": "the run that started this one, for the audit trail"},
    "--warehouse": {
        "help": "a schema of the session's catalog, in place of the configured database"
    },
    "--weekday": {
        "type": int,
        "default": SUNDAY,
        "help": "the day on which volumes roll, from Monday as 1",
    },
    "--split-columns": {
        "nargs": "+",
        "type": parse_key_value,
        "default": (),
        "metavar": "TABLE=COLUMN[,COLUMN]",
    },
    "--schema": {"required": True},
    "--fields": {
        "required": True,
        "nargs": "+",
        "help": "the columns to keep beside ID and STAMP",
    },
    "--system": {"required": True, "help": "a name for the source system"},
    "--dialect": {"required": True, "choices": DIALECTS},
    "--source": {
        "help": "a folder of tables with a column_catalog, in place of the configured database"
    },
    "--allow": {
        "default": "",
        "help": "LIKE patterns for the tables to load, separated by ;",
    },
    "--deny": {
        "default": "",
        "help": "LIKE patterns for the tables to leave out, separated by ;",
    },
    "--delta-tables": {
        "nargs": "+",
        "default": (),
        "help": "tables to load by their LastModifiedDate",
    },
    "--first-mark": {
        "type": datetime.fromisoformat,
        "default": SourceSystem.first_mark,
    },
    "--sql": {"required": True, "help": "a query with :name markers"},
    "--parameters": {
        "nargs": "+",
        "type": parse_key_value,
        "default": (),
        "metavar": "NAME=VALUE",
    },
    "--split-column": {"help": "a column of the result, to read it in parallel ranges"},
    "--target": {"required": True, "help": "the dataset to write"},
    "--loads": {
        "required": True,
        "nargs": "+",
        "type": parse_key_value,
        "metavar": "TABLE=FOLDER",
    },
    "--then": {
        "nargs": "+",
        "default": (),
        "help": "statements to run in order once all tables are loaded",
    },
    "--table": {"required": True},
    "--staged": {"required": True, "help": "the dataset of staged rows"},
    "--keys": {
        "required": True,
        "nargs": "+",
        "help": "the columns that rows are matched on",
    },
    "--order": {
        "required": True,
        "nargs": "+",
        "help": "the columns by which a key's last staged row wins",
    },
    "--year": {"required": True, "type": int, "help": "the budget year"},
    "--scenarios": {"required": True, "nargs": "+"},
    "--clients": {"nargs": "+", "type": int, "help": "all clients if left out"},
    "--id-shift": {
        "type": int,
        "default": ID_OFFSET,
        "help": "what is added to the ids of the copies",
    },
    "--mart": {"required": True, "choices": [mart.name for mart in MARTS]},
    "--datasets": {"required": True, "nargs": "+", "help": "the paths to copy"},
    "--format": {"choices": FORMATS, "default": PARQUET},
    "--one-per-line": {
        "action": "store_true",
        "help": "no text field has a line break, so files can be split",
    },
    "--topic": {"required": True},
    "--broker": {
        "required": True,
        "help": "kafka://<servers>, or a folder that holds topics",
    },
    "--batch-limit": {
        "type": int,
        "default": 10,
        "help": "messages from Kafka, or files from a folder, per batch",
    },
    "--name": {
        "required": True,
        "help": "<package>.<query>, such as audit.run_verdict",
    },
}


def run_upload(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest a source database's tables into the run date's partition."""
    source, columns_df = _open_source(spark, options)
    results_df = upload(
        source,
        columns_df,
        _build_source_system(options),
        options.run_time,
        options.root,
        options.parent_run_id,
    )
    return results_df.withColumn("passed", col("status") != FAILURE)


def run_inspect(spark: SparkSession, options: Options) -> DataFrame:
    """Validate an upload's extracts against its saved catalog."""
    return inspect_upload(
        spark, _build_source_system(options), options.run_time, options.root
    )


def run_cycle(spark: SparkSession, options: Options) -> DataFrame:
    """Upload a source database and validate the extracts as two steps of one audited run."""
    source, columns_df = _open_source(spark, options)
    return upload_and_check(
        source,
        columns_df,
        _build_source_system(options),
        options.run_time,
        options.root,
        options.parent_run_id,
    )


def run_refresh(spark: SparkSession, options: Options) -> None:
    """Replace the current snapshot of a source database's tables."""
    source, columns_df = _open_source(spark, options)
    system = _build_source_system(options)
    entities = [
        extraction.entity
        for extraction in system.extractions(
            run_catalog(system.chosen_columns(columns_df))
        )
    ]
    refresh_snapshots(source, entities, SnapshotStore(spark, options.root))


def run_land_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a query on the configured database and write the result as text."""
    return land_query(
        _require_database(spark),
        options.sql,
        dict(options.parameters),
        options.target,
        options.split_column,
    )


def run_publish(spark: SparkSession, options: Options) -> None:
    """Overwrite tables in the configured database with rows from directories of text files."""
    database = _require_database(spark)
    publish_staging(
        database, [StagingLoad(directory, table) for table, directory in options.loads]
    )
    for statement in options.then:
        database.execute(statement)


def run_upsert(spark: SparkSession, options: Options) -> None:
    """Upsert a staged Parquet dataset into a table's snapshot: update existing keys and insert new ones."""
    store = SnapshotStore(spark, options.root, TableFolder(spark, options.data))
    staged_df = read_dataset(spark, options.staged)
    store.commit(
        {
            options.table: upsert(
                store[options.table], staged_df, options.keys, options.order
            )
        }
    )


def run_mirror(spark: SparkSession, options: Options) -> None:
    """Replace the local copies of datasets from another cluster or object store."""
    mirror_kwargs = {
        "data_format": options.format,
        "one_per_line": options.one_per_line,
    }
    mirror_datasets(
        spark,
        [Mirror(path, options.root, **mirror_kwargs) for path in options.datasets],
    )


def run_collect(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest and register the files in each site's landing directory."""
    store = SnapshotStore(spark, options.root)
    files_df = list_files(spark, options.lake, _SITE_FILE_DEPTH)
    return collect_inbound_files(
        files_df, store, options.run_time, options.handler, options.lake
    )


def run_load_inbound(spark: SparkSession, options: Options) -> DataFrame:
    """Collect and load the baseline files in each site's landing directory, then show the ledger."""
    store = SnapshotStore(spark, options.root)
    files_df = list_files(spark, options.lake, _SITE_FILE_DEPTH)
    run_interface(files_df, store, options.run_time, options.handler, options.lake)
    return store[LEDGER_TABLE]


def run_compact(spark: SparkSession, options: Options) -> None:
    """Compact the delta extracts of all sites and dates into a few large files at a new path."""
    files_df = list_files(spark, options.lake)
    compact(
        list_extract_files(files_df, options.lake).filter(col("load_method") == DELTA),
        options.target,
    )


def run_merge_deltas(spark: SparkSession, options: Options) -> None:
    """Merge a table's delta extracts from all sites and dates into a snapshot of its current rows."""
    delta_files_df = list_entity_files(
        list_files(spark, options.lake),
        options.schema,
        options.table,
        DELTA,
        options.lake,
    )
    current_df = fold_deltas(
        delta_files_df, {name.lower(): name for name in options.fields}
    )
    SnapshotStore(spark, options.root).commit({options.table: current_df})


def run_reconcile(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile the upload audit trail under a root directory with the extracts stored there."""
    events_df = read_audit_events(spark, options.root)
    files_df = list_files(spark, options.root)
    return reports.reconcile_with_lake(events_df, files_df, options.lake).withColumn(
        "passed", lit(False)
    )


def run_expire(spark: SparkSession, options: Options) -> DataFrame:
    """List the expired entries in all maintenance directories."""
    store = SnapshotStore(spark, options.root)
    return expire_maintenance_entries(
        list_files(spark, options.lake), store, options.run_time.date(), KEEP_DAYS
    )


def run_nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Run the nightly recalculation, or resume it after a failure."""
    inputs = TableFolder(spark, options.data)
    store = SnapshotStore(spark, options.root)
    run_kwargs = {
        "database": _resolve_target(spark, options),
        "parent_run_id": options.parent_run_id,
    }
    return NightlyRun(
        inputs, store, options.run_time, options.handler, **run_kwargs
    ).run()


def run_promote(spark: SparkSession, options: Options) -> DataFrame:
    """Promote scenarios to the live plan and the target database, if any, and report the rejected copies."""
    store = SnapshotStore(spark, options.root, TableFolder(spark, options.data))
    scope = ImportScope(
        options.year, options.scenarios, options.clients, options.id_shift
    )
    if target := _resolve_target(spark, options):
        ScenarioPublisher(store, scope, options.run_time, target).run()
    else:
        promote(store, scope, options.run_time)
    return store[REJECTED_COPIES_TABLE]


def run_copy_tasks(spark: SparkSession, options: Options) -> DataFrame:
    """Write a snapshot of the promotion tables for each client with an active copy task."""
    tables = TableFolder(spark, options.data)
    store = SnapshotStore(spark, options.root, tables)
    append_new_entries(store, tables["queue_entries"])
    return process_copy_tasks(store, f"{store.root}/clients", options.run_time)


def run_mart(spark: SparkSession, options: Options) -> DataFrame:
    """Build a mart, store it, and load it into the configured database."""
    publisher = Publisher(
        spark,
        options.root,
        options.run_time,
        _resolve_target(spark, options),
        options.parent_run_id,
    )
    mart = next(mart for mart in MARTS if mart.name == options.mart)
    return mart.publish(TableFolder(spark, options.data), publisher)


def run_rolling(spark: SparkSession, options: Options) -> None:
    """Build the orders mart and, on the configured weekday, build and publish the rolling volumes."""
    pipeline = RollingMartPipeline(
        options.root,
        _resolve_target(spark, options) or _require_database(spark),
        options.weekday,
    )
    pipeline.run(
        TableFolder(spark, options.data), options.run_id, options.run_time.date()
    )


def run_export(spark: SparkSession, options: Options) -> DataFrame:
    """Export each site's outbox and publish a message to a topic for each file."""
    files_df = list_files(spark, options.lake, _SITE_FILE_DEPTH)
    return export_outboxes(
        files_df,
        options.root,
        _open_topic(spark, options),
        options.run_time,
        options.lake,
    )


def run_consume(spark: SparkSession, options: Options) -> None:
    """Consume and store the messages published to a topic since the last run."""
    stream_df = _open_topic(spark, options).stream(options.batch_limit)
    ManifestConsumer(SnapshotStore(spark, options.root)).start(
        stream_df
    ).awaitTermination()


def run_status(spark: SparkSession, options: Options) -> DataFrame:
    """Show the audit records of the runs under a root directory."""
    return reports.audit_runs(read_audit_events(spark, options.root))


def run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    package, _, query_name = options.name.rpartition(".")
    parent_package = "lakeferry" if package == "streaming" else "lakeferry.plans"
    return getattr(
        importlib.import_module(f"{parent_package}.{package}.queries"), query_name
    )(spark, options.data)


_SYSTEM_FLAGS = (
    "--system --dialect --allow --deny --delta-tables --first-mark --split-columns"
)

COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], DataFrame | None], str]] = {
    "upload": (
        run_upload,
        f"--root --run-time --parent-run-id --source {_SYSTEM_FLAGS}",
    ),
    "cycle": (run_cycle, f"--root --run-time --parent-run-id --source {_SYSTEM_FLAGS}"),
    "inspect": (run_inspect, f"--root --run-time {_SYSTEM_FLAGS}"),
    "refresh": (run_refresh, f"--root --run-time --source {_SYSTEM_FLAGS}"),
    "land-query": (run_land_query, "--sql --parameters --split-column --target"),
    "publish": (run_publish, "--loads --then"),
    "upsert": (run_upsert, "--root --data --table --staged --keys --order"),
    "mirror": (run_mirror, "--root --datasets --format --one-per-line"),
    "collect": (run_collect, "--root --run-time --lake --handler"),
    "load-inbound": (run_load_inbound, "--root --run-time --lake --handler"),
    "compact": (run_compact, "--lake --target"),
    "fold": (run_merge_deltas, "--root --lake --schema --table --fields"),
    "reconcile": (run_reconcile, "--root --lake"),
    "expire": (run_expire, "--root --run-time --lake"),
    "night": (
        run_nightly,
        "--root --run-time --data --handler --warehouse --parent-run-id",
    ),
    "promote": (
        run_promote,
        "--root --run-time --data --year --scenarios --clients --id-shift --warehouse",
    ),
    "copy-tasks": (run_copy_tasks, "--root --run-time --data"),
    "mart": (run_mart, "--root --run-time --data --mart --warehouse --parent-run-id"),
    "rolling": (run_rolling, "--root --run-time --data --run-id --weekday --warehouse"),
    "export": (run_export, "--root --run-time --lake --broker --topic"),
    "consume": (run_consume, "--root --broker --topic --batch-limit"),
    "status": (run_status, "--root"),
    "query": (run_query, "--data --name"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its report and optionally save it. Return 1 if `passed` is false in any row."""
    options = _build_parser().parse_args(argv)
    report_df = options.run(SparkSession.getActiveSession() or build_session(), options)
    if report_df is None:
        return 0
    if options.report:
        report_df = write_dataset(report_df, options.report)
    report_df.show()
    return int(
        "passed" in report_df.columns and not report_df.filter("NOT passed").isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (run, flags) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for flag in flags.split():
            subparser.add_argument(flag, **OPTIONS[flag])
        subparser.add_argument(
            "--report", help="a path to store the whole report at, as Parquet"
        )
    return parser


def _build_source_system(options: Options) -> SourceSystem:
    dialect = DIALECTS[options.dialect]
    delta_tables = tuple(options.delta_tables)
    split_columns = {
        table: tuple(columns.split(",")) for table, columns in options.split_columns
    }
    patterns = options.allow, options.deny
    return SourceSystem(
        options.system,
        dialect,
        options.first_mark,
        *patterns,
        delta_tables,
        split_columns=split_columns,
    )


def _open_source(spark: SparkSession, options: Options) -> tuple[Source, DataFrame]:
    """Return the source and its column catalog."""
    if options.source:
        tables = TableFolder(spark, options.source)
        return tables, tables["column_catalog"]
    database = _require_database(spark)
    return database, list_columns(
        database, DIALECTS[options.dialect], options.run_time.date()
    )


def _require_database(spark: SparkSession) -> JdbcDatabase:
    database = configured_database(spark)
    if database is None:
        raise SystemExit(f"this command needs a database: set {JDBC_CONFIG_PREFIX}url")
    return database


def _resolve_target(spark: SparkSession, options: Options) -> Database | None:
    return (
        Warehouse(spark, options.warehouse)
        if options.warehouse
        else configured_database(spark)
    )


def _open_topic(spark: SparkSession, options: Options) -> Topic:
    if options.broker.startswith("kafka://"):
        return KafkaTopic(spark, options.broker.removeprefix("kafka://"), options.topic)
    return FolderTopic(spark, f"{options.broker}/{options.topic}", options.topic)
