"""Resolve the target database that a session's jobs publish to."""

import uuid

from pyspark.sql import SparkSession

from lakeferry.sources.jdbc import MAX_CONNECTIONS, JdbcDatabase
from lakeferry.sources.storage import Folder
from lakeferry.sources.warehouse import Warehouse, scratch_warehouse
from lakeferry.workspace import get_shared_dir

JDBC_CONFIG_PREFIX = "spark.lakeferry.jdbc."

Database = JdbcDatabase | Warehouse


def configured_database(spark: SparkSession) -> JdbcDatabase | None:
    """The database at `spark.lakeferry.jdbc.url`, if set. Its siblings are `connections` and JDBC options."""
    options = {
        key.removeprefix(JDBC_CONFIG_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONFIG_PREFIX)
    }
    max_connections = int(options.pop("connections", MAX_CONNECTIONS))
    return (
        JdbcDatabase(spark, options.pop("url"), options, max_connections)
        if "url" in options
        else None
    )


def scratch_database(spark: SparkSession) -> Database:
    """Create an empty database for trial runs that does not require a server.

    Local mode uses Spark's embedded Derby, which exercises real JDBC. Executors in other processes
    cannot connect to it, so clusters use warehouse tables in the shared directory instead.
    """
    shared_dir = Folder(spark, get_shared_dir(spark)).qualified()
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if not (is_local_mode and shared_dir.startswith("file:")):
        return scratch_warehouse(spark)
    derby_path = (
        f"{shared_dir.removeprefix('file:')}/derby-{spark.sparkContext.applicationId}"
    )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_path}.log"
    )
    # Derby gives each user a separate schema. It cannot compare CLOBs, so disable predicate pushdown.
    options = {"user": f"U{uuid.uuid4().hex[:24]}", "pushDownPredicate": "false"}
    return JdbcDatabase(
        spark, f"jdbc:derby:{derby_path};create=true", options, max_precision=31
    )


def target_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a scratch database."""
    return configured_database(spark) or scratch_database(spark)
