"""Ingestion jobs that read from a directory of tables, for the week ending 29 June 2024."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lakeferry.operators.control import CONTROL_COLUMN
from lakeferry.operators.merge import union_all
from lakeferry.operators.profiling import compute_balanced_id_ranges, profile_columns
from lakeferry.plans.ingest.lateness import find_missed_versions
from lakeferry.sources.entities import MSSQL, POSTGRES, Entity
from lakeferry.sources.formats import DELIMITED, write_dataset
from lakeferry.sources.tables import TableFolder, read_table
from lakeferry.sources.warehouse import scratch_warehouse
from lakeferry.workspace import run_concurrently, scratch_path


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the operation log as delimited text to the same path twice, and read it back unchanged."""
    operation_log = read_table(spark, data_dir, "operation_log")
    path = scratch_path(spark, "exchange")
    write_dataset(operation_log, path, DELIMITED)
    return write_dataset(operation_log, path, DELIMITED)


def warehouse_self_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders into a warehouse table, then append the result of a query on that same table."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate"
    )
    warehouse = scratch_warehouse(spark)
    warehouse.create_table("orders", orders.schema)
    warehouse.append("orders", orders)
    select_list = "o_orderkey AS id, o_custkey AS customer, o_orderstatus AS status, o_orderdate AS ordered"
    warehouse.append(
        "orders",
        warehouse.query(f"SELECT {select_list} FROM {warehouse.table_name('orders')}"),
    )
    return warehouse.read("orders")


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row versions in the operation log that daily incremental loads miss."""
    return find_missed_versions(read_table(spark, data_dir, "operation_log"))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the operation log."""
    return profile_columns(read_table(spark, data_dir, "operation_log"))


def extract_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 ID ranges of nearly equal size for extracting the operation log in parallel."""
    return compute_balanced_id_ranges(
        read_table(spark, data_dir, "operation_log"), "id", 16
    )
