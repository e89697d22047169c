"""Jobs that build the 30 June 2024 marts from a data directory and publish them to the session's target database."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lakeferry.functions.values import zero_if_null
from lakeferry.operators.joins import lookup_join
from lakeferry.plans.marts import definitions, erp, master_data, volumes
from lakeferry.plans.marts.publishing import Publisher
from lakeferry.sources.databases import target_database
from lakeferry.sources.storage import Folder
from lakeferry.sources.tables import TableFolder, Tables, read_table
from lakeferry.workspace import scratch_path

RUN_TIME = datetime(2024, 6, 30, 22, 30)
YEAR_START = date(2024, 1, 1)


def customer_master_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the food division's customers, deduplicated by customer code."""
    return definitions.CUSTOMERS.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def material_master_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products that are in use."""
    return definitions.MATERIALS.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def shipto_client_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping from each delivery point to its nearest client."""
    return definitions.SHIPTO_CLIENTS.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master data node's root and depth, flagging dangling and cyclic nodes."""
    return master_data.validate_hierarchy(_read_master_nodes(spark, data_dir))


def price_list_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish list prices as validity ranges."""
    return definitions.PRICE_LIST.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def deliveries_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery valued at its client's list price as of the delivery date."""
    return erp.calculate_delivery_values(
        _read_current_items(spark, data_dir), _read_master_nodes(spark, data_dir)
    )


def orders_delivery_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered, delivered and open quantities for the run date."""
    return definitions.ORDERS_DELIVERY.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def rolling_volumes_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish weekly volumes with rolling four-week totals for the run date."""
    return definitions.ROLLING_VOLUMES.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def year_end_estimate_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's estimated annual volume: deliveries up to the run date plus the baseline after it."""
    return definitions.YEAR_END_ESTIMATE.publish(
        TableFolder(spark, data_dir), _create_publisher(spark)
    )


def volume_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's delivery trend on the first half of the year and extrapolate it to the second half."""
    return volumes.forecast_volume_trend(
        _read_current_items(spark, data_dir), YEAR_START, history_weeks=26, last_week=52
    )


def hierarchy_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered volume to every level of the customer hierarchy."""
    return volumes.roll_up_volumes(
        _read_current_items(spark, data_dir), _read_master_nodes(spark, data_dir)
    )


def listed_tables_build_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three tables named in a list file and publish the result of `aggregate_orders_by_market`."""
    publisher = _create_publisher(spark)
    settings_folder = Folder(spark, f"{publisher.root}/settings")
    settings_folder.create_text("tables.txt", "customer\nnation\norders\n")
    return publisher.publish_from_list(
        "MARKET_ORDERS",
        settings_folder / "tables.txt",
        lambda name: read_table(spark, data_dir, name),
        aggregate_orders_by_market,
    )


def aggregate_orders_by_market(tables: Tables) -> DataFrame:
    """Return the customer count, order count and sum of finite order prices per nation and market segment."""
    finite_price = when(F.abs("o_totalprice") < float("inf"), col("o_totalprice"))
    by_customer = tables["orders"].groupBy("o_custkey")
    order_totals = by_customer.agg(
        count("*").alias("order_count"), F.sum(finite_price).alias("total_price")
    )
    customers = lookup_join(
        tables["customer"], tables["nation"], {"c_nationkey": "n_nationkey"}
    )
    return (
        lookup_join(customers, order_totals, {"c_custkey": "o_custkey"})
        .groupBy("n_name", "c_mktsegment")
        .agg(
            count("*").alias("customers"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("order_count", "total_price")
            ),
        )
    )


def _create_publisher(spark: SparkSession) -> Publisher:
    return Publisher(
        spark, scratch_path(spark, "marts"), RUN_TIME, target_database(spark)
    )


def _read_current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return erp.get_current_items(read_table(spark, data_dir, "erp_items"))


def _read_master_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_nodes")
