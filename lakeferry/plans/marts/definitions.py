"""Definitions of the daily marts: their source tables, build functions and destinations."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from lakeferry.plans.marts import erp, master_data, volumes
from lakeferry.plans.marts.publishing import Publisher
from lakeferry.sources.tables import Tables

DIVISION = "food"


@dataclass(frozen=True)
class Mart:
    """A mart definition. `build` takes the source tables and the run date. See `Publisher.publish` for `dated`."""

    name: str
    build: Callable[[Tables, date], DataFrame]
    dated: bool = False
    in_database: bool = True

    def publish(self, tables: Tables, publisher: Publisher) -> DataFrame:
        """Build and publish the mart, and return the published rows."""
        mart_publisher = (
            publisher if self.in_database else replace(publisher, database=None)
        )
        return mart_publisher.publish(
            self.name, lambda: self.build(tables, publisher.run_time.date()), self.dated
        )


def _build_customers(tables: Tables, day: date) -> DataFrame:
    return master_data.get_division_customers(tables["master_nodes"], DIVISION)


def _build_materials(tables: Tables, day: date) -> DataFrame:
    return master_data.get_materials_in_use(
        tables["master_nodes"], tables["baselines"], tables["erp_items"]
    )


def _build_shipto_clients(tables: Tables, day: date) -> DataFrame:
    return master_data.map_delivery_points(tables["master_nodes"])


def _build_price_list(tables: Tables, day: date) -> DataFrame:
    return erp.build_price_list(erp.get_current_items(tables["erp_items"]))


def _build_orders_delivery(tables: Tables, day: date) -> DataFrame:
    return erp.calculate_order_fulfilment(erp.get_current_items(tables["erp_items"]))


def _build_rolling_volumes(tables: Tables, day: date) -> DataFrame:
    return volumes.calculate_rolling_volumes(
        erp.get_current_items(tables["erp_items"]), start=date(day.year, 1, 1)
    )


def _build_year_end_estimate(tables: Tables, day: date) -> DataFrame:
    return volumes.estimate_year_end_volumes(
        erp.get_current_items(tables["erp_items"]), tables["baselines"], cutoff=day
    )


CUSTOMERS = Mart("CUSTOMERS", _build_customers)
MATERIALS = Mart("MATERIALS", _build_materials)
SHIPTO_CLIENTS = Mart("SHIPTO_CLIENTS", _build_shipto_clients, in_database=False)
PRICE_LIST = Mart("PRICE_LIST", _build_price_list)
ORDERS_DELIVERY = Mart(
    "ORDERS_DELIVERY", _build_orders_delivery, dated=True, in_database=False
)
ROLLING_VOLUMES = Mart("ROLLING_VOLUMES", _build_rolling_volumes, dated=True)
YEAR_END_ESTIMATE = Mart("YEAR_END_ESTIMATE", _build_year_end_estimate)

MARTS = (
    CUSTOMERS,
    MATERIALS,
    SHIPTO_CLIENTS,
    PRICE_LIST,
    ORDERS_DELIVERY,
    ROLLING_VOLUMES,
    YEAR_END_ESTIMATE,
)
