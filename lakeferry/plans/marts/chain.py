"""Pipeline that publishes the orders mart daily and the rolling volumes mart weekly."""

from dataclasses import dataclass
from datetime import date, datetime, time

from lakeferry.plans.audit.trail import AuditedRun
from lakeferry.plans.marts.definitions import ORDERS_DELIVERY, ROLLING_VOLUMES, Mart
from lakeferry.plans.marts.publishing import RETENTION_DAYS, Publisher, overwrite_table
from lakeferry.sources.databases import Database
from lakeferry.sources.tables import Tables

SUNDAY = 7
PUBLISH_STEP = "PUBLISH_VOLUMES"


@dataclass(frozen=True)
class RollingMartPipeline:
    """Writes both marts under `root` and loads the volumes into `target`. Uses ISO weekdays (Monday is 1)."""

    root: str
    target: Database
    rolling_weekday: int = SUNDAY
    orders: Mart = ORDERS_DELIVERY
    volumes: Mart = ROLLING_VOLUMES

    def run(self, tables: Tables, run_id: str, run_date: date) -> None:
        """Run the steps scheduled for `run_date` in order, each as an audited child run of `run_id`.

        A failed step stops the pipeline and fails the parent run. Each output keeps its last successful write.
        """
        spark = self.target.spark
        run_time = datetime.combine(run_date, time())
        publisher = Publisher(spark, self.root, run_time, parent_run_id=run_id)
        with AuditedRun(
            spark, self.root, "ROLLING_CHAIN", run_time, RETENTION_DAYS, run_id=run_id
        ):
            self.orders.publish(tables, publisher)
            if run_date.isoweekday() == self.rolling_weekday:
                volumes_df = self.volumes.publish(tables, publisher)
                with AuditedRun(
                    spark, self.root, PUBLISH_STEP, run_time, RETENTION_DAYS, run_id
                ):
                    overwrite_table(self.target, self.volumes.name, volumes_df)
